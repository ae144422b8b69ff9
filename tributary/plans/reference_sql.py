"""Reference SQL (DuckDB dialect) stating what the named jobs return.

Each constant is a complete query over the source tables registered as views
under their names. They restate the rules independently of the Spark code so
tests can compare the two. Spark and DuckDB parse text differently, so the
shared pieces below spell the accepted forms out with regular expressions:

* an integer is an optional sign and decimal digits, white space trimmed;
* a timestamp starts with a date; an offset or Z converts to UTC; a bare
  time of day is invalid;
* a raw field is the text of the key's value when the line is one JSON
  object, else null.
"""

from __future__ import annotations


def _int(x: str, t: str = "INTEGER") -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '\\s*[+-]?[0-9]+\\s*') "
        f"THEN TRY_CAST(regexp_replace({x}, '^\\s+|\\s+$', '', 'g') AS {t}) END)"
    )


def _ts(x: str) -> str:
    t = f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"(CASE WHEN {x} IS NULL OR regexp_matches({x}, '^\\s*(T|[0-9]+:)') THEN NULL "
        f"WHEN regexp_matches({t}, '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$') "
        f"THEN timezone('UTC', TRY_CAST({t} AS TIMESTAMPTZ)) "
        f"ELSE TRY_CAST({t} AS TIMESTAMP) END)"
    )


def _scan(table: str, fields: tuple[str, ...]) -> str:
    cols = ",\n  ".join(f"CASE WHEN is_obj THEN line->>'$.{f}' END AS {f}" for f in fields)
    return f"""SELECT file_name, line_no, drop_date,
  {cols},
  CASE WHEN NOT is_obj THEN line END AS _corrupt_record
FROM (SELECT *, COALESCE(CASE WHEN json_valid(line) AND NOT regexp_matches(line, ',\\s*[}}\\]]')
        THEN json_type(line) = 'OBJECT' END, false) AS is_obj
      FROM {table} WHERE NOT regexp_full_match(line, '\\s*'))"""


PLAY_FIELDS = ("play_id", "user_id", "content_id", "device_id", "played_at", "created_at", "updated_at", "ms_played")
USER_FIELDS = ("user_id", "email", "country", "plan_tier", "created_at", "updated_at")

SCANNED_PLAYS = _scan("play_lines", PLAY_FIELDS)
SCANNED_USERS = _scan("user_lines", USER_FIELDS)

_PLAYS_TYPED = f"""* FROM (SELECT *,
  {_int('play_id', 'BIGINT')} AS play_id_t, {_int('user_id', 'BIGINT')} AS user_id_t,
  {_int('content_id')} AS content_id_t, {_int('device_id')} AS device_id_t,
  {_ts('played_at')} AS played_at_t, {_ts('created_at')} AS created_at_t,
  {_ts('updated_at')} AS updated_at_t, {_int('ms_played')} AS ms_played_t
FROM scanned)"""

PLAYS_REASONED = f"""WITH scanned AS ({SCANNED_PLAYS}),
typed AS (SELECT {_PLAYS_TYPED}),
reasoned AS (SELECT *, CASE
  WHEN play_id_t IS NULL THEN 'invalid required field: play_id'
  WHEN user_id_t IS NULL THEN 'invalid required field: user_id'
  WHEN content_id_t IS NULL THEN 'invalid required field: content_id'
  WHEN device_id_t IS NULL THEN 'invalid required field: device_id'
  WHEN played_at_t IS NULL THEN 'invalid required field: played_at'
  WHEN created_at_t IS NULL THEN 'invalid required field: created_at'
  WHEN ms_played_t IS NULL THEN 'unparseable ms_played'
  WHEN ms_played_t < 0 THEN 'ms_played out of range' END AS reject_reason FROM typed)"""

PLAYS_SILVER_CTE = f"""{PLAYS_REASONED},
clean AS (SELECT play_id_t AS play_id, user_id_t AS user_id, content_id_t AS content_id,
  device_id_t AS device_id, played_at_t AS played_at, created_at_t AS created_at,
  updated_at_t AS updated_at, ms_played_t AS ms_played, drop_date AS snapshot_date
  FROM reasoned WHERE reject_reason IS NULL),
kept AS (SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY snapshot_date, play_id
  ORDER BY created_at DESC NULLS LAST, ms_played DESC NULLS LAST, played_at ASC NULLS FIRST,
  content_id ASC NULLS FIRST, device_id ASC NULLS FIRST, user_id ASC NULLS FIRST,
  updated_at ASC NULLS FIRST) = 1),
silver AS (SELECT play_id, user_id, content_id, device_id, played_at, created_at, updated_at,
  ms_played, CAST(played_at AS DATE) AS event_date, snapshot_date FROM kept)"""

USERS_REASONED = f"""WITH scanned AS ({SCANNED_USERS}),
typed AS (SELECT *, {_int('user_id', 'BIGINT')} AS user_id_t, {_ts('created_at')} AS created_at_t,
  {_ts('updated_at')} AS updated_at_t FROM scanned),
reasoned AS (SELECT *, CASE
  WHEN user_id_t IS NULL THEN 'invalid required field: user_id'
  WHEN email IS NULL THEN 'invalid required field: email'
  WHEN country IS NULL THEN 'invalid required field: country'
  WHEN plan_tier IS NULL THEN 'invalid required field: plan_tier'
  WHEN created_at_t IS NULL THEN 'invalid required field: created_at' END AS reject_reason FROM typed)"""

USERS_EXTRACT_CTE = f"""{USERS_REASONED},
clean AS (SELECT user_id_t AS user_id, email, country, plan_tier, created_at_t AS created_at,
  updated_at_t AS updated_at, drop_date AS snapshot_date FROM reasoned WHERE reject_reason IS NULL),
extract AS (SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY snapshot_date, user_id
  ORDER BY COALESCE(updated_at, created_at) DESC NULLS LAST, email ASC NULLS FIRST,
  country ASC NULLS FIRST, plan_tier ASC NULLS FIRST, created_at ASC NULLS FIRST,
  updated_at ASC NULLS FIRST) = 1)"""

SCAN_PLAYS_DROP_SQL = SCANNED_PLAYS
SCAN_USERS_DROP_SQL = SCANNED_USERS

CAST_PLAYS_TO_CONTRACT_SQL = f"""WITH scanned AS ({SCANNED_PLAYS}), typed AS (SELECT {_PLAYS_TYPED})
SELECT play_id_t AS play_id, user_id_t AS user_id, content_id_t AS content_id, device_id_t AS device_id,
  played_at_t AS played_at, created_at_t AS created_at, updated_at_t AS updated_at, ms_played_t AS ms_played
FROM typed"""

CAST_USERS_TO_CONTRACT_SQL = f"""{USERS_REASONED}
SELECT user_id_t AS user_id, email, country, plan_tier, created_at_t AS created_at, updated_at_t AS updated_at
FROM reasoned"""

FIRST_REJECT_REASON_PLAYS_SQL = f"""{PLAYS_REASONED}
SELECT file_name, line_no, drop_date AS snapshot_date, reject_reason FROM reasoned"""

FIRST_REJECT_REASON_USERS_SQL = f"""{USERS_REASONED}
SELECT file_name, line_no, drop_date AS snapshot_date, reject_reason FROM reasoned"""

CHECK_REQUIRED_PLAYS_SQL = f"""{PLAYS_REASONED}
SELECT file_name, line_no, CASE WHEN reject_reason LIKE 'invalid required field:%' THEN reject_reason END
  AS required_reason FROM reasoned"""

CHECK_RANGE_MS_PLAYED_SQL = f"""{PLAYS_REASONED}
SELECT file_name, line_no, ms_played AS ms_played_raw, CASE WHEN ms_played_t IS NULL THEN 'unparseable ms_played'
  WHEN ms_played_t < 0 THEN 'ms_played out of range' END AS range_reason FROM reasoned"""

SPLIT_VALID_PLAYS_SQL = f"""{PLAYS_SILVER_CTE}
SELECT * FROM clean"""

SPLIT_VALID_USERS_SQL = f"""{USERS_EXTRACT_CTE}
SELECT * FROM clean"""

DEDUP_PLAYS_SQL = f"""{PLAYS_SILVER_CTE}
SELECT * FROM kept"""

DEDUP_USERS_SQL = f"""{USERS_EXTRACT_CTE}
SELECT * FROM extract"""

DERIVE_EVENT_DATE_SQL = f"""{PLAYS_REASONED}
SELECT file_name, line_no, played_at_t AS played_at, CAST(played_at_t AS DATE) AS event_date,
  drop_date AS snapshot_date, CAST(played_at_t AS DATE) < drop_date AS late
FROM reasoned WHERE played_at_t IS NOT NULL"""

EFFECTIVE_TIMESTAMP_SQL = f"""{USERS_REASONED}
SELECT file_name, line_no, user_id_t AS user_id, COALESCE(updated_at_t, created_at_t) AS effective_at
FROM reasoned WHERE created_at_t IS NOT NULL"""

STAMP_PROVENANCE_SQL = f"""WITH scanned AS ({SCANNED_USERS})
SELECT user_id, email, country, plan_tier, created_at, updated_at, _corrupt_record,
  CAST(drop_date AS TIMESTAMP) AS ingested_at, file_name AS source_file, drop_date AS snapshot_date
FROM scanned"""

LAND_PLAYS_BRONZE_SQL = f"""WITH scanned AS ({SCANNED_PLAYS})
SELECT {', '.join(PLAY_FIELDS)}, _corrupt_record,
  CAST(drop_date AS TIMESTAMP) AS ingested_at, file_name AS source_file, drop_date AS snapshot_date
FROM scanned"""

LAND_USERS_BRONZE_SQL = STAMP_PROVENANCE_SQL

SCAN_BRONZE_SNAPSHOT_SQL = f"""SELECT * FROM ({LAND_PLAYS_BRONZE_SQL}) WHERE snapshot_date = DATE '2026-03-04'"""

WRITE_QUARANTINE_PLAYS_SQL = f"""{PLAYS_REASONED}
SELECT {', '.join(PLAY_FIELDS)}, _corrupt_record, CAST(drop_date AS TIMESTAMP) AS ingested_at,
  file_name AS source_file, reject_reason, drop_date AS snapshot_date
FROM reasoned WHERE reject_reason IS NOT NULL"""

WRITE_QUARANTINE_USERS_SQL = f"""{USERS_REASONED}
SELECT {', '.join(USER_FIELDS)}, _corrupt_record, CAST(drop_date AS TIMESTAMP) AS ingested_at,
  file_name AS source_file, reject_reason, drop_date AS snapshot_date
FROM reasoned WHERE reject_reason IS NOT NULL"""

INGEST_PLAYS_SQL = f"""{PLAYS_SILVER_CTE}
SELECT * FROM silver"""

CONFORM_PLAYS_FROM_BRONZE_SQL = INGEST_PLAYS_SQL

OVERWRITE_PLAYS_PARTITIONS_SQL = f"""{PLAYS_SILVER_CTE}
SELECT * FROM silver
UNION ALL
SELECT play_id, user_id, content_id, device_id, played_at, created_at, updated_at, ms_played,
  event_date, snapshot_date FROM play_store
WHERE snapshot_date NOT IN (SELECT DISTINCT drop_date FROM play_lines)"""

PLAYS_CHANGE_FEED_SQL = f"""WITH after AS ({OVERWRITE_PLAYS_PARTITIONS_SQL}),
before AS (SELECT play_id, user_id, content_id, device_id, played_at, created_at, updated_at, ms_played, event_date, snapshot_date FROM play_store),
changed AS ((SELECT *, true AS is_new FROM (FROM after EXCEPT FROM before)) UNION ALL (SELECT *, false FROM (FROM before EXCEPT FROM after))),
sides AS (SELECT *, count(*) OVER (PARTITION BY snapshot_date, play_id) AS n FROM changed)
SELECT snapshot_date, play_id, CASE WHEN n = 2 THEN 'update' WHEN is_new THEN 'insert' ELSE 'delete' END AS change,
  user_id, content_id, device_id, played_at, created_at, updated_at, ms_played, event_date FROM sides WHERE is_new OR n = 1"""

WEEKLY_RETENTION_SQL = f"""WITH active AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS week
  FROM ({OVERWRITE_PLAYS_PARTITIONS_SQL})),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week)
SELECT *, listeners / cohort_users AS retention FROM (
  SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, cohort_users, count(*) AS listeners
  FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week) GROUP BY ALL)"""

UNUSUAL_HOURS_SQL = f"""{PLAYS_SILVER_CTE},
latest AS (SELECT play_id, arg_max(played_at, snapshot_date) AS played_at FROM silver GROUP BY play_id),
grid AS (SELECT event_date, CAST(hour AS INTEGER) AS hour FROM (SELECT DISTINCT drop_date AS event_date FROM play_lines), range(24) r(hour)),
counted AS (SELECT event_date, g.hour, count(play_id) AS plays FROM grid g
  LEFT JOIN latest ON CAST(played_at AS DATE) = event_date AND hour(played_at) = g.hour GROUP BY ALL),
levels AS (SELECT *, median(plays) OVER (PARTITION BY event_date) AS level FROM counted),
seasons AS (SELECT hour, median(plays / level) AS season FROM levels WHERE level > 0 GROUP BY hour),
due AS (SELECT event_date, hour, plays, level * coalesce(season, 0) AS expected FROM levels LEFT JOIN seasons USING (hour)),
off AS (SELECT *, (plays - expected) / CASE WHEN expected < 1 THEN 1 ELSE sqrt(expected) END AS deviation FROM due)
SELECT *, abs(deviation) > 6 * (SELECT median(abs(deviation)) FROM off) AS unusual FROM off"""

DAILY_PLAYS_WITH_LATE_SQL = f"""{PLAYS_SILVER_CTE}
SELECT event_date, count(*) AS plays, count(*) FILTER (WHERE event_date < snapshot_date) AS late_plays,
  CAST(sum(ms_played) AS BIGINT) AS ms_played FROM silver GROUP BY event_date"""

LATE_ARRIVAL_MATRIX_SQL = f"""{PLAYS_SILVER_CTE}
SELECT snapshot_date, event_date, CAST(snapshot_date - event_date AS INTEGER) AS lag_days, count(*) AS plays
FROM silver GROUP BY snapshot_date, event_date"""

DAILY_ACTIVE_USERS_SQL = f"""{PLAYS_SILVER_CTE}
SELECT event_date, count(DISTINCT user_id) AS listeners, count(*) AS plays FROM silver GROUP BY event_date"""

HOURLY_PLAYS_SQL = f"""{PLAYS_SILVER_CTE}
SELECT event_date, CAST(hour(played_at) AS INTEGER) AS hour, count(*) AS plays,
  CAST(sum(ms_played) AS BIGINT) AS ms_played FROM silver GROUP BY ALL"""

TOP_CONTENT_BY_LISTENING_SQL = f"""{PLAYS_SILVER_CTE}
SELECT CAST(row_number() OVER (ORDER BY ms_played DESC, content_id) AS INTEGER) AS rank, *
FROM (SELECT content_id, CAST(sum(ms_played) AS BIGINT) AS ms_played, count(*) AS plays,
  count(DISTINCT user_id) AS listeners FROM silver GROUP BY content_id)
ORDER BY ms_played DESC, content_id LIMIT 100"""

HEAVY_USERS_SQL = f"""{PLAYS_SILVER_CTE}
SELECT CAST(row_number() OVER (ORDER BY plays DESC, user_id) AS INTEGER) AS rank, user_id, plays,
  plays / (SELECT count(*) FROM silver)::DOUBLE AS share
FROM (SELECT user_id, count(*) AS plays FROM silver GROUP BY user_id)
ORDER BY plays DESC, user_id LIMIT 20"""

CROSS_SNAPSHOT_DUPLICATE_PLAYS_SQL = f"""{PLAYS_SILVER_CTE}
SELECT play_id, count(*) AS snapshots, min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot,
  count(DISTINCT (user_id, content_id, device_id, played_at, created_at, updated_at, ms_played)) > 1 AS differs
FROM silver GROUP BY play_id HAVING count(*) > 1"""

CONFLICTING_PLAY_COPIES_SQL = f"""{PLAYS_SILVER_CTE}
SELECT c.snapshot_date, c.play_id, c.copies, c.distinct_rows, k.ms_played AS kept_ms_played
FROM (SELECT snapshot_date, play_id, count(*) AS copies,
  count(DISTINCT (play_id, user_id, content_id, device_id, played_at, created_at, updated_at, ms_played)) AS distinct_rows
  FROM clean GROUP BY ALL HAVING count(*) >= 2) c
LEFT JOIN kept k USING (snapshot_date, play_id)"""

EXTRACT_DUPLICATE_USERS_SQL = f"""{USERS_EXTRACT_CTE}
SELECT c.snapshot_date, c.user_id, c.copies, c.distinct_rows, k.plan_tier AS kept_plan_tier
FROM (SELECT snapshot_date, user_id, count(*) AS copies,
  count(DISTINCT (user_id, email, country, plan_tier, created_at, updated_at)) AS distinct_rows
  FROM clean GROUP BY ALL HAVING count(*) >= 2) c
LEFT JOIN extract k USING (snapshot_date, user_id)"""

PROFILE_BRONZE_PLAYS_SQL = f"""WITH b AS ({SCANNED_PLAYS})
SELECT drop_date AS snapshot_date, count(*) AS rows FROM b GROUP BY ROLLUP (drop_date)"""

PROFILE_BRONZE_USERS_SQL = f"""WITH b AS ({SCANNED_USERS})
SELECT drop_date AS snapshot_date, count(*) AS rows FROM b GROUP BY ROLLUP (drop_date)"""

PROFILE_SILVER_PLAYS_SQL = f"""{PLAYS_SILVER_CTE}
SELECT snapshot_date, count(*) AS rows FROM silver GROUP BY ROLLUP (snapshot_date)"""

_REJECTS_BOTH = f"""WITH p AS ({PLAYS_REASONED} SELECT drop_date, reject_reason FROM reasoned),
u AS ({USERS_REASONED} SELECT drop_date, reject_reason FROM reasoned),
r AS (SELECT 'plays' AS feed, * FROM p UNION ALL SELECT 'users' AS feed, * FROM u)"""

PROFILE_QUARANTINE_SQL = f"""{_REJECTS_BOTH}
SELECT feed, drop_date AS snapshot_date, count(*) AS rows FROM r WHERE reject_reason IS NOT NULL
GROUP BY feed, drop_date
UNION ALL
SELECT feed, NULL, count(*) FROM r WHERE reject_reason IS NOT NULL GROUP BY feed"""

REJECT_REASON_COUNTS_SQL = f"""{_REJECTS_BOTH}
SELECT feed, drop_date AS snapshot_date, reject_reason, count(*) AS rejects FROM r
WHERE reject_reason IS NOT NULL GROUP BY ALL"""

QUARANTINE_RATE_BY_SNAPSHOT_SQL = f"""{_REJECTS_BOTH}
SELECT feed, drop_date AS snapshot_date, count(*) AS bronze_rows,
  count(reject_reason) AS rejected_rows, count(reject_reason) / count(*)::DOUBLE AS reject_rate
FROM r GROUP BY ALL"""

DEDUP_BALANCE_SQL = f"""{PLAYS_SILVER_CTE}
SELECT b.snapshot_date, b.bronze_rows, b.rejected_rows, b.clean_rows, COALESCE(s.n, 0) AS silver_rows,
  b.clean_rows - COALESCE(s.n, 0) AS dedup_losers
FROM (SELECT drop_date AS snapshot_date, count(*) AS bronze_rows, count(reject_reason) AS rejected_rows,
  count(*) - count(reject_reason) AS clean_rows FROM reasoned GROUP BY ALL) b
LEFT JOIN (SELECT snapshot_date, count(*) AS n FROM silver GROUP BY ALL) s USING (snapshot_date)"""


def _corrupt_report(table: str, feed: str) -> str:
    return f"""SELECT file_name, '{feed}' AS feed, min(drop_date) AS drop_date, count(*) AS lines,
  count(*) FILTER (WHERE blank) AS blank_lines, count(*) FILTER (WHERE NOT blank AND NOT is_obj) AS corrupt_lines,
  min(line_no) FILTER (WHERE NOT blank AND NOT is_obj) AS first_corrupt_line
FROM (SELECT *, regexp_full_match(line, '\\s*') AS blank,
  COALESCE(CASE WHEN NOT regexp_full_match(line, '\\s*') AND json_valid(line)
    AND NOT regexp_matches(line, ',\\s*[}}\\]]') THEN json_type(line) = 'OBJECT' END, false) AS is_obj
  FROM {table}) GROUP BY file_name"""


CORRUPT_LINE_REPORT_SQL = f"""{_corrupt_report('play_lines', 'plays')}
UNION ALL
{_corrupt_report('user_lines', 'users')}"""

# History ordering used by the audit and change log: start, then open last,
# then attributes and creation as tie-breakers.
_HISTORY_ORDER = (
    "valid_from ASC NULLS FIRST, valid_to ASC NULLS LAST, email ASC NULLS FIRST, "
    "country ASC NULLS FIRST, plan_tier ASC NULLS FIRST, created_at ASC NULLS FIRST, "
    "is_current ASC NULLS FIRST"
)

AUDIT_SCD2_SQL = f"""SELECT user_id, count(*) AS versions, count(*) FILTER (WHERE is_current) AS current_rows,
  count(*) FILTER (WHERE valid_to IS NULL) AS open_rows,
  count(*) FILTER (WHERE nxt_exists AND (valid_to IS NULL OR valid_to IS DISTINCT FROM nxt)) AS broken_links,
  bool_or(NOT nxt_exists AND valid_to IS NULL AND COALESCE(is_current, false)) AS last_open,
  count(*) FILTER (WHERE is_current) = 1 AND count(*) FILTER (WHERE valid_to IS NULL) = 1
    AND count(*) FILTER (WHERE nxt_exists AND (valid_to IS NULL OR valid_to IS DISTINCT FROM nxt)) = 0
    AND bool_or(NOT nxt_exists AND valid_to IS NULL AND COALESCE(is_current, false)) AS ok
FROM (SELECT *, lead(valid_from) OVER w AS nxt, lead(1) OVER w IS NOT NULL AS nxt_exists
  FROM user_versions WINDOW w AS (PARTITION BY user_id ORDER BY {_HISTORY_ORDER}))
GROUP BY user_id"""

_STORED_ORDER = (
    "valid_from ASC NULLS FIRST, stored_valid_to ASC NULLS LAST, email ASC NULLS FIRST, "
    "country ASC NULLS FIRST, plan_tier ASC NULLS FIRST, created_at ASC NULLS FIRST"
)

SCD2_VALIDITY_SQL = f"""SELECT user_id, email, country, plan_tier, created_at, valid_from,
  lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM (SELECT *, valid_to AS stored_valid_to FROM user_versions)
WINDOW w AS (PARTITION BY user_id ORDER BY {_STORED_ORDER})"""


def _gate_and_close(rows: str, order: str) -> str:
    return f"""SELECT user_id, email, country, plan_tier, created_at, valid_from,
  lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM (SELECT * FROM (SELECT *, lag((email, country, plan_tier)) OVER w0 AS prev FROM ({rows})
  WINDOW w0 AS (PARTITION BY user_id ORDER BY {order}))
  WHERE prev IS NULL OR prev IS DISTINCT FROM (email, country, plan_tier))
WINDOW w AS (PARTITION BY user_id ORDER BY {order})"""


REPAIR_USER_HISTORY_SQL = _gate_and_close(
    "SELECT *, valid_to AS stored_valid_to FROM user_versions", _STORED_ORDER
)

SCAN_DIMENSION_SQL = "SELECT * FROM user_versions"

_CANDIDATES = f"""{USERS_EXTRACT_CTE},
cands AS (
  SELECT user_id, email, country, plan_tier, created_at, valid_from, 'stored' AS origin, valid_to AS stored_valid_to
  FROM user_versions
  UNION ALL
  SELECT user_id, email, country, plan_tier, created_at, COALESCE(updated_at, created_at), 'incoming', NULL
  FROM extract WHERE snapshot_date = DATE '2026-03-01'),
gated_in AS (SELECT * FROM cands c WHERE origin = 'stored' OR NOT EXISTS (
  SELECT 1 FROM user_versions s WHERE s.user_id = c.user_id AND s.email = c.email AND s.country = c.country
    AND s.plan_tier = c.plan_tier AND s.created_at = c.created_at AND s.valid_from = c.valid_from))"""

_MERGE_ORDER = (
    "valid_from ASC NULLS FIRST, CASE WHEN origin = 'stored' THEN 0 ELSE 1 END, "
    "stored_valid_to ASC NULLS LAST, email ASC NULLS FIRST, country ASC NULLS FIRST, "
    "plan_tier ASC NULLS FIRST, created_at ASC NULLS FIRST"
)

SCD2_CANDIDATES_SQL = f"""{_CANDIDATES}
SELECT user_id, email, country, plan_tier, created_at, valid_from, origin FROM cands"""

SCD2_CHANGE_GATE_SQL = f"""{_CANDIDATES}
SELECT user_id, email, country, plan_tier, created_at, valid_from FROM (
  SELECT *, lag((email, country, plan_tier)) OVER (PARTITION BY user_id ORDER BY {_MERGE_ORDER}) AS prev
  FROM gated_in) WHERE prev IS NULL OR prev IS DISTINCT FROM (email, country, plan_tier)"""

SCD2_MERGE_SQL = f"""{_CANDIDATES}
{_gate_and_close('SELECT * FROM gated_in', _MERGE_ORDER)}"""

SCD2_FIRST_LOAD_SQL = f"""{USERS_EXTRACT_CTE}
SELECT user_id, email, country, plan_tier, created_at, COALESCE(updated_at, created_at) AS valid_from,
  CAST(NULL AS TIMESTAMP) AS valid_to, true AS is_current
FROM extract WHERE snapshot_date = DATE '2026-03-01'"""

_BACKFILL_ORDER = (
    "valid_from ASC NULLS FIRST, observed_on ASC NULLS FIRST, email ASC NULLS FIRST, "
    "country ASC NULLS FIRST, plan_tier ASC NULLS FIRST, created_at ASC NULLS FIRST"
)

BACKFILL_USER_HISTORY_SQL = f"""{USERS_EXTRACT_CTE},
obs AS (SELECT user_id, email, country, plan_tier, created_at, valid_from, CAST(NULL AS DATE) AS observed_on
  FROM user_versions
  UNION ALL
  SELECT user_id, email, country, plan_tier, created_at, COALESCE(updated_at, created_at), snapshot_date FROM extract)
{_gate_and_close('SELECT * FROM obs', _BACKFILL_ORDER)}"""

_EXTRACT_NEIGHBOURS = f"""{USERS_EXTRACT_CTE},
drops AS (SELECT d, lag(d) OVER (ORDER BY d) AS prev_d, lead(d) OVER (ORDER BY d) AS next_d
  FROM (SELECT DISTINCT drop_date AS d FROM user_lines))"""

# Consecutive extracts compared with one full outer join per pair of drops.
EXTRACT_DIFF_SQL = f"""{_EXTRACT_NEIGHBOURS},
cur AS (SELECT e.*, d.prev_d FROM extract e JOIN drops d ON e.snapshot_date = d.d WHERE d.prev_d IS NOT NULL),
prv AS (SELECT e.*, d.next_d FROM extract e JOIN drops d ON e.snapshot_date = d.d WHERE d.next_d IS NOT NULL),
pairs AS (SELECT COALESCE(cur.snapshot_date, prv.next_d) AS snapshot_date,
  cur.user_id AS cu, prv.user_id AS pu,
  (cur.email, cur.country, cur.plan_tier) IS NOT DISTINCT FROM (prv.email, prv.country, prv.plan_tier) AS same_state,
  COALESCE(cur.updated_at, cur.created_at) IS NOT DISTINCT FROM COALESCE(prv.updated_at, prv.created_at) AS same_eff
  FROM cur FULL OUTER JOIN prv ON cur.user_id = prv.user_id AND cur.snapshot_date = prv.next_d)
SELECT snapshot_date,
  count(*) FILTER (WHERE cu IS NOT NULL AND pu IS NULL) AS added,
  count(*) FILTER (WHERE cu IS NULL AND pu IS NOT NULL) AS removed,
  count(*) FILTER (WHERE cu IS NOT NULL AND pu IS NOT NULL AND NOT same_state) AS changed,
  count(*) FILTER (WHERE cu IS NOT NULL AND pu IS NOT NULL AND same_state AND NOT same_eff) AS touched,
  count(*) FILTER (WHERE cu IS NOT NULL AND pu IS NOT NULL AND same_state AND same_eff) AS unchanged
FROM pairs GROUP BY snapshot_date"""

VANISHED_USERS_SQL = f"""{_EXTRACT_NEIGHBOURS},
seen AS (SELECT DISTINCT user_id, snapshot_date FROM extract)
SELECT s.user_id, s.snapshot_date AS last_seen,
  (SELECT min(l.snapshot_date) FROM seen l WHERE l.user_id = s.user_id AND l.snapshot_date > s.snapshot_date) AS returned_on
FROM seen s JOIN drops d ON s.snapshot_date = d.d
WHERE d.next_d IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM seen n WHERE n.user_id = s.user_id AND n.snapshot_date = d.next_d)"""

_RUN_CHECKS = """SELECT *,
  CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END AS snap,
  CASE WHEN regexp_full_match(ingested_at,
    '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
  THEN CASE WHEN regexp_matches(ingested_at, '(Z|[+-][0-9]{2}:[0-9]{2})$')
    THEN timezone('UTC', TRY_CAST(ingested_at AS TIMESTAMPTZ)) ELSE TRY_CAST(ingested_at AS TIMESTAMP) END END AS stamp
FROM run_log"""

RESOLVE_INGESTED_AT_SQL = f"""SELECT run_id, snap AS snapshot,
  CASE WHEN ingested_at IS NULL THEN CAST(snap AS TIMESTAMP) ELSE stamp END AS ingested_at,
  (CASE WHEN ingested_at IS NULL THEN CAST(snap AS TIMESTAMP) ELSE stamp END) IS NOT NULL AS valid
FROM ({_RUN_CHECKS})"""

_RESOLVED_REQUESTS = f"""SELECT *, CASE
  WHEN feed IS NULL OR feed NOT IN ('plays', 'users') THEN 'invalid feed'
  WHEN stage IS NOT NULL AND stage NOT IN ('all', 'bronze', 'silver') THEN 'invalid stage'
  WHEN source IS NULL AND COALESCE(stage, 'all') <> 'silver' THEN 'missing source'
  WHEN snap IS NULL THEN 'invalid snapshot_date'
  WHEN ingested_at IS NOT NULL AND stamp IS NULL THEN 'invalid ingested_at' END AS reason
FROM ({_RUN_CHECKS})"""

RESOLVE_RUN_REQUESTS_SQL = f"""SELECT run_id, feed, snap AS snapshot_date,
  CASE WHEN stage IS NULL THEN 'all' WHEN stage IN ('all', 'bronze', 'silver') THEN stage END AS stage,
  CASE WHEN reason IS NULL THEN COALESCE(stamp, CASE WHEN ingested_at IS NULL THEN CAST(snap AS TIMESTAMP) END) END AS ingested_at,
  reason IS NULL AS accepted, reason AS reject_reason
FROM ({_RESOLVED_REQUESTS})"""

RESUME_AFTER_STOP_SQL = f"""WITH req AS (SELECT run_id, requested_at, feed, snap AS snapshot_date,
  COALESCE(stage, 'all') AS stage, outcome FROM ({_RESOLVED_REQUESTS}) WHERE reason IS NULL),
agg AS (SELECT feed, snapshot_date,
  COALESCE(arg_max(COALESCE(outcome = 'succeeded', false), (requested_at, run_id)) FILTER (WHERE stage IN ('all', 'bronze')), false) AS landed,
  COALESCE(arg_max(COALESCE(outcome = 'succeeded' AND stage IN ('all', 'silver'), false), (requested_at, run_id)), false) AS conformed,
  arg_max(run_id, (requested_at, run_id)) AS last_run_id, count(*) AS runs
  FROM req GROUP BY ALL)
SELECT feed, snapshot_date, CASE WHEN landed AND conformed THEN 'none' WHEN landed THEN 'silver' ELSE 'all' END AS next_stage,
  last_run_id, runs FROM agg"""

PUBLISH_LISTENING_FACT_SQL = f"""WITH latest AS (SELECT * FROM ({OVERWRITE_PLAYS_PARTITIONS_SQL})
  QUALIFY row_number() OVER (PARTITION BY play_id ORDER BY snapshot_date DESC) = 1),
versions AS ({BACKFILL_USER_HISTORY_SQL})
SELECT play_id, p.user_id, content_id, device_id, played_at, ms_played, CAST(played_at AS DATE) AS event_date, snapshot_date,
  country, plan_tier, valid_from AS version_valid_from
FROM latest p LEFT JOIN versions v ON v.user_id = p.user_id AND valid_from <= played_at AND (valid_to IS NULL OR valid_to > played_at)"""
