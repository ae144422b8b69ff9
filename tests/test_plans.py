"""Physical plan checks: pruning, map-side top-1, one exchange per history,
and no Python evaluation in the hot path."""

from tributary.contract import PLAYS
from tributary.operators import history
from tributary.plans import queries as Q
from tributary.plans.ingest import Warehouse, land
from tributary.sources.layers import read_bronze


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_bronze_snapshot_read_prunes_partitions(spark, data_dir, scratch):
    lines = Q.play_lines(spark, f"{data_dir}/sf0.001")
    wh = Warehouse(scratch)
    land(lines, PLAYS, wh, Q.drop_dates(lines))
    df = read_bronze(spark, wh.bronze("plays"), PLAYS, ["2026-03-04"])
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan and "2026-03-04" in plan


def test_dedup_limits_rows_before_the_shuffle(spark, data_dir):
    plan = _plan(Q.dedup_plays(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_history_of_all_extracts_takes_one_shuffle_by_user(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    extracts = Q.users_extracts(spark, folder)
    plan = _plan(history.fold(Q.user_versions(spark, folder), extracts, Q.drop_dates(Q.user_lines(spark, folder))))
    # The deduplication before it shuffles by snapshot and user.
    assert plan.count("Exchange hashpartitioning(user_id") == 1
    assert "Join" not in plan


def test_no_python_evaluation(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for name in ("daily_plays_with_late", "scd2_merge", "corrupt_line_report", "plays_with_user_version"):
        plan = _plan(getattr(Q, name)(spark, folder))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name
