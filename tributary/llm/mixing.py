"""Mixing sources to target weights as a min-cost flow.

A document may belong to several sources. Documents with the same membership
are summed up to one node, so the flow has as many nodes as there are distinct
memberships and sources, however many documents there are. Words flow from the
memberships to the sources' quotas; taking a document's words a second time
costs more than the first time, so repetition is spread where it is needed.
The words that each membership must give are then drawn as whole documents in
a seeded random order.
"""

from __future__ import annotations

from heapq import heappop, heappush
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import Scratch

#: Of documents taken in part, those drawn last are chosen one by one among so many.
FINE = 2000
_SPAN = 2**62


def share_out(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Targets in proportion to the weights, none above ``most`` times the
    source's size; what is cut off goes to the others by weight."""
    targets = {s: 0.0 for s in sizes}
    open_, left = [s for s in sizes if sizes[s] > 0], float(total)
    while open_:
        weight = sum(weights[s] for s in open_)
        full = [s for s in open_ if left * weights[s] / weight > most * sizes[s]]
        if not full:
            targets |= {s: left * weights[s] / weight for s in open_}
            break
        for s in full:
            targets[s] = most * sizes[s]
        left -= sum(targets[s] for s in full)
        open_ = [s for s in open_ if s not in full]
    return targets


def min_cost_flow(supply: dict[tuple, int], quotas: dict, passes: int) -> dict[tuple, int]:
    """Words that each membership gives, by successive cheapest paths.

    ``supply`` has the words of each membership (a tuple of sources). Its n-th
    pass costs n*n; of paths that cost the same, the first found is taken. A
    source that shares no documents with others gets its words without a search.
    """
    shared = {s for m in supply if len(m) > 1 for s in m}
    alone = {m: min(passes * n, round(quotas.get(m[0], 0))) for m, n in supply.items() if len(m) == 1 and m[0] not in shared}
    supply = {m: n for m, n in supply.items() if m not in alone}
    quotas = {s: q for s, q in quotas.items() if s in shared}
    graph: dict = {}

    def arc(a, b, room: int, cost: int) -> None:
        forth, back = [b, room, cost, None], [a, 0, -cost, None]
        forth[3], back[3] = back, forth
        graph.setdefault(a, []).append(forth)
        graph.setdefault(b, []).append(back)

    first = {m: [] for m in supply}
    for m, size in supply.items():
        for n in range(1, passes + 1):
            arc("from", ("m", m), size, n * n)
            first[m].append(graph["from"][-1])
        for s in m:
            arc(("m", m), ("s", s), passes * size, 0)
    for s, quota in quotas.items():
        arc(("s", s), "to", round(quota), 0)
    potential = dict.fromkeys(graph, 0)
    while "to" in graph and "from" in graph:
        cost, came, tie = {"from": 0}, {}, count()
        queue = [(0, next(tie), "from")]
        while queue:
            c, _, a = heappop(queue)
            if c > cost[a]:
                continue
            for e in graph[a]:
                through = c + e[2] + potential[a] - potential[e[0]]
                if e[1] > 0 and through < cost.get(e[0], float("inf")):
                    cost[e[0]], came[e[0]] = through, e
                    heappush(queue, (through, next(tie), e[0]))
        if "to" not in cost:
            break
        farthest = max(cost.values())
        for a in graph:
            potential[a] += cost.get(a, farthest)
        path, at = [], "to"
        while at != "from":
            path.append(came[at])
            at = came[at][3][0]
        room = min(e[1] for e in path)
        for e in path:
            e[1] -= room
            e[3][1] += room
    return alone | {m: sum(e[3][1] for e in arcs) for m, arcs in first.items()}


def fill(units: list[tuple[int, int]], room: int) -> list[int]:
    """Of (place, words) in drawing order, places whose words come near to
    ``room``: each that still fits, then the smallest other if that helps."""
    taken = set()
    for place, words in units:
        if words <= room:
            taken.add(place)
            room -= words
    rest = min(((words, place) for place, words in units if place not in taken), default=None)
    if rest and rest[0] < 2 * room:
        taken.add(rest[1])
    return sorted(taken)


def _narrow(sized: DataFrame, due: dict, drawn: dict) -> dict:
    """For each membership the range of places in which its last documents lie
    (at most ``FINE`` rows, or one place). All places below the range are
    drawn; their words are taken off ``due``. ``drawn`` has the first ranges."""
    spark, wide, done = sized.sparkSession, dict(drawn), {}
    while wide:
        ranges = [(list(m), lo, hi, max(1, (hi - lo) // 1024)) for m, (lo, hi) in wide.items()]
        table = spark.createDataFrame(ranges, "member array<string>, lo long, hi long, step long")
        rows = (
            sized.join(F.broadcast(table), "member")
            .where("place >= lo and place < hi")
            .groupBy("member", F.expr("(place - lo) div step").alias("bin"))
            .agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
            .collect()
        )
        bins: dict = {}
        for r in rows:
            bins.setdefault(tuple(r.member), []).append((r.bin, int(r.words), r.rows))
        for member, lo, hi, step in ranges:
            m = tuple(member)
            if sum(n for _, _, n in bins[m]) <= FINE or hi - lo == 1:
                done[m] = wide.pop(m)
                continue
            for at, words, _ in sorted(bins[m]):
                if words > due[m]:
                    wide[m] = (lo + at * step, min(hi, lo + (at + 1) * step))
                    break
                due[m] -= words
    return done


def mix_sources(
    docs: DataFrame, sources: Column, size: Column, key: list[str], weights: dict,
    total_share: float = 1.5, most: int = 2, seed: int = 11,
) -> tuple[DataFrame, dict, dict]:
    """Every row of ``docs``, whole in the column ``doc``, with its ``size`` and
    ``copies`` (how often the mix takes it, 0 to ``most``); the words that each
    source holds; and each source's target.

    ``sources`` is an array of each row's sources (an element may be null),
    ``size`` its number of words. The mix has ``total_share`` times the words
    of all documents, shared by ``weights``. The columns ``key`` and the seed
    decide the drawing order, so reruns draw the same rows, and rows with equal
    keys are drawn together. Rows without words or sources are never taken.
    Distinct memberships and sources are collected, rows are not.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "mixing")
    whole = docs.select(
        F.struct("*").alias("doc"),
        F.array_distinct(F.sort_array(sources)).alias("member"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 2).alias("place"),
    )
    sized = scratch.keep(whole.select("member", "size", "place").where("size > 0 and size(member) > 0"))
    supply = {tuple(r.member): int(r.words) for r in sized.groupBy("member").agg(F.sum("size").alias("words")).collect()}
    held: dict = {}
    for m, words in supply.items():
        for s in m:
            held[s] = held.get(s, 0) + words
    targets = share_out(held, weights, total_share * sum(supply.values()), most)
    given = min_cost_flow(supply, targets, most)

    # Whole passes over a membership, then the words still due from a part of it.
    base = {m: given[m] // n for m, n in supply.items()}
    due = {m: given[m] - base[m] * n for m, n in supply.items()}
    last = _narrow(sized, due, {m: (0, _SPAN) for m in supply if due[m]})
    chosen: dict = {}
    if last:
        table = spark.createDataFrame([(list(m), *r) for m, r in last.items()], "member array<string>, lo long, hi long")
        near = sized.join(F.broadcast(table), "member").where("place >= lo and place < hi")
        units: dict = {}
        for r in near.groupBy("member", "place").agg(F.sum("size").alias("words")).collect():
            units.setdefault(tuple(r.member), []).append((r.place, int(r.words)))
        chosen = {m: fill(sorted(units[m]), due[m]) for m in last}
    plan = spark.createDataFrame(
        [(list(m), base[m], *last.get(m, (0, 0)), chosen.get(m, [])) for m in supply],
        "member array<string>, base int, lo long, hi long, chosen array<long>",
    )
    scratch.drop(sized)
    place = F.col("place")
    more = (place < F.col("lo")) | ((place < F.col("hi")) & F.array_contains("chosen", place))
    copies = F.when(F.col("size") > 0, F.col("base") + more.cast("int"))
    mixed = whole.join(F.broadcast(plan), "member", "left")
    return mixed.select("doc", "size", F.coalesce(copies, F.lit(0)).alias("copies")), held, targets
