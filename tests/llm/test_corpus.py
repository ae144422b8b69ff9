"""Operators that compare or weigh documents and vectors with each other."""

import random
import time

import numpy as np
from pyspark.sql import functions as F

from tests.llm import plain
from tributary.llm import common, links, mixing, simhash, vectors


def test_groups_of_long_chains_and_stars(spark):
    rng = random.Random(3)
    ids = rng.sample(range(10**9), 400)
    edges = [*zip(ids[:99], ids[1:100]), *((ids[100], x) for x in ids[101:300]), (ids[301], ids[302]), (ids[5], ids[5])]
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r.node: r.component for r in links.group_links(df, common.Scratch(spark, "test")).collect()}
    due = plain.components({x for e in edges for x in e}, edges)
    assert got == due
    a, b = links.spanning_links(*np.array(edges).T)
    assert plain.components(due, zip(a.tolist(), b.tolist())) == due and len(a) < len(due)


def near_texts(seed, n):
    """Groups of texts that differ in few words."""
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        words = [f"w{rng.randrange(500)}" for _ in range(300)]
        for _ in range(rng.choice([1, 2, 6])):
            out.append(" ".join(words))
            words[rng.randrange(300)] = "changed"
    return out


def test_near_copies_are_those_of_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SIDE", 3)  # so that groups are dealt into several parts
    texts = [*near_texts(1, 60), None, "", "A b", "a B", "one two three four", " ".join(f"x{i}" for i in range(30000))]
    docs = spark.createDataFrame([(i * 7 % 1000, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, fp int")
    got = {r.doc_id: (r.fingerprint % 2**64, r.component) for r in simhash.near_duplicates(docs).collect()}
    prints = {i * 7 % 1000: plain.fingerprint(t) for i, t in enumerate(texts)}
    pairs = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    due = plain.components(prints, pairs)
    assert got == {i: (prints[i], due[i]) for i in prints}
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def test_near_copies_with_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(5, "a b c d e"), (5, "v w x y z"), (9, "v w x y z"), (None, "a b c d e"), (None, "k")], "doc_id long, text string")
    got = sorted((r.doc_id or -1, r.component) for r in simhash.near_duplicates(docs).collect() if r.component)
    assert got == [(-1, 5), (5, 5), (5, 5), (9, 5)]


def test_vector_links_are_those_of_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 16)
    monkeypatch.setattr(vectors, "LEAF", 4)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    x = np.concatenate([centres[rng.integers(12, size=90)] + rng.normal(size=(90, 16)) * 0.12, rng.normal(size=(60, 16))]).astype(np.float32)
    x[20:24] = x[10]
    x[24] = x[10] * 3
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(900 + i, v, 1) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, links int")
    got = {r.vec_id: (r.links, r.component) for r in vectors.link_vectors(df).collect()}
    u = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    a, b = np.nonzero(u @ u.T >= 0.95)
    due = plain.components(range(len(x)), zip(a.tolist(), b.tolist()))
    assert got == {i: (int((a == i).sum()) - 1, due[i]) for i in range(len(x))} | {900 + i: (0, 900 + i) for i in range(len(odd))}
    assert vectors.link_vectors(df.where("false")).count() == 0


def test_vectors_of_every_length_are_linked(spark):
    rows = [(1, [1.0, 0.0, 2.0]), (2, [1.0, 0.0, 2.1]), (3, [0.0, 1.0, 0.0]), (4, [3.0, 1.0]), (5, [3.0, 1.1]), (6, [6.0, 2.0]), (7, [-1.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.links, r.component) for r in vectors.link_vectors(df).collect()}
    assert got == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (2, 4), 5: (2, 4), 6: (2, 4), 7: (0, 7)}


def test_targets_stop_at_a_multiple_of_the_source():
    assert mixing.share_out({"a": 10, "b": 100}, {"a": 3, "b": 1}, 110, 2) == {"a": 20, "b": 90}
    assert mixing.share_out({"a": 0}, {"a": 1}, 0, 2) == {"a": 0.0}


def test_flow_serves_overlapping_sources():
    """Every document is taken once before any is taken twice, and both sources get their words."""
    supply = {("a",): 10, ("a", "b"): 20, ("b",): 5}
    for quotas, again in (({"a": 12, "b": 18}, 0), ({"a": 18, "b": 20}, 3), ({"a": 29, "b": 6}, 0)):
        given = mixing.min_cost_flow(supply, quotas, 2)
        assert sum(given.values()) == sum(quotas.values()) and sum(max(0, given[m] - n) for m, n in supply.items()) == again
        assert given["a",] <= quotas["a"] and given["b",] <= quotas["b"]


def test_very_many_sources_without_common_documents_are_settled_at_once():
    supply, start = {(f"s{i}",): i for i in range(1, 10001)} | {("x", "y"): 4}, time.monotonic()
    given = mixing.min_cost_flow(supply, {f"s{i}": 1.5 * i if i % 2 else 3 * i for i in range(1, 10001)} | {"x": 3, "y": 2}, 2)
    assert all(given[f"s{i}",] == (round(1.5 * i) if i % 2 else 2 * i) for i in range(1, 10001)) and given["x", "y"] == 5
    assert time.monotonic() - start < 10


def test_mix_comes_near_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "FINE", 50)
    rng = random.Random(2)
    rows = [(i, f"t{i}", rng.choice(["a", "a", "a", "b", None]), rng.randrange(0, 60), 0) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n int, copies int")
    mix = lambda: mixing.mix_sources(docs, F.array("source"), F.col("n"), ["doc_id", "text"], {"a": 3, "b": 1, None: 2})
    mixed, held, targets = mix()
    got = mixed.select("doc.doc_id", "doc.source", "size", F.col("copies")).collect()
    assert len(got) == 3000 and {r[3] for r in got} <= {0, 1, 2}
    for s, target in targets.items():
        assert held[s] == sum(r[3] for r in rows if r[2] == s)
        assert abs(sum(r.size * r[3] for r in got if r.source == s) - target) <= 0.01 * target
    assert sorted(map(str, got)) == sorted(map(str, mix()[0].select("doc.doc_id", "doc.source", "size", F.col("copies")).collect()))
    empty, _, _ = mixing.mix_sources(docs.where("false"), F.array("source"), F.col("n"), ["doc_id"], {})
    assert empty.count() == 0
