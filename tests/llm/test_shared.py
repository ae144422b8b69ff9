"""Operators that learn something from all rows: whitening, repeated lines, diverging sources."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm import plain
from tributary.llm import audit, line_dedup, queries, whitening


def test_rank_one_changes_give_the_spectrum_of_the_whole():
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(300, 9)) * [9, 5, 5, 1, 1, 1, 0.1, 0, 0]
    rows = np.concatenate([rows, rows[:40], np.eye(9)[:3] * 7])
    values, axes, whole = np.zeros(9), np.eye(9), np.zeros((9, 9))
    for i, v in enumerate(rows):
        values, axes = whitening.add_rank_one(values, axes, v, 0.5 + i % 3)
        whole += (0.5 + i % 3) * np.outer(v, v)
        assert np.abs(values - np.linalg.eigvalsh(whole)).max() < 1e-9 * np.abs(whole).max()
    assert np.abs(axes @ np.diag(values) @ axes.T - whole).max() < 1e-9 * np.abs(whole).max()
    assert np.abs(axes.T @ axes - np.eye(9)).max() < 1e-9


def vectors(n, width, seed):
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(n, width)) * np.linspace(3, 0.2, width)) @ np.linalg.qr(rng.normal(size=(width, width)))[0]


def test_whitened_vectors_are_those_of_a_full_decomposition(spark):
    x = np.floor(vectors(700, 12, 1) * 1024).astype(int) + 100000
    x[5:9] = x[4]
    odd = [None, [], [None] * 12]
    rows = [(i % 690, v.tolist(), 1) for i, v in enumerate(x)] + [(None, v, 1) for v in odd]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<long>, n int").repartition(37), components=5).collect()
    off = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(off.T @ off / len(x))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(got) == 700 and {r.n for r in got} == {700} and got[0].sums == x.sum(axis=0).tolist()
    assert np.allclose(got[0].explained, (values / values.sum())[:5], rtol=1e-10)
    assert got[0].identity_error < 1e-9
    mine = np.array([r.whitened for r in got])
    due = (np.array([r.vector for r in got]) - x.mean(axis=0)) @ axes[:, :5] / np.sqrt(values[:5])
    assert np.abs(np.abs(mine) - np.abs(due)).max() < 1e-8


def test_whitening_of_few_flat_and_mixed_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, [3.0, 4.0]), (3, [5.0, 6.0]), (4, [7.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in whitening.whiten(df).collect()}
    assert set(got) == {1, 2, 3, 4}
    assert got[1].whitened[0] == pytest.approx(-got[3].whitened[0]) and got[1].whitened[1] is None
    assert abs(got[3].whitened[0]) == pytest.approx(1.5**0.5) and got[2].identity_error < 1e-12
    assert got[4].whitened == [None] and got[4].identity_error is None and got[4].n == 1
    empty = whitening.whiten(df.where("false"))
    assert empty.columns == whitening.whiten(df).columns and empty.count() == 0


LICENSE = "This line stands under every page of this made-up site."


def lines_left(docs, min_docs, min_chars):
    """{id: (text, lines, dropped)} by going through all lines."""
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(plain.UPPER)
    held = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            held[key(line)].add(i)
    lost = {k: max(v) for k, v in held.items() if len(k) >= min_chars and len(v) >= min_docs}
    out = {}
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if lost.get(key(x), i) == i]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_repeated_lines_stay_in_one_document(spark):
    rng = random.Random(6)
    shared = [f"shared line {i} of some length, ß and 🙂 {'x' * i}" for i in range(12)]
    docs = [(i, "\n".join(rng.choice([LICENSE, f" {LICENSE.upper()}\t", "", " ", f"own {i}", *shared]) for _ in range(rng.randrange(12)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "\n"), (303, f"{LICENSE}\n" * 3000), (304, LICENSE), (305, "\n\n" + LICENSE)]
    df = spark.createDataFrame([(i, t, "a", 1) for i, t in docs], "doc_id long, text string, line string, lost int")
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_repeated_lines(df).collect()}
    assert got == lines_left(docs, 5, 40)
    assert got[303][2] == 3000 and got[304][0] == "" and got[305] == ("\n\n" + LICENSE, 3, 0)
    assert line_dedup.drop_repeated_lines(df.where("false")).count() == 0


def test_rows_with_one_id_are_one_document(spark):
    docs = [(1, LICENSE)] * 5 + [(2, LICENSE), (None, LICENSE), (None, LICENSE + "\nb")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert {r.n_dropped for r in line_dedup.drop_repeated_lines(df, min_docs=4).collect()} == {0}
    got = sorted((r.doc_id or 0, r.text) for r in line_dedup.drop_repeated_lines(df, min_docs=3).collect())
    assert got == [(0, ""), (0, "b"), *[(1, "")] * 5, (2, LICENSE)]


def divergence(docs, min_docs, top):
    """The report by pricing every term for every two sources."""
    unit, term = 10**9, re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        found = term.findall((text or "").translate(plain.UPPER))
        counts[lang or "", source or ""].update(found)
        held[lang or ""].update(set(found))
    out = set()
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= min_docs]
        groups = {s: c for (k, s), c in counts.items() if k == lang}
        shares = {}
        for s, c in [*groups.items(), (None, sum(groups.values(), Counter()))]:
            total = sum(c[t] for t in kept) + len(kept)
            shares[s] = {t: 1 + unit * (c[t] + 1) // total for t in kept}
        worth = lambda p, q: (p - q) ** 2 // q
        for s, c in groups.items():
            pairs = [(-sum(worth(shares[s][t], shares[o][t]) for t in kept), o) for o in groups if o != s]
            terms = [(-worth(shares[s][t], shares[None][t]), t) for t in kept if c[t] and shares[s][t] > shares[None][t]]
            for part, rows in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item, -v, k + 1) for k, (v, item) in enumerate(rows)}
    return out


def test_divergence_is_that_of_pricing_every_term(spark, monkeypatch):
    monkeypatch.setattr(audit, "BLOCK", 16)
    monkeypatch.setattr(audit, "HELD_TERMS", 200)
    rng = random.Random(8)
    words = [f"{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)] + ["Über", "ÜBER", "naïve", "日本", "DON'T", "x2y"]
    text = lambda bias: " ".join(words[min(int(rng.expovariate(1 / bias)), len(words) - 1)] for _ in range(rng.randrange(60)))
    docs = [(text(20 + 9 * k), lang, f"s{k}") for lang in ("en", "de") for k in range(4) for _ in range(25)]
    docs += [(None, "en", "s9"), ("", None, None), ("one two", "fr", "a"), ("one", "fr", None), (text(50), None, "s1")] + [(text(90), "it", "only")] * 4
    df = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, source string, n int")
    got = [tuple(r) for r in audit.source_divergence(df, top=15).collect()]
    assert len(got) == len(set(got)) and set(got) == divergence(docs, 3, 15)
    assert audit.source_divergence(df.where("false")).count() == 0


def test_equal_subtrees_are_one_node():
    counts = np.array([[1, 0, 0, 0, 1, 0, 0, 0], [0, 0, 0, 0, 1, 0, 0, 0]])
    levels, roots = audit.segment_trees(counts)
    assert [level.shape[-1] for level in levels] == [2, 2, 2, 2]
    assert sorted(audit.paired_counts(levels, *roots)) == [(0, 0, 6), (1, 0, 1), (1, 1, 1)]


def test_the_jobs_return_what_they_promise(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    due = {i: (n, d, hashlib.sha256(t.encode()).hexdigest()) for i, (t, n, d) in lines_left([(r.doc_id, r.text) for r in docs], 5, 40).items()}
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in queries.documents_without_repeated_lines(spark, folder).collect()} == due
    found = {tuple(r) for r in queries.diverging_sources(spark, folder).collect()}
    assert found == divergence([(r.text, r.lang, r.source) for r in docs], 3, 200)
    held = {r.vec_id: [math.floor(1024 * c) + 100000 for c in r.embedding] for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    n, sums = len(held), [sum(c) for c in zip(*held.values())]
    got = queries.whitened_vectors(spark, folder).collect()
    assert len(got) == 8 * n and {r.component for r in got} == set(range(1, 9)) and {r.n for r in got} == {n}
    assert all(r.deviation == sum((n * x - s) ** 2 for x, s in zip(held[r.vec_id], sums)) for r in got)
    assert max(r.identity_error for r in got) < 1e-9
