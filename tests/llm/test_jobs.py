"""The registered jobs and the corpus pipeline's stages on whole small tables."""

import zlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tests.llm import plain
from tributary.llm import queries, secrets


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def docs(spark, folder):
    return {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def by_id(df):
    found = df.collect()
    out = {r[0]: r for r in found}
    assert len(out) == len(found)
    return out


def fold(key, folds):
    return zlib.crc32(str(key).encode()) % folds


def test_language_of_documents(spark, folder, docs):
    got = by_id(queries.document_language(spark, folder))
    assert {i: r.held_out for i, r in got.items()} == {i: fold(i, 3) == 1 for i in docs}
    new = [i for i in docs if fold(i, 3) == 1 and docs[i].lang and len((docs[i].text or "").split()) > 20]
    assert sum(got[i].lang_pred == docs[i].lang for i in new) >= 0.95 * len(new)
    assert all(0 <= r.score <= 1 for r in got.values())


def test_rules_on_documents(spark, folder, docs):
    got = by_id(queries.document_rules(spark, folder))
    for i, d in docs.items():
        n, *others, repeated = plain.measures(d.text)
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, *others, repeated)
        assert r.base_failed == (n < 10 or 100 * repeated > 20 * n) and not (r.kept and r.base_failed)


def test_likelihood_of_documents(spark, folder, docs):
    got = by_id(queries.document_likelihood(spark, folder))
    due = plain.add_one([d.text for d in docs.values()], [fold(i, 7) != 2 for i in docs])
    for i, (n, known, train, base) in zip(docs, due):
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (fold(i, 7) == 2, n, known, train)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_links_of_embeddings(spark, folder):
    rows = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    ids, x = list(rows), np.array(list(rows.values()), float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    a, b = (np.array(ids)[side] for side in np.nonzero(np.triu(x @ x.T >= 0.95, 1)))
    group = plain.components(ids, zip(a.tolist(), b.tolist()))
    links = {i: int((a == i).sum() + (b == i).sum()) for i in ids}
    assert {i: tuple(r) for i, r in by_id(queries.near_vectors(spark, folder)).items()} == {i: (i, links[i], group[i], group[i] == i) for i in ids}


def test_mix_of_documents(spark, folder, docs):
    size = {i: len(plain.WORD.findall(d.text or "")) for i, d in docs.items()}
    held, taken, target = defaultdict(int), defaultdict(int), {}
    for i, d in docs.items():
        held[d.source] += size[i]
    got = by_id(queries.mixed_documents(spark, folder))
    for i, r in got.items():
        assert (r.size, r.source_size) == (size[i], held[docs[i].source]) and 0 <= r.taken <= 2 * r.size
        taken[docs[i].source] += r.taken
        target[docs[i].source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values())) and all(target[s] <= 2 * held[s] + 1e-6 for s in target)
    assert sum(abs(taken[s] - target[s]) for s in target) <= 0.2 * sum(target.values())


@pytest.mark.parametrize("job,folds,held", [(queries.document_quality, 5, 0), (queries.document_toxicity, 4, 2)])
def test_scores_of_documents(spark, folder, docs, job, folds, held):
    got = by_id(job(spark, folder))
    assert {i: r.held_out for i, r in got.items()} == {i: fold(i, folds) == held for i in docs}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got.values())


def test_fingerprints_of_documents(spark, folder, docs):
    got = by_id(queries.document_fingerprints(spark, folder))
    prints = {i: plain.fingerprint(d.text) for i, d in docs.items()}
    group = plain.components(docs, [(a, b) for a in docs for b in docs if a < b and (prints[a] ^ prints[b]).bit_count() <= 4])
    assert {i: tuple(r) for i, r in got.items()} == {i: (i, f"{prints[i]:016x}", group[i]) for i in docs}


def test_secrets_of_documents(spark, folder, docs):
    for i, r in by_id(queries.document_secrets(spark, folder)).items():
        assert (r.n_assign, r.n_access, r.n_hex, r.base_sha256) == plain.base_secrets(docs[i].text)
        starts = [int(s.split(":")[1]) for s in r.spans.split(",") if s]
        assert starts == sorted(starts) and len(starts) >= r.n_assign + r.n_access + r.n_hex


def test_pieces_of_documents(spark, folder, docs):
    for i, r in by_id(queries.document_pieces(spark, folder)).items():
        assert r.n_pieces == len(r.pieces) and r.decoded == docs[i].text


def test_each_stage_works_on_what_is_left(spark, data_dir):
    folder = f"{data_dir}/sf0.01"  # with enough toxic documents to learn from
    docs = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = [*map(tuple, docs.values())]
    # Rows made up for the test: nulls, an empty text, a copy and a secret.
    copied = next(d for d in docs.values() if len(d.text) > 300 and "[secret]" not in d.text)
    rows += [(10**6, None, None, None, None), (10**6 + 1, "", "en", "src1", 0), (10**6 + 2, *copied[1:]), (None, "no id here", "en", "src1", 10)]
    rows += [(10**6 + 3, "the password = abcdefghijkl99 was shared by them", "en", "src0", 48)]
    now = spark.createDataFrame(rows, spark.read.parquet(f"{folder}/documents.parquet").schema)
    seen = []
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, now, folder)
        seen.append(out.collect())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert out.columns == list(corpus_pipeline.COLUMNS)
            now = spark.createDataFrame(seen[-1], now.schema)
    calm, single, clean, mixed, cut = seen
    toxic = {r.doc_id for r in spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 1").collect()}
    left = {r.doc_id for r in calm}
    # Half a hundred toxic texts teach little; still most of them go, and clean ones stay.
    assert len(left & toxic) <= 0.5 * len(toxic) and len(left) >= 0.95 * len(set(docs) - toxic)
    assert copied.doc_id not in left or 10**6 + 2 not in {r.doc_id for r in single}
    assert len(single) == len(clean) and None in {r.doc_id for r in clean}
    assert "the [secret] was shared by them" in {r.text for r in clean}
    assert not any(secrets._search([r.text for r in clean if r.text], secrets.DEFAULT_RULES))
    assert {r.doc_id for r in mixed} <= {r.doc_id for r in clean} and len(cut) == len(mixed)
    assert all(r.decodes for r in cut if r.pieces is not None)
