"""Tokenizers, pages, vectors and the corpus pipeline, on made-up rows."""

from __future__ import annotations

import glob
import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from keyspace.llm import lattice, nearest, pieces, queries

TEXTS = ["Hello there,  world", "", None, " lead and trail ", "tab\there\n\nnew ▁ line", "☃ é日本 \x00",
         "a  b", "word " * 3000, "x" * 4000, "Hello there,  world"]


def _docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(2)


def test_sampled_pieces_spell_every_text_and_repeat(spark):
    cut = pieces.sample_pieces(_docs(spark))
    back = pieces.decode_pieces(cut, name="back").collect()
    assert {(r.doc_id, r.back) for r in back} == {(i, t or "") for i, t in enumerate(TEXTS)}
    again = {r.doc_id: r.piece_ids for r in pieces.sample_pieces(_docs(spark).repartition(5)).collect()}
    assert again == {r.doc_id: r.piece_ids for r in back}


def test_long_words_outside_the_vocabulary_leave_all_texts_whole(spark, out_dir):
    """Made-up texts: words of many 4-byte characters, among plain ones."""
    texts = ["before it", "\U0001d41a" * 40 + " and after", "\U0001f973" * 500, "plain words follow here", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1).write.parquet(
        out_dir + "/documents.parquet")
    rows = queries.sampled_pieces(spark, out_dir).collect()
    assert len(rows) == len(texts) and all(r.restored for r in rows)
    docs = spark.createDataFrame([("one", [5]), (None, [])], "text string, piece_ids array<int>")
    assert [r.restored for r in pieces.with_restored(docs).collect()] == [False, True]


def test_sampling_follows_the_probabilities():
    import pyarrow as pa
    vocabulary = pieces.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def ways(text):
        if not text:
            yield (), 1.0
        for n in range(1, len(text) + 1):
            if text[:n] in vocabulary.pieces:
                which, chance = vocabulary.pieces[text[:n]]
                for rest, p in ways(text[n:]):
                    yield (which, *rest), chance * p

    n, all_ways = 50_000, dict(ways(" there"))
    ids, owner = pieces._Lattice(pa.array([" there"]), vocabulary).draw(
        np.zeros(n, np.int64), pieces.mix(np.arange(n).astype(np.uint64)))
    drawn = np.split(ids, np.flatnonzero(np.diff(owner)) + 1)
    counts = {}
    for way in drawn:
        counts[tuple(way.tolist())] = counts.get(tuple(way.tolist()), 0) + 1
    total = sum(all_ways.values())
    assert set(counts) <= set(all_ways)
    assert all(abs(counts.get(w, 0) / n - p / total) < 0.01 for w, p in all_ways.items())


def _vectors(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 16))
    values = [(c + rng.normal(scale=0.04, size=16)).tolist() for c in centres for _ in range(8)]
    values += [values[0]] * 30 + [[0.0] * 16, None, [1.0] * 15 + [float("nan")], [1.0, None] * 8, [1.0, 2.0]]
    rows = list(enumerate(values))
    usable = {i: np.array(v) for i, v in rows if v and len(v) == 16 and None not in v
              and np.isfinite(v).all() and any(v)}
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3), rows, usable


def test_near_duplicate_vectors_equal_brute_force(spark, monkeypatch):
    table, rows, usable = _vectors(spark)
    ids, values = np.array(list(usable)), np.stack(list(usable.values()))
    unit = values / np.linalg.norm(values, axis=1)[:, None]
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    component = ids.copy()
    for _ in ids:
        component = np.minimum(component, np.where(close, component, 10**9).min(axis=1))
    want = {i: (0, i) for i, _ in rows} | {
        int(i): (int(n), int(c)) for i, n, c in zip(ids, close.sum(axis=1), component)}
    for group_rows in (8192, 16):  # whole cells, and cells cut into parts
        monkeypatch.setattr(lattice, "_GROUP_ROWS", group_rows)
        got = lattice.near_duplicates(table).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want
        assert all(r.kept == (r.vec_id == r.component_id) for r in got) and len(got) == len(rows)


def test_nearest_vectors_equal_brute_force(spark):
    table, _, usable = _vectors(spark)
    got = nearest.nearest(table, F.col("vec_id") % 20 == 0, k=7, query_rows=5, candidate_rows=60).collect()
    want = set()
    for q in (i for i in usable if i % 20 == 0):
        apart = sorted((float(np.sqrt(((v - usable[q]) ** 2).sum())), i) for i, v in usable.items() if i != q)
        want |= {(q, rank, i, d) for rank, (d, i) in enumerate(apart[:7], 1)}
    assert {tuple(r) for r in got} == want


def test_pipeline_stages_take_odd_tables(spark, out_dir):
    labels = spark.createDataFrame([(i, i % 2) for i in range(6)], "doc_id long, toxic int")
    labels.write.parquet(out_dir + "/labels.parquet")
    columns = "doc_id long, text string, source string, n_chars long, size int, row string, score int"
    some = [(i, t, None, len(t or ""), 1, "own", 2) for i, t in enumerate(TEXTS)]
    for rows in (some, []):
        docs = spark.createDataFrame(rows, columns)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs_after = stage(spark, docs, out_dir)
            assert docs_after.columns == docs.columns
            assert {r.row for r in docs_after.collect()} <= {"own"}
        assert corpus_pipeline.cut_into_pieces(spark, docs, out_dir).count() == len(rows)


def test_near_duplicates_go_and_other_documents_stay_where_they_are(spark, tmp_path):
    text = lambda i: " ".join(f"word{i}x{j}" for j in range(40))
    rows = [(i, text(i)) for i in range(12)] + [(20, text(3)), (21, text(4) + " more"), (5, text(5)), (None, text(6))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    docs.withColumn("part", F.spark_partition_id()).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs").withColumn("file", F.spark_partition_id())
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    found = kept.withColumn("now", F.spark_partition_id()).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in found) == [(False, i) for i in range(12)] + [(True, 0)]
    assert all(r.file == r.now for r in found if r.doc_id != 5)
