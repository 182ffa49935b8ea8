"""How the vocabulary of each source differs from the others of its language.

Each group (a source within a language) is a distribution over the terms that its
language keeps.  Two groups are compared along their sparse, sorted arrays of term ids and
counts: terms of both are found by a galloping search, terms of one side and terms of neither
follow from the smoothed share of an absent term.  The arrays are cut into buckets of terms, so a
task holds a bounded part of two groups, whatever the size of the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyspace.llm import blocks as B
from keyspace.llm import tokens as W
from keyspace.session import run_folder

_BUCKET_ENTRIES = 1_000_000  # (source, term) pairs of one language that a task sorts at once
# Letters A-Z in lower case, a-z and all bytes of other characters stay; the rest is space.
_LETTERS = bytes(b if b >= 0x80 or chr(b).islower() else b + 32 if chr(b).isupper() else 32
                 for b in range(256))


def _letters_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = batch.column("text").fill_null("")
        valid, offsets, data = text.buffers()
        folded = pa.py_buffer((data.to_pybytes() if data else b"").translate(_LETTERS))
        text = pa.StringArray.from_buffers(len(text), offsets, folded, valid, text.null_count, text.offset)
        yield batch.set_column(batch.schema.get_field_index("text"), "text", text)


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, count, docs``: occurrences, and documents with the term.

    A term is a maximal run of ASCII letters and non-ASCII characters; A-Z count as a-z.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in B.slices(_letters_only(batches)):
            words, offsets = W.split_words(batch.column("text"))
            terms = words.dictionary_encode()
            langs, sources = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
            lang, source, term = (c.indices.to_numpy(zero_copy_only=False).astype(np.int64)
                                  for c in (langs, sources, terms))
            n_terms = max(1, len(terms.dictionary))
            in_row, times = np.unique(W.row_of_words(offsets) * n_terms + term, return_counts=True)
            row, term = in_row // n_terms, in_row % n_terms
            found, place = np.unique((lang * len(sources.dictionary) + source)[row] * n_terms + term,
                                     return_inverse=True)
            group = found // n_terms
            yield pa.record_batch({
                "lang": langs.dictionary.take(pa.array(group // len(sources.dictionary))),
                "source": sources.dictionary.take(pa.array(group % len(sources.dictionary))),
                "term": terms.dictionary.take(pa.array(found % n_terms)),
                "count": np.bincount(place, times, len(found)).astype(np.int64),
                "docs": np.bincount(place, minlength=len(found)).astype(np.int64)})

    rows = docs.mapInArrow(count, "lang string, source string, term string, count long, docs long")
    return rows.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def share(count, total, divide):
    """``1 + floor(10^9 (count + 1) / total)`` in 64 bits, for ``count < total < 2^53``."""
    value, rest = 0, count + 1
    for _ in range(3):  # long division by thousands, as 10^9 times a count may not fit
        value = value * 1000 + divide(rest * 1000, total)
        rest = (rest * 1000) % total
    return value + 1


def _sql_divide(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def excess(p, q, divide):
    """The price of finding share ``p`` where ``q`` is expected."""
    return divide((p - q) * (p - q), q)


def places(few: np.ndarray, many: np.ndarray, step: int = 256) -> np.ndarray:
    """Where each of the sorted ``few`` belongs among the sorted ``many``.  The search gallops:
    from the last place found, its reach doubles until it covers the next ``step`` ids."""
    out, start = np.zeros(len(few), np.int64), 0
    for at in range(0, len(few), step):
        sought, reach = few[at:at + step], step
        while start + reach < len(many) and many[start + reach] < sought[-1]:
            reach *= 2
        out[at:at + step] = start + np.searchsorted(many[start:start + reach + 1], sought)
        start = out[at + len(sought) - 1]
    return out


def _merged(ids_a, counts_a, ids_b, counts_b) -> tuple[np.ndarray, np.ndarray]:
    """Counts in both groups of each term that either has."""
    if len(ids_a) > len(ids_b):
        b, a = _merged(ids_b, counts_b, ids_a, counts_a)
        return a, b
    place = places(ids_a, ids_b)
    both = np.zeros(len(ids_a), bool)
    inside = place < len(ids_b)
    both[inside] = ids_b[place[inside]] == ids_a[inside]
    other = np.zeros(len(ids_a), np.int64)
    other[both] = counts_b[place[both]]
    alone = np.ones(len(ids_b), bool)
    alone[place[both]] = False
    return (np.concatenate([counts_a, np.zeros(alone.sum(), np.int64)]),
            np.concatenate([other, counts_b[alone]]))


def _term_arrays(kept: DataFrame, n_buckets: int) -> DataFrame:
    """``lang, source, bucket`` with the sorted term ids of a group's bucket and their counts.
    An id is the rank of a term in its bucket."""
    def rank(key, table):
        terms = W.one_array(table["term"]).dictionary_encode()
        order = pc.sort_indices(terms.dictionary.cast(pa.binary())).to_numpy()
        ids = np.empty(len(order), np.int32)
        ids[order] = np.arange(len(order))
        ids = ids[terms.indices.to_numpy()]
        sources = W.one_array(table["source"]).dictionary_encode()
        source, counts = sources.indices.to_numpy(), table["count"].to_numpy()
        order = np.lexsort((ids, source))
        cuts = np.cumsum(np.bincount(source, minlength=len(sources.dictionary)))[:-1]
        return pa.table({
            "lang": pa.array([key[0].as_py()] * len(sources.dictionary), pa.string()),
            "source": sources.dictionary,
            "bucket": pa.array([key[1].as_py()] * len(sources.dictionary), pa.int64()),
            "ids": pa.array([B.to_planes(np.diff(i, prepend=np.int32(0))) for i in np.split(ids[order], cuts)],
                            pa.binary()),
            "counts": pa.array([B.to_planes(c) for c in np.split(counts[order], cuts)], pa.binary())})

    bucket = F.pmod(F.xxhash64("term"), F.lit(n_buckets)).alias("bucket")
    return (kept.select("lang", bucket, "source", "term", "count").groupBy("lang", "bucket")
            .applyInArrow(rank, "lang string, source string, bucket long, ids binary, counts binary"))


def _compare(key, left, right):
    """Both prices of one pair of groups in one bucket, over the terms that either has."""
    totals = (left if left.num_rows else right).select(["total_a", "total_b"]).to_pylist()[0]

    def unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return (np.cumsum(B.from_planes(table["ids"].to_pylist(), np.int32)),
                B.from_planes(table["counts"].to_pylist(), np.int64))

    a, b = _merged(*unpacked(left), *unpacked(right))
    p, q = share(a, totals["total_a"], np.floor_divide), share(b, totals["total_b"], np.floor_divide)
    return pa.table({
        "lang": [key[0].as_py()], "a": [key[1].as_py()], "b": [key[2].as_py()],
        "a_from_b": [int(excess(p, q, np.floor_divide).sum())],
        "b_from_a": [int(excess(q, p, np.floor_divide).sum())], "met": [len(a)]})


def source_divergence(docs: DataFrame, least_docs: int = 3, most_terms: int = 200) -> DataFrame:
    """How far each source of a language is from the others, and by which terms it stands out.

    ``docs`` has ``lang``, ``source`` and ``text``, where null counts as ''; other columns are
    ignored, and repeated rows count each.  A language keeps the terms (``count_terms``) of at least
    ``least_docs`` documents.  A term's share in a group is smoothed by one occurrence and given in
    billionths (``share``); finding ``p`` where ``q`` is expected costs ``(p - q)^2 / q``,
    rounded down.  Rows: ``lang, source, part, item, value, rank``, where

    * part ``pair`` has every other source of the language as ``item``, and in ``value`` the cost of
      this group if that one is expected, over all kept terms (0 without kept terms);
    * part ``term`` has the ``most_terms`` terms that cost most if the whole language is expected,
      of those more frequent here.

    ``rank`` counts from 1 by falling value, then by item.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    folder = run_folder(spark, "term-counts")
    everywhere = Window.partitionBy("lang", "term")
    (count_terms(docs).withColumn("lang_docs", F.sum("docs").over(everywhere))
     .withColumn("lang_count", F.sum("count").over(everywhere)).where(F.col("lang_docs") >= least_docs)
     .drop("docs", "lang_docs").write.parquet(folder))
    kept = spark.read.parquet(folder)

    in_groups = kept.groupBy("lang", "source").agg(F.sum("count").alias("count"), F.count(F.lit(1)).alias("terms"))
    occurring = docs.select("lang", "source").distinct()
    vocabulary = kept.groupBy("lang", "term").agg(F.first("lang_count").alias("count")).groupBy("lang").agg(
        F.count(F.lit(1)).alias("kept_terms"), F.sum("count").alias("lang_total"))
    groups = (occurring.join(in_groups, ["lang", "source"], "left").join(vocabulary, "lang", "left")
              .na.fill(0, ["count", "terms", "kept_terms", "lang_total"])
              .select("lang", "source", "kept_terms", "terms", (F.col("count") + F.col("kept_terms")).alias("total"),
                      (F.col("lang_total") + F.col("kept_terms")).alias("lang_total")).checkpoint())

    most = groups.groupBy("lang").agg(F.sum("terms").alias("n")).agg(F.max("n")).first()[0] or 0
    arrays = _term_arrays(kept, most // _BUCKET_ENTRIES + 1)
    named = rank_by_value(_pair_costs(groups, arrays).withColumn("part", F.lit("pair")))

    p, q = (share(F.col(c), F.col(t), _sql_divide) for c, t in (("count", "total"), ("lang_count", "lang_total")))
    terms = (kept.join(groups, ["lang", "source"]).select("lang", "source", "term", p.alias("p"), q.alias("q"))
             .where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                    excess(F.col("p"), F.col("q"), _sql_divide).alias("value")))
    return named.unionByName(rank_by_value(terms).where(F.col("rank") <= most_terms))


def rank_by_value(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", "part", "item", "value", F.row_number().over(order).alias("rank"))


def _pair_costs(groups: DataFrame, arrays: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for each two groups of a language, both ways."""
    a = groups.select("lang", "kept_terms", F.col("source").alias("a"), F.col("total").alias("total_a"))
    b = groups.select("lang", F.col("source").alias("b"), F.col("total").alias("total_b"))
    pairs = a.join(b, "lang").where("a < b")
    key = ["lang", "a", "b", "bucket"]
    # Fresh aliases keep the two sides apart, as both stem from the same tables.
    left, right = (arrays.withColumnRenamed("source", side).join(pairs, ["lang", side]).select(
        *(F.col(c).alias(c) for c in [*key, "ids", "counts", "total_a", "total_b"])) for side in "ab")
    met = (left.groupBy(*key).cogroup(right.groupBy(*key))
           .applyInArrow(_compare, "lang string, a string, b string, a_from_b long, b_from_a long, met long")
           .groupBy("lang", "a", "b").agg(*(F.sum(c).alias(c) for c in ("a_from_b", "b_from_a", "met"))))
    found = pairs.join(met, ["lang", "a", "b"], "left").na.fill(0, ["a_from_b", "b_from_a", "met"])
    absent = F.col("kept_terms") - F.col("met")
    p, q = (share(F.lit(0), F.col(t), _sql_divide) for t in ("total_a", "total_b"))

    def cost(met: str, own: Column, other: Column) -> Column:
        return F.when(F.col("kept_terms") == 0, 0).otherwise(
            F.col(met) + absent * excess(own, other, _sql_divide)).cast("long")

    both = F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item"), cost("a_from_b", p, q).alias("value")),
                   F.struct(F.col("b").alias("source"), F.col("a").alias("item"), cost("b_from_a", q, p).alias("value")))
    return found.select("lang", F.inline(both))
