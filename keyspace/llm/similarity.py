"""Exact similarity join of texts by the Jaccard index of their word shingles.

A grouped prefix join.  The shingles of a text are put in one global order, rare
ones first.  Two texts can only reach the threshold if the first few shingles of
each (its prefix) have one in common.  Texts with the same prefix and size form
one group; groups are paired by common prefix shingles and then expanded to
their members, whose whole texts decide.

Groups of copies do not become all their pairs.  Texts with equal shingle sets
are one from the start.  A first round verifies, along each common shingle, only
neighbours by size and the pair with the most copied text, and joins what links.  The second round verifies every
remaining pair of candidates that the first left in different components, so no
component is missed.  Before texts are fetched, signatures rule out most pairs: bit
by bit, two signatures differ at most as often as the sets do.  They have at least one bit for
each shingle, as a full signature tells nothing.  The texts of the remaining pairs are sent once
to each place where they meet others.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyspace.llm import blocks as B
from keyspace.llm import tokens as W
from keyspace.llm.components import components

_BROADCAST_IDS = 1_000_000
_SIGNATURE = 16  # 64-bit numbers of the shortest signature, a power of two as all lengths are
_MET_AT_ONCE = 100  # partners that a text meets in one place, about


def shingles(texts: pa.Array | pa.ChunkedArray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as ``(row, hash)``, by row.  A text with
    fewer words than ``length`` is one shingle; one without words has none."""
    words, offsets = W.word_hashes(texts, lower=True)
    rows = len(offsets) - 1
    counts = np.diff(offsets)
    whole = W.within_rows(offsets, length)
    hashes = W.ngram_hashes(words, length)[whole]
    row = W.row_of_words(offsets)[:len(whole)][whole]
    for size in range(1, length):
        short = np.flatnonzero(counts == size)
        if len(short):
            own = W.ngram_hashes(words, size)[offsets[short]] + np.uint64(size)
            row, hashes = np.append(row, short), np.append(hashes, W.mix(own))
    if (np.diff(row) < 0).any():
        order = np.argsort(row, kind="stable")
        row, hashes = row[order], hashes[order]
    ends = np.cumsum(np.bincount(row, minlength=rows))
    for start, end in zip(np.append(0, ends[:-1]), ends):
        hashes[start:end].sort()  # many short sorts are faster than one by row and hash
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return row[new], hashes[new]


def common_shingles(docs: DataFrame, length: int, most: int = 100_000) -> np.ndarray:
    """Shingles that occur in many texts, the most frequent last.

    They only guide the order of the join, which is right for any order, so the
    list may be cut at ``most`` and may miss those that are rare in each batch.
    """
    def count(batches):
        for batch in B.slices(batches):
            texts = batch.column("text").unique()
            _, hashes = shingles(texts, length)
            keys, counts = np.unique(hashes, return_counts=True)
            often = counts > 3
            yield pa.record_batch({"shingle": keys[often].astype(np.int64), "texts": counts[often]})

    found = (docs.select("text").mapInArrow(count, "shingle long, texts long")
             .groupBy("shingle").agg(F.sum("texts").alias("texts"))
             .orderBy(F.desc("texts"), "shingle").limit(most).select("shingle").toPandas())
    return found["shingle"].to_numpy(np.int64)[::-1].astype(np.uint64)


def similar_texts(docs: DataFrame, length: int = 5, similarity: Fraction = Fraction(8, 10)
                  ) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each row of ``docs``, which has
    ``doc_id`` and ``text``.

    A-Z count as a-z.  Two texts link if the Jaccard index of their sets of
    ``length``-word shingles is at least ``similarity``.  ``component_id`` is the
    smallest ``doc_id`` reachable by links.  Null texts and texts without words
    have no shingles and link with nothing, not even each other.  A row with a null
    ``doc_id`` belongs to the component of equal texts, if there are any.
    """
    top, bottom = similarity.numerator, similarity.denominator
    common = common_shingles(docs, length)
    places = np.argsort(common)
    sorted_common = common[places]

    def prefixes(batches):
        for batch in B.slices(batches):
            row, hashes = shingles(batch.column("text"), length)
            size = np.bincount(row, minlength=batch.num_rows)
            known, place = B.found_in(sorted_common, hashes)
            late = np.zeros(len(row), np.int64)
            late[known] = 1 + places[place[known]]
            order = np.argsort(row * (len(common) + 1) + late, kind="stable")
            keep = size - -(-top * size // bottom) + 1
            start = np.cumsum(size) - size
            first = np.arange(len(row)) - start[row] < keep[row]
            ordered = hashes[order][first]
            ends = np.cumsum(np.minimum(keep, size))
            lists = [ordered[a:b].tobytes() for a, b in zip(np.append(0, ends[:-1]), ends)]
            some = size > 0
            prints = [np.zeros(batch.num_rows, np.uint64) for _ in range(2)]
            for i, out in enumerate(prints):
                out[some] = np.add.reduceat(W.mix(hashes + np.uint64(i)), start[some]) if some.any() else 0
            longs = _SIGNATURE << np.ceil(np.log2(np.maximum(size / (64 * _SIGNATURE), 1))).astype(np.int64)
            begin = np.append(0, np.cumsum(longs))
            bits = np.zeros(begin[-1], np.uint64)
            at = begin[row] + ((hashes >> np.uint64(32)).astype(np.int64) & (longs[row] - 1))
            by_place = np.argsort(at, kind="stable")
            spots, first_at = np.unique(at[by_place], return_index=True)
            if len(spots):
                ones = np.uint64(1) << (hashes[by_place] & np.uint64(63))
                bits[spots] = np.bitwise_xor.reduceat(ones, first_at)
            signature = pa.ListArray.from_arrays(begin.astype(np.int32), pa.array(bits.astype(np.int64)))
            yield pa.record_batch({
                "id": batch.column("id"), "bits": signature, "n": size, "a": prints[0].astype(np.int64),
                "b": prints[1].astype(np.int64), "prefix": pa.array(lists, pa.binary())})

    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    sets = rows.mapInArrow(prefixes, 
                            "id long, bits array<long>, n long, a long, b long, prefix binary").checkpoint()
    texts = (sets.where("n > 0 and id is not null").groupBy("n", "a", "b")
             .agg(F.min("id").alias("id"), F.first("prefix").alias("prefix"),
                  F.first("bits").alias("bits"), F.count(F.lit(1)).alias("copies"))
             .withColumn("group", F.xxhash64("n", "prefix")).checkpoint())
    members = texts.select("group", "id", "n", "bits")
    postings, near = _postings(texts, similarity)
    firsts = members.groupBy("group").agg(F.min("id").alias("first"))
    across = (near.join(firsts.select(F.col("group").alias("x"), F.col("first").alias("p")), "x")
              .join(firsts.select(F.col("group").alias("y"), F.col("first").alias("q")), "y"))
    within = members.join(firsts, "group").where("id != first").select(
        F.col("first").alias("p"), F.col("id").alias("q"))
    # Most pairs fall to a folded signature, which still differs at most as the sets do.
    short = _folded(F.col("bits"), F.lit(4))
    first_pairs = _possible(across.select("p", "q").union(within).distinct(),
                            members.withColumn("bits", short), similarity)
    first_pairs = _possible(first_pairs, members, similarity)
    links = _verified(first_pairs, rows, length, similarity)
    joined = components(links)
    placed = members.join(joined, "id", "left").select(
        "group", "id", "n", short.alias("bits"), F.coalesce("component", "id").alias("component")).checkpoint()
    mixed = placed.groupBy("group").agg(F.min("component").alias("c"), F.max("component").alias("d"))
    open_shingles = (postings.join(mixed, "group").groupBy("shingle")
                     .agg(F.min("c").alias("c"), F.max("d").alias("d")).where("c != d").select("shingle"))
    listed = postings.join(open_shingles, "shingle").select("shingle", "group").join(placed, "group")
    rest = _candidates(listed, "shingle", similarity)
    apart = _candidates(placed.join(mixed.where("c != d"), "group"), "group", similarity)
    more = _verified(_possible(rest.union(apart).distinct(), members, similarity), rows, length, similarity)
    joined = components(links.union(more))
    found = (texts.join(joined, "id", "left")
             .select("n", "a", "b", F.coalesce("component", "id").alias("component")))
    return sets.join(found, ["n", "a", "b"], "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def _postings(texts: DataFrame, similarity: Fraction) -> tuple[DataFrame, DataFrame]:
    """Prefix shingles that several groups share (``shingle``, ``group``), and the
    pairs of groups (``x``, ``y``) to try first along each of them: neighbours by
    size, and each group with the one that has most copies."""
    groups = texts.groupBy("group").agg(F.first("n").alias("n"), F.first("prefix").alias("prefix"),
                                        F.sum("copies").alias("copies"))
    n_buckets = groups.agg(F.sum(F.octet_length("prefix"))).first()[0] or 0
    n_buckets = n_buckets // (4 << 20) + 1
    told = np.dtype([("group", "<i8"), ("n", "<i8"), ("copies", "<i8")])

    def pack(batches):
        for batch in batches:
            lists = batch.column("prefix").to_pylist()
            keys = np.frombuffer(b"".join(lists), np.uint64)
            own = np.empty(batch.num_rows, told)
            for name in told.names:
                own[name] = batch.column(name).to_numpy()
            order = np.argsort(keys)
            of = np.repeat(np.arange(len(lists)), [len(x) // 8 for x in lists])[order]
            yield from B.packed(0, keys[order], own[of], n_buckets).to_batches()

    def share(_, asked):
        keys, of = B.unpacked(asked, told)
        _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
        shared = counts[which] > 1
        which, of = which[shared], of[shared]
        order = np.lexsort((of["group"], of["n"], which))
        keys, which, of = keys[shared][order], which[order], of[order]
        most = np.lexsort((-of["group"], of["copies"], which))  # the last one of each shingle
        last = np.searchsorted(which, which, side="right") - 1
        columns = {"shingle": keys.astype(np.int64), "group": of["group"]}
        for name, other in (("next", np.minimum(np.arange(len(of)) + 1, last)), ("hub", most[last])):
            n, m = of["n"], of["n"][other]
            able = np.minimum(n, m) * similarity.denominator >= np.maximum(n, m) * similarity.numerator
            able &= of["group"][other] != of["group"]
            columns[name] = pa.array(of["group"][other], mask=~able)
        return pa.table(columns)

    found = (groups.mapInArrow(pack, B.QUESTIONS).groupBy("bucket")
             .applyInArrow(share, "shingle long, group long, next long, hub long").checkpoint())
    near = found.select("group", F.explode(F.array("next", "hub")).alias("other")).where(
        "other is not null").select(
        F.least("group", "other").alias("x"), F.greatest("group", "other").alias("y")).distinct()
    return found.select("shingle", "group"), near


def _candidates(texts: DataFrame, key: str, similarity: Fraction) -> DataFrame:
    """Pairs of ids (``p``, ``q``) with one key but different components, if their
    sizes and signatures leave it open whether they are similar."""
    left, right = (texts.select(key, *(F.col(c).alias(c + side) for c in ("id", "n", "bits", "component")))
                   for side in ("1", "2"))
    return left.join(right, (left[key] == right[key]) & (F.col("component1") < F.col("component2"))
                     & _may_link(similarity)).select(F.col("id1").alias("p"), F.col("id2").alias("q"))


def _possible(pairs: DataFrame, members: DataFrame, similarity: Fraction) -> DataFrame:
    """The pairs of ids (``p``, ``q``) that sizes and signatures do not rule out."""
    side = lambda key, number: members.select(
        F.col("id").alias(key), F.col("n").alias(f"n{number}"), F.col("bits").alias(f"bits{number}"))
    return (pairs.join(side("p", 1), "p").join(side("q", 2), "q")
            .where(_may_link(similarity)).select("p", "q"))


def _folded(bits: Column, length: Column) -> Column:
    """A signature folded to ``length`` numbers, which has the bits of one made so short."""
    fold = lambda i: F.aggregate(F.sequence(i, F.size(bits) - 1, length), F.lit(0).cast("long"),
                                 lambda x, j: x.bitwiseXOR(F.get(bits, j)))
    return F.when(F.size(bits) == length, bits).otherwise(F.transform(F.sequence(F.lit(0), length - 1), fold))


def _may_link(similarity: Fraction) -> Column:
    """Whether texts of ``n1`` and ``n2`` shingles can be similar, by their signatures too."""
    top, bottom = similarity.numerator, similarity.denominator
    length = F.least(F.size("bits1"), F.size("bits2"))
    both = F.zip_with(_folded(F.col("bits1"), length), _folded(F.col("bits2"), length),
                      lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.aggregate(both, F.lit(0), lambda total, x: total + x)
    return ((F.least("n1", "n2") * bottom >= F.greatest("n1", "n2") * top)
            & (differ * (bottom + top) <= (F.col("n1") + F.col("n2")) * (bottom - top)))


def _meetings(pairs: DataFrame) -> DataFrame:
    """Where the texts of all pairs (``p``, ``q``) meet: each ``id`` goes to ``home``, its partner with
    more pairs.  A home of many partners has several ``part``s, and its own text goes to each."""
    ends = pairs.select(F.explode(F.array("p", "q")).alias("id")).groupBy("id").count()
    side = lambda key, count: ends.select(F.col("id").alias(key), F.col("count").alias(count))
    told = pairs.join(side("p", "of_p"), "p").join(side("q", "of_q"), "q")
    first = F.col("of_p") >= F.col("of_q")
    told = told.select(F.when(first, F.col("p")).otherwise(F.col("q")).alias("home"),
                       F.when(first, F.col("q")).otherwise(F.col("p")).alias("other"),
                       F.floor(F.greatest("of_p", "of_q") / _MET_AT_ONCE + 1).alias("parts"))
    return told.select("home", F.pmod(F.xxhash64("other"), "parts").alias("part"),
                       F.explode(F.array("home", "other")).alias("id")).distinct()


def _verified(pairs: DataFrame, rows: DataFrame, length: int, similarity: Fraction) -> DataFrame:
    """The pairs of ids (``p``, ``q``) whose whole texts are similar, as links (``a``, ``b``)."""
    pairs = pairs.select(F.least("p", "q").alias("p"), F.greatest("p", "q").alias("q")).distinct()
    meetings = _meetings(pairs.checkpoint()).checkpoint()
    if meetings.count() <= _BROADCAST_IDS:  # then the other texts need not be moved
        meetings = F.broadcast(meetings)

    def verify(batches):
        own = np.zeros(0, np.uint64)  # the shingles of the home, whose text comes first
        for batch in B.slices(batches):
            row, hashes = shingles(batch.column("text"), length)
            sets = np.split(hashes, np.cumsum(np.bincount(row, minlength=batch.num_rows))[:-1])
            linked = np.zeros(batch.num_rows, bool)
            ids, homes = batch.column("id").to_pylist(), batch.column("home").to_pylist()
            for i, (one, home, found) in enumerate(zip(ids, homes, sets)):
                if one == home:
                    own = found
                    continue
                both = len(np.intersect1d(own, found, assume_unique=True))
                linked[i] = both * similarity.denominator >= (len(own) + len(found) - both) * similarity.numerator
            yield pa.record_batch({"a": batch.column("home").filter(pa.array(linked)),
                                   "b": batch.column("id").filter(pa.array(linked))})

    return (rows.join(meetings, "id").select("home", "part", "id", "text").repartition("home", "part")
            .sortWithinPartitions("home", "part", F.col("id") != F.col("home"))
            .mapInArrow(verify, "a long, b long").checkpoint())
