"""Removal of passages that earlier documents already hold.

Seed and extend, without listing pairs of documents:

1. *Seeds.*  Every window of ``length`` words is represented by the smallest hash
   among its shorter word runs (winnowing).  Equal windows choose equal seeds, so
   a seed that occurs in one document only rules out all its windows.
2. *Extend.*  Around each seed that several documents share, all windows that
   hold it, reaching up to ``length - seed_length`` words to either side, are
   matched whole.  Overlapping matches join into maximal repeats.
3. *Remove.*  A word goes if a window over it also starts in a document with a
   smaller id.

Both matches are exact lookups by :mod:`keyspace.llm.blocks`; a passage that a
third of all documents share is one entry per block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyspace.llm import blocks as B
from keyspace.llm import tokens as W

_NO_ID = np.iinfo(np.int64).max


def remove_repeats(docs: DataFrame, length: int = 13, seed_length: int = 6) -> DataFrame:
    """Add ``kept_text`` (the words that stay, joined by one space), ``n_words``
    and ``n_removed`` to ``docs``, which has ``doc_id`` and ``text``.

    Null and empty texts have no words and keep ''.  Rows of one ``doc_id`` are one
    document: repeats among them stay.  A null ``doc_id`` counts as larger than all
    others.  Input columns with the names of the three new ones are replaced.
    """
    n_blocks = B.block_count(docs)
    rest = [c for c in docs.columns if c not in ("text", "kept_text", "n_words", "n_removed")]
    dealt = B.in_blocks(docs.select(
        F.col("doc_id").cast("long").alias("id"), "text", F.struct(*rest).alias("rest")),
        n_blocks, ["id", "text"])

    def read(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, offsets = W.word_hashes(table["text"])
        ids = pc.fill_null(W.one_array(table["id"]), _NO_ID).to_numpy(zero_copy_only=False)
        whole = W.within_rows(offsets, length)
        return hashes, whole, ids[W.row_of_words(offsets)[:len(whole)]]

    def seeds_of(hashes: np.ndarray) -> np.ndarray:
        runs = W.ngram_hashes(hashes, seed_length)
        size = max(0, len(hashes) - length + 1)
        least = runs[:size].copy()
        for j in range(1, length - seed_length + 1):
            np.minimum(least, runs[j:size + j], out=least)
        return least

    def ask_seeds(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes, whole, ids = read(table)
        seeds, ids = seeds_of(hashes)[whole], ids[whole]
        new = np.ones(len(seeds), bool)
        new[1:] = (seeds[1:] != seeds[:-1]) | (ids[1:] != ids[:-1])
        keys, low, high = _bounds(seeds[new], ids[new])
        return keys, (low != high).astype(np.uint8)

    def shared_seeds(group: np.ndarray, several: np.ndarray, n: int):
        asked = np.bincount(group, minlength=n) + np.bincount(group, several, n)
        return several, asked[group] > 1

    def ask_windows(table: pa.Table, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes, whole, ids = read(table)
        shared = np.sort(B.unpacked(answers, np.uint8)[0])
        chosen = whole & B.found_in(shared, seeds_of(hashes))[0]
        keys, low, high = _bounds(W.ngram_hashes(hashes, length)[chosen], ids[chosen])
        told = np.empty(len(keys), [("low", "<i8"), ("several", "?")])
        told["low"], told["several"] = low, low != high
        return keys, told

    def first_holders(group: np.ndarray, told: np.ndarray, n: int):
        low = np.full(n, _NO_ID)
        np.minimum.at(low, group, told["low"])
        return low[group], told["several"] | (told["low"] > low[group])

    def remove(_, table, answers):
        words, offsets = W.split_words(table["text"])
        hashes, whole, ids = read(table)
        keys, low = B.unpacked(answers, np.int64)
        order = np.argsort(keys)
        keys, low = keys[order], low[order]
        known, place = B.found_in(keys, W.ngram_hashes(hashes, length))
        hit = np.flatnonzero(known & whole)
        hit = hit[low[place[hit]] < ids[hit]]
        edges = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(edges, hit, 1)
        np.add.at(edges, hit + length, -1)
        stays = np.cumsum(edges)[:-1] == 0
        kept_until = np.concatenate([[0], np.cumsum(stays)])[offsets]
        kept = pa.LargeListArray.from_arrays(pa.array(kept_until), words.filter(pa.array(stays)))
        n_words = np.diff(offsets)
        return pa.table({
            "rest": table["rest"], "text": table["text"],
            "kept_text": pc.binary_join(kept, pa.scalar(" ", words.type)).cast(pa.string()),
            "n_words": n_words, "n_removed": n_words - np.diff(kept_until)})

    seeds = B.answer(B.ask(dealt, ask_seeds, n_blocks), shared_seeds, np.uint8)
    windows = B.answer(B.ask(dealt, ask_windows, n_blocks, seeds), first_holders,
                       [("low", "<i8"), ("several", "?")])
    schema = T.StructType([dealt.schema["rest"], dealt.schema["text"],
                           T.StructField("kept_text", T.StringType()),
                           T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])
    done = B.with_answers(dealt, windows, remove, schema)
    return done.select("rest.*", "text", "kept_text", "n_words", "n_removed")


def _bounds(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, with the smallest and largest id of each."""
    order = np.argsort(keys)
    keys, ids = keys[order], ids[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else []
    if not len(keys):
        return keys, ids, ids
    return keys[first], np.minimum.reduceat(ids, first), np.maximum.reduceat(ids, first)
