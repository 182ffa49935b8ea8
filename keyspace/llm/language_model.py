"""Scoring of texts with a smoothed n-gram model of the corpus itself.

The model is a weighted backoff automaton.  Its states are the word histories
seen in the training texts.  A seen n-gram is an arc from the state of its first words,
weighted with the smoothed log-probability of its last one; it leads to the longest
history that the model keeps.  A failure arc leads from a state to the history
without its oldest word, at a cost of ``log10(weight / (count + weight))``.
Texts are read once from left to right, carrying the state and adding up weights.

The whole automaton grows with the corpus and is never held in one place: each
block of documents builds the part that its own n-grams reach, from counts over
all blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from keyspace.llm import blocks as B
from keyspace.llm import tokens as W

# Hashes of strings with white space, which no word can equal.
_START = np.uint64(xxh3_64_intdigest(b" start"))
_END = np.uint64(xxh3_64_intdigest(b" end"))
NEW = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]


def _sequences(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all rows, each row led by a start mark and closed by an end mark; the
    row of each token; its position in the row."""
    words, offsets = W.word_hashes(table["text"], lower=True)
    sizes = np.diff(offsets) + 2
    row = np.repeat(np.arange(table.num_rows, dtype=np.int32), sizes)
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(row), dtype=np.int32) - np.repeat(first.astype(np.int32), sizes)
    tokens = np.full(len(row), _START)
    tokens[first + sizes - 1] = _END
    tokens[(place > 0) & (place < sizes[row] - 1)] = words
    return tokens, row, place


def _gram_keys(tokens: np.ndarray, place: np.ndarray, n: int) -> np.ndarray:
    """The key of the n-gram that ends at each token; 0 where it would reach into the row before."""
    key = np.zeros(len(tokens), np.uint64)
    key[n - 1:] = W.mix(W.ngram_hashes(tokens, n) + np.uint64(n))
    key[place < n - 1] = 0
    return key


def _rounds(order: int) -> list[list[int]]:
    """Lengths of n-grams whose counts are exchanged together."""
    return [[n for n in (1, 2) if n <= order], *([n] for n in range(3, order + 1))]


def _numbered(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of all parts in order, and the number of each key; one part is sorted at a time."""
    found = []
    while parts:
        found.append(W.numbered(parts.pop(0)))
    if len(found) == 1:
        return found[0]
    distinct = np.sort(np.concatenate([keys for keys, _ in found]))
    distinct = distinct[np.append(True, distinct[1:] != distinct[:-1])] if len(distinct) else distinct
    return distinct, np.concatenate([
        np.searchsorted(distinct, keys).astype(np.int32)[which] for keys, which in found])


def _counted(tokens: np.ndarray, place: np.ndarray, learned: np.ndarray, order: int,
             known: np.ndarray, answered: int):
    """Number the n-grams of a block and count them in all training texts.

    ``known`` holds the answers to the first ``answered`` rounds of questions.  Returns the
    next round's question (keys, and their counts in this block), or, after the last one, ``arcs``
    (the number of the n-gram that ends at each token, a row for each length) and the counts.
    An n-gram needs no question if the part without its first or last word is in no other
    block, or in no training text: then neither is the n-gram.
    """
    arcs, totals, shared = [], np.zeros(0), np.zeros(0, bool)
    for number, lengths in enumerate(_rounds(order)):
        keys, which = _numbered([_gram_keys(tokens, place, n) for n in lengths])
        own = np.bincount(which[np.tile(learned, len(lengths))], minlength=len(keys)).astype(np.uint32)
        asked = np.ones(len(keys), bool)
        if number:
            at = np.zeros(len(keys), np.int32)
            at[which] = np.arange(len(tokens), dtype=np.int32)
            asked = shared[arcs[-1][at]] & shared[arcs[-1][at - 1]] & (keys > 0)
        if number == answered:
            return keys[asked], own[asked]
        total, elsewhere = own.astype(float), np.zeros(len(keys), bool)
        told, known = known[:asked.sum()], known[asked.sum():]
        total[asked], elsewhere[asked] = told >> np.uint64(1), told & np.uint64(1)
        arcs.extend((which + np.int32(len(totals))).reshape(len(lengths), -1))
        totals, shared = np.append(totals, total), np.append(shared, elsewhere & (total > 0))
        del keys, which, own, asked, total, elsewhere, told  # large, like what the next round makes
        B.release_memory()
    return np.stack(arcs), totals


def _weights(arcs: np.ndarray, totals: np.ndarray, weight: float, unigram: np.ndarray) -> np.ndarray:
    """Log-probability of each n-gram's last word after the others; ``unigram`` has the
    probabilities of single tokens."""
    chance = unigram
    for shorter, longer in zip(arcs, arcs[1:]):
        at = np.full(len(totals), -1, np.int32)
        at[longer] = np.arange(len(longer), dtype=np.int32)
        own = np.flatnonzero(at >= 0)
        at = at[own]
        chance[own] = (totals[own] + weight * chance[shorter[at]]) / (totals[shorter[at - 1]] + weight)
    return np.log10(chance)


def traverse(arcs: np.ndarray, seen: np.ndarray, weights: np.ndarray, failure: np.ndarray,
             place: np.ndarray, span: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Read all rows from left to right: first tokens of stretches and their log-probabilities.

    Rows are read side by side, in stretches of ``span`` tokens.  A state remembers less than
    ``len(arcs)`` tokens, so a stretch enters its first state by reading as many before it.
    """
    memory = len(arcs) - 1
    first = np.flatnonzero((place > 0) & ((place - 1) % span == 0))
    begin = first - np.minimum(place[first], memory)
    end = np.append(first[1:] - (place[first[1:]] == 1), len(place))
    score, length = np.zeros(len(first)), np.zeros(len(first), np.int64)
    reading = np.arange(len(first))
    for step in range(span + memory):
        reading = reading[begin[reading] + step < end[reading]]
        at = begin[reading] + step
        n = length[reading]  # of the state's history
        arc, cost = arcs[n, at], np.zeros(len(at))
        stuck = np.flatnonzero((n > 0) & ~seen[arc])
        while len(stuck):  # follow failure arcs; the empty history has an arc for every token
            cost[stuck] += failure[arcs[n[stuck] - 1, at[stuck] - 1]]
            n[stuck] -= 1
            arc[stuck] = arcs[n[stuck], at[stuck]]
            stuck = stuck[(n[stuck] > 0) & ~seen[arc[stuck]]]
        score[reading] += np.where(at >= first[reading], cost + weights[arc], 0)
        length[reading] = np.minimum(n + seen[arc], memory)
    return first, score


def vocabulary(docs: DataFrame, n_buckets: int) -> tuple[int, int]:
    """Tokens and distinct tokens of all texts, end marks included."""
    def count(batches):
        for batch in B.slices(batches, slice_bytes=12 << 20):
            tokens, _, place = _sequences(pa.Table.from_batches([batch]))
            keys, counts = np.unique(W.mix(tokens[place > 0]), return_counts=True)
            yield from B.packed(0, keys, counts, n_buckets).to_batches()

    def merge(_, asked):
        keys, counts = B.unpacked(asked, np.int64)
        return pa.table({"tokens": [int(counts.sum())], "distinct": [len(np.unique(keys))]})

    sums = (docs.select("text").mapInArrow(count, B.QUESTIONS).groupBy("bucket")
            .applyInArrow(merge, "tokens long, distinct long")
            .agg(F.sum("tokens"), F.sum("distinct")).first())
    return sums[0] or 0, sums[1] or 0


def total_counts(group: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, None]:
    """The sum of all blocks' counts of each key, for every block that asks."""
    return np.bincount(group, counts, n).astype(np.uint64)[group], None


def totals_and_company(group: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, None]:
    """Twice the total of each key, plus one if several blocks ask about it."""
    several = np.bincount(group, minlength=n) > 1
    return 2 * total_counts(group, counts, n)[0] + several[group].astype(np.uint64), None


def score_texts(docs: DataFrame, learn: Column, order: int = 3, weight: float = 300.0,
                discount: float = 0.5, base_added: float = 0.1) -> DataFrame:
    """Score the ``text`` of all ``docs``, learning from rows where ``learn`` is true.

    Adds ``n_tokens`` (words and one end mark), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by counts of
    single tokens with ``base_added`` added to each) and ``score`` (log10 probability by the
    automaton, whose states remember ``order - 1`` tokens).  All unseen words share one symbol, in both scores.  Null text is
    empty: it has the end mark alone.  Without training rows, both scores treat
    every token as unseen.  Input columns with the new names are replaced.
    """
    learn = F.coalesce(learn, F.lit(False))
    n_blocks = B.block_count(docs)
    n_train, n_distinct = vocabulary(docs.where(learn), n_blocks)
    rest = [c for c in docs.columns if c not in ("text", *NEW)]
    dealt = B.in_blocks(docs.select(
        F.struct(*rest).alias("rest"), "text", learn.alias("learn")), n_blocks, ["rest", "text"])

    def read(table: pa.Table):
        tokens, row, place = _sequences(table)
        learned = W.one_array(table["learn"]).to_numpy(zero_copy_only=False).astype(bool)
        return tokens, row, place, learned[row]

    def question(answered: int):
        def ask(table: pa.Table, answers: pa.Table | None = None) -> tuple[np.ndarray, np.ndarray]:
            tokens, _, place, learned = read(table)
            known = B.unpacked(answers, np.uint64)[1] if answers is not None else np.zeros(0, np.uint64)
            return _counted(tokens, place, learned, order, known, answered)
        return ask

    def score(_, table, answers):
        tokens, row, place, learned = read(table)
        known = B.unpacked(answers, np.uint64)[1]
        arcs, totals = _counted(tokens, place, learned, order, known, len(_rounds(order)))
        unseen = discount * n_distinct / n_train if n_train else 1.0
        unigram = np.where(totals > 0, (totals - discount) / max(n_train, 1), unseen)
        weights = _weights(arcs, totals, weight, unigram)
        first, scores = traverse(arcs, totals > 0, weights, np.log10(weight / (totals + weight)), place)
        B.release_memory()
        real, rows = place > 0, table.num_rows
        count = totals[arcs[0][real]]
        base = np.log10((count + base_added) / (n_train + base_added * (n_distinct + 1)))
        add = lambda values: np.bincount(row[real], values, rows)
        return pa.table({
            "rest": table["rest"], "text": table["text"],
            "n_tokens": np.bincount(row[real], minlength=rows),
            "n_known": add(count > 0).astype(np.int64),
            "train_tokens": np.full(rows, n_train),
            "base_score": add(base), "score": np.bincount(row[first], scores, rows)})

    totals = None
    for number in range(len(_rounds(order))):
        asked = B.ask(dealt, question(number), n_blocks, totals)
        found = B.answer(asked, totals_and_company, np.uint32)
        if number:  # answers are read in the order of their rounds
            found = found.withColumn("bucket", F.col("bucket") + number * n_blocks)
        found = found.repartition(n_blocks, "block")
        totals = found if totals is None else totals.union(found)
    schema = T.StructType([dealt.schema["rest"], dealt.schema["text"],
                           *(T.StructField(c, T.LongType()) for c in NEW[:3]),
                           *(T.StructField(c, T.DoubleType()) for c in NEW[3:])])
    done = B.with_answers(dealt, totals, score, schema)
    return done.select("rest.*", "text", *NEW)
