"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its words and of their first four and five letters, which
catch inflected forms; each term is a hash bucket.  The model adds a weight for
each term and the product of two learned vectors for each pair of terms, so that two terms
can mean more together than apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyspace.llm import blocks as B
from keyspace.llm import tokens as W

_BUCKETS = 1 << 20
_TRIM = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())


def terms(texts: pa.Array | pa.ChunkedArray, buckets: int = _BUCKETS
          ) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of each text, as sorted ``(row, bucket)`` pairs."""
    words, offsets = W.split_words(texts, lower=True)
    coded = words.dictionary_encode()
    known = pc.utf8_trim(coded.dictionary, characters=_TRIM)
    kinds = [known, *(pc.utf8_slice_codeunits(known, 0, n) for n in (4, 5))]
    hashed = np.stack([(W.hashed(kind) + np.uint64(i)) % np.uint64(buckets)
                       for i, kind in enumerate(kinds)], axis=1).astype(np.int64)
    row = np.repeat(W.row_of_words(offsets), len(kinds))
    bucket = hashed[coded.indices.to_numpy(zero_copy_only=False)].reshape(-1)
    pairs = np.unique(row * buckets + bucket)
    return pairs // buckets, pairs % buckets


class Machine:
    """A trained factorization machine; small enough to travel with each task."""

    def __init__(self, known: np.ndarray, bias: float, factors: int, seed: int):
        random = np.random.default_rng(seed)
        self.known, self.bias = known, np.array([bias])
        self.weights = np.zeros(len(known))
        self.vectors = random.normal(scale=0.01, size=(len(known), factors))

    def select(self, row: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        here, place = B.found_in(self.known, bucket)
        return row[here], place[here]

    def raw(self, row: np.ndarray, term: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each row, and the sum of its terms' vectors."""
        add = lambda values: np.bincount(row, values, rows)
        own = self.vectors[term]
        sums = np.stack([add(own[:, f]) for f in range(own.shape[1])], axis=1)
        pairs = (sums ** 2).sum(axis=1) - add((own ** 2).sum(axis=1))
        return self.bias[0] + add(self.weights[term]) + pairs / 2, sums

    def fit(self, row: np.ndarray, term: np.ndarray, label: np.ndarray, steps: int,
            rate: float, decay: float) -> Machine:
        """Minimize the logistic loss by Adam, over all rows at each step."""
        parts = [self.bias, self.weights, self.vectors]
        first, second = ([np.zeros_like(p) for p in parts] for _ in range(2))
        for step in range(1, steps + 1):
            raw, sums = self.raw(row, term, len(label))
            error = (_chance(raw) - label) / len(label)
            each = error[row]
            gradient = each[:, None] * (sums[row] - self.vectors[term])
            slopes = [np.array([error.sum()]),
                      np.bincount(term, each, len(self.known)) + decay * self.weights,
                      np.stack([np.bincount(term, g, len(self.known)) for g in gradient.T], axis=1)
                      + decay * self.vectors]
            for p, g, m, v in zip(parts, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        return self


def _chance(raw: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(raw, -50, 50)))


def train(docs: DataFrame, labels: DataFrame | None = None, most_rows: int = 12_000, factors: int = 4,
          steps: int = 150, rate: float = 0.05, decay: float = 1e-5, seed: int = 3) -> Machine:
    """Fit on ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``toxic``), by default those
    in a column of ``docs``.

    At most ``most_rows`` rows are used, those with the smallest hash of their id.
    Terms count if their share among toxic rows differs clearly from that among
    others.  Rows without an id or a label are left out.  Without any, every text scores 0.5; with one
    kind of label only, all texts score alike.
    """
    labels = docs.select("doc_id", "toxic") if labels is None else labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    place = F.xxhash64(F.lit(seed), "doc_id").alias("place")
    # Ids are chosen first, so that texts stay where they are read.
    chosen = (labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic").distinct()
              .select("doc_id", F.col("toxic").cast("double").alias("toxic"), place)
              .orderBy("place", "doc_id", "toxic").limit(most_rows))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("place", "text", "toxic")

    def gather(batches):
        for batch in B.slices(batches):
            row, bucket = terms(batch.column("text"))
            counts = np.bincount(row, minlength=batch.num_rows)
            lists = [b.astype(np.int32).tobytes() for b in np.split(bucket, np.cumsum(counts)[:-1])]
            yield pa.record_batch({"place": batch.column("place"), "toxic": batch.column("toxic"),
                                   "terms": pa.array(lists, pa.binary())})

    found = sample.mapInArrow(gather, "place long, toxic double, terms binary")
    rows = found.orderBy("place", "toxic", "terms").limit(most_rows).collect()
    label = np.array([r.toxic for r in rows], float)
    lists = [np.frombuffer(bytes(r.terms), np.int32) for r in rows]
    n, bad = len(label), label.sum()
    with_term, bad_with = np.zeros(_BUCKETS), np.zeros(_BUCKETS)
    for own, toxic in zip(lists, label):  # a row's terms are distinct
        with_term[own] += 1
        bad_with[own] += toxic
    share = with_term / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / max(bad, 1) + 1 / max(n - bad, 1)))
    apart = np.abs(bad_with / max(bad, 1) - (with_term - bad_with) / max(n - bad, 1)) / spread
    clear = np.flatnonzero((apart > 4) & (with_term >= 4)) if 0 < bad < n else np.zeros(0, np.int64)
    machine = Machine(clear, float(np.log((bad + 1) / (n - bad + 1))), factors, seed)
    lists = [own[B.found_in(clear, own)[0]] for own in lists]
    row, term = machine.select(np.repeat(np.arange(n), [len(own) for own in lists]),
                               np.concatenate([*lists, np.zeros(0, np.int32)]))
    return machine.fit(row, term, label, steps, rate, decay) if len(clear) else machine


def with_toxicity(docs: DataFrame, machine: Machine, name: str = "score") -> DataFrame:
    """Add the chance that each whole ``text`` is toxic (0 to 1).  Null and empty texts have no
    terms and get the model's base rate.  A column of the same name is replaced."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        whole = pa.record_batch({"text": texts})
        parts = [_chance(machine.raw(*machine.select(*terms(part.column("text"))), part.num_rows)[0])
                 for part in B.slices([whole])]
        return pa.array(np.concatenate([*parts, np.zeros(0)]))

    return docs.withColumn(name, score.asNondeterministic()("text"))


def held_out(doc_id: str, folds: int) -> Column:
    """A fixed share of documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0
