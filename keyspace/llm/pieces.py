"""Sampled segmentations of texts into the pieces of a vocabulary.

All ways to cut a text into pieces form a lattice.  Going forward, each position
sums the probability of all ways to reach it; going backward from the end, each
piece is drawn in proportion to its share of that sum.  This draws a whole
segmentation exactly by its probability.  Random numbers follow from the
document's id and the position, so a rerun on other machines draws the same.

No piece holds a space after another character, so the lattice falls apart at
spaces; each distinct word is summed once per batch and all its occurrences are
drawn together.  Characters outside the vocabulary become byte pieces, and
joining the pieces gives back every text exactly.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyspace.llm import blocks as B
from keyspace.llm.tokens import mix

_SPACE = "▁"
_WORDS = re.compile(r"\n| *[^ \n]+| +")


class Vocabulary:
    """Pieces with their probabilities, and the ids of the 256 byte pieces."""

    def __init__(self, model_file: str, ranked: bool = True):
        """``ranked``: scores are merge ranks, as in BPE models, and a piece's probability
        falls with its rank; otherwise they are log-probabilities."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i)
                                        or model.is_byte(i) or model.is_unused(i))]
        text = {i: model.id_to_piece(i).replace(_SPACE, " ") for i in plain}
        if any(" " in piece.lstrip(" ") or "\n" in piece for piece in text.values()):
            raise ValueError("a piece crosses a word's start; words can't be cut apart")
        weight = {i: 1 / (10 + r) if ranked else float(np.exp(model.get_score(i)))
                  for r, i in enumerate(plain)}
        total = sum(weight.values())
        self.pieces = {text[i]: (i, weight[i] / total) for i in plain}
        self.rare = min(weight.values()) / total
        self.longest = max(map(len, self.pieces))
        starts = sorted({piece[:n] for piece in self.pieces for n in range(1, len(piece) + 1)})
        keys = np.zeros(len(starts), np.uint64)
        for n in range(self.longest):
            more = [k for k, start in enumerate(starts) if len(start) > n]
            keys[more] = _longer(keys[more], np.array([ord(starts[k][n]) for k in more]))
        order = np.argsort(keys)
        found = [self.pieces.get(starts[k], (-1, 0.0)) for k in order]
        # Hashes of all beginnings of pieces, and where those with each first 18 bits start.
        self.starts = np.append(keys[order], np.uint64(2**64 - 1))
        self.first = np.searchsorted(self.starts[:-1], np.arange(1 << 18, dtype=np.uint64) << np.uint64(46))
        self.most = int(np.diff(self.first, append=len(starts)).max())
        self.ids = np.array([i for i, _ in found], np.int64)  # -1: no piece by itself
        self.chances = np.array([p for _, p in found])
        self.spelled = [b""] * len(ids)
        for piece, (i, _) in self.pieces.items():
            self.spelled[i] = piece.encode()
        for b, i in enumerate(self.bytes):
            self.spelled[i] = bytes([b])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are beginnings of pieces, and their place among these."""
        place = self.first[keys >> np.uint64(46)]
        for _ in range(self.most):
            place += self.starts[place] < keys
        return self.starts[place] == keys, place

    def decode(self, ids) -> str:
        return b"".join(self.spelled[i] for i in ids).decode()


def _longer(keys: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """Hashes of strings that are longer by one character."""
    return mix(keys + characters.astype(np.uint64) + np.uint64(1))


class _Lattice:
    """The summed lattices of the distinct words of one batch.

    A node is the end of a character, and its arcs are the pieces that end there, side
    by side.  ``until`` holds the running share of each arc, plus the node's number,
    so that one binary search draws an arc at many nodes at once.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        text = "".join(words.to_pylist()).encode("utf-32-le")
        characters = np.frombuffer(text, np.uint32).astype(np.int64)
        sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        self.ends = np.cumsum(sizes) - 1
        self.bytes = vocabulary.bytes
        first = np.repeat(self.ends + 1 - sizes, sizes)
        stop = first + np.repeat(sizes, sizes)
        start, end, piece, chance = self._arcs(characters, stop, vocabulary)
        order = np.argsort(end, kind="stable")
        start, end, piece, chance = start[order], end[order], piece[order], chance[order]
        inner = start > first[start]
        self.back, self.piece = np.where(inner, start - 1, -1), piece
        counts = np.bincount(end, minlength=len(characters))
        begin = np.cumsum(counts) - counts
        share = self._forward(np.arange(len(characters)) - first, begin, counts, chance)
        running = np.cumsum(share)
        before = (running - share)[begin[end]]
        self.until = end + np.clip(running - before, 0, 1)
        self.until[begin + counts - 1] = np.arange(1, len(characters) + 1)

    def _arcs(self, characters, stop, vocabulary):
        """Start, end, piece and probability of all pieces in all words."""
        at, keys = np.arange(len(characters)), np.zeros(len(characters), np.uint64)
        arcs, missing = [], np.ones(len(characters), bool)
        for n in range(vocabulary.longest):
            keys = _longer(keys, characters[at + n])
            known, place = vocabulary.find(keys)
            at, keys, place = at[known], keys[known], place[known]
            whole = vocabulary.ids[place] >= 0
            arcs.append((at[whole], at[whole] + n, vocabulary.ids[place[whole]],
                         vocabulary.chances[place[whole]]))
            if n == 0:
                missing[at[whole]] = False
            room = at + n + 1 < stop[at]
            at, keys = at[room], keys[room]
        # A character without a piece is spelled in bytes, and kept below zero until then.
        lone = np.flatnonzero(missing)
        width = 1 + sum((characters[lone] >= limit).astype(int) for limit in (0x80, 0x800, 0x10000))
        arcs.append((lone, lone, -1 - characters[lone], vocabulary.rare ** width))
        return [np.concatenate(x) for x in zip(*arcs)]

    def _forward(self, level, begin, counts, chance) -> np.ndarray:
        """Each arc's share of the ways to reach its end; all words advance together.

        Sums are kept as logarithms, as those of long or rare words are below any float."""
        reach = np.zeros(len(level))
        share = np.empty(len(chance))
        chance = np.log(chance)
        nodes = np.argsort(level, kind="stable")
        cuts = np.searchsorted(level[nodes], np.arange(level.max(initial=-1) + 2))
        for a, b in zip(cuts, cuts[1:]):
            own = nodes[a:b]
            sizes = counts[own]
            heads = np.cumsum(sizes) - sizes
            arcs = np.arange(int(sizes.sum())) + np.repeat(begin[own] - heads, sizes)
            back = self.back[arcs]
            ways = np.where(back >= 0, reach[back], 0.0) + chance[arcs]
            most = np.maximum.reduceat(ways, heads)
            ways = np.exp(ways - np.repeat(most, sizes))
            total = np.add.reduceat(ways, heads)
            share[arcs] = ways / np.repeat(total, sizes)
            reach[own] = most + np.log(total)
        return share

    def draw(self, words: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw all words' pieces; returns them in order, with the word of each."""
        at, who, step = self.ends[words], np.arange(len(words)), 0
        owners, drawn = [], []
        while len(who):
            random = (mix(seeds[who] + np.uint64(step)) >> np.uint64(11)) * 2.0 ** -53
            arc = np.searchsorted(self.until, at + random, side="right")
            arc = np.minimum(arc, len(self.until) - 1)
            owners.append(who)
            drawn.append(self.piece[arc])
            at = self.back[arc]
            who, at, step = who[at >= 0], at[at >= 0], step + 1
        if not owners:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        owner, piece = np.concatenate(owners[::-1]), np.concatenate(drawn[::-1])
        order = np.argsort(owner, kind="stable")  # the last step drew the first piece
        owner, piece = owner[order], piece[order]
        odd = np.flatnonzero(piece < 0)
        if len(odd):
            spelled = [self.bytes[list(chr(-1 - p).encode())] for p in piece[odd]]
            sizes = np.ones(len(piece), np.int64)
            sizes[odd] = [len(s) for s in spelled]
            owner, piece = np.repeat(owner, sizes), np.repeat(piece, sizes)
            piece[piece < 0] = np.concatenate(spelled)
        return piece, owner


def sample_pieces(docs: DataFrame, model_file: str | None = None, ranked: bool = True,
                  seed: int = 7) -> DataFrame:
    """Add ``piece_ids``, a sampled segmentation of each whole ``text``, to ``docs``, and
    ``restored``: whether the pieces, decoded, give exactly the text.

    Null and empty texts have an empty list, which gives an empty text.  Rows with equal ``doc_id``
    and text are cut alike.  Input columns of the two names are replaced.  ``model_file``
    defaults to the piece model in ``TOKENIZER_DIR``.
    """
    vocabulary = Vocabulary(model_file or _default_model(), ranked)
    spelled = pa.array(vocabulary.spelled, pa.binary())
    rest = [c for c in docs.columns if c not in ("text", "piece_ids", "restored")]
    rows = docs.select(F.struct(*rest).alias("rest"), "text", F.xxhash64(F.lit(seed), "doc_id").alias("seed"))

    def encode(batches):
        for batch in B.slices(batches, slice_bytes=2 << 20):  # lattices take far more than their text
            cut = [_WORDS.findall(text or "") for text in batch.column("text").to_pylist()]
            counts = np.array([len(words) for words in cut], np.int64)
            coded = pa.array([w for words in cut for w in words], pa.string()).dictionary_encode()
            lattice = _Lattice(coded.dictionary, vocabulary)
            row = np.repeat(np.arange(len(counts)), counts)
            place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            seeds = batch.column("seed").to_numpy().astype(np.uint64)
            seeds = mix(seeds[row] + mix(place.astype(np.uint64)))
            ids, word = lattice.draw(coded.indices.to_numpy(zero_copy_only=False), seeds)
            ends = np.cumsum(np.bincount(row[word], minlength=len(counts)))
            lists = pa.ListArray.from_arrays(
                pa.array(np.append(0, ends), pa.int32()), pa.array(ids.astype(np.int32)))
            same = pc.equal(_joined(lists, spelled), pc.fill_null(batch.column("text"), ""))
            yield pa.record_batch({"rest": batch.column("rest"), "text": batch.column("text"),
                                   "piece_ids": lists, "restored": same})

    schema = T.StructType([rows.schema["rest"], rows.schema["text"],
                           T.StructField("piece_ids", T.ArrayType(T.IntegerType())),
                           T.StructField("restored", T.BooleanType())])
    return rows.mapInArrow(encode, schema).select("rest.*", "text", "piece_ids", "restored")


def _joined(lists: pa.Array, spelled: pa.Array) -> pa.Array:
    """The text of each list of ids; null for a null list."""
    parts = pa.ListArray.from_arrays(lists.offsets, spelled.take(lists.values), mask=lists.is_null())
    return pc.binary_join(parts, b"").cast(pa.string())


def decode_pieces(docs: DataFrame, model_file: str | None = None, name: str = "text") -> DataFrame:
    """Put the text that ``piece_ids`` spell into column ``name``; null lists give null."""
    spelled = pa.array(Vocabulary(model_file or _default_model()).spelled, pa.binary())

    @F.arrow_udf("string")
    def join(column: pa.Array) -> pa.Array:
        return _joined(column, spelled)

    return docs.withColumn(name, join("piece_ids"))


def with_restored(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Check stored pieces: add ``restored``, whether ``piece_ids`` spell exactly ``text``; null
    text counts as empty."""
    return decode_pieces(docs, model_file, "restored").withColumn(
        "restored", F.col("restored") == F.coalesce("text", F.lit("")))


def _default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
