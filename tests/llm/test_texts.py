"""Text operators against plain-Python versions, on rows made up for the tests."""

from __future__ import annotations

import itertools
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keyspace.llm import blocks, language_model, mixing, passages, similarity, toxicity

SCHEMA = "doc_id long, text string, source string, rest string"


def _made_up(seed: int = 1) -> list[tuple]:
    """Documents with copies, edited copies, shared passages and odd rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["ab", "Ab", "été", "x", "yy", "zoë"]) + str(rng.randrange(60))
    passage = [word() for _ in range(25)]
    texts = [" ".join(word() for _ in range(rng.randrange(1, 90))) for _ in range(25)]
    for i in range(8):
        copy = texts[i].split(" ")
        copy[rng.randrange(len(copy))] = "edited"
        texts += [texts[i], " ".join(copy), "\n".join([word(), *passage, word()])]
    texts += [None, "", "  \t\n", "one", "One", "one two", " lead\x0b trail ", "a b c", "w " * 5000]
    return [(i, t, rng.choice(["s", "t", None]), "kept") for i, t in enumerate(texts)] + [
        (3, texts[3], "s", "kept")]  # a repeated row


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_made_up(), SCHEMA).repartition(3)


def _words(text, lower=False):
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def test_remove_repeats_equals_brute_force(docs):
    rows, first = _made_up(), {}
    for doc_id, text, *_ in rows:
        words = _words(text)
        for i in range(len(words) - 12):
            key = tuple(words[i:i + 13])
            first[key] = min(first.get(key, doc_id), doc_id)
    want = set()
    for doc_id, text, *_ in rows:
        words = _words(text)
        gone = {j for i in range(len(words) - 12) for j in range(i, i + 13)
                if first[tuple(words[i:i + 13])] < doc_id}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        want.add((doc_id, kept, len(words), len(gone), "kept"))
    out = passages.remove_repeats(docs)
    got = out.select("doc_id", "kept_text", "n_words", "n_removed", "rest").collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == want
    assert any(r.n_removed for r in got)


@pytest.mark.parametrize("length, similar", [(5, Fraction(8, 10)), (4, Fraction(85, 100)), (2, Fraction(1, 2))])
def test_similar_texts_equals_brute_force(docs, length, similar):
    sets = {}
    for doc_id, text, *_ in _made_up():
        words = _words(text, lower=True)
        cut = [tuple(words[i:i + length]) for i in range(len(words) - length + 1)]
        sets[doc_id] = set(cut or ([tuple(words)] if words else []))
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                linked = sets[a] and len(sets[a] & sets[b]) >= similar * len(sets[a] | sets[b])
                if linked and component[a] < component[b]:
                    component[b], changed = component[a], True
                elif linked and component[b] < component[a]:
                    component[a], changed = component[b], True
    got = similarity.similar_texts(docs, length, similar).collect()
    assert len(got) == len(_made_up())
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {
        (i, len(s), component[i]) for i, s in sets.items()}


def test_long_texts_that_share_a_passage_are_told_apart_unread(spark, monkeypatch):
    text = lambda name, n: [f"{name}{i}" for i in range(n)]
    shared = text("shared", 600)
    rows = [(i, " ".join(shared + text(f"of{i}_", 5000))) for i in range(4)]
    rows += [(10 + i, " ".join(text("copied", n))) for i, n in enumerate((4000, 4300))]  # signatures of two lengths
    read, verified = [], similarity._verified

    def spy(pairs, *rest):
        read.extend({r.p, r.q} for r in pairs.collect())
        return verified(pairs, *rest)

    monkeypatch.setattr(similarity, "_verified", spy)
    got = similarity.similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {0: 0, 1: 1, 2: 2, 3: 3, 10: 10, 11: 10}
    assert {10, 11} in read and all(pair == {10, 11} for pair in read)


def test_mix_reaches_targets_and_repeats_itself(docs):
    many = docs.union(docs.select(F.col("doc_id") + 1000, "text", "source", "rest"))
    many = many.where("text is null or length(text) < 5000")  # whole documents must be able to meet a target
    out = mixing.mix_sources(many).withColumn("taken", F.col("size") * F.col("copies")).collect()
    assert len(out) == 2 * len(_made_up()) - 2 and all(0 <= r.copies <= 3 for r in out)
    total = sum(r.size for r in out)
    by_source = {r.source: (r.source_size, r.target) for r in out}
    assert sum(t for _, t in by_source.values()) == pytest.approx(total)
    for source, (size, target) in by_source.items():
        own = [r for r in out if r.source == source]
        assert size == sum(r.size for r in own) == sum(len(_words(r.text)) for r in own)
        assert target <= 3 * size + 1e-6
        # At most half of the smallest document left out stays open; these sources are small.
        assert abs(sum(r.taken for r in own) - target) <= 0.02 * target
    again = mixing.mix_sources(many.repartition(5)).collect()
    key = lambda rows: sorted((r.doc_id, r.copies) for r in rows)
    assert key(out) == key(again)


def test_mix_closes_a_budget_with_the_nearest_document(spark):
    rows = [(0, "w " * 5000, "a", ""), (1, "w " * 5000, "a", ""), (2, "w " * 300, "a", ""), (3, "w " * 9000, "b", "")]
    out = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), weights=(1, 2)).collect()
    taken = sum(r.size * r.copies for r in out if r.source == "a")
    assert taken in (5000, 5300)  # of a target of 6,433


def test_likelihood_is_normalized_and_its_base_is_exact(docs):
    learn = F.col("doc_id") % 4 != 0
    got = language_model.score_texts(docs, learn).collect()
    from collections import Counter
    from math import log10
    count = Counter()
    for doc_id, text, *_ in _made_up():
        if doc_id % 4:
            count.update([*_words(text, lower=True), None])
    n, v = sum(count.values()), len(count)
    for r in got:
        tokens = [*_words(r.text, lower=True), None]
        base = sum(log10((count[t] + 0.1) / (n + 0.1 * (v + 1))) for t in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(count[t] > 0 for t in tokens), n)
        assert r.base_score == pytest.approx(base) and r.score < 0
    # After "one", the chances of all known words, the end and an unseen word add up to one.
    ends = [w.decode() for w in count if w] + ["never-seen"]
    asked = docs.select("doc_id", "text", learn.alias("learn")).union(
        docs.sparkSession.createDataFrame([(-1 - i, f"one {w}", False) for i, w in enumerate(ends)]
                                          + [(-9999, "one", False)], "doc_id long, text string, learn boolean"))
    scores = {r.doc_id: r for r in language_model.score_texts(asked, F.col("learn"), order=1).collect()}
    end = scores[-9999].score - scores[-1 - ends.index("one")].score / 2
    alone = {i: 10 ** (scores[-1 - i].score - scores[-9999].score) for i in range(len(ends))}
    end_mark = 10 ** (scores[-9999].score) / alone[ends.index("one")]
    assert sum(alone.values()) + end_mark == pytest.approx(1) and end < 0


@pytest.mark.parametrize("order", [2, 3, 4])
def test_likelihood_equals_a_plain_model(spark, monkeypatch, order):
    """Made-up texts in several blocks, some longer than the stretches that are read side by side."""
    from collections import Counter
    from math import log10
    rng = random.Random(order)
    texts = [" ".join(rng.choice("abcdefgh") * rng.choice((1, 1, 2)) for _ in range(n))
             for n in [*range(12), 255, 256, 257, 900] * 3] + [None, "only here twice only here twice"]
    grams, tokens = Counter(), Counter()
    padded = [["<", *(t or "").split(), ">"] for t in texts]
    for words in (w for i, w in enumerate(padded) if i % 4):
        tokens.update(words[1:])
        for n in range(1, order + 1):
            grams.update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    total = sum(tokens.values())

    def chance(history, word):
        if not history:
            return (tokens[word] - 0.5) / total if tokens[word] else 0.5 * len(tokens) / total
        shorter, count = chance(history[1:], word), grams[history]
        return (grams[(*history, word)] + 300 * shorter) / (count + 300)

    monkeypatch.setattr(blocks, "block_count", lambda docs: 5)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in language_model.score_texts(docs, F.col("doc_id") % 4 != 0, order=order).collect():
        words = padded[r.doc_id]
        want = sum(log10(chance(tuple(words[max(0, i - order + 1):i]), words[i])) for i in range(1, len(words)))
        assert r.score == pytest.approx(want)


def test_questions_do_not_depend_on_the_order_of_rows():
    """Made-up texts: a retried task may read the rows of its block in another order."""
    texts = ["a b c", "a b d", "", "c a b c", "e"]
    asked = set()
    for order in itertools.permutations(texts):
        tokens, _, place = language_model._sequences(pa.table({"text": list(order)}))
        learned = np.ones(len(tokens), bool)
        keys, counts = language_model._counted(tokens, place, learned, 3, np.zeros(0, np.uint64), 0)
        known = 2 * counts.astype(np.uint64) + (keys % np.uint64(4) > 0)
        keys, counts = language_model._counted(tokens, place, learned, 3, known, 1)
        asked.add((tuple(keys), tuple(counts)))
    assert len(asked) == 1 and len(keys) > 0


def test_counts_of_very_frequent_words_are_whole(spark):
    """Made-up counts of one key in three blocks, whose sum takes more than 32 bits."""
    most = np.array([2**32 - 1], np.uint32)
    asked = [blocks.packed(b, np.array([5], np.uint64), most, 1).to_pylist()[0] for b in range(3)]
    questions = spark.createDataFrame(asked, blocks.QUESTIONS)
    answers = blocks.answer(questions, language_model.total_counts, np.uint32).collect()
    assert [int(blocks.from_planes([r.told], np.uint64)[0]) for r in answers] == [3 * (2**32 - 1)] * 3


def test_toxicity_learns_terms_that_matter_together(spark):
    """Made-up labels: only both words together are toxic, so no sum of weights can tell."""
    rng = random.Random(2)
    rows = []
    for i in range(1500):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        text = " ".join(rng.sample([f"w{k}" for k in range(50)], 5) + ["grue"] * a + ["Zork!"] * b)
        rows.append((i, text, int(a and b)))
    rows += [(9000, None, 0), (9001, "", None)]
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    held_out = toxicity.held_out("doc_id", 5)
    machine = toxicity.train(data.where(~held_out), steps=300)
    scored = toxicity.with_toxicity(data, machine).where(held_out & F.col("toxic").isNotNull()).collect()
    assert sum((r.score >= 0.5) == r.toxic for r in scored) > 0.97 * len(scored)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert passages.remove_repeats(none).count() == 0
    assert similarity.similar_texts(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert language_model.score_texts(none, F.lit(True)).count() == 0
    machine = toxicity.train(none.withColumn("toxic", F.lit(1)))
    assert toxicity.with_toxicity(none, machine).count() == 0
