"""Source divergence, filter interactions and URL rules against plain-Python versions.

All texts and addresses are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from keyspace.llm import byte_scan, divergence, filter_audit, url_rules

DOCS = "doc_id long, text string, source string, lang string, part string"


def _documents(seed: int = 5) -> list[tuple]:
    rng = random.Random(seed)
    words = ["ab", "Ab", "zoë", "x1y", "a-b", "ÉTÉ", "#tag", "$5", "LOUD", "日本", "q"] + [
        "w" + "abcdefghij"[i % 10] * (i // 10 + 1) for i in range(60)]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 40, 210, 260]))) for _ in range(60)]
    texts += [texts[3], texts[3], texts[40], None, "", " \t\n", "same " * 300, "x" * 3000, "CAPS " * 20]
    rows = [(i, t, rng.choice(["s", "t", "ü", None]), rng.choice(["en", "de", None]), "kept")
            for i, t in enumerate(texts)]
    return rows + [rows[5], (None, texts[3], "s", "en", None), (900, "only", "lone", "xx", None),
                   (901, None, "void", "xx", None)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(_documents(), DOCS).repartition(4)


def test_byte_scan_equals_regular_expressions():
    rng = random.Random(2)
    parts = ["a", "B", "é", "漢", "😀", " ", "\t", "\x0b", "#", "|", "\x1c", "\x85", "\u2003", " "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(70))) for _ in range(800)]
    texts += ["", " ", f"{'w' * 500} {'w' * 500} {'w' * 499}x", " ".join(["A" * 64, "A" * 65, "A" * 64])]
    found = byte_scan.measures([t.encode() for t in texts])
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        want = (len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text),
                len(re.findall(r"[#$%&*|]", text)))
        assert tuple(found[name][i] for name in byte_scan.MEASURES) == want
    assert not len(byte_scan.measures([])["words"])


def _failed(doc_id, text, first: dict) -> set:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
             "D": bool(re.search(r"[#$%&*|]", text)), "E": doc_id is not None and first[text] < doc_id}
    return {name for name, fails in found.items() if fails}


def test_filter_interactions_equal_brute_force(spark, documents):
    rng = random.Random(3)
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 70, 2)]
    labels += [(4, 1, 1), (None, 1, 1), (5000, 1, 1)]
    first, good, toxic = {}, Counter(), Counter()
    for doc_id, text, *_ in _documents():
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    for doc_id, quality, bad in labels:
        good[doc_id] |= quality == 1
        toxic[doc_id] |= bad == 1
    want, removed_in_all = defaultdict(Counter), Counter()
    for doc_id, text, source, *_ in _documents():
        fails, part = _failed(doc_id, text, first), source or ""
        for order in permutations("ABCDE"):
            gone = False
            for step, name in enumerate(order, 1):
                count = want[part, "".join(order), step]
                dropped = name in fails and not gone
                count["redundant"] += name in fails and gone
                gone |= dropped
                count["kept"] += not gone
                count["removed"] += dropped
                count["unique_fails"] += fails == {name}
                count["good_lost"] += dropped and doc_id is not None and good[doc_id]
                count["toxic_lost"] += dropped and doc_id is not None and toxic[doc_id]
                removed_in_all[part, name] += dropped
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = filter_audit.filter_interactions(documents, labels).collect()
    assert len(got) == len(want) == 600 * len({source for _, _, source, *_ in _documents()})
    for r in got:
        expected = want[r.part, r.filter_order, r.step]
        expected["shapley"] = removed_in_all[r.part, r.filter_order[r.step - 1]]
        assert {c: r[c] for c in filter_audit.COUNTS} == {c: expected[c] for c in filter_audit.COUNTS}
    assert sum(r.redundant for r in got) and sum(r.toxic_lost for r in got)


def test_filter_interactions_of_other_filters_and_of_no_rows(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = filter_audit.filter_interactions(documents, labels, {"x": "words = 0", "y": "is_copy"})
    assert {r.filter_order for r in got.collect()} == {"xy", "yx"}
    assert filter_audit.filter_interactions(documents.limit(0), labels).count() == 0
    with pytest.raises(ValueError):
        filter_audit.filter_interactions(documents, labels, {})
    with pytest.raises(ValueError):
        byte_scan.measure(documents.withColumnRenamed("part", "words"))


def _divergence(rows, least_docs=3, most_terms=200) -> set:
    counts, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, source, lang, *_ in rows:
        source, lang = source or "", lang or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
        sources[lang].add(source)
    out = set()
    for lang, groups in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        def ranked(part, values):
            best = sorted(values, key=lambda v: (-v[1], v[0].encode()))
            return {(lang, group, part, item, value, i) for i, (item, value) in enumerate(best, 1)}

        whole = shares(sum((counts[lang, g] for g in groups), Counter()))
        for group in groups:
            p = shares(counts[lang, group])
            others = {g: shares(counts[lang, g]) for g in groups - {group}}
            out |= ranked("pair", [(g, sum((p[t] - q[t]) ** 2 // q[t] for t in kept)) for g, q in others.items()])
            terms = [(t, (p[t] - whole[t]) ** 2 // whole[t]) for t in kept
                     if counts[lang, group][t] and p[t] > whole[t]]
            out |= {r for r in ranked("term", terms) if r[-1] <= most_terms}
    return out


@pytest.mark.parametrize("least_docs, most_terms", [(3, 200), (1, 5)])
def test_source_divergence_equals_brute_force(documents, monkeypatch, least_docs, most_terms):
    monkeypatch.setattr(divergence, "_BUCKET_ENTRIES", 50)  # several buckets of terms
    got = divergence.source_divergence(documents, least_docs, most_terms).collect()
    want = _divergence(_documents(), least_docs, most_terms)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_source_divergence_without_documents_is_empty(documents):
    assert divergence.source_divergence(documents.limit(0)).count() == 0


def test_share_is_exact_for_huge_counts():
    total, count = 2 ** 52 + 5, 2 ** 52 - 7
    got = divergence.share(np.array([count, 0]), np.array([total, total]), np.floor_divide)
    assert got.tolist() == [1 + 10 ** 9 * (count + 1) // total, 1]


def test_places_equal_a_plain_search():
    rng = np.random.default_rng(1)
    for few, many in [(0, 5), (5, 0), (3, 90_000), (700, 5_000), (5_000, 700)]:
        few, many = (np.unique(rng.integers(0, 10 ** 6, n)) for n in (few, many))
        assert (divergence.places(few, many) == np.searchsorted(many, few)).all()


URLS = ["http://a.NET/x", "http://net", "http://net/", "https://www.example.net/en/1?q=/de/", "http://example.net/en",
        "http://notexample.net/en/1", "http://example.com/de/#top", "http://example.com/fr/de/", "ftp://x.example.com/de/é",
        "http://deep.er.org/fr/", "http://org/fr/x", "http://org/", "no scheme/net/", "", None, "://", "a://b://net/",
        "http://net:80/", "http://.net/x", "http://example.com/de/\nx", "http://" + "a." * 3000 + "net/" + "y" * 5000]


@pytest.mark.parametrize("rules", [
    [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")],
    [("NET", None, "block"), ("net", "/", "allow"), ("net", "/", "block"), (None, "/", "block"), ("", "", "block"),
     *((f"h{i}.example", "/" + "p" * (i % 7), "block") for i in range(500))],
    [],
])
def test_judge_urls_equals_brute_force(spark, rules):
    urls = URLS + [f"http://www.h{i}.example/{'p' * (i % 9)}" for i in range(0, 600, 7)]
    rows = [(i % 40, u, "old", "kept") for i, u in enumerate(urls)] + [(0, urls[0], None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string, _row string").repartition(3)
    want = Counter()
    for page_id, url, _, kept in rows:
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = found.groups() if found else ("", "")
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [(len(h.lower() + (p or "")), len(h), v, h.lower() + (p or "")) for h, p, v in rules
                if h and ("." + host).endswith("." + h.lower()) and path.startswith(p or "")]
        best = max(fits, default=(0, 0, "allow", None))
        want[page_id, url, kept, host, path, best[3], best[2]] += 1
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = url_rules.judge_urls(pages, table)
    assert Counter(tuple(r) for r in got.select("page_id", "url", "_row", "host", "path", "rule", "verdict")
                   .collect()) == want


def test_address_filter_misses_no_key_and_passes_few_others(spark):
    keys = spark.range(20_000).selectExpr("concat('h', id, '.example/') as address")
    held = url_rules.AddressFilter.of(keys, 20_000)
    hashes = [spark.range(a, a + 20_000).selectExpr("xxhash64(concat('h', id, '.example/')) as h").toPandas()["h"]
              .to_numpy(np.int64).view(np.uint64) for a in (0, 50_000)]
    assert held.holds(hashes[0]).all() and held.holds(hashes[1]).mean() < 0.02
