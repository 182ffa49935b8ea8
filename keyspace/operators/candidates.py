"""Seed vocabularies and candidate usernames.

Vocabularies are capped (500 first names, 500 last names, 300 words by
default), so every expansion pattern is a product of inputs with a known size
bound and the small sides are broadcast.  The first product of a pattern is
repartitioned before the next factor is applied, so pattern 4 (up to 25
million rows) is produced by many tasks instead of the one task holding the
500-row vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyspace.functions.text import normalize, usable_key

KINDS = ("first_name", "last_name", "word")
# Vocabulary caps per kind and the minimum length of words.
VOCAB_CAPS = {"first_name": 500, "last_name": 500, "word": 300}
MIN_WORD_LEN = 3
# Length bounds (code points, inclusive) of priority and bulk usernames.
PRIORITY_BOUNDS = (3, 30)
BULK_BOUNDS = (4, 30)
# Largest listed table (suffixes) broadcast into a pattern product; the capped
# vocabularies and number series are bounded by construction.
BROADCAST_ROWS = 100_000


def filter_length(df: DataFrame, column: str, lo: int, hi: int | None = None) -> DataFrame:
    """Keep rows whose ``column`` has ``lo..hi`` code points, both inclusive."""
    n = F.length(column)
    return df.where(n >= lo if hi is None else n.between(lo, hi))


def build_vocabulary(terms: DataFrame, group: str, term: str, min_len: dict | int = 0,
                     caps: dict | int | None = None, out: str = "term") -> DataFrame:
    """Normalize, drop short terms, de-duplicate and keep the smallest per group.

    Returns ``group, out, rank`` with ``rank`` 1 for the smallest term in
    code-point order.  The rank filter is evaluated partially in each map task
    (a window group limit), so a group holding a third of all rows still moves
    only ``cap`` rows per task through the shuffle.
    """
    norm = terms.select(F.col(group), normalize(term).alias(out)).where(usable_key(out))
    if isinstance(min_len, dict):
        cond = F.lit(True)
        for g, n in min_len.items():
            cond = cond & ((F.col(group) != g) | (F.length(out) >= n))
        norm = norm.where(cond)
    elif min_len:
        norm = norm.where(F.length(out) >= min_len)
    return smallest_terms(norm, group, out, caps)


def smallest_terms(terms: DataFrame, group: str, term: str, caps: dict | int | None = None
                   ) -> DataFrame:
    """Distinct ``(group, term)`` pairs ranked by code point within each group, capped."""
    out = term
    distinct = terms.select(group, term).distinct()
    rank = F.row_number().over(Window.partitionBy(group).orderBy(out))
    ranked = distinct.withColumn("rank", rank)
    if caps is None:
        return ranked
    if isinstance(caps, int):
        return ranked.where(F.col("rank") <= caps)
    top = ranked.where(F.col("rank") <= max(caps.values()))
    cap = F.lit(None)
    for g, n in caps.items():
        cap = F.when(F.col(group) == g, F.lit(n)).otherwise(cap)
    return top.where(F.col("rank") <= cap)


def seed_vocabulary(seed_terms: DataFrame) -> DataFrame:
    """``kind, term, rank`` of the capped first-name, last-name and word vocabularies."""
    terms = seed_terms.where(F.col("kind").isin(*KINDS))
    return build_vocabulary(terms, "kind", "term", {"word": MIN_WORD_LEN}, VOCAB_CAPS)


def vocab(vocabulary: DataFrame, kind: str, alias: str) -> DataFrame:
    return vocabulary.where(F.col("kind") == kind).select(F.col("term").alias(alias))


def number_series(spark: SparkSession, lo: int = 0, hi: int = 999, alias: str = "num"
                  ) -> DataFrame:
    """Integers ``lo..hi``, both inclusive."""
    return spark.range(lo, hi + 1).select(F.col("id").alias(alias))


def product(left: DataFrame, *rights: DataFrame, partitions: int | None = None,
            bounded: bool = True) -> DataFrame:
    """Cartesian product of size-bounded inputs, spread over ``partitions`` tasks.

    The right-hand inputs are broadcast when ``bounded`` (capped by
    construction) or when a count shows they are small; otherwise Spark picks
    the join strategy itself.
    """
    spark = left.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = left
    for i, right in enumerate(rights):
        small = bounded or right.count() <= BROADCAST_ROWS
        out = out.crossJoin(F.broadcast(right) if small else right)
        if i == 0 and len(rights) > 1:
            out = out.repartition(partitions)
    return out


def digits(col: str) -> Column:
    """Decimal text of an integer column, no padding or sign for non-negative values."""
    return F.col(col).cast("string")


def pattern_first_last(vocabulary: DataFrame) -> DataFrame:
    """Pattern 1: ``first || last``."""
    f, l = vocab(vocabulary, "first_name", "first_name"), vocab(vocabulary, "last_name", "last_name")
    return product(f, l).select("first_name", "last_name",
                                F.concat("first_name", "last_name").alias("username"))


def pattern_first_underscore_last(vocabulary: DataFrame) -> DataFrame:
    """Pattern 2: ``first || '_' || last``."""
    f, l = vocab(vocabulary, "first_name", "first_name"), vocab(vocabulary, "last_name", "last_name")
    return product(f, l).select("first_name", "last_name",
                                F.concat("first_name", F.lit("_"), "last_name").alias("username"))


def pattern_first_number(vocabulary: DataFrame, below: int = 500) -> DataFrame:
    """Pattern 3: ``first || n`` for ``n < below``."""
    spark = vocabulary.sparkSession
    f = vocab(vocabulary, "first_name", "first_name")
    nums = number_series(spark, 0, below - 1)
    return product(f, nums).select("first_name", "num",
                                   F.concat("first_name", digits("num")).alias("username"))


def pattern_first_last_number(vocabulary: DataFrame, below: int = 100) -> DataFrame:
    """Pattern 4: ``first || '_' || last || n`` for ``n < below``."""
    spark = vocabulary.sparkSession
    f, l = vocab(vocabulary, "first_name", "first_name"), vocab(vocabulary, "last_name", "last_name")
    nums = number_series(spark, 0, below - 1)
    return product(f, l, nums).select(
        "first_name", "last_name", "num",
        F.concat("first_name", F.lit("_"), "last_name", digits("num")).alias("username"))


def pattern_word_number(vocabulary: DataFrame, hi: int = 999) -> DataFrame:
    """Pattern 5: ``word || n`` for ``n`` in ``0..hi``."""
    spark = vocabulary.sparkSession
    w = vocab(vocabulary, "word", "word")
    nums = number_series(spark, 0, hi)
    return product(w, nums).select("word", "num", F.concat("word", digits("num")).alias("username"))


def pattern_first_suffix(vocabulary: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Pattern 6: ``first || '_' || suffix``, one row per suffix row as listed."""
    f = vocab(vocabulary, "first_name", "first_name")
    s = suffixes.select("suffix")
    return product(f, s, bounded=False).select("first_name", "suffix",
                                F.concat("first_name", F.lit("_"), "suffix").alias("username"))


def all_patterns(vocabulary: DataFrame, suffixes: DataFrame) -> DataFrame:
    """``pattern, username`` for the six expansion patterns, unfiltered."""
    parts = [
        pattern_first_last(vocabulary),
        pattern_first_underscore_last(vocabulary),
        pattern_first_number(vocabulary),
        pattern_first_last_number(vocabulary),
        pattern_word_number(vocabulary),
        pattern_first_suffix(vocabulary, suffixes),
    ]
    out = None
    for i, part in enumerate(parts, start=1):
        tagged = part.select(F.lit(i).alias("pattern"), "username")
        out = tagged if out is None else out.unionByName(tagged)
    return out


def bulk_keys(vocabulary: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Distinct usernames of all six patterns within the bulk length bounds."""
    cands = all_patterns(vocabulary, suffixes).select("username")
    return filter_length(cands, "username", *BULK_BOUNDS).distinct()


def pattern_counts(vocabulary: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Per pattern: combinations, combinations in bounds, distinct usernames in bounds."""
    lo, hi = BULK_BOUNDS
    cands = all_patterns(vocabulary, suffixes)
    inb = F.length("username").between(lo, hi)
    return (cands.groupBy("pattern")
            .agg(F.count(F.lit(1)).alias("combinations"),
                 F.count_if(inb).alias("in_bounds"),
                 F.count_distinct(F.when(inb, F.col("username"))).alias("distinct_in_bounds"))
            .select(F.col("pattern").cast("int"), "combinations", "in_bounds",
                    "distinct_in_bounds"))


def priority_keys(vocabulary: DataFrame, reserved: DataFrame) -> DataFrame:
    """Bare first and last names plus reserved names as given, 3..30 code points, distinct."""
    names = vocabulary.where(F.col("kind").isin("first_name", "last_name")) \
        .select(F.col("term").alias("username"))
    res = reserved.select(F.col("name").alias("username"))
    return filter_length(names.unionByName(res), "username", *PRIORITY_BOUNDS).distinct()


def exclude_keys(bulk: DataFrame, priority: DataFrame, column: str = "username") -> DataFrame:
    """Rows of ``bulk`` whose ``column`` is not in ``priority`` (set difference)."""
    return bulk.join(priority.select(column), column, "left_anti")


def matching_patterns(keys: DataFrame, vocabulary: DataFrame, suffixes: DataFrame,
                      reserved: DataFrame) -> DataFrame:
    """``key, patterns``: which patterns make each of the distinct ``keys``.

    1 to 6 are the expansion patterns; 7, 8 and 9 the bare first names, last names and
    reserved names.  Keys are cut into a known beginning and a rest instead of being
    compared with all candidates, so the work follows the keys alone.
    """
    cuts = filter_length(keys.select("key"), "key", *BULK_BOUNDS).select(
        "key", F.explode(F.sequence(F.lit(1), F.length("key"))).alias("at")).select(
        "key", F.substring("key", F.lit(1), F.col("at")).alias("term"),
        F.substring("key", F.col("at") + 1, F.length("key")).alias("rest"))
    begun = cuts.join(F.broadcast(vocabulary.where("kind != 'last_name'").select("kind", "term")), "term")
    first, rest = F.col("kind") == "first_name", F.col("rest")
    number = rest.rlike("^(0|[1-9][0-9]{0,2})$")
    counted = begun.where(number & (~first | (rest.cast("int") < 500))).select(
        "key", F.when(first, 3).otherwise(5).alias("pattern"))
    after = F.substring(rest, F.lit(2), F.length(rest))
    without = lambda n: F.substring(after, F.lit(1), F.length(after) - n)
    ending = lambda pattern, kind, term, when: F.when(when, F.struct(
        F.lit(pattern).alias("pattern"), F.lit(kind).alias("kind"), term.alias("term")))
    joined = rest.startswith("_")
    endings = F.array_compact(F.array(
        ending(1, "last_name", rest, F.lit(True)), ending(2, "last_name", after, joined),
        ending(4, "last_name", without(1), joined & after.rlike("[0-9]$")),
        ending(4, "last_name", without(2), joined & after.rlike("[1-9][0-9]$")),
        ending(6, "suffix", after, joined)))
    known = vocabulary.where("kind = 'last_name'").select("kind", "term").unionByName(
        suffixes.select(F.lit("suffix").alias("kind"), F.col("suffix").alias("term")))
    ended = (begun.where(first).select("key", F.inline(endings))
             .join(known, ["kind", "term"], "left_semi").select("key", "pattern"))
    bare = vocabulary.where("kind != 'word'").select(
        F.col("term").alias("key"), F.when(first, 7).otherwise(8).alias("pattern")).unionByName(
        reserved.select(F.col("name").alias("key"), F.lit(9).alias("pattern")))
    bare = filter_length(bare, "key", *PRIORITY_BOUNDS).join(keys, "key", "left_semi")
    found = counted.unionByName(ended).unionByName(bare).groupBy("key").agg(
        F.sort_array(F.collect_set("pattern")).alias("patterns"))
    return keys.select("key").join(found, "key", "left").select(
        "key", F.coalesce("patterns", F.array().cast("array<int>")).alias("patterns"))


def heaviest_pairs(terms: DataFrame, least: int, lo: int, hi: int) -> DataFrame:
    """``username, weight`` of all names from pairs whose weight is ``least`` or more.

    ``terms`` has ``kind`` (``first_name`` or ``last_name``), ``term`` and ``weight``; names are
    ``ana`` + ``silva`` with and without an underscore, of ``lo`` to ``hi`` code points, and a pair
    weighs the product.  Pairs are made from classes of equal weight, so only those that are heavy
    enough ever exist.
    """
    first, last = (terms.where(F.col("kind") == kind).select(F.col("weight").alias(f"{kind}_weight"), F.col("term").alias(kind))
                   for kind in ("first_name", "last_name"))
    heavy = F.ceil(F.lit(least) / F.col("first_name_weight"))
    classes = last.agg(F.collect_set("last_name_weight").alias("weights"))  # few: they add up to the draws
    weights = F.lit(sorted(classes.first()["weights"])).cast("array<bigint>")
    pairs = first.withColumn("last_name_weight", F.explode(F.filter(weights, lambda w: w >= heavy))).join(last, "last_name_weight")
    name = F.explode(F.array(F.concat("first_name", "last_name"), F.concat_ws("_", "first_name", "last_name")))
    named = pairs.select(name.alias("username"), (F.col("first_name_weight") * F.col("last_name_weight")).alias("weight"))
    return filter_length(named, "username", lo, hi).groupBy("username").agg(F.max("weight").alias("weight"))


def likeliest_free(terms: DataFrame, taken: DataFrame, n: int, lo: int = 4, hi: int = 30) -> DataFrame:
    """``rank, username, weight``: the ``n`` heaviest names (:func:`heaviest_pairs`) not in ``taken``.

    The search starts with the heaviest pairs and admits lighter ones until enough names are
    free; all names of equal weight are looked at together.
    """
    counts = {kind: {} for kind in ("first_name", "last_name")}
    for r in terms.groupBy("kind", "weight").count().collect():  # one row for each distinct weight
        counts[r["kind"]][r["weight"]] = r["count"]
    products = {}
    for a, many in counts["first_name"].items():
        for b, more in counts["last_name"].items():
            products[a * b] = products.get(a * b, 0) + 2 * many * more
    order, wanted = sorted(products, reverse=True), n
    empty = taken.sparkSession.createDataFrame([], "rank int, username string, weight long")
    while order:
        seen, least = 0, order[-1]
        for least in order:
            seen += products[least]
            if seen >= wanted:
                break
        free = heaviest_pairs(terms, least, lo, hi).join(taken.select(F.col("key").alias("username")), "username", "left_anti")
        top = free.orderBy(F.desc("weight"), "username").limit(n).persist()
        if least == order[-1] or top.count() == n:
            rank = F.row_number().over(Window.orderBy(F.desc("weight"), "username")).cast("int")
            return top.select(rank.alias("rank"), "username", "weight")
        top.unpersist()
        wanted = 4 * seen
    return empty
