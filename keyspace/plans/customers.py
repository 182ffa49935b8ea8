"""Availability check over a shared customer table.

Two thirds of the customer names (``c_custkey mod 3 <> 0``), lower-cased, form
the registry; every customer name, lower-cased, is probed once per row; the
verdicts are counted by status.  Lower-casing is the only normalization.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyspace.plans.availability import check_keys, index_keys

# Equivalent DuckDB statement: sizing, the seeded 32-bit hash as a fold over
# code points in HUGEINT arithmetic, and the verdict counts.
CUSTOMER_STATUS_COUNTS_SQL = """
WITH named AS (
  SELECT c_custkey, lower(c_name) AS key FROM customer WHERE c_name IS NOT NULL),
reg AS (SELECT DISTINCT key FROM named WHERE c_custkey % 3 <> 0),
sz AS (
  SELECT count(*) AS n,
         CAST(ceil(floor(-count(*) * ln(0.008) / pow(ln(2), 2)) / 8) AS BIGINT) * 8 AS m
  FROM reg),
params AS (SELECT n, m, CAST(greatest(1, round_even(m / n * ln(2), 0)) AS INTEGER) AS k FROM sz),
keys AS (SELECT DISTINCT key FROM named),
pos AS (
  SELECT key, CAST(list_reduce(
           list_transform(regexp_extract_all(key, '(?s).'), lambda ch: CAST(unicode(ch) AS HUGEINT)),
           lambda h, c: xor((xor(h, c) * 2654435769) % 4294967296,
                            ((xor(h, c) * 2654435769) % 4294967296) >> 16),
           xor(CAST((i * 1193046) % 4294967296 AS HUGEINT), CAST(2654435769 AS HUGEINT))) % m AS BIGINT) AS p
  FROM keys, params, range(k) AS t(i)),
bits AS (SELECT DISTINCT p FROM pos WHERE key IN (SELECT key FROM reg)),
verdict AS (
  SELECT pos.key, bool_and(bits.p IS NOT NULL) AS maybe
  FROM pos LEFT JOIN bits ON pos.p = bits.p GROUP BY pos.key)
SELECT CASE WHEN NOT v.maybe THEN 'available'
            WHEN named.key IN (SELECT key FROM reg) THEN 'taken'
            ELSE 'false_positive' END AS status,
       count(*) AS probes
FROM named JOIN verdict v ON named.key = v.key
GROUP BY 1
"""


def customer_status_counts(customer: DataFrame, strategy: str = "auto") -> DataFrame:
    named = customer.where(F.col("c_name").isNotNull()) \
        .select("c_custkey", F.lower("c_name").alias("key"))
    registry = named.where(F.col("c_custkey") % 3 != 0).select("key").distinct()
    index = index_keys(registry)
    verdicts = check_keys(named, index, "key", strategy=strategy)
    return verdicts.groupBy("status").agg(F.count(F.lit(1)).alias("probes"))
