"""keyspace: build and query very large sets of string keys on Spark.

The library turns raw vocabularies and registry exports into normalized
username keys, expands seeds into candidate keys, caps them to an exact size
while protecting priority keys, stores the result as sorted Parquet next to a
seeded membership filter, and answers "is this key taken?" for whole tables or
keystroke streams.

Subpackages:

* ``functions`` - column-level helpers: key normalization, the seeded filter
  hash, filter sizing.
* ``sources`` - declared schemas, validated readers, quarantine tables and the
  on-disk layout of registries and filters.
* ``operators`` - DataFrame-to-DataFrame building blocks (filters, candidate
  expansion, sampling, lookups, debounce).
* ``plans`` - whole jobs composed from the operators.
* ``streaming`` - Structured Streaming versions of the live jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
