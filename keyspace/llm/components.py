"""Connected components of very large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable id (``component``) of each ``id`` in ``links`` (a, b).

    Each round sends every id to its smallest neighbour, follows those steps
    four deep, and keeps only the links that still join different ids.  Links
    shrink by a large factor a round, so chains take few rounds.  Ids without a
    link are not listed.  Each round is cut off by a checkpoint in the shared
    folder, so a lost executor costs one round at most.
    """
    links = _between(links.select("a", "b"), "a", "b").checkpoint()
    found = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    found = found.withColumn("component", F.col("id"))
    while not links.isEmpty():
        both = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
        step = both.groupBy(F.col("a").alias("at")).agg(
            F.least(F.min("b"), F.col("at")).alias("to"))
        for _ in range(2):
            onward = step.select(F.col("at").alias("to"), F.col("to").alias("next"))
            step = step.join(onward, "to").select("at", F.col("next").alias("to"))
        step = step.checkpoint()
        found = (found.join(step, found.component == step["at"], "left")
                 .select("id", F.coalesce("to", "component").alias("component")).checkpoint())
        ahead = links.join(step.select(F.col("at").alias("a"), F.col("to").alias("low")), "a")
        ahead = ahead.join(step.select(F.col("at").alias("b"), F.col("to").alias("high")), "b")
        links = _between(ahead, "low", "high").checkpoint()
    return found


def _between(links: DataFrame, a: str, b: str) -> DataFrame:
    return (links.where(F.col(a) != F.col(b))
            .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct())
