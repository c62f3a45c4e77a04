"""Connected components of a link table, labelled by their smallest member.

Links are rewired until every node points straight at the smallest node of
its component. One pass first hangs each node's larger neighbours onto its
smallest neighbour, then does the same with its smaller ones; this halves the
depth of what is left, so the passes grow with the logarithm of the longest
chain and have no limit. They end once every node is either the smallest of its
component or linked to that one alone. A node that a third of all others link to costs one
partial ``min`` per task; the minima are staged, so the join that follows
has two plain shuffles, which adaptive execution splits where they are skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.plans.storage import Staging


def connected_components(links: DataFrame, staging: Staging) -> DataFrame:
    """``(node, component)`` for every node that a link names, the component being its smallest node.

    ``links`` has two columns of 64-bit ids. Repeated links, links in both
    directions and links of a node to itself change nothing; a node with only
    a link to itself is left out, as are NULL ends. An empty table gives an empty one.
    """
    one, other = (F.col(c).cast("bigint") for c in links.columns[:2])
    current = staging.keep(
        links.select(F.greatest(one, other).alias("high"), F.least(one, other).alias("low"),
                     (one.isNotNull() & other.isNotNull()).alias("_both"))
        .filter("_both AND high <> low").select("high", "low").distinct()
    )
    while True:
        both = current.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            current.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        lowest = staging.keep(
            both.groupBy("node").agg(F.min("other").alias("_m"), F.count(F.lit(1)).alias("_n"))
            .select("node", F.least("node", "_m").alias("low"), F.expr("_m < node AND _n > 1").alias("unsettled"))
        )
        if lowest.filter("unsettled").isEmpty():
            staging.drop(lowest)
            break
        larger = staging.keep(
            both.filter("other > node").join(lowest.drop("unsettled"), "node").select(F.col("other").alias("high"), "low").distinct()
        )
        lowest_of = staging.keep(larger.groupBy("high").agg(F.min("low").alias("_low")))
        rewired = staging.keep(
            larger.join(lowest_of, "high").filter("low <> _low")
            .select(F.col("low").alias("high"), F.col("_low").alias("low"))
            .unionByName(lowest_of.select("high", F.col("_low").alias("low")))
            .distinct()
        )
        staging.drop(current, lowest, larger, lowest_of)
        current = rewired
    members = current.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.unionByName(current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
