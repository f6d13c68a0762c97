"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.operators.lineage import cut


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node it can reach: (node, label).

    Links are kept as (node, label) with the larger end first. Each pass rewires them twice:
    a node moves on to the smallest label of its label, then all labels of a node are tied
    to the smallest of them. Every component ends as a star around its smallest node. The number
    of passes grows with the logarithm of a component's size (a chain of 10,000 in any order takes
    about 15), links never multiply, and no node's neighbours are ever gathered.
    """
    wired = cut(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("label"))
                .where("a <> b").distinct())
    state = _digest(wired)
    while True:
        ahead = _lowest(wired).select(F.col("node").alias("label"), "low")
        moved = wired.join(ahead, "label", "left").select("node", F.coalesce("low", "label").alias("label")).distinct()
        tied = moved.join(_lowest(moved), "node")
        wired = cut(tied.select("node", F.col("low").alias("label"))
                    .union(tied.where("label <> low").select("label", "low")).distinct())
        before, state = state, _digest(wired)
        if state == before:
            return wired.union(wired.select("label", "label").distinct())


def _lowest(wired: DataFrame) -> DataFrame:
    return wired.groupBy("node").agg(F.min("label").alias("low"))


def _digest(wired: DataFrame) -> tuple:
    """Equal for equal link tables, whatever the order of their rows."""
    return tuple(wired.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "label")), F.bit_xor(F.xxhash64("label", "node"))).first())
