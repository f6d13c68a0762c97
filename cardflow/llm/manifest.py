"""Merkle manifest of a dataset: one digest that vouches for every row, and a short proof for each.

A row's digest is a leaf. Within a group of rows, such as a language, each run of up to eight neighbours is
digested into a parent, level by level, until one node is left, the group's own root. The groups' roots are
joined to the dataset's root in the same way. A row's proof holds the other nodes of its run on each level:
folding them with the row's digest must give the dataset's root again.

On each level, window columns at fixed offsets (lag and lead by one to seven rows) give a node its siblings,
and the first node of a run digests its parent. Windows cover whole runs of a few thousand nodes, so a group of
any size spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.operators.joins import sized_broadcast
from cardflow.operators.lineage import cut

RUN = 8  # nodes that share a parent
WINDOW = RUN ** 4  # nodes that one window covers
PARTITION = 1 << 33  # monotonically_increasing_id counts a partition's rows from a multiple of this


def row_digest(*values: Column) -> Column:
    """Digest of a row's values: each as text behind its length in bytes, null as ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]).cast("binary"), 256)


def _digest(*texts: Column) -> Column:
    return F.sha2(F.concat(*texts).cast("binary"), 256)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds each row's ``place`` in its ``tree``, from 0, and the tree's ``size``."""
    keys = [F.col(c).asc_nulls_first() for c in ("tree", *order)]
    ordered = cut(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()))
    part = F.expr(f"at div {PARTITION}").alias("part")
    pieces = ordered.groupBy("tree", part).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut(pieces.select("tree", "part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                               F.sum("rows").over(Window.partitionBy("tree")).alias("size")))
    return (ordered.withColumn("part", part).join(sized_broadcast(starts), ["tree", "part"])
            .withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift"))


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Adds ``left`` and ``right``: the digests of the other nodes of a node's run, before and after it."""
    window = Window.partitionBy("tree", F.expr(f"place div {WINDOW}")).orderBy("place")
    slot = F.col("place") % RUN
    before = [F.when(slot >= k, F.lag("digest", k).over(window)) for k in range(RUN - 1, 0, -1)]
    after = [F.when(slot + k < RUN, F.lead("digest", k).over(window)) for k in range(1, RUN)]
    return nodes.withColumns({"left": F.concat_ws("", *before), "right": F.concat_ws("", *after)})


def _with_paths(leaves: DataFrame) -> DataFrame:
    """Adds to placed ``leaves`` their tree's root, ``top``, and ``path``: the siblings (left, right) on each level."""
    size = leaves.agg(F.max("size")).first()[0] or 0
    levels = [leaves]
    while size > 1:
        nodes = _with_siblings(levels[-1].select("tree", "size", "place", "digest").where("size > 1"))
        parents = nodes.where(F.col("place") % RUN == 0).select(
            "tree", F.ceil(F.col("size") / RUN).alias("size"), F.expr(f"place div {RUN}").alias("place"),
            _digest(F.col("digest"), F.col("right")).alias("digest"))
        levels.append(cut(parents))
        size = -(-size // RUN)
    none = F.expr("cast(array() as array<struct<left: string, right: string>>)")
    known = levels.pop().withColumns({"top": F.col("digest"), "path": none})
    while levels:
        above = known.select("tree", F.col("place").alias("parent"), "top", F.col("path").alias("further"))
        nodes = levels.pop()
        alone = nodes.where("size = 1").withColumns({"top": F.col("digest"), "path": none})
        joined = (_with_siblings(nodes.where("size > 1")).withColumn("parent", F.expr(f"place div {RUN}"))
                  .join(above, ["tree", "parent"])
                  .withColumn("path", F.concat(F.array(F.struct("left", "right")), "further")))
        known = joined.select(*nodes.columns, "top", "path").unionByName(alone)
    return known


def dataset_manifest(rows: DataFrame, group: str, order: str) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``path``, the proof of each row.

    ``rows`` hold a ``digest`` each. Rows of a ``group`` follow each other by ``order``, nulls first, and those with
    equal ``order`` by digest. Groups follow each other bytewise, null first. Repeated rows are leaves of their own, and
    an empty table gives no rows. Other columns stay, but for those named tree, size, place, top, left, right or parent.
    """
    tree = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    leaves = _placed(cut(rows.withColumn("tree", tree)), [order, "digest"])
    leaves = _with_paths(leaves).drop("size", "place").withColumnRenamed("top", "subroot")
    tops = cut(leaves.groupBy("tree").agg(F.any_value("subroot").alias("digest")))
    joined = _with_paths(_placed(tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"]))
    joined = joined.select(F.col("name").alias("tree"), F.col("top").alias("root"), F.col("path").alias("further"))
    return (leaves.join(sized_broadcast(joined), "tree").withColumn("path", F.concat("path", "further"))
            .drop("tree", "further"))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings of a proof, level by level, left to right."""
    return _digest(F.concat_ws("", F.flatten(F.transform(path, lambda level: F.array(level["left"], level["right"])))))


def folded_root(path: Column, digest: Column) -> Column:
    """The root that a row's digest leads to with the siblings of ``path``: the dataset's, if the row is unchanged."""
    return F.aggregate(path, digest, lambda node, level: _digest(level["left"], node, level["right"]))
