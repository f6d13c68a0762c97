"""Near copies among embeddings: vectors whose cosine reaches a threshold, and the groups they form.

1. Equal vectors are counted once.
2. Large dense groups are settled without comparing pairs. Two vectors within half the threshold's angle
   of the same centre are linked, as angles obey the triangle inequality. Centres come from a sample,
   so every group that holds more than a small share of all vectors has one.
3. All other vectors, and those members of dense groups that may have links outside, are looked up in
   tables keyed by pieces of their binary codes. Vectors that meet in a table are compared by
   their original components, in double precision. Crowded keys are split into blocks.

Only counts and a few links per vector leave a comparison, never its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardflow.llm.binary_codes import CodeTables, learned_tables, unit_rows
from cardflow.operators.components import components
from cardflow.operators.joins import sized_broadcast
from cardflow.operators.lineage import cut

COSINE = 0.9
RECALL = 0.97  # share of the pairs right at the threshold that the tables must find
SAMPLE = 4096  # vectors that codes and centres are learned from
CROWD = 1 / 256  # share of the sample around a vector that makes it a centre
LEAST_BITS = 6
BLOCK_NUMBERS, BLOCK_ROWS = 1 << 23, 16_384  # largest block of vectors compared at once
SLACK = 1e-9


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    """Unit vectors of a list column, shorter ones filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    dense = np.zeros((len(column), size))
    dense[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return unit_rows(dense) if len(dense) else dense


def _centres(units: np.ndarray, half: float) -> np.ndarray:
    """Sample vectors with a crowd within the angle ``half``, most crowded first, none inside another's crowd."""
    near = units @ units.T >= math.cos(half)
    free, found = np.ones(len(units), dtype=bool), []
    while True:
        crowd = near[:, free].sum(axis=1) * free
        best = int(crowd.argmax()) if len(crowd) else 0
        if not len(crowd) or crowd[best] < max(8, CROWD * len(units)):
            return units[found]
        found.append(best)
        free &= ~near[best]


class _Search:
    """What every task needs to know: centres of dense groups, how near outsiders come to them, and the code tables."""

    def __init__(self, size: int, angle: float, centres: np.ndarray, tables: CodeTables) -> None:
        self.size, self.angle, self.centres, self.tables = size, angle, centres, tables
        self.outside = np.full(len(centres), np.pi)

    def place(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's dense group (-1: none), and its angles to all centres."""
        angles = np.arccos(np.clip(units @ self.centres.T, -1, 1))
        if not len(self.centres):
            return np.full(len(units), -1), angles
        nearest = angles.argmin(axis=1)
        return np.where(angles.min(axis=1) <= self.angle / 2 - SLACK, nearest, -1), angles

    def nearest_outsiders(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.full(len(self.centres), np.pi)
        for batch in batches:
            group, angles = self.place(_matrix(batch.column("vector"), self.size))
            angles[group >= 0, group[group >= 0]] = np.pi
            least = np.minimum(least, angles.min(axis=0, initial=np.pi))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(least)), pa.int32()), pa.array(least)], names=["dense", "angle"])

    def keyed(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds the dense group and the table keys; no keys for members that are too far inside to link outside."""
        for batch in batches:
            units = _matrix(batch.column("vector"), self.size)
            group, angles = self.place(units)
            inside = group >= 0
            inside[inside] = (angles[inside, group[inside]] < self.outside[group[inside]] - self.angle - 1e-6)
            keys = self.tables.keys(units)
            ends = np.concatenate([[0], np.cumsum(np.where(inside, 0, keys.shape[1]))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("n"), pa.array(group.astype(np.int32)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[~inside].ravel())), batch.column("vector")],
                names=["node", "n", "dense", "keys", "vector"])

    def compare(self, block: pa.Table, cosine: float) -> pa.Table:
        """Links among the vectors of one key: per vector the linked rows, and one vector that it hangs together with.

        A pair that already met in an earlier table isn't counted again.
        """
        order = np.argsort(block.column("part").to_numpy(), kind="stable")
        block = block.take(pa.array(order))
        node, n = block.column("node").to_numpy(), block.column("n").to_numpy()
        dense, part = block.column("dense").to_numpy(), block.column("part").to_numpy()
        keys = np.stack(block.column("keys").to_numpy()) if len(block) else np.zeros((0, 1), np.int64)
        table = int(block.column("key")[0].as_py() >> self.tables.bits)
        units = _matrix(block.column("vector"), self.size)
        first = int(np.searchsorted(part, part[-1])) if part[0] != part[-1] else 0
        rows = first or len(node)  # with two parts, the first is compared with the second only
        counts, root = np.zeros(len(node), dtype=np.int64), np.arange(len(node))
        for low in range(0, rows, 256):
            high = min(low + 256, rows)
            start = first or low
            near = units[low:high] @ units[start:].T >= cosine
            for i in np.flatnonzero(near.any(axis=1)) + low:
                j = np.flatnonzero(near[i - low]) + start
                j = j[(j > i) & ((dense[j] != dense[i]) | (dense[i] < 0))]
                j = j[~(keys[j, :table] == keys[i, :table]).any(axis=1)]
                if len(j):
                    counts[i] += n[j].sum()
                    counts[j] += n[i]
                    _unite(root, np.append(j, i))
        linked = np.flatnonzero(counts)
        while (root[root] != root).any():
            root = root[root]
        return pa.table({"node": node[linked], "links": counts[linked], "other": node[root[linked]]})


def _unite(root: np.ndarray, members: np.ndarray) -> None:
    tops = root[members]
    while (root[tops] != tops).any():
        tops = root[tops]
    root[tops] = root[members] = tops.min()


def _distinct_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All rows with a key of their vector (null: links with nothing), and each different vector once."""
    usable = F.expr("size(vector) > 0 and forall(vector, x -> x is not null and abs(x) < double('infinity')) "
                    "and exists(vector, x -> x <> 0)")
    rows = vectors.withColumn("same", F.when(usable, F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))))
    once = cut(rows.where("same is not null").groupBy("same")
               .agg(F.count("*").alias("n"), F.min("vec_id").alias("least_id"), F.any_value("vector").alias("vector")))
    return rows.drop("vector"), once.withColumn("node", F.monotonically_increasing_id())


def _learned(once: DataFrame, cosine: float) -> _Search | None:
    rows, size = once.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not rows:
        return None
    drawn = once.where(F.pmod(F.xxhash64("same"), F.lit(max(1, rows // SAMPLE))) == 0).limit(2 * SAMPLE)
    table = drawn.select("vector").toArrow()
    units = _matrix(table.column("vector") if len(table) else once.limit(1).toArrow().column("vector"), size)
    angle = math.acos(cosine)
    bits = max(LEAST_BITS, round(math.log2(rows / min(BLOCK_ROWS, max(1, BLOCK_NUMBERS // size)) * 2)))
    search = _Search(size, angle, _centres(units, angle / 2), learned_tables(units, bits, cosine, RECALL))
    if len(search.centres):
        found = once.select("vector").mapInArrow(search.nearest_outsiders, "dense int, angle double")
        for row in found.groupBy("dense").agg(F.min("angle").alias("angle")).collect():
            search.outside[row.dense] = row.angle
    return search


def _found_links(placed: DataFrame, search: _Search, cosine: float) -> DataFrame:
    """(node, links, other) from every comparison in which a vector has links outside its dense group."""
    most = min(BLOCK_ROWS, max(1, BLOCK_NUMBERS // search.size))
    met = placed.withColumn("key", F.explode("keys"))
    crowded = (met.groupBy("key").count().where(F.col("count") > most)
               .select("key", F.ceil(F.col("count") / most).alias("parts")))
    split = (met.join(sized_broadcast(crowded), "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
             .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
    blocks = split.groupBy("key", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"))
    schema = StructType.fromDDL("node long, links long, other long")

    def compared(block: pa.Table) -> pa.Table:
        return search.compare(block, cosine)

    return cut(blocks.applyInArrow(compared, schema))


def near_vectors(embeddings: DataFrame, vector: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """One row per row of ``embeddings``: vec_id, n_links, component_id and kept.

    ``n_links`` counts the other rows at a cosine of ``cosine`` or more, copies included, and
    ``component_id`` is the smallest vec_id that the row reaches over such links. ``kept`` marks one vector
    of each group. Every counted link holds exactly; at least 95 % of the links right at the threshold are
    found, and nearly all closer ones. Vectors that are null, empty or zero, or hold null or non-finite components,
    link with nothing. A vector shorter than others counts as filled up with zeros. Repeated rows link with
    each other. Other columns are ignored.
    """
    rows, once = _distinct_vectors(embeddings.select("vec_id", F.col(vector).alias("vector")))
    search = _learned(once, cosine)
    if search is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    placed = (once.select("node", "n", "vector")
              .mapInArrow(search.keyed, StructType.fromDDL("node long, n long, dense int, keys array<long>")
                          .add("vector", once.schema["vector"].dataType)))
    dense = (placed.where("dense >= 0").groupBy("dense").agg(F.sum("n").alias("rows"), F.min("node").alias("first")))
    members = cut(placed.where("dense >= 0").select("node", "dense").join(F.broadcast(dense), "dense"))
    found = _found_links(placed, search, cosine)
    groups = components(found.select(F.col("node").alias("a"), F.col("other").alias("b"))
                        .union(members.select("node", "first")))
    counted = (once.select("same", "node", "n", "least_id").join(members.select("node", "rows"), "node", "left")
               .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(groups, "node", "left")
               .select("same", "least_id", F.coalesce("label", "node").alias("label"),
                       (F.coalesce("rows", "n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    named = counted.groupBy("label").agg(F.min("least_id").alias("component_id"))
    joined = rows.join(counted.join(named, "label").select("same", "n_links", "component_id"), "same", "left")
    component = F.when(F.col("same").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                         component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
