"""SimHash fingerprints of texts, and the search for fingerprints that differ in few bits.

A text's terms are its pairs of neighbouring words (A-Z lower-cased, split at white space;
a single word is a term of its own). Each occurrence of a term votes on 128 bits, for or against, by the
term's hash, so a term weighs as much as it is frequent. A bit is set when more votes are
for it than against it. Equal texts have equal fingerprints, and the share of equal bits
between two fingerprints falls with the angle between the texts' term vectors.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.operators.components import components
from cardflow.operators.lineage import cut

BITS = 128
NEAR = 10  # bits in which near copies may differ
STRANGERS = 200  # comparisons that cost as much as one more row in a table
LARGE = 1000  # members of a group that is no longer compared with itself
LANES = 0x0000000100000001  # two counters share a 64-bit sum, each good for 4 billion terms


def fingerprints(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys`` with two 64-bit halves ``high`` and ``low`` and the hex string ``fingerprint``.

    Rows with equal keys count as one text. Empty and null texts have the fingerprint zero.
    Other columns of ``texts`` are ignored.
    """
    words = texts.select(*keys, F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[ \t-\r]+").alias("words"))
    # The outer form keeps Spark from filtering on the array first, which would build it twice.
    pairs = words.select(*keys, F.explode_outer(F.expr(
        "transform(sequence(0, greatest(size(words) - 2, 0)), i -> "
        "if(words[i] = '' and size(words) < 3, null, xxhash64(words[i], get(words, i + 1))))")).alias("term"))
    halves = pairs.select(*keys, "term", F.when(F.col("term").isNotNull(), F.xxhash64("term")).alias("other"))
    lanes = F.lit(LANES)
    sums = [F.sum(F.shiftrightunsigned(half, bit).bitwiseAND(lanes)).alias(f"{half}_{bit}")
            for half in ("term", "other") for bit in range(32)]
    votes = halves.groupBy(*keys).agg(F.count("term").alias("total"), *sums)

    def half(name: str) -> Column:
        value = F.lit(0).cast("long")
        for bit in range(32):
            counted = F.col(f"{name}_{bit}")
            for place, votes_for in ((bit, counted.bitwiseAND(F.lit(0xFFFFFFFF))), (bit + 32, F.shiftrightunsigned(counted, 32))):
                value = value.bitwiseOR(F.when(votes_for * 2 > F.col("total"), F.lit(_signed(1 << place))).otherwise(F.lit(0).cast("long")))
        return value

    found = votes.select(*keys, half("term").alias("high"), half("other").alias("low"))
    return found.withColumn("fingerprint", _written(F.col("high"), F.col("low")))


def _written(high: Column, low: Column) -> Column:
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def likeness(high: Column, low: Column, other_high: Column, other_low: Column) -> Column:
    """Share of equal bits, 0 to 1."""
    return 1 - _distance(high, low, other_high, other_low) / F.lit(BITS)


def _distance(high: Column, low: Column, other_high: Column, other_low: Column) -> Column:
    return F.bit_count(high.bitwiseXOR(other_high)) + F.bit_count(low.bitwiseXOR(other_low))


def block_tables(radius: int, rows: int) -> list[int]:
    """Bit masks of the tables that a search among ``rows`` fingerprints needs to be complete.

    The bits are cut into blocks, and the blocks dealt into groups. Up to ``radius`` differing bits touch at most so many
    blocks. The others outnumber the groups by so much that some group keeps ``agreeing`` blocks untouched, and there is
    a table for each such choice within a group. More tables allow longer keys, which fewer unrelated
    fingerprints share, so the cheapest cut depends on the number of rows.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"radius must be from 0 to {BITS - 1}")
    cuts = []
    for agreeing in range(1, 5):
        for count in range(radius + agreeing, BITS + 1):
            groups = (count - radius - 1) // (agreeing - 1) if agreeing > 1 else count
            if agreeing == 1 and count > radius + 1:
                break
            sizes = [len(range(first, count, groups)) for first in range(groups)]
            tables = sum(math.comb(size, agreeing) for size in sizes)
            cuts.append((tables * (STRANGERS + rows / 2 ** (BITS * agreeing // count)), agreeing, count, groups))
    _, agreeing, count, groups = min(cuts)
    edges = [BITS * i // count for i in range(count + 1)]
    blocks = [(1 << end) - (1 << start) for start, end in zip(edges, edges[1:])]
    return [sum(chosen) for first in range(groups) for chosen in combinations(blocks[first::groups], agreeing)]


def _keyed(found: DataFrame, masks: list[int]) -> DataFrame:
    """``found`` once for each table, with ``key``, equal for fingerprints that agree in the table's bits."""
    keys = [F.xxhash64(F.lit(number), F.col("high").bitwiseAND(F.lit(_signed(mask >> 64))),
                       F.col("low").bitwiseAND(F.lit(_signed(mask & ((1 << 64) - 1)))))
            for number, mask in enumerate(masks)]
    return found.withColumn("key", F.explode(F.array(*keys)))


def _near_pairs(left: DataFrame, right: DataFrame, name: str, radius: int) -> DataFrame:
    """Pairs (a, b, distance) of different values of ``name`` that share a key and differ in at most ``radius`` bits."""
    other = right.select("key", F.col(name).alias("b"), F.col("high").alias("other_high"), F.col("low").alias("other_low"))
    distance = _distance(F.col("high"), F.col("low"), F.col("other_high"), F.col("other_low"))
    return (left.select("key", F.col(name).alias("a"), "high", "low").join(other, "key")
            .where((F.col("a") != F.col("b")) & (distance <= radius))
            .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.min(distance).alias("distance")))


def within_radius(found: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs of different fingerprints (a, b, distance) that differ in at most ``radius`` bits.

    Equal fingerprints are looked up once; join the result back to the texts by fingerprint.
    """
    points = cut(found.select("fingerprint", "high", "low").distinct())
    table = _keyed(points, block_tables(radius, points.count()))
    return _near_pairs(table, table, "fingerprint", radius)


def near_classes(found: DataFrame, radius: int = NEAR) -> DataFrame:
    """Each different fingerprint with its ``near_class``: the smallest one reached by steps of at most ``radius`` bits.

    First each fingerprint is compared with one other per key, drawn at random, which joins most of a group. Keys twice
    as long serve here, as few strangers share them.
    Then all tables are searched for links between different groups. Members of large groups are compared with
    everything but large groups, and with other large groups only where both have a key in common.
    """
    points = cut(found.select("high", "low").distinct())
    masks = block_tables(radius, points.count())
    every = _keyed(points, [one | other for one, other in zip(masks, masks[1:] + masks[:1])])
    drawn = F.min(F.struct(F.xxhash64("key", "high", "low").alias("draw"), "high", "low"))
    heads = every.groupBy("key").agg(drawn.alias("head"), F.count("*").alias("rows")).where("rows > 1")
    steps = (every.join(heads, "key")
             .where(_distance(F.col("high"), F.col("low"), F.col("head.high"), F.col("head.low")).between(1, radius))
             .select(F.struct("high", "low").alias("a"), F.struct("head.high", "head.low").alias("b")).distinct())
    groups = components(steps)
    sizes = groups.groupBy("label").agg((F.count("*") > LARGE).alias("large"))
    known = groups.join(sizes, "label").select(F.col("node.high").alias("high"), F.col("node.low").alias("low"), "label", "large")
    grouped = cut(points.join(known, ["high", "low"], "left")
                  .select("high", "low", F.coalesce("label", F.struct("high", "low")).alias("label"), F.coalesce("large", F.lit(False)).alias("large"))
                  .withColumn("group", F.xxhash64("label.high", "label.low")))
    table = _keyed(grouped.select("high", "low", "group", "large"), masks)
    large = table.where("large")
    shared = large.groupBy("key").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most").select("key")
    disputed = cut(large.join(shared, "key"))
    links = _near_pairs(table.where("not large"), table, "group", radius).union(_near_pairs(disputed, disputed, "group", radius))
    merged = components(links.select("a", "b")).withColumnsRenamed({"node": "group", "label": "joined"})
    classes = grouped.join(merged, "group", "left").withColumn("joined", F.coalesce("joined", "group"))
    names = classes.groupBy("joined").agg(F.min(_written(F.col("high"), F.col("low"))).alias("near_class"))
    return (classes.join(names, "joined")
            .select(_written(F.col("high"), F.col("low")).alias("fingerprint"), "near_class"))
