"""Equal-width histograms and integer tiers.

The minimum and maximum come from one distributed aggregate (a single row
reaches the Spark driver); each value then gets its bin inside generated code and the
counts are a partial aggregate, so only one row per bin and task is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def value_bounds(df: DataFrame, column: str) -> tuple[float | None, float | None]:
    row = df.agg(F.min(F.col(column).cast("double")).alias("lo"),
                 F.max(F.col(column).cast("double")).alias("hi")).first()
    return row["lo"], row["hi"]


def equal_width_edges(lo: float, hi: float, bins: int) -> list[float]:
    """Edges lo + i(hi - lo)/bins; a zero-width range is widened by 0.5 each way."""
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return [lo + i * (hi - lo) / bins for i in range(bins)] + [hi]


def bin_index(value: Column, edges: list[float]) -> Column:
    """1-based bin of ``value``: edges[i-1] <= v < edges[i]; the last bin also holds the top edge.

    A first guess by arithmetic is corrected against the exact edges, so values on
    an edge land where the edge definition says.
    """
    bins = len(edges) - 1
    lo, hi = edges[0], edges[-1]
    edge_array = F.array(*[F.lit(float(e)) for e in edges])
    guess = F.least(F.greatest(F.floor((value - F.lit(lo)) / F.lit((hi - lo) / bins)).cast("int") + 1,
                               F.lit(1)), F.lit(bins))
    lower = F.element_at(edge_array, guess)
    upper = F.element_at(edge_array, guess + 1)
    fixed = (F.when(value < lower, guess - 1)
             .when((value >= upper) & (guess < bins), guess + 1)
             .otherwise(guess))
    return F.when((value >= F.lit(lo)) & (value <= F.lit(hi)), fixed)


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Columns bin, lo, hi, n: one row per bin, empty bins included."""
    if bins < 1:
        raise ValueError("bins must be at least 1")
    spark: SparkSession = df.sparkSession
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    lo, hi = value_bounds(values, "v")
    if lo is None:
        return spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"),
                                               F.lit(None).cast("double").alias("lo"),
                                               F.lit(None).cast("double").alias("hi"),
                                               F.lit(0).cast("long").alias("n"))
    edges = equal_width_edges(lo, hi, bins)
    counts = values.groupBy(bin_index(F.col("v"), edges).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    frame = spark.createDataFrame([(i + 1, float(edges[i]), float(edges[i + 1])) for i in range(bins)],
                                  "bin int, lo double, hi double")
    return (frame.join(counts, "bin", "left")
            .select("bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def labelled_histogram(df: DataFrame, column: str, labels: list[str]) -> DataFrame:
    """``histogram`` with one bin per label, labelled 'Label (a-b)' with edges rounded half to even."""
    hist = histogram(df, column, len(labels))
    names = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("bin"))
    text = F.format_string("%s (%d-%d)", names, F.bround("lo", 0).cast("long"), F.bround("hi", 0).cast("long"))
    return hist.select("bin", text.alias("label"), "lo", "hi", "n")


def integer_tier_edges(lo: int, hi: int, tiers: int) -> list[int]:
    """lo + i(hi - lo)/tiers truncated toward zero, with 1 added to the last edge."""
    edges = []
    for i in range(tiers + 1):
        num = lo * tiers + i * (hi - lo)
        edges.append(int(num / tiers) if abs(num) < 2 ** 52 else num // tiers)
    edges[-1] += 1
    return edges


def tier_of(value: Column, edges: list[int], names: list[str]) -> tuple[Column, Column, Column]:
    """(tier name, lower edge, upper edge) for edges[i] <= v < edges[i+1]; null outside."""
    name = lo = hi = None
    for i, label in enumerate(names):
        cond = (value >= F.lit(edges[i])) & (value < F.lit(edges[i + 1]))
        if name is None:
            name, lo, hi = (F.when(cond, F.lit(label)), F.when(cond, F.lit(edges[i])),
                            F.when(cond, F.lit(edges[i + 1])))
        else:
            name, lo, hi = (name.when(cond, F.lit(label)), lo.when(cond, F.lit(edges[i])),
                            hi.when(cond, F.lit(edges[i + 1])))
    return name, lo.cast("long"), hi.cast("long")
