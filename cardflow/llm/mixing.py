"""Sample documents so that sources, languages and topics reach target weights.

Tokens are summed per cell, a combination of source, language and topic. Iterative proportional
fitting then scales the cells' weights to each target in turn until all hold at once. A document is
drawn by the ratio of its cell's fitted weight to the cell's tokens: below one it is a probability,
above one a document is repeated.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.operators.joins import sized_broadcast
from cardflow.operators.lineage import cut

DIMENSIONS = ("source", "lang", "topic")
TOLERANCE = 1e-6  # largest deviation from any target, as a share of the target
STALLED = 0.999  # targets contradict each other when four rounds leave more than this of the summed deviation
FLATTENING = 0.5  # exponent that lifts small sources, languages and topics
BUDGET = 0.5  # tokens to draw, as a share of all tokens


def text_measures(text: Column) -> Column:
    """``tokens``, a text's words, at least one, and its ``form``: table, noise, capitals, short or prose.

    The form serves as the topic where a table names none. Null texts are empty.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    size = F.char_length(text)
    less = lambda rest: F.octet_length(text) - F.octet_length(rest)  # bytes that ``rest`` lacks
    gaps = text
    for gap in " \n\t":
        gaps = F.replace(gaps, F.lit(gap), F.lit(""))
    form = (F.when(size < 200, "short").when(less(F.replace(text, F.lit("|"), F.lit(""))) * 40 > size, "table")
            .when(less(F.regexp_replace(text, "[#$%&*@]+", "")) * 20 > size, "noise")
            .when(less(F.regexp_replace(text, "[A-Z]+", "")) * 3 > size, "capitals").otherwise("prose"))
    return F.struct((less(gaps) + 1).cast("long").alias("tokens"), form.alias("form"))


def flattened_targets(cells: DataFrame, exponent: float = FLATTENING) -> dict[str, DataFrame]:
    """Target weights (value, target) of each dimension: its tokens to a power below one."""
    targets = {}
    for name in DIMENSIONS:
        sums = cells.groupBy(F.col(name).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(exponent)).alias("target"))
        targets[name] = cut(sums)
    return targets


def _deviation(fitted: DataFrame, names: list[str]) -> tuple[float, float]:
    """(largest deviation from a target as a share of it, sum of all deviations)."""
    targets = F.array(*[F.struct(F.lit(n).alias("dimension"), F.col(n).cast("string").alias("value"), F.col(f"of_{n}").alias("target"))
                        for n in names])
    sums = fitted.select("weight", F.explode(targets).alias("of")).groupBy("of").agg(F.sum("weight").alias("now"))
    off = F.abs(F.col("now") - F.col("of.target"))
    largest, total = sums.agg(F.max(F.when(F.col("of.target") > 0, off / F.col("of.target"))), F.sum(off)).first()
    return largest or 0.0, total or 0.0


def raked(cells: DataFrame, targets: dict[str, DataFrame], rounds: int | None = None) -> DataFrame:
    """``cells`` with ``weight``, fitted until every target holds within ``TOLERANCE``; weights sum to one.

    Values without a target, or with a target of zero, get no weight. Where targets contradict
    each other, the last one holds exactly, and a warning tells how far the others are missed.
    ``rounds`` ends the fitting earlier, after so many rounds.
    """
    fitted = cells.withColumn("weight", F.col("tokens").cast("double"))
    for name, target in targets.items():
        total = target.agg(F.sum("target")).first()[0] or 1.0
        share = target.select(F.col("value").alias(name), (F.col("target") / total).alias(f"of_{name}"))
        fitted = fitted.join(share, name)
    fitted = cut(fitted)
    done, largest, left = 0, float("inf"), float("inf")
    while largest > TOLERANCE and (rounds is None or done < rounds):
        for _ in range(4 if rounds is None else min(4, rounds - done)):
            for name in targets:
                now = F.sum("weight").over(Window.partitionBy(name))
                fitted = fitted.withColumn("weight", F.when(now > 0, F.col("weight") * F.col(f"of_{name}") / now).otherwise(0.0))
            done += 1
        fitted = cut(fitted)  # keeps the plan short
        before, (largest, left) = left, _deviation(fitted, list(targets))
        if largest > TOLERANCE and left > STALLED * before:
            break
    if largest > TOLERANCE:
        warnings.warn(f"mix targets are missed by up to {largest:.2%} after {done} rounds", RuntimeWarning, stacklevel=2)
    return fitted.drop(*[f"of_{name}" for name in targets])


def mixed(documents: DataFrame, targets: dict[str, DataFrame] | None = None, budget: float = BUDGET,
          seed: int = 11) -> DataFrame:
    """The drawn documents with ``topic``, ``tokens``, ``rate`` and ``copies``, how often each is to be used.

    A document's draw depends on its doc_id, text and the seed only, so a rerun draws the same ones.
    Tokens are a text's words, at least one. Null sources, languages and topics form groups of their
    own. Input columns named like the added ones are replaced, except a given ``topic``, which is used.
    """
    measures = text_measures(F.col("text"))
    topic = F.coalesce(F.col("topic").cast("string"), F.lit("")) if "topic" in documents.columns else measures["form"]
    docs = documents.withColumns({"tokens": measures["tokens"], "topic": topic})
    key = {f"in_{n}": F.coalesce(F.col(n).cast("string"), F.lit("")) for n in DIMENSIONS}
    cells = cut(docs.groupBy(*[c.alias(n) for n, c in key.items()]).agg(F.sum("tokens").alias("tokens"))
                .withColumnsRenamed({f"in_{n}": n for n in DIMENSIONS}))
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    fitted = raked(cells, targets or flattened_targets(cells))
    rates = fitted.select(*[F.col(n).alias(f"in_{n}") for n in DIMENSIONS],
                          (F.col("weight") * F.lit(budget * total) / F.col("tokens")).alias("rate"))
    chance = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (docs.drop("rate", "copies").withColumns(key).join(sized_broadcast(rates), list(key)).drop(*key)
            .withColumn("copies", (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int"))
            .where("copies > 0"))
