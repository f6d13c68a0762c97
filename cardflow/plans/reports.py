"""Report datasets behind the charts: counts, rankings, approval shares, bins and tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions import exact_sum, full_name, month_name, round_total
from cardflow.operators import binning
from cardflow.operators.aggregates import conditional_share
from cardflow.operators.joins import BROADCAST_ROW_LIMIT, sized_broadcast
from cardflow.operators.ranking import flag_leader, top_k

HISTOGRAM_LABELS = ["Low", "Middle", "High"]
TIER_LABELS = ["LOW", "MIDDLE", "HIGH"]


def transaction_count_by_type(transactions: DataFrame) -> DataFrame:
    """Transactions per type (null is its own group), largest first."""
    counts = transactions.groupBy("txn_type").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("txn_type").asc_nulls_first())


def customer_count_by_state(customers: DataFrame, state_names: DataFrame) -> DataFrame:
    """Customer rows per stored state, named in full where a name exists, largest first."""
    counts = customers.groupBy("state").agg(F.count(F.lit(1)).alias("n"))
    names = sized_broadcast(state_names.select(F.col("state_code").alias("__code"), "state_name"))
    named = counts.join(names, counts["state"] == names["__code"], "left")
    return (named.select(F.coalesce("state_name", "state").alias("state_name"), "n")
            .orderBy(F.col("n").desc(), F.col("state_name").asc_nulls_first()))


def top_customers(transactions: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest totals, listed smallest first with rank 1 = largest.

    Totals are aggregated per ssn, kept only for ssns with a customer row (a
    key-only semi join), and cut to the k best ssns. Only then are names attached,
    by broadcasting those k ssns against one scan of the customers table. That is
    exact: every known ssn yields at least one candidate, so the k best candidates
    come from the k best ssns. A customer with several rows gives several candidates.
    """
    totals = (transactions.where(F.col("ssn").isNotNull()).groupBy("ssn")
              .agg(exact_sum("amount").alias("total")))
    known = customers.select("ssn").where(F.col("ssn").isNotNull()).distinct()
    best_ssns = (totals.join(known, "ssn", "left_semi")
                 .orderBy(F.col("total").desc_nulls_last(), F.col("ssn").asc()).limit(k))
    people = customers.select("ssn", full_name("first_name", "middle_name", "last_name").alias("customer_name"))
    candidates = people.join(F.broadcast(best_ssns) if k <= BROADCAST_ROW_LIMIT else best_ssns, "ssn")
    order = [F.col("total").desc_nulls_last(), F.col("ssn").asc(), F.col("customer_name").asc_nulls_first()]
    ranked = top_k(candidates, order, k)
    return ranked.select("rank", "ssn", "customer_name", "total").orderBy(F.col("rank").desc())


def self_employed_approval(loans: DataFrame) -> DataFrame:
    """Approved and not-approved shares of self-employed applicants, in one scan.

    Applicants with another or no status stay in the base, so the shares need not add to 100.
    """
    shares = conditional_share(loans, F.col("self_employed") == F.lit("Yes"),
                               {"Approved": F.col("status") == F.lit("Y"),
                                "Not approved": F.col("status") == F.lit("N")})
    return shares.select(F.col("label").alias("category"), F.col("pct").cast("double"))


def married_outcomes_by_gender(loans: DataFrame, within_group: bool = False) -> DataFrame:
    """Rejection and approval rates of married men and women, as shares of all applications
    (or, with ``within_group``, of that gender's married applicants), in one scan."""
    married = F.col("married") == F.lit("Yes")
    aggs = [F.count(F.lit(1)).alias("all")]
    cells = []
    for gender in ("Male", "Female"):
        g = married & (F.col("gender") == F.lit(gender))
        aggs.append(F.count_if(F.coalesce(g, F.lit(False))).alias(f"{gender}_all"))
        for status in ("N", "Y"):
            aggs.append(F.count_if(F.coalesce(g & (F.col("status") == F.lit(status)), F.lit(False)))
                        .alias(f"{gender}_{status}"))
            cells.append((gender, status))
    counts = loans.agg(*aggs)
    rows = []
    for gender, status in cells:
        denom = F.col(f"{gender}_all") if within_group else F.col("all")
        rows.append(F.struct(F.lit(gender).alias("gender"), F.lit(status).alias("status"),
                             F.try_divide(F.col(f"{gender}_{status}") * 100.0, denom).alias("pct")))
    return counts.select(F.inline(F.array(*rows))).select("gender", "status", F.col("pct").cast("double"))


def top_months(transactions: DataFrame, k: int = 3) -> DataFrame:
    """The k calendar months (years pooled) with the highest totals."""
    per_month = (transactions.where(F.col("txn_date").isNotNull())
                 .groupBy(F.month("txn_date").alias("m")).agg(F.sum("amount").alias("total")))
    ranked = top_k(per_month, [F.col("total").desc_nulls_last(), F.col("m").asc()], k)
    return ranked.select("rank", month_name("m").alias("month_name"),
                         round_total("total").alias("total")).orderBy("rank")


def branch_totals_for_type(transactions: DataFrame, txn_type: str = "Healthcare") -> DataFrame:
    """One type's total per branch code (no join; unknown and null codes stay), leader flagged."""
    per_branch = (transactions.where(F.col("txn_type") == F.lit(txn_type))
                  .groupBy("branch_code").agg(exact_sum("amount").alias("total")))
    order = [F.col("total").desc_nulls_last(), F.col("branch_code").asc_nulls_last()]
    return flag_leader(per_branch, order, "branch_code").orderBy(*order)


def histogram_bins(type_counts: DataFrame) -> DataFrame:
    """Per-type counts in three equal-width bins labelled Low, Middle and High."""
    return binning.labelled_histogram(type_counts, "n", HISTOGRAM_LABELS)


def amount_histogram(transactions: DataFrame, bins: int = 10) -> DataFrame:
    """Equal-width histogram of non-null transaction amounts."""
    return binning.histogram(transactions.select("amount"), "amount", bins)


def state_tiers(state_counts: DataFrame, state_names: DataFrame) -> DataFrame:
    """Each state's customer count placed in LOW, MIDDLE or HIGH; named states with no
    customers appear with null count and tier."""
    lo, hi = binning.value_bounds(state_counts, "n")
    missing = state_names.select("state_name").join(state_counts.select("state_name"), "state_name", "left_anti")
    empty = missing.select("state_name", F.lit(None).cast("bigint").alias("n"), F.lit(None).cast("string").alias("tier"),
                           F.lit(None).cast("bigint").alias("lo"), F.lit(None).cast("bigint").alias("hi"))
    if lo is None:
        return empty
    edges = binning.integer_tier_edges(int(lo), int(hi), len(TIER_LABELS))
    tier, tlo, thi = binning.tier_of(F.col("n"), edges, TIER_LABELS)
    placed = state_counts.select("state_name", F.col("n").cast("bigint"), tier.alias("tier"),
                                 tlo.alias("lo"), thi.alias("hi"))
    return placed.unionByName(empty)
