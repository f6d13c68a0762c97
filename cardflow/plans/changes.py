"""Customer edits: validation, bulk application, point-in-time views and history.

Edits are validated row by row with column expressions, then applied with one
aggregation per customer: for every field the accepted edit with the greatest
``seq`` wins. Aggregating before the join means a customer with many edits
still contributes one row to the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions import (digits_between, is_email_shaped, is_formatted_phone, lower_case,
                                strip_space, title_case, utc_date)
from cardflow.operators.joins import sized_broadcast
from cardflow.schemas import CUSTOMER_COLUMNS

# Editable fields and the customers column each one sets, in form order.
EDITABLE_FIELDS = {
    "first_name": "first_name",
    "middle_name": "middle_name",
    "last_name": "last_name",
    "credit_card_no": "card_no",
    "full_street_address": "street_address",
    "cust_city": "city",
    "cust_state": "state",
    "cust_country": "country",
    "cust_zip": "zip",
    "cust_phone": "phone",
    "cust_email": "email",
}


def _rule(field: Column, value: Column) -> tuple[Column, Column]:
    """(clean value, rejection reason) for an edit of a known field with a non-null value."""
    stripped = strip_space(value)
    clean = (F.when(field.isin("first_name", "last_name"), title_case(stripped))
             .when(field == "middle_name", lower_case(stripped))
             .when(field == "cust_zip", F.when(digits_between(value, 1, 5), value.try_cast("int").cast("string")))
             .otherwise(value))
    reason = (F.when((field == "credit_card_no") & ~F.coalesce(digits_between(value, 16, 16), F.lit(False)),
                     F.lit("invalid_card"))
              .when((field == "cust_zip") & ~F.coalesce(digits_between(value, 1, 5), F.lit(False)),
                    F.lit("invalid_zip"))
              .when((field == "cust_phone") & ~is_formatted_phone(value), F.lit("invalid_phone"))
              .when((field == "cust_email") & ~is_email_shaped(value), F.lit("invalid_email")))
    return clean, reason


def validate_customer_changes(edits: DataFrame, customers: DataFrame,
                              max_widths: dict[str, int] | None = None) -> DataFrame:
    """Every edit with its clean value or the first rule it fails.

    Reasons, in order: unknown_ssn, field_not_editable, missing_value, then the
    field's own rule (invalid_card, invalid_zip, invalid_phone, invalid_email).
    With ``max_widths`` (customers column name to width, e.g. the widths of an
    exported database table), a clean value longer than its column is refused
    with 'too_long'.
    """
    known = customers.select("ssn").where(F.col("ssn").isNotNull()).distinct() \
        .withColumn("__known", F.lit(True))
    checked = edits.join(known, "ssn", "left")
    field, value = F.col("field"), F.col("new_value")
    clean, rule_reason = _rule(field, value)
    reason = (F.when(F.col("__known").isNull(), F.lit("unknown_ssn"))
              .when(~F.coalesce(field.isin(*EDITABLE_FIELDS), F.lit(False)), F.lit("field_not_editable"))
              .when(value.isNull(), F.lit("missing_value"))
              .otherwise(rule_reason))
    if max_widths:
        limit = None
        for edit_field, column in EDITABLE_FIELDS.items():
            if column in max_widths:
                limit = (F.when(field == F.lit(edit_field), F.lit(int(max_widths[column]))) if limit is None
                         else limit.when(field == F.lit(edit_field), F.lit(int(max_widths[column]))))
        if limit is not None:
            reason = F.coalesce(reason, F.when(F.length(clean) > limit, F.lit("too_long")))
    out = checked.select("seq", "ssn", "field", "new_value", *[c for c in ("submitted_at",) if c in edits.columns],
                         reason.alias("reject_reason"), clean.alias("__clean"))
    return out.select("seq", "ssn", "field", "new_value",
                      F.when(F.col("reject_reason").isNull(), F.col("__clean")).alias("clean_value"),
                      "reject_reason", *[c for c in ("submitted_at",) if c in edits.columns])


def accepted_changes(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reject_reason").isNull())


def _per_customer(accepted: DataFrame) -> DataFrame:
    """One row per ssn: the winning value of each field and the newest submission time."""
    aggs = []
    for field, column in EDITABLE_FIELDS.items():
        seq = F.when(F.col("field") == F.lit(field), F.col("seq"))
        aggs.append(F.max_by(F.col("clean_value"), seq).alias(f"__new_{column}"))
        aggs.append(F.max(seq).alias(f"__seq_{column}"))
    aggs.append(F.max("submitted_at").alias("__changed_at"))
    return accepted.groupBy("ssn").agg(*aggs)


def apply_changes(customers: DataFrame, accepted: DataFrame) -> DataFrame:
    """Customers with the accepted edits applied; no row added or removed."""
    changes = _per_customer(accepted)
    joined = customers.join(changes, "ssn", "left")
    out = []
    for column in CUSTOMER_COLUMNS:
        if column == "last_updated":
            out.append(F.coalesce(F.col("__changed_at"), F.col("last_updated")).alias(column))
            continue
        if column not in EDITABLE_FIELDS.values():
            out.append(F.col(column))
            continue
        new = F.col(f"__new_{column}")
        if column == "zip":
            new = new.cast("int")
        out.append(F.when(F.col(f"__seq_{column}").isNotNull(), new).otherwise(F.col(column)).alias(column))
    return joined.select(*out)


def apply_customer_changes(customers: DataFrame, edits: DataFrame) -> DataFrame:
    """Validate ``edits`` against ``customers`` and apply the accepted ones in bulk."""
    return apply_changes(customers, accepted_changes(validate_customer_changes(edits, customers)))


def customer_as_of(customers: DataFrame, edits: DataFrame, instant) -> DataFrame:
    """The customers table as it stood at ``instant``: only edits submitted by then count."""
    return apply_customer_changes(customers, edits.where(F.col("submitted_at") <= F.lit(instant)))


def customer_history(customers: DataFrame, edits: DataFrame) -> DataFrame:
    """Every version of every customer row with valid_from, valid_to and is_current.

    A version starts at each distinct submission time of the customer's accepted
    edits; a field's value then is the accepted edit with the greatest seq among
    those submitted by that time. The running choice is computed per (ssn, day):
    a small window over daily summaries gives each day its opening values and a
    window within the day carries them forward, so a customer with a huge share
    of all edits is still spread over one task per day.
    """
    accepted = accepted_changes(validate_customer_changes(edits, customers))
    cols = list(EDITABLE_FIELDS.values())
    picked = {c: F.when(F.col("field") == F.lit(f), F.struct(F.col("seq").alias("seq"),
                                                            F.col("clean_value").alias("value")))
              for f, c in EDITABLE_FIELDS.items()}
    # The winning edit per field among edits submitted at exactly each instant.
    instants = (accepted.withColumns({f"__d_{c}": e for c, e in picked.items()})
                .groupBy("ssn", "submitted_at").agg(*[F.max(f"__d_{c}").alias(f"__d_{c}") for c in cols])
                .withColumn("__day", utc_date(F.col("submitted_at"))))
    days = instants.groupBy("ssn", "__day").agg(F.min("submitted_at").alias("__day_first"),
                                                *[F.max(f"__d_{c}").alias(f"__day_{c}") for c in cols])
    earlier_days = Window.partitionBy("ssn").orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    next_day = Window.partitionBy("ssn").orderBy("__day")
    days = days.select("ssn", "__day",
                       F.lead("__day_first").over(next_day).alias("__next_day_first"),
                       *[F.max(f"__day_{c}").over(earlier_days).alias(f"__open_{c}") for c in cols])
    in_day = Window.partitionBy("ssn", "__day").orderBy("submitted_at")
    so_far = in_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    versions = (instants.join(days, ["ssn", "__day"])
                .select("ssn", F.col("submitted_at").alias("valid_from"),
                        F.coalesce(F.lead("submitted_at").over(in_day), F.col("__next_day_first")).alias("valid_to"),
                        *[F.greatest(F.col(f"__open_{c}"), F.max(f"__d_{c}").over(so_far)).alias(f"__v_{c}")
                          for c in cols]))
    first_change = instants.groupBy("ssn").agg(F.min("submitted_at").alias("__first"))

    originals = (customers.join(first_change, "ssn", "left")
                 .select(*CUSTOMER_COLUMNS, F.lit(None).cast("timestamp").alias("valid_from"),
                         F.col("__first").alias("valid_to")))
    changed = customers.join(versions, "ssn")
    out = []
    for column in CUSTOMER_COLUMNS:
        if column == "last_updated":
            out.append(F.col("valid_from").alias(column))
        elif column in cols:
            new = F.col(f"__v_{column}.value")
            if column == "zip":
                new = new.cast("int")
            out.append(F.when(F.col(f"__v_{column}").isNotNull(), new).otherwise(F.col(column)).alias(column))
        else:
            out.append(F.col(column))
    later = changed.select(*out, "valid_from", "valid_to")
    return originals.unionByName(later).withColumn("is_current", F.col("valid_to").isNull())


def extend_customer_history(history: DataFrame, customers: DataFrame, edits: DataFrame,
                            new_edits: DataFrame) -> DataFrame:
    """A stored history brought up to date with ``new_edits``.

    ``history`` is ``customer_history(customers, earlier edits)`` and ``edits``
    holds every edit, the new ones included. Only customers named by an accepted
    new edit are rebuilt, from their own rows and edits: their open version is
    closed by the first new one, and an edit submitted out of order lands in its
    place. Every other customer's versions are kept as stored. The touched ssns
    are broadcast when a bounded count proves them few, else shuffled.
    """
    touched = sized_broadcast(accepted_changes(validate_customer_changes(new_edits, customers))
                              .select("ssn").distinct())
    kept = history.join(touched, "ssn", "left_anti")
    rebuilt = customer_history(customers.join(touched, "ssn", "left_semi"),
                               edits.join(touched, "ssn", "left_semi"))
    return kept.unionByName(rebuilt.select(*history.columns))


def edit_rejection_summary(validated: DataFrame) -> DataFrame:
    """Edits per (field, reject_reason); accepted edits form the null-reason group."""
    return validated.groupBy("field", "reject_reason").agg(F.count(F.lit(1)).alias("n"))
