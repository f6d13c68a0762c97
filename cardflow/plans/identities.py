"""Customers behind shared contact details, and copies of the data that hide who they are."""

from __future__ import annotations

import hashlib
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.functions import is_card_number, is_email_shaped, is_formatted_phone
from cardflow.operators.components import components
from cardflow.operators.lineage import cut


def linked_customers(customers: DataFrame) -> DataFrame:
    """Groups of customers who share a card, phone or e-mail, directly or through others.

    Only well-formed values link. Each value links its customers to the smallest ssn that
    holds it, so a value shared by very many customers gives one link each, never all pairs.
    """
    held = customers.where(F.col("ssn").isNotNull()).select("ssn", F.explode(F.array(
        F.struct(F.lit("card").alias("kind"), F.when(is_card_number("card_no"), F.col("card_no")).alias("value")),
        F.struct(F.lit("phone").alias("kind"), F.when(is_formatted_phone("phone"), F.col("phone")).alias("value")),
        F.struct(F.lit("email").alias("kind"), F.when(is_email_shaped("email"), F.col("email")).alias("value")),
    )).alias("held")).select("ssn", "held.kind", "held.value").where(F.col("value").isNotNull())
    first = held.groupBy("kind", "value").agg(F.min("ssn").alias("b"), F.max("ssn").alias("last")).where("b < last")
    links = held.join(first, ["kind", "value"]).select(F.col("ssn").alias("a"), "b")
    groups = components(links).select(F.col("node").alias("ssn"), F.col("label").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("ssn", "group_id", "group_size")


# Unchanged pieces by which two texts must agree before they are compared.
SHARED_PIECES = 3


def _alignments(edits: int) -> list[tuple[int, tuple[tuple[int, int], ...]]]:
    """Where ``SHARED_PIECES`` pieces of a text can lie in a text that is not shorter and at most ``edits`` edits away.

    One entry per case: how much longer the other text is, and (piece, shift) of each unchanged piece. Every edit falls
    into one of the ``edits + SHARED_PIECES`` pieces and shifts all later ones by at most one letter.
    """
    numbers, found = range(edits + SHARED_PIECES), set()
    for edited in combinations_with_replacement(numbers, edits):
        kept = [i for i in numbers if i not in edited][:SHARED_PIECES]
        for steps in product((-1, 0, 1), repeat=edits):
            if sum(steps) >= 0:
                found.add((sum(steps), tuple((i, sum(step for at, step in zip(edited, steps) if at < i)) for i in kept)))
    return sorted(found)


def _texts_to_compare(texts: DataFrame, edits: int) -> DataFrame:
    """Pairs (text_id, other_id) of ``texts`` (text_id, text, size) that share pieces, all pairs within ``edits`` among them."""
    pieces = edits + SHARED_PIECES

    def keys(cases: list[tuple[int, tuple[tuple[int, int], ...]]]) -> str:
        """For each case, the pieces of a text that is so much shorter, read from this text."""
        listing = ", ".join(f"array({longer}, {', '.join(f'{i}, {shift}' for i, shift in places)})" for longer, places in cases)
        parts = []
        for n in range(1, 2 * SHARED_PIECES, 2):
            first, last = f"(size - c[0]) * c[{n}] div {pieces}", f"(size - c[0]) * (c[{n}] + 1) div {pieces}"
            parts.append(f"c[{n}], substring(text, int({first} + c[{n + 1}] + 1), int({last} - {first}))")
        return f"array_distinct(transform(array({listing}), c -> xxhash64(size - c[0], {', '.join(parts)})))"

    alignments = _alignments(edits)
    own = sorted({(0, tuple((i, 0) for i, _ in places)) for _, places in alignments})
    listed = texts.select(F.col("text_id").alias("other_id"), F.explode(F.expr(keys(own))).alias("pieces"))
    looked_up = texts.select("text_id", F.explode(F.expr(keys(alignments))).alias("pieces"))
    return (looked_up.join(listed, "pieces").where("text_id <> other_id")
            .select(F.least("text_id", "other_id").alias("text_id"), F.greatest("text_id", "other_id").alias("other_id")).distinct())


def similar_customers(customers: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs of different ssns whose names and addresses are at most ``edits`` letters apart: (ssn_a, ssn_b, distance).

    A text is cut into ``SHARED_PIECES`` pieces more than there may be edits, so at least that many survive unchanged.
    Each text is listed under every such choice of its own pieces, and looks up texts that are not longer by whatever
    stands where their pieces could lie. Only texts that meet this way are compared letter by letter. A common name
    or town alone brings no texts together, so comparisons grow with the customers and not with their square.
    """
    fields = ["first_name", "last_name", "street_address", "city"]
    named = customers.where(F.col("ssn").isNotNull() & F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
                            & F.col("city").isNotNull() & (F.col("street_address") != ""))
    squeezed = F.regexp_replace(F.lower(F.concat_ws("|", *fields)), r"\p{IsWhite_Space}+", "")
    holders = cut(named.select("ssn", squeezed.alias("text")).distinct().withColumn("text_id", F.xxhash64("text")))
    texts = holders.select("text_id", "text", F.char_length("text").alias("size")).distinct()
    met = _texts_to_compare(texts, edits)
    compared = (met.join(texts.select("text_id", "text"), "text_id")
                .join(texts.select(F.col("text_id").alias("other_id"), F.col("text").alias("other")), "other_id")
                .withColumn("distance", F.levenshtein("text", "other", edits)).where("distance >= 0")
                .select("text_id", "other_id", "distance"))
    same = texts.select("text_id", F.col("text_id").alias("other_id"), F.lit(0).alias("distance"))
    a = holders.select("text_id", F.col("ssn").alias("of_text"))
    b = holders.select(F.col("text_id").alias("other_id"), F.col("ssn").alias("of_other"))
    return (compared.union(same).join(a, "text_id").join(b, "other_id").where("of_text <> of_other")
            .groupBy(F.least("of_text", "of_other").alias("ssn_a"), F.greatest("of_text", "of_other").alias("ssn_b"))
            .agg(F.min("distance").alias("distance")))


INNER, OUTER = "token key, inner", "token key, outer"


def with_token_key(rows: DataFrame, secret: str) -> DataFrame:
    """``rows`` with the two key columns that ``keyed_token`` reads.

    The key is data of a one-row table, not part of any expression, so neither query plans nor event logs show it.
    """
    if not secret:
        raise ValueError("secret must be non-empty text")
    key = hashlib.sha256(secret.encode("utf-8")).digest().ljust(64, b"\0")
    pads = [tuple(bytearray(k ^ pad for k in key) for pad in (0x36, 0x5C))]
    only = rows.sparkSession.createDataFrame(pads, f"`{INNER}` binary, `{OUTER}` binary")
    return rows.join(F.broadcast(only))


def keyed_token(value: Column, kind: str) -> Column:
    """HMAC-SHA256 of a value's text under the key of ``with_token_key``, as 64 hex digits; null stays null.

    ``kind`` keeps equal texts of different kinds apart. Without the secret a token can't be
    computed, so trying all ssns or card numbers reveals nothing.
    """
    message = F.concat(F.lit(f"{kind}:"), value.cast("string")).cast("binary")
    return F.sha2(F.concat(F.col(OUTER), F.unhex(F.sha2(F.concat(F.col(INNER), message), 256))), 256)


def masked_transactions(transactions: DataFrame, secret: str) -> DataFrame:
    """Every transaction with tokens in place of its ssn and card number."""
    return with_token_key(transactions, secret).select(
        keyed_token(F.col("ssn"), "ssn").alias("customer_token"), keyed_token(F.col("card_no"), "card").alias("card_token"),
        "txn_date", "branch_code", "txn_type", "amount", "txn_id")


def masked_customers(customers: DataFrame, secret: str) -> DataFrame:
    """Every customer row reduced to its tokens, state and country."""
    return with_token_key(customers, secret).select(
        keyed_token(F.col("ssn"), "ssn").alias("customer_token"), keyed_token(F.col("card_no"), "card").alias("card_token"),
        "state", "country")
