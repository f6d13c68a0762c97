"""Find test items of a benchmark inside long documents.

Texts are compared by their five-word shingles; words are runs of letters and digits, in
lower case. An item counts as leaked when a document contains at least 75 % of its shingles.

Items are partitioned by size. Each partition has its own number of MinHash values, the
smallest shingle hashes of an item: just so many that a document with 75 % of the item's
shingles must contain at least one of them, however long it is. Documents are looked up
against these few values, and only the pairs found are verified shingle by shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.operators.lineage import cut
from cardflow.operators.joins import sized_broadcast


def _shingled(df: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys`` with the hashes of the text's five-word shingles; empty for shorter texts.

    Explode them with ``explode_outer``: the plain form filters on the array first, and
    Spark would then split the text again for every shingle.
    """
    words = df.select(*keys, F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+").alias("words"))
    # A text that starts or ends with a separator has an empty first or last word.
    bounds = words.select(*keys, "words", F.expr("if(words[0] = '', 1, 0)").alias("low"),
                          F.expr("size(words) - if(element_at(words, -1) = '', 1, 0) - 5").alias("high"))
    return bounds.select(*keys, F.expr(
        "if(high < low, array(), transform(sequence(low, greatest(low, high)), "
        "i -> xxhash64(words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4])))").alias("shingles"))


def _sketch(shingles: Column) -> Column:
    """The MinHash values of an item; their number depends on the item's size partition only."""
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size(shingles))) + 1) - 1
    return F.slice(F.array_sort(shingles), 1, (F.floor(largest / 4) + 1).cast("int"))


def leaked_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of documents and the items they contain: doc_id, text_key, item_id, containment.

    ``text_key`` is a hash of the text, so that documents with the same doc_id are told apart;
    repeated rows give one pair. Null and empty texts, and texts of fewer than five words,
    contain nothing and are contained nowhere. Repeated items count once. Other columns are ignored.
    """
    docs = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    tests = cut(_shingled(items, ["item_id"], "text").select("item_id", F.array_distinct("shingles").alias("shingles"))
                .where(F.size("shingles") > 0).distinct())
    sketches = tests.select("item_id", F.explode_outer(_sketch(F.col("shingles"))).alias("shingle"))
    keys = ["doc_id", "text_key"]
    found = cut(_shingled(docs, keys, "text").select(*keys, F.explode_outer("shingles").alias("shingle"))
                .join(sized_broadcast(sketches), "shingle").select(*keys, "item_id").distinct())
    hit = found.select(F.col("text_key").alias("hit")).distinct()
    suspects = docs.join(sized_broadcast(hit), F.col("text_key") == F.col("hit"), "left_semi")
    parts = (_shingled(suspects, keys, "text").select(*keys, F.explode_outer(F.array_distinct("shingles")).alias("shingle")).distinct())
    whole = tests.select("item_id", F.size("shingles").alias("size"), F.explode_outer("shingles").alias("shingle"))
    shared = (parts.join(sized_broadcast(whole), "shingle").groupBy(*keys, "item_id", "size")
              .agg(F.count("*").alias("common")).where("common * 4 >= size * 3"))
    candidates = found.select(F.col("doc_id").alias("d"), F.col("text_key").alias("t"), F.col("item_id").alias("i"))
    same = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("t")) & F.col("item_id").eqNullSafe(F.col("i"))
    return shared.join(candidates, same, "left_semi").select(*keys, "item_id", (F.col("common") / F.col("size")).alias("containment"))


def without_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no item; every other row and all columns stay as they are."""
    leaks = cut(leaked_items(documents, items).select(F.col("text_key").alias("leaked_text")).distinct())
    return documents.join(sized_broadcast(leaks), F.xxhash64(documents["text"]) == F.col("leaked_text"), "left_anti")
