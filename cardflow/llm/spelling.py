"""Spelling variants: words of a corpus that differ by one letter from a more frequent word.

Letters are mapped to a few symbols. Words one edit apart are at most one edit apart in symbols too, and
with few symbols there are few possible edits: each word generates every form one edit away from its
reduced form, and looks up the words that have such a form. Only these are compared letter by letter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.operators.lineage import cut

LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LETTERS, LEAST_USES = 5, 3
COMMON = 2  # a variant's form is at least so many times as frequent
BASE = 0x9E3779B97F4A7C15  # of the polynomial hash; odd, so that it has an inverse
LETTERS_PER_STEP = 1 << 16  # letters edited at once; bounds the memory of a task
CARRIED = 100  # longer words travel as a digest, or their many forms would each hold the whole word


def document_words(documents: DataFrame) -> DataFrame:
    """Every run of Latin letters in every text, with A-Z in lower case: (doc_id, word), one row per occurrence."""
    runs = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(LETTERS), F.lit(0))
    return documents.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", CAPITALS, SMALL))


class _Reducer:
    """Hashes of reduced forms. The form s0 s1 ... has the hash s0 + s1 * BASE + s2 * BASE**2 + ...,
    so an edit changes it by arithmetic alone, and no edited string is ever built."""

    def __init__(self, symbols: int) -> None:
        self.symbols = symbols

    def _read(self, words: pa.Array) -> None:
        text = "".join(words.to_pylist())
        code = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
        self.symbol = (code * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(40)) % np.uint64(self.symbols) + np.uint64(1)
        self.length = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        self.first = np.cumsum(self.length) - self.length
        self.owner = np.repeat(np.arange(len(words)), self.length)
        self.power = np.full(int(self.length.max(initial=0)) + 1, BASE, dtype=np.uint64)
        self.power[0] = 1
        self.power = np.cumprod(self.power, dtype=np.uint64)
        self.at = self.power[np.arange(len(code)) - self.first[self.owner]]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.symbol * self.at, dtype=np.uint64)])
        self.whole = self.sums[self.first + self.length] - self.sums[self.first]

    def own(self, words: pa.Array) -> np.ndarray:
        self._read(words)
        return self.whole

    def near(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(index of the word, hash) of its reduced form and of each different form one edit away."""
        self._read(words)
        symbol, owner, at = self.symbol, self.owner, self.at
        before = self.sums[:-1] - self.sums[self.first[owner]]
        rest = self.whole[owner] - before
        after = rest - symbol * at
        last = np.ones(len(symbol), dtype=bool)  # of equal neighbours, dropping any gives the same form
        last[:-1] = (symbol[1:] != symbol[:-1]) | (owner[1:] != owner[:-1])
        every = np.arange(len(words))
        found = [(every, self.whole), (owner[last], (before + after * np.uint64(pow(BASE, -1, 1 << 64)))[last])]
        for new in np.arange(1, self.symbols + 1, dtype=np.uint64):
            other = symbol != new  # a symbol put before its equal gives the same form as one put after it
            found.append((owner[other], (before + new * at + after)[other]))
            found.append((owner[other], (before + new * at + rest * np.uint64(BASE))[other]))
            found.append((every, self.whole + new * self.power[self.length]))
        return np.concatenate([o for o, _ in found]), np.concatenate([h for _, h in found])

    def own_forms(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _steps(batches):
            yield pa.RecordBatch.from_arrays([part.column("key"), part.column("n"), pa.array(self.own(part.column("word")).view(np.int64))],
                                             names=["variant", "n_variant", "form"])

    def near_forms(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _steps(batches):
            owner, forms = self.near(part.column("word"))
            yield pa.RecordBatch.from_arrays([part.column("key").take(pa.array(owner)), pa.array(forms.view(np.int64))],
                                             names=["key", "form"])


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = np.cumsum(pc.utf8_length(batch.column("word")).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(ends):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + LETTERS_PER_STEP)))
            yield batch.slice(at, to - at)
            at = to


def _near_words(counted: DataFrame, symbols: int) -> DataFrame:
    """(key, n_near, n_form, form) for each word with near words; ``form`` is the most frequent of them."""
    reducer = _Reducer(symbols)
    own = counted.mapInArrow(reducer.own_forms, "variant string, n_variant long, form long")
    near = counted.select("key", "word").mapInArrow(reducer.near_forms, "key string, form long")
    long_words = counted.where("key <> word").select("key", "word")
    met = (near.join(own, "form").where("key <> variant")
           .join(long_words.withColumnRenamed("word", "long_word"), "key", "left")
           .join(long_words.select(F.col("key").alias("variant"), F.col("word").alias("long_variant")), "variant", "left")
           .withColumn("other", F.coalesce("long_variant", "variant"))
           .where(F.levenshtein(F.coalesce("long_word", "key"), "other", 1) == 1))
    best = F.min(F.struct((-F.col("n_variant")).alias("n"), "other"))
    return (met.groupBy("key").agg(F.count("*").alias("n_near"), best.alias("best"))
            .select("key", "n_near", (-F.col("best.n")).alias("n_form"), F.col("best.other").alias("form")))


def _with_roots(words: DataFrame) -> DataFrame:
    """Adds ``root``, the last word reached by following forms. Each pass doubles the steps taken."""
    ahead = cut(words.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        ahead = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            return words.join(ahead, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(occurrences: DataFrame) -> DataFrame:
    """Words of ``occurrences`` (column ``word``, a row for each use): word, form, root, n, n_near and form_n.

    Words have at least 5 letters and 3 uses (``n``). Two are near when one letter inserted, deleted or replaced turns one
    into the other; ``n_near`` counts a word's near words. ``form`` is the most frequent near word, the first
    in code-point order among equals, if it is at least twice as frequent as the word itself; else null. ``root``
    is reached by following forms to the end, and is the word itself where it has no form. Null words are ignored,
    and repeated rows are uses of their own. Other columns are ignored.
    """
    counted = cut(occurrences.where(F.char_length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
                  .where(F.col("n") >= LEAST_USES)
                  .withColumn("key", F.when(F.char_length("word") > CARRIED, F.concat(F.lit("#"), F.sha2("word", 256)))
                              .otherwise(F.col("word"))))
    count, letters = counted.agg(F.count("*"), F.avg(F.char_length("word"))).first()
    # With so many symbols, words of average length seldom meet by chance, however many there are.
    symbols = max(4, math.ceil(count ** (1 / letters))) if count else 4
    near = cut(_near_words(counted, symbols))
    words = (counted.join(near, "key", "left")
             .withColumn("common", F.col("n_form") >= COMMON * F.col("n"))
             .select("word", F.when(F.col("common"), F.col("form")).alias("form"), "n",
                     F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(F.col("common"), F.col("n_form")).alias("form_n")))
    return _with_roots(words).select("word", "form", "root", "n", "n_near", "form_n")
