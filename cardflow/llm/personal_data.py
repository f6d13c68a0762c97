"""Find and generalise personal data, and the words that give it away.

Base patterns find e-mail addresses, IPv4 addresses, payment cards and phone numbers. On top,
the corpus itself tells which words reveal a protected value: a word that keeps standing in the
same texts as a value carries information about it even when the value is removed. The pointwise mutual
information of word and value, as a share of the value's own information, measures how much
of it the word discloses. Words above a threshold are removed where the value occurs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.operators.lineage import cut
from cardflow.operators.joins import sized_broadcast

# The patterns start only where a match can start, so long runs of letters or digits cost linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
GENERAL = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "term": "[REMOVED]"}

MIN_CONTEXTS = 3  # different texts a word must share with a value before it counts as evidence
DISCLOSURE = 0.8  # share of a value's information that a word may disclose
REVEALED, REVEALS = "text that reveals", "revealing words"  # columns of one join


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    places = F.split(F.reverse(digits), "(?<=.)(?=.)")
    doubled = F.transform(places, lambda d, i: F.when(i % 2 == 0, d.cast("int"))
                          .otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def spans(kind: str, text: Column, pattern: Column, keep) -> Column:
    """(start, end, kind, value) of the leftmost non-overlapping matches that ``keep`` accepts."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"))
    empty = F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>")

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.char_length(piece["gap"])
        end = start + F.coalesce(F.char_length(piece["hit"]), F.lit(0))
        found = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), piece["hit"].alias("value"))
        return F.struct(end.alias("at"), F.when(piece["hit"].isNotNull() & keep(piece["hit"]), F.concat(state["found"], F.array(found)))
                        .otherwise(state["found"]).alias("found"))

    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), empty.alias("found")), step, lambda state: state["found"])


def base_spans(text: Column) -> dict[str, Column]:
    """Spans of each base kind; texts that cannot hold a kind skip its patterns."""
    size = lambda value: F.length(_digits(value))
    rules = {
        "email": (EMAIL, F.contains(text, F.lit("@")), lambda v: F.lit(True)),
        "ip": (IP, text.rlike(r"[0-9]\.[0-9]"), lambda v: v.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        "card": (CARD, text.rlike(r"[0-9](?:[ -]?[0-9]){15}"),
                 lambda v: F.when(size(v).between(16, 19), passes_luhn(_digits(v))).otherwise(False)),
        "phone": (PHONE, text.rlike(r"\+[0-9]"), lambda v: size(v).between(8, 15)),
    }
    none = F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>")
    return {kind: F.when(can, spans(kind, text, F.lit(pattern), keep)).otherwise(none)
            for kind, (pattern, can, keep) in rules.items()}


def _words_outside(text: str, base: str) -> Column:
    """The distinct lower-case words of a text that no span of ``base``, sorted by start, touches."""
    after = f"coalesce(get({base}, i - 1).end, 0)"
    gaps = (f"transform(sequence(0, size({base})), i -> substring({text}, {after} + 1, "
            f"greatest(coalesce(get({base}, i).start, char_length({text})) - {after}, 0)))")
    words = F.split(F.lower(F.array_join(F.expr(gaps), "\0")), r"\s+")
    return F.array_distinct(F.filter(words, lambda w: (w != "") & ~F.contains(w, F.lit("\0"))))


def disclosing_words(found: DataFrame, corpus: DataFrame, disclosure: float = DISCLOSURE,
                     min_contexts: int = MIN_CONTEXTS) -> DataFrame:
    """(value, word) pairs where the word, anywhere in a text with the value, gives the value away.

    ``found`` has the texts with personal data and their spans; ``corpus`` all texts. Copies
    of a text count once everywhere, so a copied document is no evidence and hides none.
    """
    copies = cut(corpus.groupBy(F.xxhash64("text").alias("copied")).agg(F.count("*").alias("copies")))
    total = F.lit(copies.count())

    def tells(together: Column, with_value: Column, with_word: Column) -> Column:
        shared = F.log(together * total / (with_value * F.greatest(with_word, together)))
        own = F.log(total / F.least(with_value, total - 1))
        return (own > 0) & (shared >= disclosure * own)

    held = cut(found.select(F.xxhash64("text").alias("text_key"), F.explode_outer(
        F.array_distinct(F.transform("base", lambda s: F.lower(s["value"])))).alias("value")))
    values = held.groupBy("value").agg(F.count("*").alias("with_value")).where(F.col("with_value").between(min_contexts, total - 1))
    held = cut(held.join(sized_broadcast(values), "value"))
    # A word can share no more texts with a value than the value has, so a text's most frequent value bounds its words' uses.
    bearing = held.groupBy("text_key").agg(F.max("with_value").alias("most"))
    words = cut(found.withColumns({"text_key": F.xxhash64("text"), "base": F.array_sort("base")})
                .join(sized_broadcast(bearing), "text_key")
                .select("text_key", "most", F.explode_outer(_words_outside("text", "base")).alias("word")).where("word is not null"))
    seen = words.groupBy("word").agg(F.count("*").alias("seen"), F.max("most").alias("most")).where(F.col("seen") >= min_contexts)
    candidates = cut(seen.where(tells(F.col("most"), F.col("most"), F.col("seen"))).select("word"))
    # Each of n copies counts one n-th, which spares shuffling the texts.
    shares = corpus.join(sized_broadcast(copies.where("copies > 1")), F.xxhash64("text") == F.col("copied"), "left")
    uses = (shares.select(F.explode_outer(F.array_distinct(F.split(F.lower("text"), r"\s+"))).alias("word"),
                          (1 / F.coalesce("copies", F.lit(1))).alias("share"))
            .join(sized_broadcast(candidates), "word").groupBy("word").agg(F.round(F.sum("share")).alias("with_word")))
    rare = cut(words.join(sized_broadcast(cut(uses)), "word").where(tells(F.col("most"), F.col("most"), F.col("with_word"))).drop("most"))
    together = (rare.join(held, "text_key").where(tells(F.col("with_value"), F.col("with_value"), F.col("with_word")))
                .groupBy("value", "word", "with_value", "with_word").agg(F.count("*").alias("together")))
    return (together.where((F.col("together") >= min_contexts) & tells(F.col("together"), F.col("with_value"), F.col("with_word")))
            .select("value", "word"))


def personal_data(documents: DataFrame) -> DataFrame:
    """The documents with columns ``email``, ``ip``, ``card``, ``phone`` and ``term``: arrays of spans.

    A span has start, end (code points, end exclusive), kind and value. Null texts count as
    empty. Repeated rows stay. Columns of these names in the input are replaced.
    """
    kinds = ["email", "ip", "card", "phone"]
    text = F.coalesce(F.col("text"), F.lit(""))
    located = documents.drop(*kinds, "term").withColumns(base_spans(text))
    base = F.concat(*kinds)
    found = cut(located.select(F.col("text"), base.alias("base")).where(F.size("base") > 0).distinct())
    pairs = cut(disclosing_words(found, documents.select("text")))  # counted and joined below
    revealed = (found.select(F.xxhash64("text").alias("text_key"), F.explode_outer("base.value").alias("value"))
                .withColumn("value", F.lower("value")).join(sized_broadcast(pairs), "value")
                .groupBy("text_key").agg(F.sort_array(F.collect_set("word")).alias("words"))
                .withColumnRenamed("text_key", REVEALED))
    literal = F.transform("words", lambda w: F.concat(F.lit(r"\Q"), F.replace(w, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E")))
    pattern = F.concat(F.lit(r"(?iu)(?<!\S)(?:"), F.array_join(literal, "|"), F.lit(r")(?!\S)"))
    joined = located.join(sized_broadcast(revealed.select(REVEALED, pattern.alias(REVEALS))),
                          F.xxhash64(located["text"]) == F.col(REVEALED), "left")
    terms = F.when(F.col(REVEALS).isNotNull(), spans("term", text, F.col(REVEALS), lambda v: F.lit(True)))
    none = F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>")
    return joined.withColumn("term", F.coalesce(terms, none)).drop(REVEALED, REVEALS)


def sanitised(documents: DataFrame) -> DataFrame:
    """The documents with every span replaced by a general label, longest first where spans overlap.

    All columns but ``text`` are returned as they are, whatever their names.
    """
    others = [c for c in documents.columns if c != "text"]
    located = personal_data(documents.select("text", *[documents[c].alias(f"given {i}") for i, c in enumerate(others)]))
    every = F.array_sort(F.concat("email", "ip", "card", "phone", "term"))
    labels = F.create_map(*[F.lit(x) for pair in GENERAL.items() for x in pair])

    def step(state: Column, span: Column) -> Column:
        start = F.greatest(span["start"], state["at"])
        gap = F.substring(F.col("text"), state["at"] + 1, start - state["at"])
        fresh = span["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(state["out"], gap, labels[span["kind"]])).otherwise(state["out"]).alias("out"))

    clean = F.aggregate(every, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                        lambda state: F.concat(state["out"], F.substring(F.col("text"), state["at"] + 1, F.char_length("text"))))
    text = F.when(F.size(every) > 0, clean).otherwise(F.col("text")).alias("text")
    return located.select(*[text if c == "text" else F.col(f"`given {others.index(c)}`").alias(c) for c in documents.columns])


def spans_text(*kinds: str) -> Column:
    """All spans of the given kinds as kind:start:end, comma-joined, by kind and then start."""
    return F.array_join(F.concat(*[F.transform(kind, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
                                   for kind in kinds]), ",")


def document_personal_data(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, counts by kind, a digest of the base spans, and all spans."""
    kinds = ["email", "ip", "card", "phone"]
    found = personal_data(documents.select("doc_id", "text"))
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in kinds],
                        F.sha2(spans_text(*kinds), 256).alias("base_sha256"), spans_text(*kinds, "term").alias("spans"))
