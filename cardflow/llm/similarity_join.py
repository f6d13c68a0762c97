"""Exact similarity join of documents on their five-word shingles.

Two documents link when their shingle sets have a Jaccard similarity of at least 0.75.
The join finds every link that joins two groups, without ever listing all pairs of a group:

1. One scan sends a part of each set to its shingles' index lists: enough that linked sets
   must meet in several lists. Sets that meet others too rarely have no partner and leave.
2. The few sets left are read whole. Their shingles are ordered rarest first, and only the
   first ones are indexed. A list is kept in blocks by set size, so that a set skips blocks
   whose sets are too small or too large, and skips entries whose position in the order
   leaves too few shingles to share.
3. Every list is first answered for one set, its hub. A set close to a hub takes the hub's
   answers over: what already hangs together isn't compared again, and what is far from the
   hub cannot be near the set, as Jaccard distance obeys the triangle inequality. Only
   entries that neither rule settles are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.operators.components import components
from cardflow.llm.shingles import ShingleHasher, scramble, slices
from cardflow.operators.lineage import cut
from cardflow.operators.joins import sized_broadcast

SIGNAL_SCHEMA = "token long, set_key long, doc struct<doc_id: long, n: int, known: int>"
SET_SCHEMA = "set_key long, n int, tokens array<long>"


def least_shared(n):
    """Shingles that a set of ``n`` shares at least with any linked set: 75 % of its own."""
    return (3 * n + 3) // 4


def meetings(n):
    """Lists in which two linked sets meet at least, when the smaller one has ``n`` shingles."""
    return np.maximum(1, n // 10)


def set_keys(sets: list[np.ndarray], doc_ids: np.ndarray) -> np.ndarray:
    """A 64-bit key for each set; equal sets have equal keys, empty ones each their own."""
    keys = np.array([int(s.sum(dtype=np.uint64)) ^ len(s) for s in sets], dtype=np.uint64)
    empty = np.array([len(s) == 0 for s in sets], dtype=bool)
    return scramble(np.where(empty, scramble(doc_ids.astype(np.uint64)), keys))


def _signals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document, and one for each shingle that may be shared with other batches."""
    hasher = ShingleHasher()
    fields = [pa.field("doc_id", pa.int64()), pa.field("n", pa.int32()), pa.field("known", pa.int32())]
    for whole in batches:
        for batch in slices(whole, "text"):
            ids = batch.column("doc_id")
            sets = hasher.sets(batch.column("text"))
            plain_ids = ids.fill_null(-1).to_numpy(zero_copy_only=False)
            keys = set_keys(sets, plain_ids)
            n = np.array([len(s) for s in sets], dtype=np.int64)
            _, first = np.unique(keys, return_index=True)
            first = np.sort(first)
            parts = [sets[i][:n[i] - least_shared(n[i]) + meetings(n[i])] for i in first if n[i]]
            owner = np.repeat([i for i in first if n[i]], [len(p) for p in parts]).astype(np.int64)
            tokens = np.concatenate([*parts, np.zeros(0, dtype=np.uint64)])
            # A shingle of several sets in this batch is known to be shared: one row tells the other batches.
            values, place, times = np.unique(tokens, return_inverse=True, return_counts=True)
            shared = times[place] > 1
            known = np.bincount(owner[shared], minlength=len(sets))
            repeated = values[times > 1]
            spread = scramble(keys + np.arange(len(keys), dtype=np.uint64))
            copies = np.ones(len(sets), dtype=bool)
            copies[first] = False
            doc = pa.StructArray.from_arrays(
                [ids, pa.array(n.astype(np.int32)), pa.array(known.astype(np.int32), mask=copies)], fields=fields)
            lone = ~shared
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([spread, tokens[lone], repeated]).view(np.int64)),
                pa.array(np.concatenate([keys, keys[owner[lone]], np.zeros(len(repeated), np.uint64)]).view(np.int64)),
                pa.concat_arrays([doc, pa.nulls(int(lone.sum()) + len(repeated), doc.type)]),
            ], names=["token", "set_key", "doc"])


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = ShingleHasher()
    for whole in batches:
        for batch in slices(whole, "text"):
            sets = hasher.sets(batch.column("text"))
            keys = set_keys(sets, batch.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False))
            ends = np.cumsum([0] + [len(s) for s in sets]).astype(np.int32)
            tokens = pa.array(np.concatenate([*sets, np.zeros(0, dtype=np.uint64)]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(np.diff(ends)), pa.ListArray.from_arrays(pa.array(ends), tokens)],
                names=["set_key", "n", "tokens"])


def _sets_with_company(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every document with its set's key and size, and the sets that may have a partner."""
    tokens = Window.partitionBy("token")
    signals = cut(docs.mapInArrow(_signals, SIGNAL_SCHEMA)
                  .withColumns({"low": F.min("set_key").over(tokens), "high": F.max("set_key").over(tokens)})
                  .where("doc is not null or (low < high and set_key <> 0)").select("set_key", "doc"))
    least = F.expr("greatest(1, ((3 * n + 3) div 4) div 10)")
    company = (signals.groupBy("set_key")
               .agg(F.max("doc.n").alias("n"), F.min("doc.doc_id").alias("doc_id"), F.count("doc.known").alias("times"),
                    (F.coalesce(F.sum("doc.known"), F.lit(0)) + F.count_if(F.col("doc").isNull())).alias("met"))
               .where((F.col("n") > 0) & (F.col("met") >= least * F.col("times"))).select("set_key", "doc_id"))
    return signals.where("doc is not null").select("doc.doc_id", "doc.n", "set_key"), cut(company)


def _index(sets: DataFrame) -> DataFrame:
    """Index entries (token, set_key, n, lone, place, block): the rarest shingles of each set, without lone ones."""
    entries = sets.select("set_key", "n", F.explode("tokens").alias("token"))
    spread = entries.groupBy("token").agg(F.count("*").alias("times")).where("times > 1")
    ordered = (entries.join(spread, "token").groupBy("set_key", "n")
               .agg(F.sort_array(F.collect_list(F.struct("times", "token"))).alias("shared"))
               .withColumn("lone", F.col("n") - F.size("shared"))
               .withColumn("indexed", F.expr("n - (3 * n + 3) div 4 + 1 - lone")).where("indexed > 0"))
    return (ordered.select("set_key", "n", "lone", F.posexplode(F.slice("shared", 1, F.col("indexed"))))
            .select("set_key", "n", "lone", F.col("col.token").alias("token"), (F.col("lone") + F.col("pos")).alias("place"),
                    F.floor(F.log("n") / F.log(F.lit(4 / 3))).cast("int").alias("block")))


def _can_share(n: Column, apart: Column, other_n: Column, other_apart: Column) -> Column:
    """Whether two sets can still be 75 % alike when that many shingles of each aren't shared."""
    return F.least(n - apart, other_n - other_apart) * 7 >= (n + other_n) * 3


def _measured(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) with the exact Jaccard distance of their sets."""
    a = sets.select(F.col("set_key").alias("a"), F.col("tokens").alias("of_a"))
    b = sets.select(F.col("set_key").alias("b"), F.col("tokens").alias("of_b"))
    both = (pairs.join(b, "b").join(a, "a")
            .withColumn("common", F.size(F.array_intersect("of_a", "of_b")))
            .withColumn("total", F.size("of_a") + F.size("of_b") - F.col("common")))
    return both.select("a", "b", (F.col("common") * 100 >= F.col("total") * 75).alias("linked"),
                       (1 - F.col("common") / F.col("total")).alias("distance"))


def _ask_hub(index: DataFrame, sets: DataFrame, choice: Column) -> DataFrame:
    """Compare every entry with its list's hub, the entry with the smallest ``choice``, unless already grouped."""
    hubs = index.groupBy("token").agg(F.min(F.struct(choice.alias("rank"), "set_key", "n", "lone", "label")).alias("hub"))
    pairs = (index.join(hubs, "token").where(F.col("label") != F.col("hub.label"))
             .where(_can_share(F.col("n"), F.col("lone"), F.col("hub.n"), F.col("hub.lone")))
             .select(F.col("hub.set_key").alias("a"), F.col("set_key").alias("b")).distinct())
    return cut(_measured(pairs, sets))


def _open_lists(index: DataFrame, links: DataFrame) -> DataFrame:
    """Entries of the lists whose sets don't all hang together yet, with their groups' labels."""
    groups = components(links).withColumnRenamed("node", "set_key")
    grouped = (index.drop("label").join(groups, "set_key", "left")
               .withColumn("label", F.coalesce("label", "set_key")))
    still_open = (grouped.groupBy("token").agg(F.min("label").alias("low"), F.max("label").alias("high"))
                  .where("low < high").select("token"))
    return cut(grouped.join(still_open, "token"))


def _links(sets: DataFrame) -> DataFrame:
    """Enough links (a, b) between sets to join all that hang together."""
    index = cut(_index(sets).withColumn("label", F.col("set_key")))
    # The set with the fewest shingles of its own is closest to most others of its kind.
    central = _ask_hub(index, sets, F.col("lone"))
    links = central.where("linked").select("a", "b")
    index = _open_lists(index, links)
    # Then each list asks another member, so that a set meets many members of a large group.
    links = links.union(_ask_hub(index, sets, F.xxhash64("token", "set_key")).where("linked").select("a", "b"))
    nearest = central.groupBy("b").agg(F.min(F.struct("a", "distance")).alias("hub")).withColumnRenamed("b", "set_key")
    left = cut(_open_lists(index, links).join(nearest, "set_key", "left")
               .withColumn("hub", F.coalesce("hub", F.struct(F.col("set_key").alias("a"), F.lit(0.0).alias("distance")))))
    right = (left.withColumn("block", F.explode(F.array("block", F.col("block") - 1)))
             .select("token", "block", *[F.col(c).alias(f"other_{c}") 
                                        for c in ("set_key", "n", "place", "label", "hub")]))
    near_enough = ((F.col("hub.a") != F.col("other_hub.a"))
                   | (F.abs(F.col("hub.distance") - F.col("other_hub.distance")) <= 0.25 + 1e-9))
    # Where two sets meet first, what lies before in either isn't shared; later meetings leave less room.
    unsettled = (left.join(right, ["token", "block"]).where((F.col("label") != F.col("other_label")) & near_enough)
                 .where(_can_share(F.col("n"), F.col("place"), F.col("other_n"), F.col("other_place")))
                 .select(F.least("set_key", "other_set_key").alias("a"), F.greatest("set_key", "other_set_key").alias("b"))
                 .distinct())
    return links.union(_measured(unsettled, sets).where("linked").select("a", "b"))


def similar_groups(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and set_key.

    ``component_id`` is the smallest doc_id that a document reaches over links, itself
    included. Documents without words have no shingles and link with nothing. Null texts
    count as empty, repeated rows stay, and a row without doc_id can link but never names a
    group unless nothing else in the group has an id. ``set_key`` is equal for documents
    with equal shingle sets. Other columns are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    every, company = _sets_with_company(docs)
    wanted = sized_broadcast(company.select(F.coalesce("doc_id", F.lit(-1)).alias("id")).distinct(), 1_000_000)
    sets = cut(docs.join(wanted, F.coalesce(docs.doc_id, F.lit(-1)) == F.col("id"), "left_semi")
               .mapInArrow(_whole_sets, SET_SCHEMA).join(company.select("set_key"), "set_key", "left_semi")
               .dropDuplicates(["set_key"]))
    groups = components(_links(sets)).withColumnRenamed("node", "set_key")
    classes = every.groupBy("set_key").agg(F.min("doc_id").alias("smallest")).join(groups, "set_key", "left")
    grouped = classes.where("label is not null")
    named = grouped.groupBy("label").agg(F.min("smallest").alias("component_id"))
    joined = (classes.join(named, "label", "left")
              .select("set_key", F.coalesce("component_id", "smallest").alias("component_id")))
    return (every.join(joined, "set_key", "left")
            .select("doc_id", F.col("n").cast("long").alias("n_shingles"), "component_id", "set_key"))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents without near copies: of each group only the row with the smallest doc_id stays.

    Where ids repeat within a group, one row stays. Rows that link with nothing, empty ones
    among them, all stay, unless they repeat an id and a text.
    """
    groups = similar_groups(documents)
    leaders = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    repeated = documents.groupBy("doc_id").count().where("count > 1").select("doc_id")
    ids = sized_broadcast(leaders.select(F.col("doc_id").alias("leader")), 1_000_000)
    kept = documents.join(ids, documents["doc_id"].eqNullSafe(F.col("leader")), "left_semi")
    if repeated.isEmpty():
        return kept
    return kept.dropDuplicates(["doc_id", "text"])
