"""Toxicity scores from a subword-bag classifier trained with numpy.

A text is the bag of its character n-grams: three, four and five UTF-8 bytes of a word, with the
gap before or after it as a mark. Each n-gram has a vector, the text is their average, and a
linear softmax tells toxic from clean. Vectors and softmax are trained together. A misspelling
or an unseen form of a word still shares most of its n-grams, and so its vectors.

As softmax and average are both linear, the trained vectors fold into one number per n-gram,
and scoring a text is a sum of table look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm.shingles import slices, text_buffer
from cardflow.operators.joins import sized_broadcast
from cardflow.operators.lineage import cut

SIZES = (3, 4, 5)
BUCKET_BITS = 18
DIMENSIONS = 8
MAX_TOXIC, MAX_CLEAN = 1500, 3000  # labelled texts of each class used for training
LEAST_CHI_SQUARE = 15.0  # n-grams that tell the classes apart so clearly get a vector
STEPS, RATE, DECAY, SCALE = 250, 0.03, 1e-5, 300.0
BYTES_PER_STEP = 1 << 18  # text scored at once; a task needs some 60 times as much memory


def _ngrams(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: the bucket at each position, and whether an n-gram of one word starts there."""
    gap = (data < 48) | ((data > 57) & (data < 97)) | ((data > 122) & (data < 128))
    letters = np.where(gap, 32, data).astype(np.uint64)
    gaps = np.concatenate([[0], np.cumsum(gap, dtype=np.int32)])
    for size in SIZES:
        count = len(data) - size + 1
        if count <= 0:
            continue
        value = np.zeros(count, dtype=np.uint64)
        for i in range(size):
            value |= letters[i:count + i] << np.uint64(8 * i)
        bucket = (value * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)
        inner_free = gaps[size - 1:size - 1 + count] == gaps[1:1 + count]
        yield bucket.astype(np.int64), inner_free


def _lower(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.fill_null(texts, ""))


def score_texts(texts: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    """Probability of toxicity for each text. Long texts are summed piece by piece."""
    data, offsets = text_buffer(_lower(texts))
    total, count = np.zeros(len(texts)), np.zeros(len(texts))
    overlap = max(SIZES) - 1
    for first in range(0, len(data), BYTES_PER_STEP):
        part = data[first:first + BYTES_PER_STEP + overlap]
        low = int(np.searchsorted(offsets, first, side="right")) - 1
        high = int(np.searchsorted(offsets, first + BYTES_PER_STEP, side="left"))
        edges = np.clip(offsets[low:high + 1] - first, 0, BYTES_PER_STEP)
        for size, (bucket, valid) in zip(SIZES, _ngrams(part)):
            sums = np.concatenate([[0.0], np.cumsum(np.where(valid, weights[bucket], 0.0))])
            counts = np.concatenate([[0], np.cumsum(valid)])
            # An n-gram belongs to the text in which it starts, if it ends there too.
            ends = np.minimum(edges[1:], np.maximum(offsets[low + 1:high + 1] - first - size + 1, edges[:-1]))
            start, end = np.minimum(edges[:-1], len(bucket)), np.minimum(ends, len(bucket))
            total[low:high] += sums[end] - sums[start]
            count[low:high] += counts[end] - counts[start]
    return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + bias, -30, 30)))


def _bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram buckets of a lower-cased text and the share of each; long texts are read piece by piece."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    buckets, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for first in range(0, len(data), BYTES_PER_STEP):
        for bucket, valid in _ngrams(data[first:first + BYTES_PER_STEP + max(SIZES) - 1]):
            found = np.unique(bucket[:BYTES_PER_STEP][valid[:BYTES_PER_STEP]], return_counts=True)
            buckets.append(found[0])
            times.append(found[1])
    values, place = np.unique(np.concatenate(buckets), return_inverse=True)
    counts = np.bincount(place, np.concatenate(times), len(values))
    return values, counts / max(1, counts.sum())


def _telling_ngrams(present: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The n-gram buckets whose presence depends most clearly on the label (chi-square test).

    ``present`` counts the clean and the toxic texts that hold each bucket, ``size`` all of them.
    """
    both, total = present.sum(axis=0), max(1, size.sum())
    expected = both * size[:, None] / total
    spread = expected * (1 - both / total)
    score = ((present - expected) ** 2 / np.maximum(spread, 1e-9)).sum(axis=0)
    return np.flatnonzero(score >= LEAST_CHI_SQUARE)


def _only(telling: np.ndarray, bag: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    _, place, at = np.intersect1d(telling, bag[0], assume_unique=True, return_indices=True)
    return place, bag[1][at]


def fit(texts: list[str], toxic: np.ndarray, toxic_share: float) -> tuple[np.ndarray, float]:
    """Train on a short list of texts at hand; ``train`` does the same for tables."""
    bags = [_bag(text) for text in _lower(pa.array(texts, pa.string())).to_pylist()]
    present = np.zeros((2, 1 << BUCKET_BITS))
    for (buckets, _), label in zip(bags, toxic):
        present[label, buckets] += 1
    telling = _telling_ngrams(present, np.bincount(toxic, minlength=2))
    kept = [_only(telling, bag) for bag in bags]
    return _learnt(telling, np.repeat(np.arange(len(kept)), [len(place) for place, _ in kept]),
                   np.concatenate([np.zeros(0, np.int64), *[place for place, _ in kept]]),
                   np.concatenate([np.zeros(0), *[share for _, share in kept]]), toxic, toxic_share)


def _learnt(telling: np.ndarray, owner: np.ndarray, place: np.ndarray, share: np.ndarray, toxic: np.ndarray,
            toxic_share: float, seed: int = 7) -> tuple[np.ndarray, float]:
    """Train on bags of telling n-grams and return (weight of each n-gram bucket, bias).

    Text ``owner[i]`` holds the n-gram ``telling[place[i]]`` with the weight ``share[i]``.

    Only n-grams that tell the classes apart get a vector; all others stay zero, so that chance
    companions of toxic words aren't learnt. ``toxic_share`` is the share of toxic texts among all
    labelled ones; the bias is set for it, as the training texts hold more toxic ones.
    """
    share = share * SCALE

    def summed(to: np.ndarray, count: int, values: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Weighted sums of ``values[at]`` by ``to``; one dimension at a time, which takes little memory."""
        return np.stack([np.bincount(to, share * column[at], count) for column in values.T], axis=1)

    random = np.random.default_rng(seed)
    weights = [random.normal(0, 0.1, (len(telling), DIMENSIONS)), random.normal(0, 0.5, (DIMENSIONS, 2)), np.zeros(2)]
    speed, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    target = np.eye(2)[toxic]
    for step in range(1, STEPS + 1 if len(toxic) else 1):
        vectors, softmax, bias = weights
        hidden = summed(owner, len(toxic), vectors, place)
        logits = hidden @ softmax + bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (odds / odds.sum(axis=1, keepdims=True) - target) / len(toxic)
        pull = summed(place, len(telling), error @ softmax.T, owner)
        slopes = [pull + DECAY * vectors, hidden.T @ error + DECAY * softmax, error.sum(axis=0)]
        for i, slope in enumerate(slopes):  # Adam
            speed[i] = 0.9 * speed[i] + 0.1 * slope
            square[i] = 0.99 * square[i] + 0.01 * slope ** 2
            weights[i] = weights[i] - RATE * speed[i] / (1 - 0.9 ** step) / (np.sqrt(square[i] / (1 - 0.99 ** step)) + 1e-8)
    vectors, softmax, bias = weights
    seen = np.clip(toxic.mean() if len(toxic) else 0.5, 1e-3, 1 - 1e-3)
    real = np.clip(toxic_share, 1e-3, 1 - 1e-3)
    prior = np.log(real / (1 - real)) - np.log(seen / (1 - seen))
    table = np.zeros(1 << BUCKET_BITS)
    table[telling] = vectors @ (softmax[:, 1] - softmax[:, 0]) * SCALE
    return table, float(bias[1] - bias[0] + prior)


def is_held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            bags = [_bag(text) for text in _lower(batch.column("text")).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("name"), batch.column("toxic"), pa.array([b for b, _ in bags], pa.list_(pa.int64())),
                 pa.array([s for _, s in bags], pa.list_(pa.float64()))], names=["name", "toxic", "buckets", "shares"])


def train(documents: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Fit the classifier on at most ``MAX_TOXIC`` and ``MAX_CLEAN`` labelled texts, chosen by a hash of doc_id.

    Texts become bags of n-grams where they lie. Only counts by n-gram, and the telling n-grams
    of each text, reach the driver, however long the texts are. Of repeated ids one text is used.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~is_held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    counts = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    order = F.xxhash64("doc_id")
    chosen = (known.where("toxic = 1").orderBy(order).limit(MAX_TOXIC)
              .union(known.where("toxic = 0").orderBy(order).limit(MAX_CLEAN)))
    sample = (documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
              .join(sized_broadcast(chosen), "doc_id").groupBy(F.col("doc_id").cast("string").alias("name"), "toxic")
              .agg(F.min("text").alias("text")))
    bags = cut(sample.mapInArrow(_bags, "name string, toxic int, buckets array<long>, shares array<double>"))
    size = np.zeros(2)
    for row in bags.groupBy("toxic").count().collect():
        size[row["toxic"]] = row["count"]
    holding = (bags.select("toxic", F.explode("buckets").alias("bucket")).groupBy("bucket")
               .agg(F.count_if(F.col("toxic") == 0).alias("clean"), F.count_if(F.col("toxic") == 1).alias("toxic")).toArrow())
    present = np.zeros((2, 1 << BUCKET_BITS))
    present[:, holding["bucket"].to_numpy()] = holding["clean"].to_numpy(), holding["toxic"].to_numpy()
    telling = _telling_ngrams(present, size)

    def telling_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [_only(telling, (np.array(b, np.int64), np.array(s)))
                    for b, s in zip(batch.column("buckets").to_pylist(), batch.column("shares").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("name"), batch.column("toxic"), pa.array([p for p, _ in kept], pa.list_(pa.int64())),
                 pa.array([s for _, s in kept], pa.list_(pa.float64()))], names=["name", "toxic", "buckets", "shares"])

    rows = bags.mapInArrow(telling_only, bags.schema).toArrow().sort_by("name")
    places, shares = rows["buckets"].combine_chunks(), rows["shares"].combine_chunks()
    owner = np.repeat(np.arange(len(rows)), places.value_lengths().to_numpy(zero_copy_only=False))
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return _learnt(telling, owner, places.flatten().to_numpy(), shares.flatten().to_numpy(),
                   rows["toxic"].to_numpy().astype(np.int64), share)


def toxicity(text: Column, model: tuple[np.ndarray, float]) -> Column:
    """Score from 0 to 1 of each whole text; null and empty texts get the score of a text without words."""
    weights, bias = model

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(texts, weights, bias))

    return score(text.cast("string"))


def document_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted (1 from a score of 0.5 on).

    Repeated rows stay. Labels of other values than 0 and 1 are ignored; without any labels
    every text scores 0.5 or less. Columns other than doc_id and text don't matter.
    """
    model = train(documents, labels)
    scored = documents.select("doc_id", toxicity(F.col("text"), model).alias("score"))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
