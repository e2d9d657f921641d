"""Selecting documents by a graded quality model.

A cumulative-link regression: one weight per hashed text feature, shared by
all grades, and ordered thresholds between the grades. It gives the expected
grade of a text and the chance that it reaches a grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm._text import by_bytes, hash_words, id_and_text, saved, split_words

FEATURE_BITS = 20
# Extracting features takes about fifty times the memory of their texts.
TEXT_AT_ONCE = 4 << 20


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each text, once each, and where each text starts among them.

    Features are the words without the signs around them, their first five and
    seven letters (stems), the signs by themselves, words in capitals, and
    words that stand twice or three times in a row.
    """
    words = split_words(texts)
    vocabulary = words.vocabulary
    bare = pc.replace_substring_regex(vocabulary, r"^[[:punct:]]+|[[:punct:]]+$", "")
    signs = pc.replace_substring_regex(vocabulary, r"[^[:punct:]]+", "_")
    capitals = pc.match_substring_regex(vocabulary, r"[A-Z]{2}").to_numpy(zero_copy_only=False)
    size = np.uint64(1 << FEATURE_BITS)
    bare = pc.utf8_lower(bare)
    kinds = [bare, signs, pc.utf8_slice_codeunits(bare, 0, 5), pc.utf8_slice_codeunits(bare, 0, 7)]
    hashed = [hash_words(kind, seed) % size for seed, kind in enumerate(kinds)]
    owners, codes = words.owners(), words.codes
    repeated = np.flatnonzero((codes[1:] == codes[:-1]) & (owners[1:] == owners[:-1]))
    thrice = repeated[1:][np.diff(repeated) == 1]
    upper = np.flatnonzero(capitals[codes])
    owner = np.concatenate([np.tile(owners, len(kinds)), owners[repeated], owners[thrice], owners[upper]])
    value = np.concatenate([*(h[codes] for h in hashed), np.full(len(repeated), 0, np.uint64), np.full(len(thrice), 2, np.uint64), np.full(len(upper), 1, np.uint64)])
    both = np.unique(owner.astype(np.uint64) * size + value)
    starts = np.searchsorted(both, np.arange(len(texts) + 1, dtype=np.uint64) * size)
    return (both % size).astype(np.int64), starts


class GradeModel(NamedTuple):
    """Weights by feature and ascending thresholds; grade g is passed with chance 1 - F(threshold[g] - score)."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Per text, the chance of a grade above 0, above 1, and so on."""
        sums = np.concatenate([[0.0], np.cumsum(self.weights[features])])
        scores = (sums[starts[1:]] - sums[starts[:-1]])
        return _sigmoid(scores[:, None] - self.thresholds[None, :])


def _telling(graded: DataFrame, mean: float, spread: float, max_features: int, min_deviation: float) -> tuple[np.ndarray, np.ndarray]:
    """Features whose texts have another mean grade than all, and by how many standard errors."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, off = np.zeros(1 << FEATURE_BITS, np.int64), np.zeros(1 << FEATURE_BITS)
        for batch in by_bytes(batches, TEXT_AT_ONCE):
            features, starts = text_features(batch["text"])
            texts += np.bincount(features, minlength=len(texts))
            off += np.bincount(features, np.repeat(batch["grade"].to_numpy() - mean, np.diff(starts)), len(texts))
        seen = np.flatnonzero(texts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(texts[seen]), pa.array(off[seen])], ["feature", "texts", "off"])

    sums = graded.mapInArrow(add_up, "feature long, texts long, off double").groupBy("feature").agg(F.sum("texts").alias("texts"), F.sum("off").alias("off"))
    scored = sums.select("feature", (F.abs("off") / F.sqrt("texts") / spread).alias("deviation")).where(F.col("deviation") >= min_deviation)
    found = scored.orderBy(F.desc("deviation"), "feature").limit(max_features).toPandas()
    return found["feature"].to_numpy(np.int64), found["deviation"].to_numpy(float)


def fit_grades(rated: DataFrame, max_features: int = 1000, min_deviation: float = 4.0, ridge: float = 1.0) -> GradeModel:
    """Fit ``text`` and ``grade`` (0, 1, ...) of rated documents, such as those of ``rated_documents``.

    The driver gets the few features with a weight and which text has which, not
    the texts. A feature gets a weight only if the mean
    grade of the texts that have it lies ``min_deviation`` standard errors off
    the overall mean, up to ``max_features`` of them; the many others would
    only name single documents. Rows without a grade are left out. Without any
    rated row every text passes with even chances.
    """
    rated = rated.where(F.col("grade").isNotNull())
    graded = saved(rated.select("grade", F.coalesce("text", F.lit("")).alias("text")), "rated")
    mean, spread = graded.agg(F.avg("grade"), F.stddev_pop("grade")).first()
    if mean is None:
        return GradeModel(np.zeros(1 << FEATURE_BITS), np.zeros(1))
    telling, deviation = _telling(graded, mean, max(spread, 1e-9), max_features, min_deviation)
    place = np.full(1 << FEATURE_BITS, -1)
    place[telling] = np.arange(len(telling))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, TEXT_AT_ONCE):
            features, starts = text_features(batch["text"])
            at = place[features]
            ends = np.concatenate([[0], np.cumsum(at >= 0)])[starts]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(at[at >= 0], pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["grade"], lists], ["grade", "features"])

    sample = graded.mapInArrow(extract, "grade int, features array<int>").toArrow().combine_chunks()
    grades, lists = sample["grade"].to_numpy(), sample["features"].combine_chunks()
    rows = np.zeros((len(grades), len(telling)), np.float32)
    # Features that tell more are larger, so the ridge holds them back less.
    size = (deviation / 10) ** 2
    found = lists.flatten().to_numpy()
    rows[pc.list_parent_indices(lists).to_numpy(), found] = size[found]
    own, thresholds = _solve(rows, grades, ridge)
    weights = np.zeros(1 << FEATURE_BITS)
    weights[telling] = own * size
    return GradeModel(weights, thresholds)


def _solve(rows: np.ndarray, grades: np.ndarray, ridge: float) -> tuple[np.ndarray, np.ndarray]:
    """Newton's method for the log loss of all cumulative chances, which share their weights."""
    levels = max(int(grades.max()), 1)
    above = grades[:, None] > np.arange(levels)[None, :]
    passed = np.clip(above.mean(axis=0), 1e-3, 1 - 1e-3)
    weights, thresholds = np.zeros(rows.shape[1]), np.log((1 - passed) / passed)
    # A weak pull on the thresholds keeps them finite when nobody misses a grade.
    pull = np.diag(np.concatenate([np.full(len(weights), ridge), np.full(levels, 1e-3)]))
    # The examples stay in single precision, as a wider copy would double their memory.
    for _ in range(25):
        chance = _sigmoid((rows @ weights.astype(np.float32))[:, None] - thresholds[None, :])
        error, spread = chance - above, chance * (1 - chance)
        slope = np.concatenate([rows.T @ error.sum(axis=1, dtype=np.float32), -error.sum(axis=0)])
        cross = -(rows.T @ spread.astype(np.float32))
        shared = rows.T @ (rows * spread.sum(axis=1, dtype=np.float32)[:, None])
        curve = np.block([[shared, cross], [cross.T, np.diag(spread.sum(axis=0))]]) + pull
        step = np.linalg.solve(curve, slope + pull @ np.concatenate([weights, thresholds]))
        step *= min(1.0, 5.0 / max(np.abs(step).max(), 1e-9))
        weights, thresholds = weights - step[: len(weights)], thresholds - step[len(weights) :]
        if np.abs(step).max() < 1e-4:
            break
    return weights, np.maximum.accumulate(thresholds)


def score_grades(docs: DataFrame, model: GradeModel) -> DataFrame:
    """``doc_id``, ``expected_grade`` and ``top_chance`` (of the highest grade) of every row.

    A null text counts as empty and gets the chances of a text without
    features. Repeated rows are scored one by one; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, TEXT_AT_ONCE):
            tails = shared.value.tails(*text_features(batch["text"]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(tails.sum(axis=1)), pa.array(tails[:, -1])], ["doc_id", "expected_grade", "top_chance"])

    return id_and_text(docs).mapInArrow(score, "doc_id long, expected_grade double, top_chance double")


def rated_documents(docs: DataFrame, labels: DataFrame, sample_docs: int = 20_000) -> DataFrame:
    """``text`` and ``grade`` of about ``sample_docs`` labelled documents, or of all if there are fewer.

    Good quality is one point, and not being toxic another; of several labels
    of a document the lowest grade counts. Labels are chosen by a hash of
    ``doc_id`` before they meet the documents, so no more than the sample is
    broadcast, and the texts stay where they are.
    """
    grade = F.col("quality").cast("int") + (1 - F.col("toxic").cast("int"))
    grades = labels.groupBy("doc_id").agg(F.min(grade).alias("grade")).where("doc_id IS NOT NULL AND grade IS NOT NULL")
    share = min(1.0, sample_docs / max(grades.count(), 1))
    chosen = grades.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "grade")


def grade_documents(docs: DataFrame, labels: DataFrame, min_chance: float = 0.5) -> DataFrame:
    """Scores of all ``docs`` by a model fitted on the labelled ones, and whether to keep each."""
    model = fit_grades(rated_documents(docs, labels))
    return score_grades(docs, model).withColumn("keep", F.col("top_chance") >= min_chance)


def keep_good(docs: DataFrame, model: GradeModel, min_chance: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all columns, that reach the top grade with ``min_chance``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, TEXT_AT_ONCE):
            tails = shared.value.tails(*text_features(pc.fill_null(batch["text"], "")))
            yield batch.filter(pa.array(tails[:, -1] >= min_chance))

    return docs.mapInArrow(keep, docs.schema)


def run_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade, chance of the top grade and selection of the ``documents`` table."""
    return grade_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
