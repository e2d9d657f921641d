"""Finding benchmark items inside training documents."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm._text import Words, by_bytes, hash_words, id_and_text, mix, shingles, split_words

RUN = 5
# Fingerprints of 64 bits in four blocks: within a distance of 11, one block
# differs in at most two bits.
RADIUS = 11
BLOCKS = 4
_FLIPS = np.array([0] + [1 << i for i in range(16)] + [1 << i | 1 << j for i in range(16) for j in range(i)], np.uint64)
# Items of one broadcast; larger benchmarks are searched in several passes.
ITEMS_AT_ONCE = 20_000


def _spoken(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes without case and outer punctuation, and where each text starts."""
    words: Words = split_words(texts)
    bare = pc.utf8_lower(pc.replace_substring_regex(words.vocabulary, r"^[[:punct:]]+|[[:punct:]]+$", ""))
    keep = pc.not_equal(bare, "").to_numpy(zero_copy_only=False)[words.codes]
    return hash_words(bare)[words.codes[keep]], np.concatenate([[0], np.cumsum(keep)])[words.starts]


def simhash(hashes: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of windows of words: each bit is the majority of the words' bits."""
    out = np.zeros(len(begins), np.uint64)
    for part in np.array_split(np.arange(len(begins)), max(1, int(lengths.sum()) // 500_000)):
        size = lengths[part]
        first = np.cumsum(size) - size
        at = np.repeat(begins[part] - first, size) + np.arange(size.sum())
        bits = np.unpackbits(mix(hashes[at]).view(np.uint8).reshape(-1, 8), axis=1)
        ones = np.add.reduceat(bits, first, axis=0, dtype=np.int32) if len(part) else np.zeros((0, 64))
        out[part] = np.packbits(2 * ones > size[:, None], axis=1).view(np.uint64).ravel()
    return out


class Benchmark(NamedTuple):
    """Items of a benchmark, indexed by run of words and by fingerprint block."""

    ids: list
    lengths: np.ndarray
    fingerprints: np.ndarray
    run_keys: np.ndarray
    run_items: np.ndarray
    run_offsets: np.ndarray
    blocks: list[tuple[np.ndarray, np.ndarray]]
    weights: dict[int, float]
    rare: float
    counts: list[Counter]

    @classmethod
    def build(cls, ids: list, texts: list[str], total: int | None = None, spread: dict[int, int] | None = None) -> Benchmark:
        """Index items that may be part of a benchmark of ``total`` ones.

        ``spread`` has the number of items of the whole benchmark with each run
        that more than one has.
        """
        hashes, starts = _spoken(pa.array(texts, pa.string()))
        lengths = np.diff(starts)
        runs, first = shingles(hashes, starts, RUN)
        owner = np.repeat(np.arange(len(ids)), np.diff(first))
        order = np.argsort(runs, kind="stable")
        prints = simhash(hashes, starts[:-1], lengths)
        blocks = []
        for k in range(BLOCKS):
            values = (prints >> np.uint64(16 * k)) & np.uint64(0xFFFF)
            by_value = np.argsort(values, kind="stable")
            blocks.append((values[by_value], by_value))
        counts = [Counter(runs[a:b].tolist()) for a, b in zip(first[:-1], first[1:], strict=True)]
        total = total or len(ids)
        spread = Counter(run for c in counts for run in c) if spread is None else spread
        weights = {run: 1 + math.log(total / n) for run, n in spread.items() if n > 1}
        offsets = np.arange(len(runs)) - first[owner]
        return cls(ids, lengths, prints, runs[order], owner[order], offsets[order], blocks, weights, 1 + math.log(max(total, 1)), counts)

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of fingerprint and item within the radius; none is missed."""
        pairs = []
        for k, (values, items) in enumerate(self.blocks):
            asked = (((prints >> np.uint64(16 * k)) & np.uint64(0xFFFF))[:, None] ^ _FLIPS).ravel()
            which, item = _matches(asked, values)
            pairs.append(np.stack([which // len(_FLIPS), items[item]]))
        which, item = np.unique(np.concatenate(pairs, axis=1), axis=1)
        near = np.bitwise_count(prints[which] ^ self.fingerprints[item]) <= RADIUS
        return which[near], item[near]

    def similarity(self, item: int, runs: Counter) -> float:
        """Weighted Jaccard similarity of an item and a window; runs that few items have weigh more."""
        own, weights, rare = self.counts[item], self.weights, self.rare
        common = sum(min(n, runs[run]) * weights.get(run, rare) for run, n in own.items() if run in runs)
        both = sum(n * weights.get(run, rare) for counts in (own, runs) for run, n in counts.items())
        return common / (both - common)


def _matches(asked: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of positions in ``asked`` and in the sorted ``keys`` with equal values."""
    low, high = np.searchsorted(keys, asked, "left"), np.searchsorted(keys, asked, "right")
    count = high - low
    which = np.repeat(np.arange(len(asked)), count)
    return which, np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[which]


def _search(index: Benchmark, texts: pa.Array, least: float) -> list[tuple[int, int, int, int, float]]:
    """Best window per text and item: text, item, first word, words, similarity."""
    hashes, starts = _spoken(texts)
    runs, first = shingles(hashes, starts, RUN)
    maybe = np.zeros(1 << 22, bool)
    maybe[index.run_keys >> np.uint64(42)] = True
    at = np.flatnonzero(maybe[runs >> np.uint64(42)])
    which, entry = _matches(runs[at], index.run_keys)
    # A window without any run of an item has similarity 0 to it, so item-sized
    # windows are laid only where a run is shared, aligned with its place in the item.
    text = np.searchsorted(first, at[which], "right") - 1
    words = np.diff(starts)[text]
    length = np.minimum(index.lengths[index.run_items[entry]], words)
    begin = np.clip(at[which] - first[text] - index.run_offsets[entry], 0, words - length)
    windows = np.unique(np.stack([text, begin, length]), axis=1)
    if not windows.size:
        return []
    text, begin, length = windows
    window, item = index.near(simhash(hashes, starts[text] + begin, length))
    best: dict[tuple[int, int], tuple[int, int, float]] = {}
    last, own = -1, Counter()
    for w, i in zip(window.tolist(), item.tolist(), strict=True):
        if w != last:
            a = first[text[w]] + begin[w]
            last, own = w, Counter(runs[a : a + max(length[w] - RUN + 1, 1)].tolist())
        score = index.similarity(i, own)
        key = (int(text[w]), i)
        if score >= least and score > best.get(key, (0, 0, 0.0))[2]:
            best[key] = (int(begin[w]), int(length[w]), score)
    return [(*key, *found) for key, found in best.items()]


def _spread(items: DataFrame) -> dict[int, int]:
    """In how many items each run occurs, for runs that more than one has."""

    def distinct_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            runs, first = shingles(*_spoken(batch["text"]), RUN)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(first))
            order = np.lexsort((runs, owner))
            runs, owner = runs[order], owner[order]
            new = np.ones(len(runs), bool)
            new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(runs[new].view(np.int64))], ["run"])

    counts = items.select("text").mapInArrow(distinct_runs, "run long").groupBy("run").count().where("count > 1").toPandas()
    return dict(zip(counts["run"].to_numpy(np.int64).view(np.uint64).tolist(), counts["count"].tolist(), strict=True))


def _indexes(benchmark: DataFrame) -> Iterator[Broadcast]:
    """Broadcast indexes of the items, at most about ``ITEMS_AT_ONCE`` in each."""
    items = benchmark.select("item_id", "text").where(F.col("text").rlike("[^\\s\\p{Punct}]")).distinct()
    total = items.count()
    passes = -(-total // ITEMS_AT_ONCE)
    spread = _spread(items) if passes > 1 else None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toPandas()
        if len(part):
            yield benchmark.sparkSession.sparkContext.broadcast(Benchmark.build(part["item_id"].tolist(), part["text"].tolist(), total, spread))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id``, ``first_word``, ``n_words`` and ``similarity`` of each contained item.

    A document contains an item if some window as long as the item has a
    weighted similarity of ``least`` or more to it, in runs of five words
    without case and outer punctuation. Items of fewer than five words must
    make up the whole document. Null or empty texts contain nothing, items
    without any word are contained in nothing. Repeated rows of ``docs`` give
    repeated rows; repeated items count once. Other columns are ignored.
    """
    schema = f"doc_id long, item_id {dict(benchmark.dtypes)['item_id']}, first_word long, n_words long, similarity double"
    found = [id_and_text(docs).mapInArrow(_searcher(index, least), schema) for index in _indexes(benchmark)]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """The rows of ``docs``, with all columns, that contain no item of ``benchmark``."""

    def leaver(index: Broadcast):
        def leave(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in by_bytes(batches):
                clean = np.ones(batch.num_rows, bool)
                clean[[row[0] for row in _search(index.value, pc.fill_null(batch["text"], ""), least)]] = False
                yield batch.filter(pa.array(clean))

        return leave

    for index in _indexes(benchmark):
        docs = docs.mapInArrow(leaver(index), docs.schema)
    return docs


def _searcher(index: Broadcast, least: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            rows = _search(index.value, batch["text"], least)
            if rows:
                text, item, begin, length, score = zip(*rows, strict=True)
                ids = pa.array([index.value.ids[i] for i in item])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(text)), ids, pa.array(begin, pa.int64()), pa.array(length, pa.int64()), pa.array(score, pa.float64())],
                    ["doc_id", "item_id", "first_word", "n_words", "similarity"],
                )

    return search


def run_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the ``documents`` table."""
    return find_benchmark_items(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
