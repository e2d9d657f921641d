"""Best documents for each query text, by impact-ordered intervals of posting lists."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm._text import Words, by_bytes, id_and_text, saved, split_words

# Items of one broadcast, and bytes of their text; larger sets take several passes.
ITEMS_AT_ONCE = 5_000
ITEM_BYTES_AT_ONCE = 32 << 20
# Documents and postings that share one set of posting lists.
DOCS_AT_ONCE = 4096
POSTINGS_AT_ONCE = 1_000_000
INTERVALS_AT_ONCE = 256

# Letters, digits and all of non-ASCII belong to terms; other bytes become spaces, A-Z small letters.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def split_terms(texts: pa.Array) -> Words:
    """Terms of each text: runs of letters, digits and non-ASCII characters, with A-Z lowered."""
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return split_words(texts)
    ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    plain = data.slice(int(ends[0]), int(ends[-1] - ends[0])).to_pybytes().translate(_TERM_BYTES)
    return split_words(pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(plain)))


class Best(NamedTuple):
    """The documents with the highest scores so far; equal scores by ascending id."""

    scores: np.ndarray
    ids: np.ndarray

    def with_more(self, scores: np.ndarray, ids: np.ndarray, k: int) -> Best:
        scores, ids = np.concatenate([self.scores, scores[scores > 0]]), np.concatenate([self.ids, ids[scores > 0]])
        first = np.lexsort((ids, -scores))[:k]
        return Best(scores[first], ids[first])


NOTHING = Best(np.zeros(0, np.int64), np.zeros(0, np.int64))


class Postings:
    """Posting lists of some documents, with a sparse table of range maxima over each.

    ``ids`` ascend; posting i says that document ``docs[i]`` has ``terms[i]``
    with ``impacts[i]``, its share of the document's score.
    """

    def __init__(self, ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        order = np.lexsort((docs, terms))
        self.ids, self.docs = ids, docs[order]
        self.keys = np.append(terms[order] * len(ids) + self.docs, -1)
        # One more posting without impact stands for "none".
        self.impacts = np.append(impacts[order], 0)
        self.size = len(docs)
        longest = int(np.bincount(terms).max()) if self.size else 0
        level, width = np.arange(self.size, dtype=np.int32), 1
        levels = [level]
        while 2 * width <= longest:
            level = np.append(self._larger(level[:-width], level[width:]), np.zeros(width, np.int32))
            levels.append(level)
            width *= 2
        self.maxima = np.concatenate(levels)
        self.log = np.frexp(np.arange(longest + 1))[1] - 1

    def _larger(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(self.impacts[a] >= self.impacts[b], a, b)

    def largest(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The posting of greatest impact in each range."""
        out = np.full(start.shape, self.size, np.int32)
        some = end > start
        a, b = start[some], end[some]
        level = self.log[b - a]
        out[some] = self._larger(self.maxima[level * self.size + a], self.maxima[level * self.size + b - (1 << level)])
        return out

    def search(self, terms: np.ndarray, best: Best, k: int) -> Best:
        """Bring ``best`` up to date with the documents that have any of the distinct ``terms``.

        An interval of documents is a range of each term's list, and the sum
        of the ranges' maxima bounds every score in it. The intervals with the
        highest bounds are split at the document with the greatest impact,
        which is scored, until no bound reaches the k-th score.
        """
        low = np.searchsorted(self.keys[:-1], terms * len(self.ids))[None]
        high = np.searchsorted(self.keys[:-1], (terms + 1) * len(self.ids))[None]
        top, first = self.largest(low, high), np.zeros(1, np.int64)
        bound = self.impacts[top].sum(axis=1)
        while True:
            open_ = bound > 0
            if len(best.scores) == k:
                open_ &= (bound > best.scores[-1]) | (bound == best.scores[-1]) & (self.ids[np.minimum(first, len(self.ids) - 1)] < best.ids[-1])
            low, high, top, first, bound = low[open_], high[open_], top[open_], first[open_], bound[open_]
            if not len(bound):
                return best
            order = np.argpartition(-bound, INTERVALS_AT_ONCE) if len(bound) > INTERVALS_AT_ONCE else np.arange(len(bound))
            now, rest = order[:INTERVALS_AT_ONCE], order[INTERVALS_AT_ONCE:]
            a, b, m = low[now], high[now], top[now]
            split = self.docs[m[np.arange(len(now)), self.impacts[m].argmax(axis=1)]]
            some = b > a
            wanted = (terms * len(self.ids) + split[:, None])[some]
            at, has = a.copy(), np.zeros(a.shape, np.int64)
            at[some] = np.searchsorted(self.keys[:-1], wanted)
            has[some] = self.keys[at[some]] == wanted
            best = best.with_more((self.impacts[at] * has).sum(axis=1), self.ids[split], k)
            a, b = np.concatenate([a, at + has]), np.concatenate([at, b])
            m = self.largest(a, b)
            low, high, top = np.concatenate([low[rest], a]), np.concatenate([high[rest], b]), np.concatenate([top[rest], m])
            first = np.concatenate([first[rest], first[now], split + 1])
            bound = np.concatenate([bound[rest], self.impacts[m].sum(axis=1)])


def _term_counts(docs: DataFrame, terms: Broadcast) -> DataFrame:
    """``doc_id``, ``n`` (all its terms), and which of ``terms`` it has how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            words = split_terms(batch["text"])
            known = pc.fill_null(pc.index_in(words.vocabulary, terms.value), -1).to_numpy().astype(np.int64)[words.codes]
            keys, counts = np.unique((words.owners() * len(terms.value) + known)[known >= 0], return_counts=True)
            starts = pa.array(np.searchsorted(keys, np.arange(batch.num_rows + 1) * len(terms.value)), pa.int32())
            term = pa.ListArray.from_arrays(starts, pa.array(keys % len(terms.value), pa.int32()))
            count = pa.ListArray.from_arrays(starts, pa.array(counts, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(words.starts)), term, count], ["doc_id", "n", "terms", "counts"])

    return id_and_text(docs).mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


def _passes(items: DataFrame) -> Iterator[tuple[list, list[np.ndarray], pa.Array]]:
    """Ids of the items, the terms of each as places in a list, and that list; a bounded number at a time."""
    items = items.where("text IS NOT NULL").groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_set("text")), "\n").alias("text"))
    count, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    passes = max(-(-count // ITEMS_AT_ONCE), -(-size // ITEM_BYTES_AT_ONCE))
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).collect()
        words = split_terms(pa.array([r["text"] for r in part], pa.string()))
        terms = [np.unique(words.codes[a:b]) for a, b in zip(words.starts[:-1], words.starts[1:], strict=True)]
        if len(words.codes):
            yield [r["item_id"] for r in part], terms, words.vocabulary


def _ranked_in_tasks(docs: DataFrame, ids: list, item_terms: list[np.ndarray], vocabulary: pa.Array, k: int, schema: str) -> DataFrame:
    """The best documents of each task for each item."""
    context = docs.sparkSession.sparkContext
    counted = saved(_term_counts(docs, context.broadcast(vocabulary)), "terms")
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    having = np.zeros(len(vocabulary), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        having[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in having], np.int64)
    known = context.broadcast((ids, item_terms, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, item_terms, weights = known.value
        best = [NOTHING] * len(ids)
        for batch in _blocks(batches):
            order = pc.sort_indices(batch["doc_id"])
            batch = batch.take(order)
            size = pc.list_value_length(batch["terms"]).to_numpy()
            terms, counts = (batch[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            length = np.repeat(50 + 50 * batch["n"].to_numpy() * n_docs // max(n_terms, 1), size)
            impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * length))
            postings = Postings(batch["doc_id"].to_numpy(), np.repeat(np.arange(len(size)), size), terms, impacts)
            for i, own in enumerate(item_terms):
                best[i] = postings.search(own, best[i], k)
        item = np.repeat(np.arange(len(ids)), [len(b.ids) for b in best])
        if len(item):
            columns = [pa.array(ids).take(pa.array(item)), pa.array(np.concatenate([b.ids for b in best])), pa.array(np.concatenate([b.scores for b in best]))]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return counted.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(search, schema)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join batches into tables of about as many rows and postings as share posting lists."""
    held, rows, postings = [], 0, 0
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            part = batch.slice(start, 512)
            held.append(part)
            rows, postings = rows + part.num_rows, postings + len(part["terms"].flatten())
            if rows >= DOCS_AT_ONCE or postings >= POSTINGS_AT_ONCE:
                yield pa.Table.from_batches(held)
                held, rows, postings = [], 0, 0
    if held:
        yield pa.Table.from_batches(held)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents that score highest for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    A document's score adds up the item's distinct terms that it has: rare
    ones count more, repeated ones less each time, and all less in a longer
    document. Scores are whole numbers, equal ones ranked by ascending id, and
    documents that share no term are left out.

    Each task keeps its own best documents, and only these meet. Null and
    empty texts match nothing. Documents without an id count in the term
    statistics but aren't ranked; repeated rows are ranked one by one. Rows
    with the same ``item_id`` are one item. Other columns are ignored.
    """
    item_type = dict(items.dtypes)["item_id"]
    schema = f"item_id {item_type}, doc_id long, score long"
    found = [_ranked_in_tasks(docs, *part, k, schema) for part in _passes(items)]
    every = reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return every.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def run_lexical_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 best documents of the ``documents`` table for each item of the ``benchmark`` table."""
    return best_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
