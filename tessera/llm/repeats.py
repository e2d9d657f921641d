"""Removing passages that an earlier document already has.

Suffixes of the word sequence are dealt into groups by the smallest five-word
run of the passage they start with. A group's suffixes are sorted into their
suffix tree; those that meet in a node at least as deep as a passage is long
start the same passage. Groups too large for one task are dealt further, by the
whole passage, and reduced to its first document before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm._text import by_bytes, filter_table, hash_runs, hash_words, id_and_text, may_have, saved, split_words, with_maybe

RUN = 5
# Suffixes sorted at a time, each of which takes about 400 bytes.
SUFFIXES_AT_ONCE = 200_000
# Groups with more suffixes are dealt by whole passages.
GROUP_LIMIT = 50_000
# Text cut into single passages at a time, which take several times its memory.
TEXT_AT_ONCE = 4 << 20


def stretches(hashes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Neighbouring passages with the same smallest run: text, first passage, their number, that run.

    Equal passages have the same smallest run, wherever they stand.
    """
    least, span, want = hash_runs(hashes, RUN), 1, size - RUN + 1
    while 2 * span <= want:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if span < want:
        least = np.minimum(least[: span - want], least[want - span :])
    counts = np.maximum(np.diff(starts) - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - starts[:-1], counts)
    if not len(at):
        return text, at, at, np.zeros(0, np.uint64)
    key = least[at]
    new = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (text[1:] != text[:-1])]))
    return text[new], at[new], np.diff(np.append(new, len(at))), key[new]


def _hashed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return hash_words(words.vocabulary)[words.codes], words.starts


def _keys(docs: DataFrame, size: int) -> DataFrame:
    """The groups that each document has suffixes in, and how many."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            text, _, count, key = stretches(*_hashed(batch["text"]), size)
            if not len(text):
                continue
            order = np.lexsort((key, text))
            text, count, key = text[order], count[order], key[order]
            new = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (text[1:] != text[:-1])]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(text[new])), pa.array(key[new].view(np.int64)), pa.array(np.add.reduceat(count, new), pa.int32())],
                ["doc_id", "key", "suffixes"],
            )

    return docs.mapInArrow(find, "doc_id long, key long, suffixes int")


def _chosen(parts: tuple[np.ndarray, ...], wanted: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, ...]:
    """The stretches whose group is ``wanted``."""
    chosen = wanted(parts[-1])
    return tuple(part[chosen] for part in parts)


def _suffixes(docs: DataFrame, size: int, wanted: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Stretches of ``docs`` in ``wanted`` groups, with the words their suffixes need."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            hashes, starts = _hashed(batch["text"])
            text, at, count, key = _chosen(stretches(hashes, starts, size), wanted)
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            words = [short[a : a + n + size - 1].tobytes() for a, n in zip(at, count, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), batch["doc_id"].take(pa.array(text)), batch["version"].take(pa.array(text)), pa.array(at - starts[text]), pa.array(words, pa.binary())],
                ["key", "doc_id", "version", "start", "words"],
            )

    return docs.mapInArrow(cut, "key long, doc_id long, version long, start long, words binary")


def _passages(docs: DataFrame, size: int, wanted: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Each passage of ``docs`` in ``wanted`` groups, as a hash."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, TEXT_AT_ONCE):
            hashes, starts = _hashed(batch["text"])
            text, at, count, key = _chosen(stretches(hashes, starts, size), wanted)
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            at, text = np.repeat(at, count) + nth, np.repeat(text, count)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(key, count).view(np.int64)), pa.array(hash_runs(hashes, size)[at].view(np.int64)),
                    batch["doc_id"].take(pa.array(text)), batch["version"].take(pa.array(text)), pa.array(at - starts[text]),
                ],
                ["key", "passage", "doc_id", "version", "start"],
            )

    return docs.mapInArrow(cut, "key long, passage long, doc_id long, version long, start long")


def _repeated(batch: pa.Table, size: int) -> pa.RecordBatch:
    """Passages of whole groups that also start in a document with a smaller id, as ranges of starts."""
    doc_id, start = batch["doc_id"].to_numpy(), batch["start"].to_numpy()
    lengths = pc.binary_length(batch["words"]).to_numpy() // 4
    words = np.frombuffer(b"".join(batch["words"].to_pylist()), np.uint32)
    count = lengths - size + 1
    row = np.repeat(np.arange(len(count)), count)
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    at = np.repeat(np.cumsum(lengths) - lengths, count) + nth
    # Sorted suffixes are the leaves of the suffix tree from left to right.
    # Neighbours that agree in ``size`` words hang below a node of that depth.
    suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(words, size)[at])
    order = np.argsort(suffixes.view(f"V{4 * size}").ravel(), kind="stable")
    ranked = suffixes[order]
    node = np.concatenate([[0], np.cumsum((ranked[1:] != ranked[:-1]).any(axis=1))])
    first = np.full(node[-1] + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, node, doc_id[row[order]])
    later = np.zeros(len(at), bool)
    later[order] = doc_id[row[order]] > first[node]
    hit = np.flatnonzero(later)
    new = np.concatenate([[True], (np.diff(hit) > 1) | (np.diff(row[hit]) > 0)]) if len(hit) else np.zeros(0, bool)
    begin = np.flatnonzero(new)
    length = np.diff(np.append(begin, len(hit)))
    rows, begins = row[hit[begin]], nth[hit[begin]]
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_id[rows]), batch["version"].combine_chunks().take(pa.array(rows)), pa.array(start[rows] + begins), pa.array(length + size - 1)],
        ["doc_id", "version", "start", "length"],
    )


def repeated_passages(docs: DataFrame, size: int = 50) -> DataFrame:
    """Stretches of words (``doc_id``, ``start``, ``length``) made of passages an earlier document has.

    A passage is any ``size`` consecutive words; a document is earlier if its
    ``doc_id`` is smaller. Stretches may overlap. Rows without an id and texts
    of fewer words have none; rows that repeat a ``doc_id`` don't count as
    earlier than each other, and ``version``, a hash of the text, tells them
    apart.

    Texts stay where they are read. Bit maps of the groups with several
    documents, and of the large ones, tell each task which suffixes to send. A
    group that is let through by mistake costs time but finds nothing.
    """
    texts = _versions(docs).where("doc_id IS NOT NULL")
    keys = saved(_keys(texts, size), "keys")
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.sum("suffixes").alias("suffixes")).where("low < high")
    shared = saved(shared.select("key", (F.col("suffixes") > GROUP_LIMIT).alias("large")), "shared")
    context = docs.sparkSession.sparkContext
    large_keys = shared.where("large").select("key")
    known, large = (context.broadcast(filter_table(part)) for part in (shared.select("key"), large_keys))

    def in_tree(keys: np.ndarray) -> np.ndarray:
        return may_have(known.value, keys) & ~may_have(large.value, keys)

    def in_large(keys: np.ndarray) -> np.ndarray:
        return may_have(large.value, keys)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        suffixes = 0
        for batch in batches:
            key = batch["key"].to_numpy()
            sizes = np.cumsum(pc.binary_length(batch["words"]).to_numpy().astype(np.int64) // 4 - size + 1)
            begin = 0
            for end in np.flatnonzero(np.diff(key, prepend=held[-1]["key"][-1].as_py() if held else key[0])):
                own = sizes[end - 1] - (sizes[begin - 1] if begin else 0) if end else 0
                if suffixes + own >= SUFFIXES_AT_ONCE:
                    yield _repeated(pa.Table.from_batches([*held, batch.slice(begin, end - begin)]), size)
                    held, suffixes, begin = [], 0, end
            held.append(batch.slice(begin))
            suffixes += sizes[-1] - (sizes[begin - 1] if begin else 0)
        if held:
            yield _repeated(pa.Table.from_batches(held), size)

    groups = _suffixes(texts, size, in_tree).repartition("key").sortWithinPartitions("key")
    found = groups.mapInArrow(compare, "doc_id long, version long, start long, length long")
    if large_keys.isEmpty():
        return found
    passages = _passages(texts, size, in_large)
    first = passages.groupBy("key", "passage").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    first = saved(first, "first")
    later = passages.join(first, ["key", "passage"]).where("doc_id > first")
    return found.unionByName(later.select("doc_id", "version", "start", F.lit(size).cast("long").alias("length")))


def _versions(docs: DataFrame) -> DataFrame:
    return id_and_text(docs).withColumn("version", F.xxhash64("text"))


def remove_repeats(docs: DataFrame, size: int = 50) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` words, joined by spaces, of every row.

    A null text has no words. Other columns are ignored.
    """
    found = repeated_passages(docs, size).groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "length")).alias("cuts"))
    found = saved(found, "cuts")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            words = split_words(batch["text"])
            cuts = batch["cuts"].flatten()
            text = pc.list_parent_indices(batch["cuts"]).to_numpy()
            start = words.starts[text] + cuts.field("start").to_numpy()
            change = np.zeros(len(words.codes) + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + cuts.field("length").to_numpy(), -1)
            kept = np.cumsum(change)[:-1] == 0
            ends = np.concatenate([[0], np.cumsum(kept)])[words.starts]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.vocabulary.take(pa.array(words.codes[kept])))
            n_words = np.diff(words.starts)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words), pa.array(n_words - np.diff(ends)), pc.binary_join(lists, " ")], ["doc_id", "n_words", "n_removed", "kept"]
            )

    # Only texts that may have something to cut are moved to their cuts.
    texts = with_maybe(_versions(docs), found.select("doc_id"))
    cut = texts.where("maybe").join(found, ["doc_id", "version"], "left").select("doc_id", "text", "cuts")
    whole = texts.where("NOT maybe").select("doc_id", "text", F.lit(None).cast(found.schema["cuts"].dataType).alias("cuts"))
    return cut.unionByName(whole).mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept string")


def run_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of the ``documents`` table without repeated passages of 50 words."""
    kept = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
