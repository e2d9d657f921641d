"""Arrow helpers for tasks that work on whole document texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import fresh_folder

# Written between pieces that are split apart; a text that holds it stays whole.
_MARK = "\x00"
# Spaces beside other white space or at the start, which tokenizers may join.
_SPACE_RUN = r"[\s\v\x{1c}-\x{1f}\x{85}\p{Z}] ([\s\v\x{1c}-\x{1f}\x{85}\p{Z}]|$)|^ |  "

# Bits of a filter that tells which rows can be left out before a shuffle.
FILTER_BITS = 26


class Words(NamedTuple):
    """Words of several texts: text i has ``codes[starts[i]:starts[i + 1]]``."""

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array

    def owners(self) -> np.ndarray:
        """The index of the text each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of ``docs``, a null text as the empty one."""
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))


def by_bytes(batches: Iterable[pa.RecordBatch], limit: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def _coded(lists: pa.ListArray) -> Words:
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
    coded = lists.flatten().dictionary_encode()
    return Words(coded.indices.to_numpy().astype(np.int64), starts.astype(np.int64), coded.dictionary)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split on ASCII white space; ``lower`` first turns A-Z into a-z."""
    words = _coded(pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts))
    blank = pc.index(words.vocabulary, "").as_py()
    if blank < 0:
        return words
    keep = words.codes != blank
    kept_before = np.concatenate([[0], np.cumsum(keep)])
    return Words(words.codes[keep], kept_before[words.starts], words.vocabulary)


def split_before_spaces(texts: pa.Array) -> Words:
    """Split each text before single spaces that follow a visible character.

    A space is put before every text first, so each piece begins with one; the
    vocabulary leaves that space out. Joined again, the pieces give the text.
    Subword tokenizers that never merge across such a place give the same
    tokens piece by piece as for the whole text. A text with U+2581, which some
    tokenizers write for a space, stays whole.
    """
    whole = pc.match_substring(texts, "\u2581")
    runs = pc.or_(whole, pc.match_substring_regex(texts, _SPACE_RUN))
    if not pc.any(runs).as_py():
        return _coded(pc.split_pattern(texts, " "))
    count = len(texts)
    marked = pc.replace_substring_regex(texts, r"([^\s\v\x{1c}-\x{1f}\x{85}\p{Z}]) ", rf"\1{_MARK}")
    ways = pa.concat_arrays([
        pc.split_pattern(texts, " "),
        pc.split_pattern(marked, _MARK),
        pa.ListArray.from_arrays(pa.array(np.arange(count + 1), pa.int32()), texts),
    ])
    way = pc.if_else(runs, pc.if_else(pc.or_(whole, pc.match_substring(texts, _MARK)), 2, 1), 0)
    return _coded(ways.take(pa.array(way.to_numpy(zero_copy_only=False) * count + np.arange(count))))


def hash_words(vocabulary: pa.Array, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each word, the same in every task."""
    import pandas as pd

    key = f"{seed:016d}"
    return pd.util.hash_array(vocabulary.to_numpy(zero_copy_only=False).astype(object), hash_key=key, categorize=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return values ^ (values >> np.uint64(31))


def hash_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` neighbours; run i starts at value i."""
    count = max(len(hashes) - size + 1, 0)
    out = np.zeros(count, dtype=np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + count]
    return mix(out)


def shingles(hashes: np.ndarray, starts: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and where each text starts among them.

    A text with fewer words, even none, has one run, filled up with a blank.
    """
    counts = np.diff(starts)
    padded = np.maximum(counts, size)
    begins = np.concatenate([[0], np.cumsum(padded)])
    words = np.full(begins[-1], 0x5BD1E995, np.uint64)
    words[np.arange(len(hashes)) + np.repeat(begins[:-1] - starts[:-1], counts)] = hashes
    runs = hash_runs(words, size)
    own = padded - size + 1
    first = np.concatenate([[0], np.cumsum(own)])
    return runs[np.arange(first[-1]) + np.repeat(begins[:-1] - first[:-1], own)], first


def filter_words(hashes: DataFrame) -> DataFrame:
    """A set of 64-bit numbers (one column) as a bit map of ``FILTER_BITS``: ``word`` and its ``bits``.

    There are never more than a million rows, so they can be broadcast or sent
    to the driver. A number in the set always finds its bit; others seldom
    do, unless there are more numbers than bits.
    """
    bit = F.col(hashes.columns[0]).bitwiseAND((1 << FILTER_BITS) - 1)
    mask = F.expr("shiftleft(1L, int(bit & 63))")
    return hashes.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word")).agg(F.bit_or(mask).alias("bits"))


def filter_table(hashes: DataFrame) -> np.ndarray:
    """The bit map of ``filter_words`` as an array, for ``may_have``."""
    words = filter_words(hashes).toPandas()
    table = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return table


def may_have(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each number may be in the set behind ``table``; all that are get a yes."""
    bit = hashes & np.uint64((1 << FILTER_BITS) - 1)
    return (table[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def with_maybe(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add ``maybe``: whether ``doc_id`` may be among the ``wanted`` ones; it is true for all that are."""
    words = F.broadcast(filter_words(wanted.select(F.xxhash64("doc_id"))))
    hashed = F.xxhash64("doc_id").bitwiseAND((1 << FILTER_BITS) - 1).alias("_bit")
    found = docs.select("*", hashed).join(words, F.expr("shiftright(_bit, 6) = word"), "left")
    return found.select(*docs.columns, F.expr("coalesce(bits & shiftleft(1L, int(_bit & 63)) != 0, false)").alias("maybe"))


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the shared checkpoint folder and read it back, cutting its lineage."""
    folder = fresh_folder(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
