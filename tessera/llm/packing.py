"""Packing tokenized documents into fixed-size training sequences."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm._text import by_bytes, id_and_text, split_before_spaces

SPECIAL = {"<|endoftext|>": 50256}
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class OpenWindows:
    """Open windows in a segment tree over their remaining capacity."""

    def __init__(self, size: int) -> None:
        self.leaves = 1 << size.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def _add(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += change
            node //= 2

    def put(self, window: int, room: int) -> None:
        """Offer ``window`` with ``room`` tokens left."""
        self.windows[room].append(window)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room for ``length``, and its room."""
        node = self.leaves + length
        if not self.counts[node]:
            # Climb until a right-hand neighbour has windows, then go down its left side.
            while node > 1 and (node % 2 or not self.counts[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.counts[2 * node])
        room = node - self.leaves
        self._add(room, -1)
        return self.windows[room].pop(), room


def best_fit(lengths: np.ndarray, size: int, tree: OpenWindows | None = None, used: int = 0) -> tuple[np.ndarray, np.ndarray, int]:
    """Window and offset of each length, longest first, and the number of windows.

    ``tree`` has the windows left open among the ``used`` ones of earlier calls.
    """
    tree = tree or OpenWindows(size)
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        found = tree.take(length)
        if found is None:
            found, used = (used, size), used + 1
        window[i], offset[i] = found[0], size - found[1]
        if found[1] > length:
            tree.put(found[0], found[1] - length)
    return window, offset, used


class Encoder:
    """Token ids of many texts, each distinct piece of a batch encoded once."""

    def __init__(self, ranks_file: str) -> None:
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte-pairs", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
        self.has_space = np.zeros(max(*ranks.values(), *SPECIAL.values()) + 1, bool)
        self.has_space[[i for token, i in ranks.items() if token.startswith(b" ")]] = True

    def _lists(self, texts: list[str]) -> pa.ListArray:
        return pa.array([self.encoding.encode(t, allowed_special="all") for t in texts], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text starts among them."""
        words = split_before_spaces(texts)
        # Pieces without white space are encoded in one string: each starts
        # with the only token that begins with a space.
        odd = pc.match_substring_regex(words.vocabulary, r"^$|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]|<\|")
        plain = words.vocabulary.filter(pc.invert(odd)).to_pylist()
        joined = np.array(self.encoding.encode_ordinary("".join(f" {p}" for p in plain)), np.uint32)
        cuts = np.append(np.flatnonzero(self.has_space[joined]), len(joined))
        lists = [
            pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(joined)),
            self._lists([f" {p}" for p in words.vocabulary.filter(odd).to_pylist()]),
        ]
        at = np.empty(len(odd), np.int64)
        is_odd = odd.to_numpy(zero_copy_only=False)
        at[~is_odd], at[is_odd] = np.arange(len(plain)), len(plain) + np.arange(is_odd.sum())
        codes = at[words.codes]
        # The first piece of a text has no space before it.
        first = words.vocabulary.take(pa.array(words.codes[words.starts[:-1]]))
        lists.append(self._lists(first.to_pylist()))
        codes[words.starts[:-1]] = len(odd) + np.arange(len(texts))
        taken = pa.concat_arrays(lists).take(pa.array(codes))
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(taken).to_numpy(zero_copy_only=False).astype(np.int64))])
        return taken.flatten().to_numpy(), ends[words.starts]


def pack(docs: DataFrame, ranks_file: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut documents into pieces and place them in sequences of at most ``size`` tokens.

    Every text is followed by ``end_id``. Documents longer than a sequence are
    first cut into full ones; what is left goes, longest first in each batch of
    documents, into the open sequence with the least room that still fits it. A task packs the
    documents it reads, so nothing is shuffled and only the last sequences of
    each task have room left.

    Returns per piece: ``doc_id``, ``start`` (tokens of the document before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. A null or empty text is
    the end id alone. Rows that repeat a ``doc_id`` are packed one by one.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks_file)
        sequence = TaskContext.get().partitionId() << 40
        tree, used = OpenWindows(size), 0
        for batch in by_bytes(batches):
            ids, starts = encoder.encode(batch["text"])
            ids = np.insert(ids, starts[1:], end_id).astype("<u4")
            starts = starts + np.arange(len(starts))
            tokens = np.diff(starts)
            full = tokens // size
            count = full + (tokens % size > 0)
            owner = np.repeat(np.arange(len(tokens)), count)
            start = (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)) * size
            length = np.minimum(tokens[owner] - start, size)
            window, offset, used = best_fit(length, size, tree, used)
            begin = starts[owner] + start
            raw = [ids[a:b].tobytes() for a, b in zip(begin, begin + length, strict=True)]
            columns = [batch["doc_id"].take(pa.array(owner)), start, length, pa.array(raw, pa.binary()), tokens[owner], sequence + window, offset]
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    return id_and_text(docs).mapInArrow(place, PIECES)


def run_packing(spark: SparkSession, sf_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Packing plan of the ``documents`` table, with a checksum in place of each piece's ids."""
    pieces = pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), ranks_file or default_ranks())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
