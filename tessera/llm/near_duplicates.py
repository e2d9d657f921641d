"""Near-duplicate documents by order-sensitive MinHash and banded alignment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm._text import by_bytes, hash_words, id_and_text, mix, saved, shingles, split_words, with_maybe
from tessera.llm.components import components

TABLES = 16
PICKED = 3
# Buckets of up to this many texts are compared pair by pair.
SMALL_BUCKET = 24
# Hashing texts takes about fifteen times their memory.
TEXT_AT_ONCE = 4 << 20
# Runs held by one side of a block of comparisons; each text counts as TEXT_LOAD more.
BLOCK_LOAD = 2_000_000
TEXT_LOAD = 4_000
COLUMNS_AT_ONCE = 4096


def number_repeats(runs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Make equal runs of one text differ by counting their occurrences."""
    owner = np.repeat(np.arange(len(starts) - 1, dtype=np.uint64), np.diff(starts))
    with np.errstate(over="ignore"):
        keys = runs ^ (owner * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = np.concatenate([[False], keys[order][1:] == keys[order][:-1]])
    place = np.arange(len(keys))
    nth = np.zeros(len(keys), np.uint64)
    nth[order] = place - np.maximum.accumulate(np.where(same, 0, place))
    with np.errstate(over="ignore"):
        return np.where(nth > 0, mix(runs + nth), runs)


def order_min_hashes(runs: np.ndarray, starts: np.ndarray, tables: int = TABLES, picked: int = PICKED) -> np.ndarray:
    """For each text and table, a hash of its ``picked`` smallest runs in the order of the text."""
    runs = number_repeats(runs, starts)
    counts, most = np.diff(starts), np.uint64(2**64 - 1)
    multipliers = mix(np.arange(1, tables + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.zeros((len(counts), tables), np.uint64)
    with np.errstate(over="ignore"):
        for table, multiplier in enumerate(multipliers):
            values = runs * multiplier
            at = np.zeros((len(counts), picked), np.int64)
            for k in range(picked):
                least = np.minimum.reduceat(values, starts[:-1])
                found = np.flatnonzero(values == np.repeat(least, counts))
                at[:, k] = found[np.searchsorted(found, starts[:-1])]
                values[at[:, k]] = most
            for column in np.sort(at, axis=1).T:
                out[:, table] = mix(out[:, table] * np.uint64(31) + runs[column])
    return out


def _hashed_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, lower=True)
    return shingles(hash_words(words.vocabulary)[words.codes], words.starts)


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``same`` (a digest that equal texts share), ``runs`` (their number) and ``tables``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, TEXT_AT_ONCE):
            runs, starts = _hashed_runs(batch["text"])
            values = order_min_hashes(runs, starts).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * TABLES, pa.int32()), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["same"], pa.array(np.diff(starts)), lists], ["doc_id", "same", "runs", "tables"])

    texts = id_and_text(docs).withColumn("same", F.md5("text"))
    return texts.mapInArrow(sketch, "doc_id long, same string, runs long, tables array<long>")


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Share of common runs, in order, of all runs of two texts; 0 where it is below ``least``.

    The longest common subsequence of the two run lists, by the bit-parallel
    method, within a band: texts this alike never shift further apart.
    """
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    total = len(a) + len(b)
    short = min(len(a), len(b))
    differs = np.flatnonzero(a[:short] != b[:short])
    head = int(differs[0]) if len(differs) else short
    differs = np.flatnonzero(a[::-1][: short - head] != b[::-1][: short - head])
    tail = int(differs[0]) if len(differs) else short - head
    common = head + tail
    a, b = a[head : len(a) - tail].tolist(), b[head : len(b) - tail].tolist()
    if a and b:
        places: dict[int, int] = {}
        for i, run in enumerate(a):
            places[run] = places.get(run, 0) | 1 << i
        shift = int(total * (1 - least) / (1 + least)) + 1
        band, full = (1 << 2 * shift + 1) - 1, (1 << len(a)) - 1
        open_ = full
        for j, run in enumerate(b):
            hits = places.get(run)
            if hits:
                hits &= band << j - shift if j >= shift else band >> shift - j
                taken = open_ & hits
                open_ = ((open_ + taken) | (open_ - taken)) & full
        common += len(a) - open_.bit_count()
    similarity = common / (total - common)
    return similarity if similarity >= least else 0.0


def _verified(pairs: DataFrame, runs: DataFrame, least: float) -> DataFrame:
    """Pairs ``a``, ``b`` whose run lists are at least ``least`` alike."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = [
                aligned_similarity(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32), least) > 0
                for x, y in zip(batch["runs_a"].to_pylist(), batch["runs_b"].to_pylist(), strict=True)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    both = pairs.join(runs.toDF("a", "runs_a"), "a").join(runs.toDF("b", "runs_b"), "b")
    return both.select("a", "b", "runs_a", "runs_b").mapInArrow(align, "a long, b long")


def _run_lists(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id`` and all its runs, four bytes each, of the ``wanted`` documents.

    Texts are hashed where they are read, and only those that may be wanted;
    the exact choice is made among their runs.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, TEXT_AT_ONCE):
            runs, starts = _hashed_runs(batch["text"])
            short = (runs >> np.uint64(32)).astype(np.uint32)
            lists = [short[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lists, pa.binary())], ["doc_id", "runs"])

    listed_runs = with_maybe(id_and_text(docs), wanted).where("maybe").drop("maybe").mapInArrow(listed, "doc_id long, runs binary")
    return listed_runs.join(wanted, "doc_id", "left_semi")


def common_runs(lists: list[np.ndarray], opened: np.ndarray) -> np.ndarray:
    """How many runs each ``opened`` text shares with each other one, in any order."""
    starts = np.concatenate([[0], np.cumsum([len(runs) for runs in lists])])
    _, code = np.unique(number_repeats(np.concatenate(lists).astype(np.uint64), starts), return_inverse=True)
    owner = np.repeat(np.arange(len(lists)), np.diff(starts))
    left = opened[owner]
    both = np.isin(np.arange(code.max() + 1), code[left]) & np.isin(np.arange(code.max() + 1), code[~left])
    row = np.where(opened, np.cumsum(opened), np.cumsum(~opened)) - 1
    shared = both[code]
    column, owner, left = (np.cumsum(both) - 1)[code[shared]], owner[shared], left[shared]
    order = np.argsort(column, kind="stable")
    column, place, left = column[order], row[owner[order]], left[order]
    common = np.zeros((opened.sum(), (~opened).sum()), np.float32)
    for first in range(0, int(both.sum()), COLUMNS_AT_ONCE):
        part = slice(*np.searchsorted(column, [first, first + COLUMNS_AT_ONCE]))
        sides = []
        for side, count in zip((left[part], ~left[part]), common.shape, strict=True):
            has = np.zeros((count, COLUMNS_AT_ONCE), np.float32)
            has[place[part][side], column[part][side] - first] = 1
            sides.append(has)
        common += sides[0] @ sides[1].T
    return common


def joining_links(ids: list[int], parts: list[int], lists: list[np.ndarray], opened: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Links between ``opened`` texts and the others that join different ``parts``.

    Texts can't be more alike in order than in any order, so only pairs with
    enough common runs are aligned, and only while their parts are apart.
    """
    rows, columns = np.flatnonzero(opened), np.flatnonzero(~opened)
    if not len(rows) or not len(columns):
        return []
    sizes, part = np.array([len(runs) for runs in lists], float), np.array(parts)
    common = common_runs(lists, opened).astype(float)
    likeness = common / (sizes[rows][:, None] + sizes[columns] - common)
    x, y = np.nonzero((likeness >= least) & (part[rows][:, None] != part[columns]))
    order = np.argsort(-likeness[x, y], kind="stable")
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while node in above:
            above[node] = node = above.get(above[node], above[node])
        return node

    links = []
    for i, j in zip(rows[x[order]].tolist(), columns[y[order]].tolist(), strict=True):
        one, other = top(parts[i]), top(parts[j])
        if one != other and aligned_similarity(lists[i], lists[j], least):
            above[one] = other
            links.append((ids[i], ids[j]))
    return links


def _links_across(members: DataFrame, linked: DataFrame, runs: DataFrame, least: float) -> DataFrame:
    """Links ``a``, ``b`` that join texts of one bucket which ``linked`` leaves in different classes.

    In each bucket the texts outside its largest class are compared with all
    texts. Both sides are dealt into blocks, and each pair of blocks is a
    group of its own.
    """
    own = members.join(linked.toDF("doc_id", "part"), "doc_id", "left").withColumn("part", F.coalesce("part", "doc_id"))
    loads = own.groupBy("bucket", "part").agg(F.sum(F.col("runs") + TEXT_LOAD).alias("load"))
    sizes = loads.groupBy("bucket").agg(F.max(F.struct("load", "part")).alias("main"), F.sum("load").alias("load")).where("load > main.load")
    blocks = sizes.select(
        "bucket", F.col("main.part").alias("main"), F.ceil(F.col("load") / BLOCK_LOAD).alias("n_all"), F.ceil((F.col("load") - F.col("main.load")) / BLOCK_LOAD).alias("n_open")
    )
    as_any = "transform(sequence(0, n_open - 1), k -> struct(k AS x, pmod(xxhash64(doc_id), n_all) AS y, false AS opened))"
    as_open = "transform(sequence(0, n_all - 1), k -> struct(pmod(xxhash64(doc_id), n_open) AS x, k AS y, true AS opened))"
    dealt = own.join(blocks, "bucket").select("bucket", "doc_id", "part", F.explode(F.expr(f"if(part = main, {as_any}, concat({as_any}, {as_open}))")).alias("block"))

    def compare(group: pa.Table) -> pa.Table:
        lists = [np.frombuffer(r, np.uint32) for r in group["runs"].to_pylist()]
        opened = group["opened"].to_numpy()
        links = joining_links(group["doc_id"].to_pylist(), group["part"].to_pylist(), lists, opened, least)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    full = dealt.select("bucket", "doc_id", "part", "block.*").join(runs, "doc_id")
    return full.groupBy("bucket", "x", "y").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id among the documents it is linked to.

    Two texts are linked if at least ``least`` of their runs of five words
    are common and in the same order; links join texts into classes. Equal
    texts, the empty ones among them, share a class; a null text counts as
    empty. Rows that repeat a ``doc_id`` need equal texts. Rows without an id
    come back as one, without a class. Other columns are ignored.

    Equal texts are first reduced to one. Each text then falls into one bucket
    per table. Texts of small buckets are compared pair by pair. In large
    buckets all texts are first aligned with a leader, which joins most alike
    ones; texts that are still in different classes are then compared with
    each other, so no two texts of a bucket stay apart unless they differ.
    """
    known = saved(sketches(docs), "sketches")
    texts = known.where("doc_id IS NOT NULL").groupBy("same").agg(F.min("doc_id").alias("first"), F.min("runs").alias("runs"), F.min("tables").alias("tables"))
    texts = saved(texts, "texts")
    bucket = texts.select(F.col("first").alias("doc_id"), "runs", F.posexplode("tables").alias("table", "value"))
    bucket = bucket.select(F.xxhash64("table", "value").alias("bucket"), "doc_id", "runs")
    leader = F.min(F.struct(F.xxhash64("doc_id", "bucket"), "doc_id", "runs")).alias("leader")
    sizes = bucket.groupBy("bucket").agg(F.count("*").alias("size"), leader).where("size > 1")
    sizes = sizes.select("bucket", "size", F.col("leader.doc_id").alias("leader"), F.col("leader.runs").alias("leader_runs"))
    members = saved(bucket.join(sizes, "bucket"), "buckets")
    runs = saved(_run_lists(docs, members.select("doc_id").distinct()), "runs")
    small = members.where(F.col("size") <= SMALL_BUCKET).select("bucket", "doc_id", "runs")
    large = members.where(F.col("size") > SMALL_BUCKET)
    every = small.join(small.toDF("bucket", "other", "other_runs"), "bucket").where("doc_id < other").drop("bucket")
    to_leader = large.where("doc_id <> leader").select("doc_id", "runs", "leader", "leader_runs").toDF("doc_id", "runs", "other", "other_runs")
    near = F.least("runs", "other_runs") >= least * F.greatest("runs", "other_runs")
    pairs = every.unionByName(to_leader).where(near)
    pairs = pairs.select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()
    classes = saved(components(_verified(pairs, runs, least)), "classes")
    more = saved(_links_across(large.select("bucket", "doc_id", "runs"), classes, runs, least), "links")
    if not more.isEmpty():
        classes = components(classes.toDF("a", "b").unionByName(more))
    first = known.select("doc_id", "same").distinct().join(texts.select("same", "first"), "same", "left")
    classes = classes.toDF("first", "component")
    class_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first"))
    return first.join(classes, "first", "left").select("doc_id", class_id.alias("class_id")).distinct()


def one_per_class(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` without those that have a near duplicate of smaller id; rows without an id stay."""
    later = near_duplicates(docs, least).where("doc_id <> class_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def run_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class of every document in the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
