"""A Merkle tree over a table of documents, with a proof for each document."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm._text import saved

# Neighbouring nodes under one parent.
FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODE = ("tree", "first", "last", "leaves", "digest", "children", "item")


def leaf_digest(**replaced: Column) -> Column:
    """SHA-256 over the fields of a document, each with its length in bytes; ``-`` for null.

    A field named in ``replaced`` is taken from there.
    """
    values = [replaced.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def _ranked(nodes: DataFrame, *order: str) -> DataFrame:
    """Add ``first`` and ``last``, the place of each row in its ``tree`` by ``order``, and ``leaves``, the tree's size.

    All trees are sorted together, so one with most of the rows is spread over
    as many tasks as they need; only counts per task and tree are added up.
    """
    placed = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = saved(placed.withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()), "places")
    parts = placed.groupBy("tree", "part").agg(F.min("place").alias("start"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(F.col("tree").alias("of"), F.col("part").alias("at"), (earlier - F.col("start")).alias("shift"), F.sum("n").over(tree).alias("leaves"))
    joined = placed.join(parts, F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
    rank = F.col("place") + F.col("shift")
    return joined.select(*nodes.columns, rank.alias("first"), rank.alias("last"), "leaves")


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """The nodes above ``nodes``, each covering an interval of up to ``width`` leaves."""
    several = nodes.where(~_is_top())
    children = F.sort_array(F.collect_list(F.struct("first", "last", "digest")))
    grouped = several.groupBy("tree", F.expr(f"first div {width}").alias("bucket")).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("leaves").alias("leaves"), children.alias("children")
    )
    item = F.lit(None).cast(nodes.schema["item"].dataType)
    return grouped.withColumn("digest", F.sha2(F.array_join("children.digest", ""), 256)).withColumn("item", item).select(*NODE)


def _is_top() -> Column:
    return F.col("last") - F.col("first") + 1 == F.col("leaves")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """All nodes by level, from the leaves to the last tree's top."""
    nodes = leaves.withColumn("children", F.lit(None).cast("array<struct<first: bigint, last: bigint, digest: string>>")).select(*NODE)
    levels, width = [saved(nodes, "level")], FANOUT
    most = levels[0].agg(F.max("leaves")).first()[0] or 0
    while width < most * FANOUT:
        levels.append(saved(_parents(levels[-1], width), "level"))
        width *= FANOUT
    return levels


def _below(nodes: DataFrame, above: DataFrame, width: int) -> DataFrame:
    """Attach to ``nodes`` the ``path`` and ``roots`` of the node ``above`` whose interval contains theirs.

    What the parent covers beside a node's own interval are its siblings; they
    go before the parent's path, those to the left and to the right apart.
    """
    up = above.select(F.struct("tree", "first", "last", "children").alias("up"), "path", "roots")
    contained = (
        F.col("tree").eqNullSafe(F.col("up.tree"))
        & (F.expr(f"first div {width}") == F.expr(f"up.first div {width}"))
        & (F.col("up.first") <= F.col("first"))
        & (F.col("last") <= F.col("up.last"))
    )
    left, right = (F.expr(f"array_join(transform(filter(up.children, x -> {side}), x -> x.digest), '')") for side in ("x.last < first", "x.first > last"))
    path = F.concat(F.array(F.struct(left.alias("left"), right.alias("right"))), F.col("path"))
    return nodes.join(up, contained).select(*NODE, path.alias("path"), "roots")


def _proven(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves in ``levels`` with ``path`` and ``roots``, given those of each tree's top."""
    known = tops.where(F.col("level") == len(levels) - 1).drop("level")
    for k in range(len(levels) - 2, -1, -1):
        known = _below(levels[k], known, FANOUT ** (k + 1)).unionByName(tops.where(F.col("level") == k).drop("level"))
    return known


def _tops(levels: list[DataFrame]) -> DataFrame:
    tops = [nodes.where(_is_top()).withColumn("level", F.lit(k)) for k, nodes in enumerate(levels)]
    every = tops[0]
    for more in tops[1:]:
        every = every.unionByName(more)
    return every


def proofs(leaves: DataFrame) -> DataFrame:
    """Add ``path``, ``subroot`` and ``root`` to ``leaves`` with ``doc_id``, ``lang`` and ``leaf``.

    The leaves of a language, by ascending id, are the lowest level of its
    tree. Every eight neighbouring nodes get a parent, the digest of their
    digests, until one is left: the subroot. The subroots, by language with
    null first, are joined in the same way to the root. ``path`` holds, from
    the leaf up, the siblings to the ``left`` and ``right``.

    Each row is a leaf, repeated ones too; equal ids are ordered by digest. An
    empty table gives no rows. Other columns are kept, but for any that are
    named like the added ones.
    """
    rows = leaves.drop("path", "subroot", "root")
    nodes = rows.select(F.col("lang").alias("tree"), "doc_id", F.col("leaf").alias("digest"), F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("item"))
    # Saved first, as the sort reads its input twice and the digests took whole texts.
    by_language = _levels(_ranked(saved(nodes, "leaves"), "doc_id", "digest"))
    subroots = _tops(by_language).select(F.lit(0).alias("tree"), F.col("tree").alias("lang"), "digest", F.struct("*").alias("item"))
    joined = _levels(_ranked(subroots, "lang"))
    no_path = F.array().cast("array<struct<left: string, right: string>>")
    root = _tops(joined).withColumn("path", no_path).withColumn("roots", F.array("digest"))
    tops = saved(_proven(joined, root).select("item.*", "path", F.concat(F.array("digest"), "roots").alias("roots")), "subroots")
    return _proven(by_language, tops).select("item.*", "path", F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"))


def siblings_digest() -> Column:
    """SHA-256 over all digests of ``path``, in the order in which they are needed."""
    return F.sha2(F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded(leaf: str) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``path``."""
    return F.aggregate("path", F.col(leaf), lambda own, s: F.sha2(F.concat(s["left"], own, s["right"]), 256))


def run_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Proofs of the ``documents`` table, checked against a copy in which a third of the texts lost its capitals."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    touched = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    found = F.when(touched, leaf_digest(text=lowered)).otherwise(F.col("leaf"))
    leaves = docs.withColumn("leaf", leaf_digest()).select("doc_id", "lang", "leaf", found.alias("found"))
    proven = proofs(leaves).withColumn("folded_root", folded("found"))
    return proven.select("doc_id", "leaf", "subroot", "root", siblings_digest().alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
