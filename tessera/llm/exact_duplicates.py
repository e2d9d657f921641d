"""Exact duplicates by a lasting index of text digests, in SQL functions only."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm._text import saved

# A text with more than this share of all rows is a frequent one, so there are
# at most as many of them as this share goes into 1.
FREQUENT = 0.001


def create_index(spark: SparkSession, table: str, buckets: int | None = None) -> None:
    """Create the empty digest index ``table`` unless the catalogue has it.

    The index has one row per distinct text: ``digest`` and the ``doc_id`` that
    stands for it. It is dealt into ``buckets`` (by default the session's
    shuffle partitions) and sorted by digest, so that later deliveries are
    joined to it without moving it.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (digest STRING, doc_id BIGINT) USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS")


def add_documents(docs: DataFrame, table: str) -> DataFrame:
    """Add the texts of ``docs`` that the index ``table`` lacks, and say which documents stay.

    Returns ``doc_id``, ``keep_id`` (the document that stands for the text),
    ``group_size`` (documents of this delivery with the text), ``kept`` and
    ``text_sha256``, one row per distinct id and text. A text that the index
    already has keeps its earlier document; otherwise the largest id stays. So
    a delivery that is added again gives the same answer and adds nothing.

    Null texts count as empty. Other columns are ignored. Documents without an
    id stay only where no other has their text.
    """
    spark = docs.sparkSession
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")
    rows = saved(docs.select(F.col("doc_id").cast("long"), digest).distinct(), "digests")
    texts = saved(rows.groupBy("digest").agg(F.max("doc_id").alias("doc_id"), F.count("*").alias("group_size")), "texts")
    known = spark.table(table).hint("merge")
    texts.select("digest", "doc_id").join(known, "digest", "left_anti").write.insertInto(table)

    stands = texts.select("digest", "group_size").join(spark.table(table).hint("merge").withColumnRenamed("doc_id", "keep_id"), "digest")
    # Rows of frequent texts meet them in place: joined by digest, one task would get them all.
    least = FREQUENT * rows.count()
    frequent = F.broadcast(saved(stands.where(F.col("group_size") > least), "frequent"))
    rest = rows.join(frequent.select("digest"), "digest", "left_anti").join(stands.where(F.col("group_size") <= least), "digest")
    return rows.join(frequent, "digest").unionByName(rest).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")
    )


def run_exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ``documents`` table as the first delivery of a new index: which document of each text stays."""
    table = f"text_digests_{uuid.uuid4().hex}"
    create_index(spark, table)
    return add_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), table)


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
