"""Result table of a stream: the newest row per key, written batch by batch.

Every micro-batch writes the groups it changed to a folder ``_batch=<id>``. A
batch that is replayed after a restart overwrites its own folder, so together
with the stream's checkpoint each change is in the table exactly once. From
time to time the newest rows are merged into one folder ``_merged=<id>``, which
stands for all batches up to that id. A reader takes the newest complete merged
folder and the batches after it.

A merge never changes a folder that readers may be using: it writes a new one,
which counts only once Spark has marked it as complete. What it replaces stays
until the next merge, so a reader has that long to finish.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.session import child_names, path_exists, remove_folder


def _numbers(names: Sequence[str], kind: str) -> list[int]:
    return sorted(int(name.removeprefix(kind)) for name in names if name.startswith(kind))


def _current(spark: SparkSession, table: str, upto: int | None = None) -> tuple[int | None, list[int]]:
    """The newest complete merged folder, and the batches after it."""
    names = child_names(spark, table)
    merged = [n for n in _numbers(names, "_merged=") if path_exists(spark, f"{table}/_merged={n}/_SUCCESS")]
    newest = merged[-1] if merged else None
    batches = [n for n in _numbers(names, "_batch=") if (newest is None or n > newest) and (upto is None or n <= upto)]
    return newest, batches


def read_newest(spark: SparkSession, table: str, schema: StructType, keys: Sequence[str], upto: int | None = None) -> DataFrame:
    """The newest row of every key, up to batch ``upto`` if given; none for a table without batches."""
    merged, batches = _current(spark, table, upto)
    rows = spark.createDataFrame([], schema).withColumn("_batch", F.lit(0).cast("long"))
    if merged is not None:
        rows = spark.read.schema(schema).parquet(f"{table}/_merged={merged}").withColumn("_batch", F.lit(merged).cast("long"))
    if batches:
        paths = [f"{table}/_batch={n}" for n in batches]
        with_batch = StructType([*schema.fields, StructField("_batch", LongType())])
        rows = rows.unionByName(spark.read.schema(with_batch).option("basePath", table).parquet(*paths))
    values = [c for c in schema.names if c not in keys]
    newest = F.max_by(F.struct(*values), "_batch").alias("_newest")
    return rows.groupBy(*keys).agg(newest).select(*keys, *(F.col(f"_newest.{v}").alias(v) for v in values))


class TableWriter:
    """Writes the batches of one run of a stream, and merges them every ``merge_every`` batches.

    Only folders that this run wrote are ever removed. Those of earlier runs
    stay on disk, but readers skip them once they are merged.
    """

    def __init__(self, table: str, keys: Sequence[str], merge_every: int = 100):
        self.table, self.keys, self.merge_every = table, list(keys), merge_every
        self.own: list[tuple[int, str]] = []
        self.replaced: list[str] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        path = f"{self.table}/_batch={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        self.own.append((batch_id, path))
        # This batch may still be replayed; those before it are settled.
        if len(_current(batch.sparkSession, self.table, batch_id - 1)[1]) >= self.merge_every:
            self.merge(batch.sparkSession, batch.schema, batch_id - 1)

    def merge(self, spark: SparkSession, schema: StructType, upto: int) -> None:
        """Write the newest rows up to batch ``upto`` as one folder, and remove what the merge before replaced."""
        path = f"{self.table}/_merged={upto}"
        read_newest(spark, self.table, schema, self.keys, upto).write.mode("overwrite").parquet(path)
        for old in self.replaced:
            remove_folder(spark, old)
        self.replaced = [p for n, p in self.own if n <= upto]
        self.own = [(n, p) for n, p in self.own if n > upto] + [(upto, path)]
