"""Running aggregates over tables that arrive as a stream of files.

Each stream keeps its aggregate in Spark's state store and hands on the groups
that a micro-batch changed (``update`` mode), which go to a result table (see
``tessera.streaming.result_table``).

No watermark is set: late rows are never dropped. The state holds one row per
sensor, per station and day, or per day, however many readings arrive. A large
cluster should keep it on local disk instead of the executor heap, with
``spark.sql.streaming.stateStore.providerClass`` set to ``ROCKSDB_PROVIDER``.
The provider is a cluster setting, fixed when a checkpoint is created, so the
library does not change it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.session import fresh_folder
from tessera.sources.schemas import TABLES
from tessera.streaming.result_table import TableWriter, read_newest

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def stream_source(data_dir: str, name: str) -> str:
    """Source pattern of table ``name``: its Parquet file or folder of part files.

    A file stream needs a folder or a glob; the brackets make the path a
    glob that matches a single ``<name>.parquet`` file as well as a folder.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_stream(
    spark: SparkSession, source: str, name: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of table ``name`` in arrival order with its fixed schema."""
    reader = spark.readStream.schema(TABLES[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def start_upsert_stream(
    aggregated: DataFrame,
    table: str,
    checkpoint: str,
    keys: Sequence[str],
    processing_time: str | None = None,
    merge_every: int = 100,
) -> StreamingQuery:
    """Start writing the changed groups of ``aggregated``, one per ``keys``, into ``table``.

    With ``processing_time`` (such as ``"1 minute"``) the stream runs on; else
    it takes all files that are there and ends.
    """
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(TableWriter(table, keys, merge_every))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def run_available(aggregated: DataFrame, state_dir: str, keys: Sequence[str], merge_every: int = 100) -> DataFrame:
    """Process every file available now into the table under ``state_dir``; return the newest row of each key.

    Running again with the same ``state_dir`` continues from the checkpoint,
    consuming only files that arrived since.
    """
    table, checkpoint = f"{state_dir}/table", f"{state_dir}/checkpoint"
    start_upsert_stream(aggregated, table, checkpoint, keys, merge_every=merge_every).awaitTermination()
    return read_newest(aggregated.sparkSession, table, aggregated.schema, keys)


def critical_counts_stream(readings: DataFrame, limit: float = 50) -> DataFrame:
    """Streaming count of critical readings (pm10 above ``limit``) per sensor."""
    return readings.where(F.col("pm10") > limit).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n")
    )


def station_day_counts_stream(readings: DataFrame, min_free: int = 3) -> DataFrame:
    """Streaming (critical, total) reading counts per station and day, each reading counted once.

    The state of a station's day is the set of minutes at which it was read,
    so a repeated reading changes nothing, however late it comes.
    """
    minute = F.col("hour") * 60 + F.col("minute")
    known = readings.where(F.col("free_slots").isNotNull())
    return known.groupBy("station_id", "reading_date").agg(
        F.size(F.collect_set(F.when(F.col("free_slots") < min_free, minute))).alias("critical"),
        F.size(F.collect_set(minute)).alias("total"),
    )


def daily_totals_stream(purchases: DataFrame) -> DataFrame:
    """Streaming purchases and revenue per calendar day."""
    return purchases.groupBy(F.to_date("sold_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("revenue")
    )


def run_sensor_critical_ranking_stream(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Consume sensor_readings as a stream and return the current critical counts."""
    state_dir = state_dir or fresh_folder(spark, "sensor-critical-stream")
    source = read_stream(spark, stream_source(data_dir, "sensor_readings"), "sensor_readings", files_per_trigger)
    return run_available(critical_counts_stream(source), state_dir, ["sensor_id"])


def run_station_critical_share_stream(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, share: float = 0.8, files_per_trigger: int | None = None
) -> DataFrame:
    """Consume station_readings as a stream and return stations above the critical share."""
    state_dir = state_dir or fresh_folder(spark, "station-share-stream")
    source = read_stream(spark, stream_source(data_dir, "station_readings"), "station_readings", files_per_trigger)
    days = run_available(station_day_counts_stream(source), state_dir, ["station_id", "reading_date"])
    shares = days.groupBy("station_id").agg((F.sum("critical") / F.sum("total")).alias("share"))
    return shares.where(F.col("share") > share)


def run_daily_purchase_totals_stream(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Consume purchases as a stream and return the current totals per day."""
    state_dir = state_dir or fresh_folder(spark, "daily-purchases-stream")
    source = read_stream(spark, stream_source(data_dir, "purchases"), "purchases", files_per_trigger)
    return run_available(daily_totals_stream(source), state_dir, ["day"])


SENSOR_CRITICAL_COUNTS_SQL = """
SELECT sensor_id, CAST(count(*) AS BIGINT) AS n FROM sensor_readings
WHERE pm10 > 50 GROUP BY sensor_id
"""

STATION_CRITICAL_SHARE_SQL = """
WITH r AS (
  SELECT DISTINCT station_id, reading_date, hour, minute, free_slots
  FROM station_readings WHERE free_slots IS NOT NULL
)
SELECT station_id, count_if(free_slots < 3) / count(*) AS share
FROM r GROUP BY station_id HAVING share > 0.8
"""

DAILY_PURCHASE_TOTALS_SQL = """
SELECT CAST(sold_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS n, sum(price) AS revenue
FROM purchases GROUP BY 1
"""
