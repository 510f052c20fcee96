"""Stream sources, sinks and finite-replay runners.

Channel messages and topic records are read as streams with declared schemas. A run either
processes everything present and stops, or stays live for a set time; its checkpoint folder
lets a later run resume where it stopped without losing or repeating output. Update and
complete mode results go through ``foreachBatch`` into one folder per micro-batch,
overwritten when a batch is retried, so a retry never duplicates rows.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tessera.session import remove_own_folder

TICKER_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("sequence", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("open_24h", T.DoubleType()),
    T.StructField("volume_24h", T.DoubleType()),
    T.StructField("low_24h", T.DoubleType()),
    T.StructField("high_24h", T.DoubleType()),
    T.StructField("volume_30d", T.DoubleType()),
    T.StructField("best_bid", T.DoubleType()),
    T.StructField("best_bid_size", T.DoubleType()),
    T.StructField("best_ask", T.DoubleType()),
    T.StructField("best_ask_size", T.DoubleType()),
    T.StructField("side", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("trade_id", T.LongType()),
    T.StructField("last_size", T.DoubleType()),
])

HEARTBEAT_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("sequence", T.LongType()),
    T.StructField("last_trade_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("time", T.TimestampType()),
])

CHANNELS = {"ticker": TICKER_SCHEMA, "heartbeat": HEARTBEAT_SCHEMA}

# A topic record as this library lands it offline: partition, offset, ingest time, text.
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("ingest_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


def stream_channel_source(
    spark: SparkSession, path: str, channel: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed JSON messages of the ``ticker`` or ``heartbeat`` channel as a typed stream.

    With ``max_files_per_trigger`` each micro-batch takes that many files, oldest first."""
    reader = spark.readStream.schema(CHANNELS[channel])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(path)


def stream_topic_source(spark: SparkSession, fmt: str, **options) -> DataFrame:
    """Topic records as ``(topic_partition, msg_offset, ingest_time, value string)``.

    ``fmt="kafka"`` reads a Kafka topic (pass ``kafka.bootstrap.servers`` and ``subscribe``);
    ``fmt="json"`` reads records landed as JSON lines under ``path``."""
    if fmt == "kafka":
        raw = spark.readStream.format("kafka").options(**options).load()
        return raw.select(
            F.col("partition").alias("topic_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("ingest_time"),
            F.col("value").cast("string").alias("value"),
        )
    path = options.pop("path")
    return spark.readStream.schema(TOPIC_RECORD_SCHEMA).options(**options).format(fmt).load(path)


def stream_topic_sink(
    messages: DataFrame, fmt: str, checkpoint: str, **options
) -> StreamingQuery | None:
    """Publish ``value`` messages without a key and without waiting for acknowledgement.

    ``fmt="kafka"`` writes to a Kafka topic with ``acks=0``; ``fmt="text"`` writes one
    message per line under ``path``. Batch frames are written once; streams are started
    and returned."""
    out = messages.select("value")
    if fmt == "kafka":
        options = {"kafka.acks": "0", **options}
    if out.isStreaming:
        return (
            out.writeStream.format(fmt).options(**options)
            .option("checkpointLocation", checkpoint).outputMode("append").start()
        )
    out.write.format(fmt).options(**options).mode("append").save()
    return None


def run(writer: DataStreamWriter, seconds: float | None = None, every: str = "1 second") -> StreamingQuery:
    """Start a stream whose sink and checkpoint are set, and return it when it has stopped.

    Without ``seconds`` it ends when the available input is done. With them it runs live for
    that time: it looks for new input ``every`` so often and stops between two batches, or
    within one that takes over ten seconds more. A batch cut short is done again by the next
    run with the same checkpoint, so nothing is lost or repeated.
    """
    if seconds is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    query = writer.trigger(processingTime=every).start()
    if not query.awaitTermination(seconds):
        latest = time.monotonic() + 10
        while query.isActive and query.status["isTriggerActive"] and time.monotonic() < latest:
            time.sleep(0.05)
        query.stop()
    return query


def run_append(df: DataFrame, sink: str, checkpoint: str, seconds: float | None = None) -> StreamingQuery:
    """Run a stream in append mode to a Parquet folder, as long as :func:`run` says."""
    return run(
        df.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append"),
        seconds,
    )


def run_batches(
    df: DataFrame, sink: str, checkpoint: str, mode: str, seconds: float | None = None
) -> StreamingQuery:
    """Run a stream in ``update`` or ``complete`` mode, as long as :func:`run` says, writing
    each micro-batch's output to ``sink/_batch=<id>``.

    In complete mode every batch holds the whole result, so once a batch is written the
    folder of the batch before it, if this run wrote it, is removed: the sink holds one
    result, not one per batch."""
    spark = df.sparkSession
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/_batch={batch_id}")
        if mode == "complete":
            for old in [b for b in written if b < batch_id]:
                remove_own_folder(spark, f"{sink}/_batch={old}")
                written.remove(old)
        if batch_id not in written:
            written.append(batch_id)

    return run(df.writeStream.foreachBatch(write).outputMode(mode).option("checkpointLocation", checkpoint), seconds)


def existing(spark: SparkSession, paths: list[str]) -> list[str]:
    """Those of ``paths`` that exist, on whatever file system holds them."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    targets = [(path, jvm.org.apache.hadoop.fs.Path(path)) for path in paths]
    return [path for path, target in targets if target.getFileSystem(conf).exists(target)]


def latest_updates(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """Final result of an update-mode run: each key's row from the last batch that touched it."""
    rows = spark.read.parquet(sink)
    values = [c for c in rows.columns if c not in keys and c != "_batch"]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("_batch")).alias("_row")
    )
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def latest_complete(spark: SparkSession, sink: str) -> DataFrame:
    """Final result of a complete-mode run: the rows of its last batch."""
    rows = spark.read.parquet(sink)
    last = rows.agg(F.max("_batch")).scalar()
    return rows.where(F.col("_batch") == last).drop("_batch")


@contextmanager
def late_by_current_watermark(spark: SparkSession) -> Iterator[None]:
    """Streams started inside judge late rows by the watermark of their own batch, not by that of
    the batch before, which Spark takes where stateful operators may follow each other. They
    run no extra batch without input; state behind the watermark goes with the next rows."""
    wanted = {
        "spark.sql.streaming.statefulOperator.allowMultiple": "false",
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def count_late(stream: DataFrame, work_dir: str, delay_seconds: int, slide: str) -> int:
    """Rows of a stream that came too late for a window, over all batches since the work
    folder began. Spark's own count of dropped rows is taken after rows have been merged.

    The watermark of a batch is the latest ``time`` in the batches before it, less the delay. A row
    that misses any of its sliding windows misses the first, which ends with the ``slide`` that
    holds the row. Each batch leaves one row: the latest time so far and its late rows."""
    spark = stream.sparkSession

    def take(batch: DataFrame, batch_id: int) -> None:
        latest = spark.read.parquet(f"{work_dir}/marks/_batch={batch_id - 1}").first()["latest"] if batch_id else None
        latest = F.lit(latest).cast("bigint")
        closes = F.unix_micros(F.window("time", slide)["end"])
        batch.where("time is not null").select(F.unix_micros("time").alias("at"), closes.alias("closes")).agg(
            F.greatest(F.max("at"), latest).alias("latest"),
            F.count_if(F.col("closes") <= latest - delay_seconds * 1_000_000).alias("late"),
        ).write.mode("overwrite").parquet(f"{work_dir}/marks/_batch={batch_id}")

    run(stream.writeStream.foreachBatch(take).option("checkpointLocation", f"{work_dir}/checkpoint"))
    return spark.read.parquet(f"{work_dir}/marks").agg(F.coalesce(F.sum("late"), F.lit(0))).first()[0]


def end_of_input_marker(spark: SparkSession, control_dir: str, schema: T.StructType, time_col: str) -> None:
    """Write one marker record, far in the future, to a replay's own control folder.

    A finite replay in append mode only emits a window once the watermark passes its end,
    so the last windows would stay open forever. The marker moves the watermark past all
    real data; its own window never closes, so it is never emitted."""
    record = {f.name: None for f in schema.fields}
    record[time_col] = "2999-01-01T00:00:00Z"
    name = f"{control_dir}/end-{uuid.uuid4().hex}.json"
    spark.createDataFrame([(json.dumps(record),)], "v string").coalesce(1).write.text(name)
