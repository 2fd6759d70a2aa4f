"""Reports kept current by Structured Streaming.

Each query keeps its running state and source progress in a checkpoint
folder, so a stopped query resumes where it left off without counting a batch
twice.  Sinks are written per micro-batch in a way that a replayed batch
replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinepulse.functions.times import parse_event_time
from cinepulse.operators.messages import RECORD_KEYS, decode_activity
from cinepulse.operators.scores import PAIR_KEYS, score_components, total_of_parts
from cinepulse.schemas import ACTIVITY_FIELDS
from cinepulse.sources.workspace import path_exists


def category_counts(events: DataFrame) -> DataFrame:
    """Running events per (movie_category, event_type); works on a stream or a table."""
    return events.groupBy("movie_category", "event_type").agg(F.count("event_type").alias("event_count"))


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def maintain_small_report(report: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Keep ``table`` equal to a streaming aggregate whose groups are few (complete output).

    Each micro-batch replaces the table with the whole current result, so a
    replayed batch rewrites the same content.  Use it for reports bounded by
    vocabularies (categories, event types), not for per-user results.
    """
    writer = (report.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(table))
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    return writer.start()


def live_landable_activity(messages: DataFrame) -> DataFrame:
    """Landable activity records of a topic stream, each (partition, offset) once.

    Records may arrive in any order and copies at any time, so the state keeps
    the key of every record counted: two numbers each, spread over the state
    partitions.  Use the RocksDB state store for topics that outgrow memory.
    Records are decoded once, where they are read, so their text is never
    shuffled.
    """
    decoded = decode_activity(messages).dropDuplicates(RECORD_KEYS)
    return decoded.where(F.col("reason").isNull()).select(*ACTIVITY_FIELDS)


# ---------------------------------------------------------------- incremental scores

def _append_changes(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        changes = score_components(batch).withColumn("whole", F.lit(False))
        changes.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def maintain_score_table(interactions: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Upsert changed pairs into a log-structured score table once per micro-batch.

    Batch ``n`` owns ``<table>/batch=<n>``, which holds what it adds to the
    part sums of each pair; a replay overwrites it.  The stream itself keeps no
    pairs in memory.  ``read_score_table`` merges the changes into the table's
    current content.
    """
    return (interactions.writeStream.foreachBatch(_append_changes(table)).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _current_parts(spark: SparkSession, table: str) -> DataFrame:
    """Part sums of each pair over all batches since the last compacted one.

    They keep SQL sum semantics, so a pair whose rating sum was NULL turns into
    a number once a rating arrives.
    """
    log = spark.read.parquet(table)
    compacted = log.where("whole").agg(F.max("batch")).first()[0]
    recent = log if compacted is None else log.where(F.col("batch") >= compacted)
    return recent.groupBy(*PAIR_KEYS).agg(*[F.sum(c).alias(c) for c in log.columns if c.startswith("sum_")])


def read_score_table(spark: SparkSession, table: str) -> DataFrame:
    """Current scores of a log-structured score table."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], "user_id bigint, movie_id string, total_score bigint")
    return _current_parts(spark, table).select(*PAIR_KEYS, total_of_parts().alias("total_score"))


# ---------------------------------------------------------------- event-time windows

def hourly_windows(events: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Events per UTC hour of event time and type; an hour is emitted once the watermark passes it.

    Events later than ``lateness`` behind the newest event time are dropped,
    and so are events whose time does not parse.
    """
    timed = events.select(parse_event_time("timestamp").alias("event_ts"), "event_type") \
                  .where(F.col("event_ts").isNotNull())
    return (timed.withWatermark("event_ts", lateness)
            .groupBy(F.window("event_ts", "1 hour"), "event_type")
            .agg(F.count("event_type").alias("event_count"))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "event_type", "event_count"))


def emit_hourly_windows(events: DataFrame, path: str, checkpoint: str, lateness: str = "2 hours") -> StreamingQuery:
    """Append each finished hour to a Parquet table; the file sink commits exactly once."""
    return (hourly_windows(events, lateness).writeStream.outputMode("append").format("parquet")
            .option("path", path).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def compact_score_table(spark: SparkSession, table: str, batch_id: int) -> None:
    """Fold a log-structured score table's history into one row of part sums per pair.

    They are written as ``<table>/batch=<batch_id>`` for the last batch id the
    stream has committed; older batch folders can then be archived by the
    operator.  Reads stay correct before and after, because they start from the
    last compacted batch.
    """
    current = _current_parts(spark, table).withColumn("whole", F.lit(True))
    staged = f"{table}_compacted/batch={batch_id}"
    current.write.mode("overwrite").parquet(staged)
    spark.read.schema(current.schema).parquet(staged).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
