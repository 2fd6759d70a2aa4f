"""Records and landed values that a lax parser or reader would change."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from cinepulse.operators.similarity import similar_movies
from cinepulse.schemas import ACTIVITY_FIELDS
from cinepulse.streaming import reports as live


def test_equal_similarities_go_by_id(spark):
    # b and c are multiples of a, so all three are equally similar to each other
    rows = [(u, m, s * f) for u, s in ((1, 1), (2, 3), (3, 7)) for m, f in (("a", 1), ("b", 3), ("c", 7))]
    scores = spark.createDataFrame(rows, "user_id long, movie_id string, total_score long")
    found = {(r["movie_id"], r["rank"]): r["neighbour_id"] for r in similar_movies(scores).collect()}
    assert found == {("a", 1): "b", ("a", 2): "c", ("b", 1): "a", ("b", 2): "c", ("c", 1): "a", ("c", 2): "b"}


def test_live_counts_take_records_in_any_order(spark, tmp_path):
    record = json.dumps({f: "x" for f in ACTIVITY_FIELDS})
    rows = [(0, i, f"2026-03-{1 + i * 5 % 28:02d} 00:00:00", record) for i in range(8)]
    schema = "topic_partition int, msg_offset long, broker_time timestamp, value string"
    messages = spark.createDataFrame(rows, "topic_partition int, msg_offset long, broker_time string, value string") \
        .withColumn("broker_time", F.to_timestamp("broker_time"))
    for part, offsets in enumerate(([7, 0], [3, 7], [1, 5, 2], [6, 4, 0])):
        messages.where(F.col("msg_offset").isin(offsets)).coalesce(1).write.parquet(f"{tmp_path}/src/part_{part}")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/src/*")
        report = live.category_counts(live.live_landable_activity(stream))
        live.maintain_small_report(report, f"{tmp_path}/table", f"{tmp_path}/checkpoint").awaitTermination()
    assert [r["event_count"] for r in spark.read.parquet(f"{tmp_path}/table").collect()] == [8]
