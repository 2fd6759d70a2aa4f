"""Streamed reports on small made-up inputs: restarts, NULL rules and compaction."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from cinepulse.operators import reports, scores
from cinepulse.streaming import reports as live

SCHEMA = ("user_id bigint, movie_id string, timestamp string, event_type string, movie_category string, "
          "page string, rating int, review int, liked int, landed_at string, source_file string")


# Rows below are made up for the tests.
def _row(user, movie, event_type, rating=None, review=None, liked=None, label="2026-03-02_01-00-00"):
    return (user, movie, "2026-03-01T10:00:00+09:00", event_type, "Drama", "main", rating, review, liked,
            label, f"s3a://pref-landing/landed_at={label}/part-0.csv")


def _feed(spark, src, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(src, name))


def test_scores_follow_null_rules_across_restarts_and_compaction(spark):
    root = tempfile.mkdtemp(prefix="stream-scores-")
    src, table, ck = (os.path.join(root, p) for p in ("src", "table", "checkpoint"))
    first = [_row(1, "M1", "rating_submit"), _row(1, "M2", "movie_click"), _row(None, "M1", "like_click", liked=0)]
    second = [_row(1, "M1", "rating_submit", rating=4), _row(1, "M2", "review_submit", review=1),
              _row(2, None, "like_click", liked=1)]
    _feed(spark, src, "a", first)

    def run():
        stream = spark.readStream.schema(SCHEMA).parquet(src + "/*")
        live.maintain_score_table(stream, table, ck).awaitTermination()

    run()
    after_first = {(r.user_id, r.movie_id): r.total_score for r in live.read_score_table(spark, table).collect()}
    assert after_first == {(1, "M1"): None, (1, "M2"): 1, (None, "M1"): -3}
    _feed(spark, src, "b", second)
    run()
    run()  # nothing new
    want = Counter(tuple(r) for r in scores.user_item_scores(spark.createDataFrame(first + second, SCHEMA)).collect())
    assert Counter(tuple(r) for r in live.read_score_table(spark, table).collect()) == want
    assert want[(1, "M1", 4)] == 1
    last = max(int(p.split("=")[1]) for p in os.listdir(table) if p.startswith("batch="))
    live.compact_score_table(spark, table, last)
    assert Counter(tuple(r) for r in live.read_score_table(spark, table).collect()) == want
    _feed(spark, src, "c", first)
    run()  # goes on after the compaction
    want = Counter(tuple(r) for r in scores.user_item_scores(spark.createDataFrame(first + second + first, SCHEMA)).collect())
    assert Counter(tuple(r) for r in live.read_score_table(spark, table).collect()) == want
    assert not os.path.exists(os.path.join(ck, "state"))  # no pairs are held in memory between batches


def test_category_counts_keep_running_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="stream-counts-")
    src = os.path.join(root, "src")
    schema = "movie_category string, event_type string"
    batches = [[("drama", "play_start"), ("drama", None), (None, "ad_click")],
               [("drama", "play_start"), ("Sci-Fi", "play_start")]]
    everything = []
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(src, f"b{i}"))
        everything += rows
        stream = spark.readStream.schema(schema).parquet(src + "/*")
        live.maintain_small_report(live.category_counts(stream), os.path.join(root, "table"),
                                   os.path.join(root, "checkpoint")).awaitTermination()
    got = Counter(tuple(r) for r in spark.read.parquet(os.path.join(root, "table")).collect())
    want = Counter(tuple(r) for r in reports.category_activity(spark.createDataFrame(everything, schema)).collect())
    assert got == want
