"""Laws every report keeps, whatever the data and however it is partitioned."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cinepulse.operators import reports, scores
from cinepulse.sources.tables import load_table

COUNT_REPORTS = {
    "category_activity": (reports.category_activity, "event_count"),
    "hourly_activity": (reports.hourly_activity, "event_count"),
    "campaign_performance": (reports.campaign_performance, "campaign_click_count"),
    "page_activity": (reports.page_activity, "event_count"),
    "campaign_content_performance": (reports.campaign_content_performance, "event_count"),
}


@pytest.mark.parametrize("name", sorted(COUNT_REPORTS))
def test_counts_sum_to_typed_rows(spark, odd_dir, name):
    fn, col = COUNT_REPORTS[name]
    log = load_table(spark, odd_dir, "activity_log")
    total = fn(log).agg(F.sum(col)).first()[0]
    assert total == log.where(F.col("event_type").isNotNull()).count()


@pytest.mark.parametrize("name", sorted(COUNT_REPORTS))
def test_results_do_not_depend_on_partitioning(spark, sf_tiny, name):
    fn, _ = COUNT_REPORTS[name]
    log = load_table(spark, sf_tiny, "activity_log")
    one = Counter(tuple(r) for r in fn(log.repartition(1)).collect())
    many = Counter(tuple(r) for r in fn(log.repartition(13, "user_id")).collect())
    assert one == many


def test_rollup_levels_sum_to_the_total(spark, odd_dir):
    rows = reports.campaign_rollup(load_table(spark, odd_dir, "activity_log")).collect()
    total = [r.event_count for r in rows if r.level == 3]
    assert len(total) == 1
    for level in range(3):
        assert sum(r.event_count for r in rows if r.level == level) == total[0]


def test_scores_equal_the_sum_of_their_parts(spark, odd_dir):
    log = load_table(spark, odd_dir, "interaction_log")
    parts = {(r.user_id, r.movie_id): r for r in scores.score_components(log).collect()}
    for r in scores.user_item_scores(log).collect():
        p = parts[(r.user_id, r.movie_id)]
        sums = [p.sum_click, p.sum_like, p.sum_rating, p.sum_review]
        assert r.total_score == (None if None in sums else sum(sums))


def test_scores_do_not_depend_on_partitioning(spark, sf_tiny):
    log = load_table(spark, sf_tiny, "interaction_log")
    one = Counter(tuple(r) for r in scores.user_item_scores(log.coalesce(1)).collect())
    many = Counter(tuple(r) for r in scores.user_item_scores(log.repartition(17)).collect())
    assert one == many
