"""Data-quality and reach reports against brute-force Python statements."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

from cinepulse.plans import activity
from cinepulse.schemas import ACTIVITY_VOCABULARY
from cinepulse.sources.tables import load_table


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_value_variants(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = load_table(spark, data_dir, "activity_log").collect()
    want = Counter()
    for r in rows:
        for col, words in ACTIVITY_VOCABULARY.items():
            v = r[col]
            if v is not None and v not in words and v.strip().lower() in words:
                want[(col, v, v.strip().lower())] += 1
    got = {(r.column_name, r.raw_value, r.canonical): r.rows
           for r in activity.activity_value_variants(spark, data_dir).collect()}
    assert got == dict(want)


def test_approximate_reach_within_bounds(spark, sf_small):
    exact = {(r.utm_campaign, r.utm_source, r.utm_medium): r.users
             for r in activity.distinct_users_per_campaign(spark, sf_small).collect()}
    approx = {(r.utm_campaign, r.utm_source, r.utm_medium): r.users_estimate
              for r in activity.approx_distinct_users_per_campaign(spark, sf_small).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n


def test_approximate_hourly_users_within_bounds(spark, sf_small):
    from cinepulse.functions.times import parse_event_time
    from pyspark.sql import functions as F
    log = load_table(spark, sf_small, "activity_log")
    exact = {r.w: r.n for r in log.select(F.window(parse_event_time("timestamp"), "1 hour").start.alias("w"),
                                          "user_id").groupBy("w").agg(F.count_distinct("user_id").alias("n"))
             .collect()}
    approx = {r.window_start: r.users_estimate for r in activity.approx_hourly_active_users(spark, sf_small).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n


def test_user_summary_counts(spark, sf_small):
    rows = load_table(spark, sf_small, "activity_log").collect()
    events, movies = Counter(), defaultdict(set)
    for r in rows:
        if r.user_id is not None:
            events[r.user_id] += 1
            if r.movie_id is not None:
                movies[r.user_id].add(r.movie_id)
    got = {r.user_id: (r.events, r.movies) for r in activity.activity_user_summary(spark, sf_small).collect()}
    assert got == {u: (n, len(movies[u])) for u, n in events.items()}
