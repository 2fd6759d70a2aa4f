"""Physical plans: built-in expressions only, pruned scans, one shuffle per aggregate."""

from __future__ import annotations

import re

import pytest

from cinepulse.plans import activity, preference


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = {
    "category_activity": (activity.category_activity, {"movie_category", "event_type"}),
    "hourly_activity": (activity.hourly_activity, {"timestamp", "event_type"}),
    "campaign_performance": (activity.campaign_performance,
                             {"utm_campaign", "utm_source", "utm_medium", "event_type"}),
    "activity_null_profile": (activity.activity_null_profile, None),
    "user_item_scores": (preference.user_item_scores,
                         {"user_id", "movie_id", "event_type", "rating", "review", "liked"}),
    "movie_feedback_stats": (preference.movie_feedback_stats,
                             {"movie_id", "event_type", "rating", "review", "liked"}),
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_reports_stay_in_the_jvm_with_pruned_scans(spark, sf_tiny, name):
    fn, columns = REPORTS[name]
    plan = _plan(fn(spark, sf_tiny))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas", plan)
    assert plan.count("Exchange hashpartitioning") <= 1
    if columns is not None:
        read = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
        assert read, plan
        names = {field.split(":")[0] for field in read[0].split(",")}
        assert names == columns


def test_filters_reach_the_scan(spark, sf_tiny):
    plan = _plan(preference.movie_feedback_stats(spark, sf_tiny))
    assert "IsNotNull(movie_id)" in plan


def test_top_k_per_user_limits_before_the_shuffle(spark, sf_tiny):
    plan = _plan(preference.user_top_movies(spark, sf_tiny))
    assert "WindowGroupLimit" in plan


def test_top_k_report_is_a_distributed_top_k(spark, sf_tiny):
    plan = _plan(activity.campaign_performance_top(spark, sf_tiny))
    assert "TakeOrderedAndProject" in plan
