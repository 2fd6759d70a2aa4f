"""Landing runs, CSV batches, snapshots and the score table."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from cinepulse.plans import jobs
from cinepulse.schemas import ACTIVITY_FIELDS


def _msg(offset, partition, value):
    return (offset, partition, dt.datetime(2026, 3, 1, 0, 0, offset % 60), value)


def _event(user, **over):
    fields = {k: f"{k}-{user}" for k in ACTIVITY_FIELDS}
    fields.update(over)
    import json
    return json.dumps(fields, ensure_ascii=False)


class Boom(RuntimeError):
    pass


def test_score_job_stops_when_no_batch_matches(spark, sf_tiny):
    assert jobs.preference_score_job(spark, sf_tiny, pattern="1999-01-01_*").isEmpty()


def _listing(spark, *labels):
    """A made-up listing with one score batch per label."""
    return spark.createDataFrame(
        [(f"s3a://pref-landing/landed_at={x}/part.csv", "pref-landing", f"landed_at={x}/part.csv", 9, dt.datetime(2026, 3, 1))
         for x in labels], "object_path string, bucket string, object_key string, size_bytes long, last_modified timestamp")
