"""The two scheduled jobs and their building steps, as runs over the stored tables.

Activity (hourly): land new topic records strictly, scan everything landed,
profile missing values, count events three ways and write dated snapshots.
Preference (daily): land new records leniently, check that a batch landed,
score every observed (user, movie) over all landed rows, write the dated
snapshot and replace the serving SQL table.

Each function writes under a fresh folder of the shared checkpoint root and
returns a lazy DataFrame over what it wrote.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinepulse.functions.times import event_hour, parse_event_time
from cinepulse.operators import scores
from cinepulse.operators.quality import batch_files
from cinepulse.operators.reports import order_by_count, order_by_keys
from cinepulse.plans.activity import ACTIVITY_REPORT_JOB_SQL
from cinepulse.plans.oracle_sql import USER_ITEM_SCORES_SQL
from cinepulse.plans.topics import (ACTIVITY_LANDABLE_SQL, ACTIVITY_MESSAGE_VALIDATION_SQL, INTERACTION_LANDABLE_SQL,
                                    INTERACTION_MESSAGE_VALIDATION_SQL)
from cinepulse.schemas import ACTIVITY_FIELDS, ACTIVITY_SCHEMA, INTERACTION_SCHEMA, LABEL_ZONE
from cinepulse.sources.landing import landing_check, list_landed_objects, scan_landed
from cinepulse.sources.snapshots import publish_table, write_snapshot
from cinepulse.sources.tables import load_table, table_path
from cinepulse.sources.topics import read_file_topic
from cinepulse.sources.workspace import path_exists, run_folder
from cinepulse.streaming.ingest import ACTIVITY, INTERACTION, Family, LandingPaths, land_topic, landing_ledger

LONG_REPORT_COLUMNS = ["report", "column_name", "movie_category", "event_type", "hour",
                       "utm_campaign", "utm_source", "utm_medium", "event_count"]

# In-process SQL database used as the serving table when no URL is given.
DEFAULT_SERVING_URL = "jdbc:derby:memory:cinepulse;create=true"
SERVING_TABLE = "user_item_scores"


def label_of(instant: dt.datetime, tz: str = LABEL_ZONE) -> str:
    """Batch label ``yyyy-MM-dd_HH-mm-ss`` of an instant in zone ``tz``."""
    aware = instant if instant.tzinfo else instant.replace(tzinfo=dt.timezone.utc)
    return aware.astimezone(ZoneInfo(tz)).strftime("%Y-%m-%d_%H-%M-%S")


def date_of(instant: dt.datetime, tz: str = LABEL_ZONE) -> str:
    """Snapshot date ``yyyy-MM-dd`` of an instant in zone ``tz``."""
    return label_of(instant, tz)[:10]


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def landing_paths(root: str) -> LandingPaths:
    """Landing, quarantine and progress folders of one landing consumer under ``root``."""
    return LandingPaths(f"{root}/landing", f"{root}/quarantine", f"{root}/progress")


# ---------------------------------------------------------------- ingest

def activity_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the activity topic strictly (wall-clock label) and read the landed rows back."""
    paths = landing_paths(run_folder(spark, "activity-ingest"))
    topic = read_file_topic(spark, table_path(data_dir, "activity_messages"))
    run = land_topic(spark, topic, ACTIVITY, paths, label_of(_now()))
    return scan_landed(spark, paths.landing, ACTIVITY_SCHEMA, keep_empty=True) if run is not None \
        else spark.createDataFrame([], ACTIVITY_SCHEMA)


def interaction_ingest(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Land the interaction topic leniently, labelled with the run's logical time, and read it back."""
    paths = landing_paths(run_folder(spark, "interaction-ingest"))
    topic = read_file_topic(spark, table_path(data_dir, "interaction_messages"))
    run = land_topic(spark, topic, INTERACTION, paths, label_of(as_of or _now()))
    return scan_landed(spark, paths.landing, INTERACTION_SCHEMA, keep_empty=True) if run is not None \
        else spark.createDataFrame([], INTERACTION_SCHEMA)


def land_in_slices(spark: SparkSession, topic: DataFrame, family: Family, paths: LandingPaths, max_records: int,
                   first_run: dt.datetime, every: dt.timedelta = dt.timedelta(hours=1)) -> int:
    """Scheduled runs that take ``max_records`` records a partition each, until nothing is left; their number."""
    runs = 0
    while land_topic(spark, topic, family, paths, label_of(first_run + runs * every), max_records=max_records) is not None:
        runs += 1
    return runs


def bounded_topic_landing(spark: SparkSession, data_dir: str, max_records: int | None = None) -> DataFrame:
    """Land both topics in bounded runs and return the ledger of what each run took.

    By default a run takes a quarter of the records in the topic's fullest partition.
    """
    root, ledgers = run_folder(spark, "bounded-landing"), []
    for family in (ACTIVITY, INTERACTION):
        topic, paths = read_file_topic(spark, table_path(data_dir, f"{family.name}_messages")), landing_paths(f"{root}/{family.name}")
        fullest = (topic.select("topic_partition", "msg_offset").distinct().groupBy("topic_partition").count()
                   .agg(F.max("count")).first()[0])
        land_in_slices(spark, topic, family, paths, max_records or -(-(fullest or 1) // 4), _now())
        ledgers.append(landing_ledger(spark, paths).select(F.lit(family.name).alias("topic"), "*"))
    return ledgers[0].unionByName(ledgers[1])


# ---------------------------------------------------------------- activity job

REPORT_GRAIN = ["movie_category", "event_type", "hour", "utm_campaign", "utm_source", "utm_medium"]


def activity_report_base(events: DataFrame) -> DataFrame:
    """Events aggregated to the finest grain the reports share, with NULL counts per column.

    The grain is (category, type, hour and the three campaign keys), so the
    result has at most one row per vocabulary combination however many events
    there are: one scan and one shuffle of the large input.
    """
    ts = parse_event_time("timestamp")
    keyed = events.select(*ACTIVITY_FIELDS, ts.alias("event_ts")).select(
        *ACTIVITY_FIELDS, event_hour("event_ts", "UTC").alias("hour"),
        F.col("event_ts").isNull().alias("event_ts_missing"))
    return keyed.groupBy(*REPORT_GRAIN).agg(
        F.count("event_type").alias("event_count"),
        *[F.count_if(F.col("event_ts_missing") if c == "timestamp" else F.col(c).isNull()).alias(f"null_{c}")
          for c in ACTIVITY_FIELDS])


def reports_from_base(base: DataFrame) -> DataFrame:
    """The null profile and the three count reports, rolled up from the report base, in long form."""
    def rollup(name: str, group: list[str]) -> DataFrame:
        return (base.groupBy(*group).agg(F.sum("event_count").cast("bigint").alias("event_count"))
                .withColumn("report", F.lit(name)))

    profile = base.agg(*[F.coalesce(F.sum(f"null_{c}"), F.lit(0)).cast("bigint").alias(c) for c in ACTIVITY_FIELDS])
    profile_long = profile.unpivot([], ACTIVITY_FIELDS, "column_name", "event_count") \
        .withColumn("report", F.lit("null_profile"))
    parts = [profile_long,
             rollup("category_activity", ["movie_category", "event_type"]),
             rollup("hourly_activity", ["hour", "event_type"]),
             rollup("campaign_performance", ["utm_campaign", "utm_source", "utm_medium"])]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select(*LONG_REPORT_COLUMNS).withColumn("hour", F.col("hour").cast("int"))


def activity_reports_long(events: DataFrame) -> DataFrame:
    """The null profile and the three count reports over ``events`` in one long table."""
    return reports_from_base(activity_report_base(events))


def write_activity_snapshots(long_form: DataFrame, root: str, date: str) -> None:
    """Write the three dated count reports from the long table, counts descending (hourly by hour).

    Each report is range-sorted; adaptive execution merges a small one into a single file.
    """
    def report(name: str, cols: list[str], count_alias: str = "event_count") -> DataFrame:
        return (long_form.where(F.col("report") == name)
                .select(*cols, F.col("event_count").alias(count_alias)))

    cat = report("category_activity", ["movie_category", "event_type"])
    write_snapshot(order_by_count(cat, "event_count", ["movie_category", "event_type"]),
                   root, date, "category_activity")
    hourly = report("hourly_activity", ["hour", "event_type"])
    write_snapshot(order_by_keys(hourly, ["hour", "event_type"]),
                   root, date, "hourly_activity")
    camp = report("campaign_performance", ["utm_campaign", "utm_source", "utm_medium"], "campaign_click_count")
    write_snapshot(order_by_count(camp, "campaign_click_count", ["utm_campaign", "utm_source", "utm_medium"]),
                   root, date, "campaign_performance")


def run_activity_reports(spark: SparkSession, events: DataFrame, snapshot_root: str,
                         as_of: dt.datetime) -> DataFrame:
    """Reports over ``events``: the long table is computed once and written, then the three
    dated snapshots are cut from it for the Seoul date of ``as_of``."""
    out_path = f"{snapshot_root}/report_long_{date_of(as_of)}.parquet"
    base = activity_report_base(events).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reports_from_base(base).write.mode("overwrite").parquet(out_path)
    finally:
        base.unpersist()
    long_form = spark.read.parquet(out_path)
    write_activity_snapshots(long_form, snapshot_root, date_of(as_of))
    return long_form


def activity_report_job(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Hourly activity reports over everything landed (the activity log)."""
    root = run_folder(spark, "activity-reports")
    events = load_table(spark, data_dir, "activity_log")
    return run_activity_reports(spark, events, root, as_of or _now())


def activity_end_to_end(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Hourly run: land new activity records strictly, then report over all landed batches."""
    root = run_folder(spark, "activity-hourly")
    as_of = as_of or _now()
    paths = landing_paths(root)
    topic = read_file_topic(spark, table_path(data_dir, "activity_messages"))
    land_topic(spark, topic, ACTIVITY, paths, label_of(as_of))
    events = scan_landed(spark, paths.landing, ACTIVITY_SCHEMA, keep_empty=True)
    return run_activity_reports(spark, events, f"{root}/reports", as_of)


# ---------------------------------------------------------------- preference job

def _empty_scores(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "user_id bigint, movie_id string, total_score bigint")


def score_and_publish(spark: SparkSession, interactions: DataFrame, snapshot_root: str, date: str,
                      serving_url: str = DEFAULT_SERVING_URL, serving_table: str = SERVING_TABLE,
                      preview: bool = True, connection: dict[str, str] | None = None) -> DataFrame:
    """Score every observed pair, write ``<date>.parquet`` (replacing that date only) and replace the serving table.

    ``connection`` holds the table's JDBC properties: user, password, driver.
    """
    result = scores.user_item_scores(interactions)
    path = write_snapshot(result, snapshot_root, date)
    written = spark.read.parquet(path)
    publish_table(written, serving_url, serving_table, connection)
    if preview:
        scores.top_scores_preview(written, 20).show(20, truncate=False)
    return written


def latest_date(objects: DataFrame, bucket: str) -> str | None:
    """The first ten characters of the greatest batch label listed in ``bucket``; None without a batch."""
    return batch_files(objects.where(F.col("bucket") == bucket)).agg(F.max("landed_at").substr(1, 10)).first()[0]


def preference_score_job(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                         pattern: str | None = None, serving_url: str = DEFAULT_SERVING_URL,
                         connection: dict[str, str] | None = None) -> DataFrame:
    """Daily job: gate on a matching landed batch, then score, snapshot and publish.

    Without ``as_of`` the run takes the date of the latest listed batch, and
    without ``pattern`` it looks for a batch of the run's Seoul date.
    """
    objects = load_table(spark, data_dir, "landed_objects")
    date = date_of(as_of) if as_of else latest_date(objects, "pref-landing")
    if date is None or landing_check(objects, pattern or f"{date}_*", "pref-landing").isEmpty():
        return _empty_scores(spark)
    root = run_folder(spark, "preference-daily")
    return score_and_publish(spark, load_table(spark, data_dir, "interaction_log"), root, date, serving_url,
                             connection=connection)


def preference_end_to_end(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                          serving_url: str = DEFAULT_SERVING_URL,
                          connection: dict[str, str] | None = None) -> DataFrame:
    """Daily run: land new interaction records leniently, check the batch landed, score and publish."""
    root = run_folder(spark, "preference-daily")
    as_of = as_of or _now()
    label = label_of(as_of)
    paths = landing_paths(root)
    topic = read_file_topic(spark, table_path(data_dir, "interaction_messages"))
    land_topic(spark, topic, INTERACTION, paths, label)
    listing = list_landed_objects(spark, paths.landing, "pref-landing") if path_exists(spark, paths.landing) \
        else None
    if listing is None or landing_check(listing, label, "pref-landing").isEmpty():
        return _empty_scores(spark)
    interactions = scan_landed(spark, paths.landing, INTERACTION_SCHEMA, keep_empty=True)
    return score_and_publish(spark, interactions, f"{root}/snapshots", date_of(as_of), serving_url, connection=connection)


# DuckDB statements of what the end-to-end runs return: the reports over the landable topic
# records, which the CTE puts in place of the landed log.
def _over_landed(landed_sql: str, log: str, report_sql: str) -> str:
    return f"WITH {log} AS ({landed_sql}) {report_sql}"


ACTIVITY_END_TO_END_SQL = _over_landed(ACTIVITY_LANDABLE_SQL, "activity_log", ACTIVITY_REPORT_JOB_SQL)
PREFERENCE_END_TO_END_SQL = _over_landed(INTERACTION_LANDABLE_SQL, "interaction_log", USER_ITEM_SCORES_SQL)


def _slices(topic: str, validation_sql: str) -> str:
    """The ledger of one topic landed in runs of a quarter of its fullest partition."""
    return f"""
    SELECT '{topic}' AS topic, CAST((place - 1) // ((fullest + 3) // 4) + 1 AS INT) AS run, topic_partition,
           min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS records,
           count(*) FILTER (landable) AS landed, count(*) FILTER (NOT landable) AS quarantined
    FROM (SELECT *, max(place) OVER () AS fullest
          FROM (SELECT *, row_number() OVER (PARTITION BY topic_partition ORDER BY msg_offset) AS place FROM ({validation_sql})))
    GROUP BY ALL"""


BOUNDED_TOPIC_LANDING_SQL = (_slices("activity", ACTIVITY_MESSAGE_VALIDATION_SQL) + " UNION ALL "
                             + _slices("interaction", INTERACTION_MESSAGE_VALIDATION_SQL))
