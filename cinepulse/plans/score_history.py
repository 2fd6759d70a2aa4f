"""Every preference score with the period in which it held.

A dated snapshot stores all scores again each day.  The history stores a score
once for as long as it stays the same, so any past date can still be looked up
while the table grows only with what changed.

A history is a folder of parts, one per extension, and a ledger naming them.  A
part has the periods that ended and the state of all pairs to go on from; it
counts only once the ledger names it, so a failed extension is simply run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinepulse.functions.times import label_date
from cinepulse.operators.scores import PAIR_KEYS, PART_SUMS, score_components, total_of_parts
from cinepulse.plans.oracle_sql import score_parts
from cinepulse.sources.tables import load_table
from cinepulse.sources.workspace import path_exists, run_folder

_PART_SCHEMA = (f"user_id long, movie_id string, valid_from string, valid_to string, total_score long, "
                f"{', '.join(f'{p} long' for p in PART_SUMS)}, part string, current boolean")


def _recorded(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """Last landing date and name of every part that counts, in order; one per extension."""
    if not path_exists(spark, f"{root}/ledger"):
        return []
    return [tuple(r) for r in spark.read.schema("through string, part string").parquet(f"{root}/ledger").orderBy("through").collect()]


def _read_parts(spark: SparkSession, root: str, parts: list[str], current: bool) -> DataFrame:
    """Periods that ended in ``parts``, or (``current``) the state that they left."""
    if not parts:
        return spark.createDataFrame([], _PART_SCHEMA).drop("part", "current")
    rows = spark.read.schema(_PART_SCHEMA).option("basePath", root).parquet(*(f"{root}/part={p}" for p in parts))
    return rows.where(F.col("current") == current).drop("part", "current")


def extend_score_history(spark: SparkSession, root: str, log: DataFrame) -> str | None:
    """Add all landing dates of ``log`` after the last recorded one; returns the last date added, if any.

    Dates recorded before are passed over, so adding one again changes nothing.
    A pair brings its stored state and one row of sums per new date; running
    sums over these rows tell where its score changed.
    """
    recorded = _recorded(spark, root)
    through = recorded[-1][0] if recorded else ""
    new = log.withColumn("day", label_date("landed_at")).where(F.col("day") > through)
    last = new.agg(F.max("day")).first()[0]
    if last is None:
        return None
    state = _read_parts(spark, root, [part for _, part in recorded[-1:]], current=True)
    rows = (state.select(*PAIR_KEYS, F.lit(through).alias("day"), "valid_from", *PART_SUMS)
            .unionByName(score_components(new, keys=("day", *PAIR_KEYS)), allowMissingColumns=True))

    by_day = Window.partitionBy(*PAIR_KEYS).orderBy("day")
    before = F.lag("total_score").over(by_day)
    first = F.row_number().over(by_day) == 1
    scored = (rows.select(*PAIR_KEYS, "day", "valid_from", *(F.sum(p).over(by_day).cast("long").alias(p) for p in PART_SUMS))
              .withColumn("total_score", total_of_parts().cast("long"))
              .withColumn("changed", first | ~F.col("total_score").eqNullSafe(before))
              .withColumn("since", F.last(F.when(F.col("changed"), F.coalesce("valid_from", "day")), ignorenulls=True).over(by_day)))

    def period(since: F.Column, until: F.Column, total: F.Column, current: bool) -> F.Column:
        sums = [(F.col(p) if current else F.lit(None).cast("long")).alias(p) for p in PART_SUMS]
        return F.struct(since.alias("valid_from"), until.alias("valid_to"), total.alias("total_score"), *sums,
                        F.lit(current).alias("current"))

    ended = F.when(F.col("changed") & ~first, period(F.lag("since").over(by_day), F.col("day"), before, False))
    lasting = F.when(F.lead("day").over(by_day).isNull(),
                     period(F.col("since"), F.lit(None).cast("string"), F.col("total_score"), True))
    part = uuid.uuid4().hex
    (scored.select(*PAIR_KEYS, F.array(ended, lasting).alias("periods"))
     .select(*PAIR_KEYS, F.inline(F.filter("periods", lambda p: p.isNotNull())))
     .write.partitionBy("current").parquet(f"{root}/part={part}"))
    spark.createDataFrame([(last, part)], "through string, part string").coalesce(1).write.mode("append").parquet(f"{root}/ledger")
    return last


def read_score_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per pair and period; ``valid_to`` is NULL for scores that still hold."""
    parts = [part for _, part in _recorded(spark, root)]
    return (_read_parts(spark, root, parts, current=False).unionByName(_read_parts(spark, root, parts[-1:], current=True))
            .select(*PAIR_KEYS, "valid_from", "valid_to", "total_score"))


def scores_at(history: DataFrame, date: str) -> DataFrame:
    """The scores as they stood after landing date ``date``."""
    held = (F.col("valid_from") <= date) & (F.col("valid_to").isNull() | (F.col("valid_to") > date))
    return history.where(held).select(*PAIR_KEYS, "total_score")


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of all landed interactions: all dates but the latest at once, then the latest as a daily run adds it."""
    root, log = run_folder(spark, "score-history"), load_table(spark, data_dir, "interaction_log")
    latest = log.agg(F.max(label_date("landed_at"))).first()[0]
    extend_score_history(spark, root, log.where(label_date("landed_at") < F.lit(latest)))
    extend_score_history(spark, root, log)
    return read_score_history(spark, root)


#: The same periods from the scores of every pair on every landing date.
SCORE_HISTORY_SQL = f"""
WITH l AS (SELECT user_id, movie_id, left(landed_at, 10) AS day, {score_parts()} FROM interaction_log),
     days AS (SELECT day, row_number() OVER (ORDER BY day) AS n FROM (SELECT DISTINCT day FROM l)),
     pairs AS (SELECT user_id, movie_id, min(day) AS first_day FROM l GROUP BY ALL),
     sums AS (SELECT user_id, movie_id, day, sum(r) AS r, sum(v) AS v, sum(c) AS c, sum(l) AS l FROM l GROUP BY ALL),
     snaps AS (SELECT p.user_id, p.movie_id, d.day, d.n, CAST(sum(r) + sum(v) + sum(c) + sum(l) AS BIGINT) AS total_score
               FROM pairs p JOIN days d ON d.day >= p.first_day
               JOIN sums s ON s.user_id IS NOT DISTINCT FROM p.user_id AND s.movie_id IS NOT DISTINCT FROM p.movie_id AND s.day <= d.day
               GROUP BY ALL),
     marks AS (SELECT *, n - row_number() OVER (PARTITION BY user_id, movie_id, total_score ORDER BY n) AS run FROM snaps)
SELECT user_id, movie_id, min(day) AS valid_from, (SELECT day FROM days WHERE days.n = max(marks.n) + 1) AS valid_to, total_score
FROM marks GROUP BY user_id, movie_id, total_score, run
"""
