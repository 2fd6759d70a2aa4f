"""Movie-to-movie cosine similarity over user preference-score vectors.

Each movie is a vector over users of its total score.  Titles are numbered and
cut into blocks, users into parts.  One task multiplies the scores that one
part of the users gave to one pair of title blocks, and Spark sums the partial
products per movie pair.  A user gives a task at most two blocks of titles, so
a user who scored the whole catalogue is spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinepulse.operators.recommend import dense_ids
from cinepulse.sources.workspace import ship_package

#: Titles in a block.
TITLE_BLOCK = 1024
#: Scores that a part of the users holds on average.
SCORES_PER_PART = 500_000
# (movie, movie) products held at once in a task.
_MAX_PRODUCTS = 4_000_000


def _multiply_blocks(titles: int):
    """Products of the scores in one pair of title blocks, summed over the users at hand."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("user_id")
        block = pdf["title"] // titles
        left, right = pdf[block == pdf["low"]], pdf[block == pdf["high"]]
        row, column = left["title"].to_numpy() % titles, right["title"].to_numpy() % titles
        score, other = left["score"].to_numpy(), right["score"].to_numpy()
        first = np.searchsorted(right["user_id"], left["user_id"], side="left")
        partners = np.searchsorted(right["user_id"], left["user_id"], side="right") - first
        ends = np.cumsum(partners)
        dot, shared = np.zeros(titles * titles), np.zeros(titles * titles, np.int64)
        at = 0
        while at < len(left):
            done = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, done + _MAX_PRODUCTS, side="right")))
            many = partners[at:stop]
            a = np.repeat(np.arange(at, stop), many)
            b = np.arange(len(a)) + np.repeat(first[at:stop] - (ends[at:stop] - many - done), many)
            cell = row[a] * titles + column[b]
            dot += np.bincount(cell, score[a] * other[b], titles * titles)
            shared += np.bincount(cell, minlength=titles * titles)
            at = stop
        found = np.flatnonzero(shared)
        a = found // titles + int(pdf["low"].iat[0]) * titles
        b = found % titles + int(pdf["high"].iat[0]) * titles
        return pd.DataFrame({"a": a, "b": b, "dot": dot[found], "shared": shared[found]})[a < b]
    return run


def movie_pair_products(scores: DataFrame, title_block: int = TITLE_BLOCK) -> DataFrame:
    """Dot product and shared-user count of every pair of numbered titles (a < b) that shares a user.

    ``scores`` has one row per (user_id, title) with its ``score``.
    """
    ship_package(scores.sparkSession)
    size = scores.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.max("title"), F.lit(0)).alias("last")).first()
    parts = max(scores.sparkSession.sparkContext.defaultParallelism, size["n"] // SCORES_PER_PART)
    own = F.floor(F.col("title") / title_block)
    spread = (scores.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(size["last"] // title_block))))
              .select("user_id", "title", "score", F.least(own, "block").alias("low"),
                      F.greatest(own, "block").alias("high"), F.pmod(F.xxhash64("user_id"), F.lit(parts)).alias("part")))
    partial = spread.groupBy("low", "high", "part").applyInPandas(
        _multiply_blocks(title_block), "a long, b long, dot double, shared long")
    return partial.groupBy("a", "b").agg(F.sum("dot").alias("dot"), F.sum("shared").alias("shared_users"))


def similar_movies(scores: DataFrame, k: int = 10, title_block: int = TITLE_BLOCK) -> DataFrame:
    """For each movie, the ``k`` movies with the most similar score vectors (cosine).

    A movie's neighbours are ordered by dot**2 / squares, which orders them as
    the cosine does.  Scores are integers, so that fraction is compared exactly
    by its whole part and 36 decimal places; ties go to the smaller id.
    """
    kept = scores.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
                        & F.col("total_score").isNotNull())
    titles = dense_ids(kept, "movie_id", "title")
    norms = kept.groupBy("movie_id").agg(
        F.sum(F.col("total_score").cast("decimal(18,0)") * F.col("total_score")).cast("decimal(18,0)").alias("squares")
    ).where("squares > 0").join(titles, "movie_id")
    pairs = movie_pair_products(kept.join(titles, "movie_id").select(
        "user_id", "title", F.col("total_score").cast("double").alias("score")), title_block)
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "dot", "shared_users"))
    sims = (both.join(norms.select(F.col("title").alias("a"), "movie_id", F.col("squares").alias("na")), "a")
            .join(norms.select(F.col("title").alias("b"), F.col("movie_id").alias("neighbour_id"),
                               F.col("squares").alias("nb")), "b")
            .withColumn("similarity", F.col("dot") / F.sqrt(F.col("na").cast("double") * F.col("nb").cast("double")))
            .withColumn("sign", F.signum("dot").cast("bigint"))
            .withColumn("rest", F.col("dot").cast("decimal(18,0)") * F.col("dot").cast("decimal(18,0)")))
    places = []
    for place in ("whole", "places_18", "places_36"):
        sims = (sims.withColumn(place, F.expr("sign * (rest div nb)"))
                .withColumn("rest", F.expr("cast(rest % nb AS decimal(18,0)) * 1000000000000000000BD")))
        places.append(F.col(place).desc())
    w = Window.partitionBy("movie_id").orderBy(*places, F.col("neighbour_id").asc())
    return (sims.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("movie_id", F.col("rank").cast("int").alias("rank"), "neighbour_id", "similarity",
                    F.col("shared_users").cast("bigint").alias("shared_users")))
