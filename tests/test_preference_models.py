"""Similar movies, score quantiles and recommendations against brute-force statements."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from fractions import Fraction

import pandas as pd

from cinepulse.operators import similarity
from cinepulse.plans import preference


def _scores(spark, data_dir):
    return [r for r in preference.user_item_scores(spark, data_dir).collect()
            if r.user_id is not None and r.movie_id is not None and r.total_score is not None]


def _exact_neighbours(rows, k=10):
    """Neighbours ordered by exact fractions: (movie, rank) -> neighbour, cosine, shared users."""
    vec = defaultdict(dict)
    for user, movie, score in rows:
        vec[movie][user] = score
    squares = {m: sum(v * v for v in u.values()) for m, u in vec.items()}
    want = {}
    for a in vec:
        cands = []
        for b in vec:
            shared = set(vec[a]) & set(vec[b])
            if b != a and shared and squares[a] and squares[b]:
                dot = sum(vec[a][u] * vec[b][u] for u in shared)
                cands.append((Fraction(-dot * abs(dot), squares[b]), b, dot / math.sqrt(squares[a] * squares[b]),
                              len(shared)))
        for rank, (_, b, cosine, n) in enumerate(sorted(cands)[:k], start=1):
            want[(a, rank)] = (b, cosine, n)
    return want


def _assert_neighbours(got, want):
    got = {(r.movie_id, r.rank): (r.neighbour_id, r.similarity, r.shared_users) for r in got.collect()}
    assert {key: (b, n) for key, (b, _, n) in got.items()} == {key: (b, n) for key, (b, _, n) in want.items()}
    assert all(math.isclose(got[key][1], want[key][1], rel_tol=1e-9, abs_tol=1e-12) for key in want)


def test_similar_movies_equal_exact_fractions(spark, sf_small):
    rows = [(r.user_id, r.movie_id, r.total_score) for r in _scores(spark, sf_small)]
    _assert_neighbours(preference.similar_movies(spark, sf_small), _exact_neighbours(rows))


def test_similar_movies_over_many_title_blocks(spark):
    # Made-up scores: one user has scored every title, the others a few.
    rng = random.Random(3)
    rows = [(u, f"M{t:03d}", rng.randint(-3, 9)) for u in range(40)
            for t in rng.sample(range(60), 60 if u == 7 else rng.randint(1, 6))]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id string, total_score bigint")
    _assert_neighbours(similarity.similar_movies(df, title_block=16), _exact_neighbours(rows))


def test_products_are_the_same_in_small_steps(monkeypatch):
    # Made-up scores of ten users in one pair of title blocks.
    rng = random.Random(4)
    rows = [(u, t, float(rng.randint(-3, 9)), 0, 1) for u in range(10) for t in rng.sample(range(16), 9)]
    pdf = pd.DataFrame(rows, columns=["user_id", "title", "score", "low", "high"])
    at_once = similarity._multiply_blocks(8)(pdf)
    monkeypatch.setattr(similarity, "_MAX_PRODUCTS", 7)
    assert len(at_once) and at_once.equals(similarity._multiply_blocks(8)(pdf))


def test_quantiles_are_exact_for_small_movies(spark, sf_small):
    rows = [r for r in preference.user_item_scores(spark, sf_small).collect()
            if r.movie_id is not None and r.total_score is not None]
    per = defaultdict(list)
    for r in rows:
        per[r.movie_id].append(r.total_score)
    got = {r.movie_id: (r.n, r.p50, r.p90) for r in preference.approx_score_quantiles(spark, sf_small).collect()}
    assert set(got) == set(per)
    for m, vals in per.items():
        vals.sort()
        n = len(vals)
        assert got[m] == (n, vals[math.ceil(0.5 * n) - 1], vals[math.ceil(0.9 * n) - 1])
