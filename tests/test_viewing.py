"""Attribution of plays and the resume shelf on made-up events."""

from __future__ import annotations

import random

import pytest

from cinepulse.operators.viewing import continue_watching, play_attribution, watch_next
from cinepulse.schemas import ACTIVITY_SCHEMA

TAGS = [("spring", None, "cpc"), ("spring", "naver", "cpc"), (None, None, None), ("autumn", "naver", "cpc")]


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    rng = random.Random(3)
    kinds = ["ad_click", "play_start", "play_complete", "movie_click", "Play_Start", None]
    made = []
    for _ in range(3000):
        campaign, source, medium = rng.choice(TAGS)
        minute = rng.randint(0, 600)
        made.append(dict.fromkeys(ACTIVITY_SCHEMA.fieldNames()) | {
            "user_id": rng.choice(["busy"] * 6 + ["a", "b", None]), "movie_id": rng.choice(["m1", "m2", "m3", None]),
            "timestamp": rng.choice([f"2026-03-01T{minute // 60:02}:{minute % 60:02}:00"] * 9 + ["junk"]),
            "event_type": rng.choices(kinds, [1, 5, 5, 1, 1, 1])[0], "utm_campaign": campaign, "utm_source": source, "utm_medium": medium})
    return made


def attributed(rows: list[dict]) -> dict:
    """Every play looks through all clicks."""
    def tags(row: dict) -> tuple:
        return tuple(row[f"utm_{k}"] for k in ("campaign", "source", "medium"))

    def known(row: dict) -> bool:
        return row["user_id"] is not None and row["timestamp"] != "junk"

    clicks = [r for r in rows if r["event_type"] == "ad_click" and known(r)]
    counts: dict = {}
    for row in rows:
        if row["event_type"] in ("ad_click", "play_start", "play_complete"):
            place = ("ad_click", "play_start", "play_complete").index(row["event_type"])
            before = [c for c in clicks if known(row) and c["user_id"] == row["user_id"] and c["timestamp"] <= row["timestamp"]]
            latest = [tags(c) for c in before if c["timestamp"] == max(b["timestamp"] for b in before)]
            if place == 0:
                if not known(row):
                    continue
                key = (True, *tags(row))
            else:
                key = (True, *min(latest, key=lambda t: [(v is not None, v or "") for v in t])) if latest else (False, None, None, None)
            counts.setdefault(key, [0, 0, 0])[place] += 1
    return {key: tuple(n) for key, n in counts.items()}


@pytest.mark.parametrize("piece_minutes", [60, 7, 100_000])
def test_plays_go_to_the_latest_click(spark, rows, piece_minutes):
    df = spark.createDataFrame([tuple(r.values()) for r in rows], ACTIVITY_SCHEMA).repartition(5)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in play_attribution(df, piece_minutes * 60_000_000).collect()}
    assert found == attributed(rows)
    assert sum(n[1] for n in found.values()) == sum(r["event_type"] == "play_start" for r in rows)


def test_repeated_and_reordered_rows_change_no_shelf(spark, rows):
    once = spark.createDataFrame([tuple(r.values()) for r in rows], ACTIVITY_SCHEMA)
    again = spark.createDataFrame([tuple(r.values()) for r in rows[::-1] + rows[::3]], ACTIVITY_SCHEMA)
    shelf = sorted(map(tuple, continue_watching(once).collect()))
    assert shelf and shelf == sorted(map(tuple, continue_watching(again).collect()))


def test_empty_log(spark, rows):
    nothing = spark.createDataFrame([], ACTIVITY_SCHEMA)
    assert not play_attribution(nothing).collect() and not continue_watching(nothing).collect()


@pytest.mark.parametrize("piece_minutes", [1, 60, 100_000])
def test_watch_next_equals_a_search_through_all_later_starts(spark, rows, piece_minutes):
    """However a user's events are cut, and with repeated and reordered rows."""
    known = [r for r in rows if r["user_id"] and r["movie_id"] and r["timestamp"] != "junk"]
    viewers: dict = {}
    for done in (r for r in known if r["event_type"] == "play_complete"):
        later = [(r["timestamp"], r["movie_id"]) for r in known if r["event_type"] == "play_start" and r["user_id"] == done["user_id"]
                 and r["timestamp"] > done["timestamp"] and r["movie_id"] != done["movie_id"]]
        if later:
            viewers.setdefault((done["movie_id"], min(later)[1]), set()).add(done["user_id"])
    df = spark.createDataFrame(rows[::-1] + rows[:500], ACTIVITY_SCHEMA)
    found = watch_next(df, piece_micros=piece_minutes * 60_000_000).collect()
    assert {(r["movie_id"], r["next_movie_id"]): r["viewers"] for r in found} == {k: len(v) for k, v in viewers.items()}
    for movie in ("m1", "m2", "m3"):
        own = sorted((r for r in found if r["movie_id"] == movie), key=lambda r: r["position"])
        assert own == sorted(own, key=lambda r: (-r["viewers"], r["next_movie_id"]))
