"""Players over time, forecasts and site crawls on made-up rows."""

import datetime as dt
import random

import pytest

from arenalytics.operators import crawling, forecast, players
from arenalytics.plans import sessions as jobs

SESSIONS = "id_location long, player_email string, end timestamp_ntz"


def log(spark, rows):
    return spark.createDataFrame([(1, e, dt.datetime(*day, 12)) for e, day in rows], SESSIONS)


def test_retention_counts_players_once_a_year(spark):
    rows = [(" A@x ", (2019, 5, 1)), ("a@X", (2019, 6, 1)), ("a@x", (2021, 1, 1)), ("b@x", (2019, 1, 1)), ("c@x", (2021, 2, 2)), (None, (2019, 1, 1)), (" \t", (2019, 1, 1))]
    found = {tuple(r) for r in players.retention(log(spark, rows)).collect()}
    assert found == {(2019, 2019, 2, 1.0), (2019, 2021, 1, 0.5), (2021, 2021, 1, 1.0)}


def test_months_are_counted_from_stored_sketches_also_when_sessions_come_late(spark, tmp_path):
    rng = random.Random(3)
    rows = [(f"p{rng.randint(0, 3000)}", (2020 + m // 12, m % 12 + 1, 5)) for m in (0, 1, 2, 5, 14, 30) for _ in range(rng.randint(500, 2500))]
    rng.shuffle(rows)
    path = str(tmp_path / "sketches")
    for start in (0, 3000):  # the second load holds sessions of the same months
        players.add_to_sketches(path, log(spark, rows[start : start + 3000 if start == 0 else None]))
    players.add_to_sketches(path, log(spark, rows[:100]))
    found = {r.month: (r.players, r.players_12_months) for r in players.active_players(spark, path).collect()}
    months = [dt.date(2020 + m // 12, m % 12 + 1, 1) for m in range(31)]
    assert sorted(found) == months
    by_month = {m: {e for e, (y, mm, _) in rows if (y, mm) == (m.year, m.month)} for m in months}
    for i, m in enumerate(months):
        exact = len(by_month[m]), len(set().union(*[by_month[x] for x in months[max(0, i - 11) : i + 1]]))
        assert found[m] == pytest.approx(exact, rel=0.05)


def test_no_sessions_no_months(spark, tmp_path):
    players.add_to_sketches(str(tmp_path / "none"), log(spark, []))
    assert players.active_players(spark, str(tmp_path / "none")).count() == 0


def test_forecast_rows_weeks_and_values(spark):
    last, rows = dt.date(2024, 6, 30), []
    for age, count in [(0, 5), (6, 1), (7, 2), (56, 3), (62, 1), (63, 8)]:  # days before the last
        rows += [("x", tuple((last - dt.timedelta(age)).timetuple()[:3]))] * count
    found = {r.week: r for r in forecast.weekly_forecast(log(spark, rows)).collect()}
    assert sorted(found) == list(range(-7, 9))
    assert [found[w].sessions for w in (-7, -1, 0, 1)] == [0, 2, 6, None]
    assert found[0].week_start == dt.date(2024, 6, 24) and found[8].week_start == dt.date(2024, 8, 19)
    fading = forecast.FADING
    assert found[0].forecast == found[-7].forecast == pytest.approx((4 + 8 * fading) / (1 + fading))
    weeks = {0: 6, 1: 2, 8: 4, 9: 8}
    assert found[1].forecast == pytest.approx(sum(n * fading**w for w, n in weeks.items()) / sum(fading**w for w in range(10)))
    assert forecast.weekly_forecast(log(spark, [])).count() == 0


def test_forecast_beats_repeating_the_last_known_week(spark, sf001):
    rows = jobs.attendance_forecast(spark, sf001).where("week <= 0").toPandas()
    valid = jobs.valid(spark, sf001).where("id_location is not null and end > '1901-01-01'").select("id_location", "end").toPandas()
    age = (rows.week_start.max() + dt.timedelta(6) - valid.end.dt.date).map(lambda d: d.days // 7)
    before = valid[age == 8].groupby("id_location").size()
    repeated = rows.id_location.map(before).fillna(0)
    assert ((rows.forecast - rows.sessions) ** 2).sum() <= 0.8 * ((repeated - rows.sessions) ** 2).sum()


def test_crawl_follows_chains_and_cycles(spark):
    link = lambda *to: "".join(f'<a class="loc-link" href="{t}">x</a>' for t in to)
    when = dt.datetime(2024, 1, 1)
    rows = [
        (1, "N", "http://n/s", when, link("/a", "/a", "http://n/b") + '<a class="loc-link">no target</a>'),
        (2, "N", "http://n/a", when, link("/c")),
        (3, "N", "http://n/c", when, link("/d", "/s", "/c")),
        (4, "N", "http://n/d", when, '<h1 class="venue-title"> Hall </h1>' + link("/gone") + '<a class="loc-link" href="/soon">Coming soon</a>'),
        (5, "N", "http://n/b", when, link("/only-in-the-old-page")),
        (6, "N", "http://n/b", when + dt.timedelta(1), link("/d")),
        (7, "N", "http://n/unlinked", when, link("/s")),
        (8, "M", "http://n/s", when, link("/m")),
    ]
    pages = spark.createDataFrame(rows, "page_id long, provider string, url string, fetched_at timestamp_ntz, html string")
    starts = spark.createDataFrame([("N", "http://n/s"), ("M", "http://m/none"), ("O", None)], "provider string, url string")
    found = {tuple(r) for r in crawling.crawl(starts, pages).collect()}
    assert found == {
        ("N", "http://n/s", 0, 1, None), ("N", "http://n/a", 1, 2, None), ("N", "http://n/b", 1, 6, None), ("N", "http://n/c", 2, 3, None),
        ("N", "http://n/d", 2, 4, "Hall"), ("N", "http://n/gone", 3, None, None), ("M", "http://m/none", 0, None, None),
    }
