"""Dashboard jobs against plain Python over the same rows."""

from collections import Counter, defaultdict

import pytest

from arenalytics.plans import catalog, dashboard, sessions
from arenalytics.sources.results import read_result
from oracle import data_dir, odd_dir

TABLES = [data_dir("sf0.01"), odd_dir()]


def test_refresh_delivers_attendance_twice_the_same(spark):
    tables = data_dir("sf0.01")
    expected = Counter(map(tuple, sessions.established_attendance_frame(spark, tables).collect()))
    for _ in range(2):
        assert Counter(map(tuple, dashboard.dashboard_refresh(spark, tables).collect())) == expected
    assert read_result(spark, "prepared_valid_sessions").count() == sessions.valid(spark, tables).count()
    assert read_result(spark, "map_catalog").count() == catalog.catalog_frame(spark, tables).count()


@pytest.mark.parametrize("tables", TABLES)
def test_peak_occupancy(spark, tables):
    rows = sessions.valid_sessions_strict(spark, tables).select("location", "id", "start", "end").distinct().collect()
    groups = defaultdict(list)
    for r in rows:
        if r.location is not None and r.start and r.end and r.start < r.end:
            groups[r.end.year, r.location].append((r.start, r.end))
    expected = set()
    for (year, venue), spans in groups.items():
        best = min((-sum(s <= at < e for s, e in spans), at) for at, _ in spans)
        expected.add((year, venue, -best[0], best[1]))
    assert set(map(tuple, dashboard.peak_occupancy(spark, tables).collect())) == expected


@pytest.mark.parametrize("tables", TABLES)
def test_venue_directory(spark, tables):
    names, days = defaultdict(Counter), defaultdict(list)
    for r in sessions.valid(spark, tables).select("id_location", "location", "end").collect():
        if r.id_location is not None:
            names[r.id_location][(r.location or "").strip() or None] += 1
            days[r.id_location] += [r.end.date()] if r.end and r.end.year != 1900 else []
    rows = {r.id_location: r for r in dashboard.venue_directory(spark, tables).collect()}
    assert set(rows) == set(names)
    for i, counts in names.items():
        known = [(-n, name) for name, n in counts.items() if name]
        expected = (min(known)[1] if known else None, len(known), sum(counts.values()), min(days[i], default=None), max(days[i], default=None))
        r = rows[i]
        assert (r.venue, r.name_variants, r.sessions, r.first_date, r.last_date) == expected


@pytest.mark.parametrize("tables", TABLES)
def test_catalog_history(spark, tables):
    fields = ["provider", "key", *dashboard.VERSIONED_FIELDS]
    history = dashboard.catalog_history(spark, tables).cache()
    newest = history.where("valid_to is null").select(*fields)
    assert Counter(map(tuple, newest.collect())) == Counter(map(tuple, catalog.catalog_frame(spark, tables).select(*fields).collect()))
    by_key = defaultdict(list)
    for r in history.collect():
        by_key[r.provider, r.key].append(r)
    for versions in by_key.values():
        versions.sort(key=lambda r: r.version)
        assert [r.version for r in versions] == list(range(1, len(versions) + 1))
        for a, b in zip(versions, versions[1:]):
            assert a.valid_to == b.valid_from and a[3:9] != b[3:9]
