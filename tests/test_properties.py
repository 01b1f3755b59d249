"""Property tests against brute-force Python versions on generated inputs."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from arenalytics.operators import attendance as att
from arenalytics.operators import cleaning
from arenalytics.operators import geocoding as geo
from arenalytics.sources.sessions import conform_session_columns
from arenalytics.tables import BOUNDARIES_SCHEMA
from helpers import raw_rows, session

VENUES = ["a", "b", " a", "A", "Lumen Str", "Lumen - Arena Centrale", "Atelier QA", None]

rows_strategy = st.lists(
    st.tuples(st.sampled_from(VENUES), st.integers(2015, 2027), st.sampled_from([None, -1, 0, 5, 4000])),
    min_size=0,
    max_size=40,
)


def brute_established(rows):
    kept = []
    for venue, year, duration in rows:
        if venue in cleaning.TEST_SITES:
            continue
        venue = cleaning.VENUE_ALIASES.get(venue, venue)
        if venue is None or duration is None or duration <= 0 or not 2018 <= year <= 2025:
            continue
        kept.append((venue, year))
    first = {}
    for v, y in kept:
        first[v] = min(first.get(v, y), y)
    out = {}
    for v, y in kept:
        if y > first[v]:
            out[(y, v)] = out.get((y, v), 0) + 1
    return sorted((y, v, n) for (y, v), n in out.items())


@settings(max_examples=15, deadline=None)
@given(rows_strategy, st.integers(1, 5))
def test_established_attendance_matches_brute_force(spark, rows, parts):
    raw = raw_rows(spark, [session(i, v, y, duration=d) for i, (v, y, d) in enumerate(rows)]).repartition(parts)
    valid = cleaning.valid_sessions(cleaning.exclude_test_venues(conform_session_columns(raw)))
    got = sorted(tuple(r) for r in att.established_attendance(valid).collect())
    assert got == brute_established(rows)


def brute_inside(x, y, rings):
    crossings = 0
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
                crossings += 1
    return crossings % 2 == 1


@settings(max_examples=8, deadline=None)
@given(st.integers(0, 10_000))
def test_reverse_geocode_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    polygons = []
    for bid in range(1, 5):
        cx, cy = rnd.uniform(-20, 20), rnd.uniform(-20, 20)
        pts = [(cx + rnd.uniform(-6, 6), cy + rnd.uniform(-6, 6)) for _ in range(rnd.randint(3, 6))]
        rings = [pts + [pts[0]]]
        if rnd.random() < 0.5:
            hole = [(cx + rnd.uniform(-1, 1), cy + rnd.uniform(-1, 1)) for _ in range(3)]
            rings.append(hole + [hole[0]])
        polygons.append((bid, f"C{bid}", f"R{bid}", rings))
    b = spark.createDataFrame(
        [(bid, c, r, [[{"lon": x, "lat": y} for x, y in ring] for ring in rings]) for bid, c, r, rings in polygons],
        BOUNDARIES_SCHEMA,
    )
    points = [(round(rnd.uniform(-28, 28), 3), round(rnd.uniform(-28, 28), 3)) for _ in range(60)]
    pts = spark.createDataFrame(points, "latitude double, longitude double").distinct()
    got = {(r.latitude, r.longitude): r.admin1_name for r in geo.reverse_geocode(pts, b).collect()}
    for lat, lon in set(points):
        owners = [bid for bid, _, _, rings in polygons if brute_inside(lon, lat, rings)]
        want = f"R{min(owners)}" if owners else None
        assert got[(lat, lon)] == want


def test_row_counts_survive_enrichment_on_irregular_tables(spark):
    from arenalytics.plans import enrichment, sessions
    from oracle import odd_dir

    tables = odd_dir()
    n = sessions.cleaned(spark, tables).count()
    assert enrichment.attach_places(spark, tables).count() == n
    assert enrichment.attach_subdivisions(spark, tables).count() == n
    assert enrichment.holiday_flags(spark, tables).count() == n
