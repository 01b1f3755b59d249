"""Geometry and address matching against brute force. Names and addresses are made up."""

import math
import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from arenalytics.operators import addresses, geocoding, nearest
from arenalytics.tables import BOUNDARIES_SCHEMA


def polygon(rng, x, y, size, corners):
    """A ring around a centre with uneven radius, closed."""
    turns = sorted(rng.uniform(0, 2 * math.pi) for _ in range(corners))
    ring = [(x + size * rng.uniform(0.3, 1) * math.cos(t), y + size * rng.uniform(0.3, 1) * math.sin(t)) for t in turns]
    return [*ring, ring[0]]


def plain_owner(shapes, x, y):
    """Smallest polygon whose rings a ray towards larger x crosses an odd number of times."""
    for number, rings in shapes:
        crossed = 0
        for ring in rings:
            for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
                crossed += (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1
        if crossed % 2:
            return f"r{number}"
    return None


@pytest.mark.parametrize("cell", [1.0, 0.3, 7.0])
def test_polygon_cover_equals_plain_ray_casting(spark, cell):
    rng = random.Random(2)
    square = [(-3, -3), (5, -3), (5, 6), (-3, 6), (-3, -3)]
    shapes = [(1, [square, [(0, 0), (0, 2), (2, 2), (2, 0), (0, 0)]])]
    shapes += [(n, [polygon(rng, rng.uniform(-9, 9), rng.uniform(-9, 9), rng.choice([0.2, 2, 6]), rng.choice([3, 8, 60]))]) for n in range(2, 12)]
    rows = [(n, "FR", f"r{n}", [[{"lon": float(x), "lat": float(y)} for x, y in ring] for ring in rings]) for n, rings in shapes]
    points = [(rng.uniform(-12, 12), rng.uniform(-12, 12)) for _ in range(1500)] + [(1.0, 1.0), (4.0, 4.0), (2.5, 1.0), (-2.0, 5.0)]
    found = geocoding.reverse_geocode(
        spark.createDataFrame([(y, x) for x, y in points], "latitude double, longitude double"), spark.createDataFrame(rows, BOUNDARIES_SCHEMA), cell
    )
    assert {(r.longitude, r.latitude): r.admin1_name for r in found.collect()} == {p: plain_owner(shapes, *p) for p in points}


def test_inner_cells_keep_no_edges(spark):
    square = [{"lon": float(x), "lat": float(y)} for x, y in [(0, 0), (50, 0), (50, 50), (0, 50), (0, 0)]]
    cover = geocoding.boundary_cover(spark.createDataFrame([(1, "FR", "r", [square])], BOUNDARIES_SCHEMA))
    inner = cover.where("cell_x between 1 and 48 and cell_y between 1 and 48")
    assert inner.count() == 48 * 48 and inner.where(~F.col("odd") | (F.size("edges") > 0)).count() == 0
    assert cover.agg(F.max(F.size("edges"))).first()[0] <= 4


def kilometres(a, b):
    """Great-circle distance by the haversine formula."""
    (lat1, lon1), (lat2, lon2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("few", [32, 1])
def test_nearest_equals_brute_force_everywhere_on_the_globe(spark, monkeypatch, few):
    monkeypatch.setattr(nearest, "FEW_POINTS", few)
    rng = random.Random(5)
    anywhere = lambda: (rng.choice([-90.0, 90.0, rng.uniform(-90, 90), rng.uniform(-90, 90)]), rng.choice([-180.0, 180.0, *[rng.uniform(-180, 180)] * 4]))
    town = [(48 + rng.random() / 50, 2 + rng.random() / 50) for _ in range(120)]
    places = {anywhere() for _ in range(60)} | {(48.01, 2.01), (-48.0, -178.0), (0.0, 180.0), (0.0, -180.0)}
    venues = [("Nova", f"n{i}", *p) for i, p in enumerate(town)] + [("Nova", "twin", *town[0]), ("Nova", "a-twin", *town[0])]
    venues += [("Hexa", f"h{i}", *anywhere()) for i in range(90)] + [("Solo", "only", 90.0, 12.0), ("Solo", "pole", 90.0, -50.0)]
    odd = [("Hexa", "far", 91.0, 0.0), ("Hexa", "none", None, 0.0), ("None", "x", 1e21, 5.0), ("Hexa", "nan", float("nan"), 1.0)]
    found = nearest.nearest_by_kind(
        spark.createDataFrame([*places, (95.0, 1.0), (None, 1.0)], "latitude double, longitude double"),
        spark.createDataFrame(venues + odd, "provider string, key string, latitude double, longitude double"), "provider", "key",
    ).collect()
    assert {(r.latitude, r.longitude, r.provider) for r in found} == {(*p, k) for p in places for k in ("Nova", "Hexa", "Solo")} and len(found) == 3 * len(places)
    where = {(kind, key): (lat, lon) for kind, key, lat, lon in venues}
    for r in found:
        place = (r.latitude, r.longitude)
        best = min(kilometres(place, p) for (kind, _), p in where.items() if kind == r.provider)
        assert r.distance_km == pytest.approx(best, abs=1e-3) and kilometres(place, where[r.provider, r.key]) == pytest.approx(best, abs=1e-3)
        assert r.key not in ("n0", "twin", "pole") or r.provider == "Solo" and r.key == "only"


def edits(a, b):
    row = range(len(b) + 1)
    for i, c in enumerate(a, 1):
        new = [i]
        for j, d in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return row[-1]


def plain_distance(a, b):
    """Least cost over all pairings of the words of two addresses."""
    a, b = addresses.address_words(a), addresses.address_words(b)
    if not a or len(a) != len(b):
        return 99
    cost = lambda v, w: edits(v, w) if not any(map(str.isdecimal, v + w)) else 99 * (v != w)
    return min(sum(map(cost, a, other)) for other in permutations(b))


def test_words_of_an_address():
    assert addresses.address_words("12 BIS, Rue de l'Étoile_x²\n") == ["12", "bis", "rue", "de", "l", "etoile", "x"]
    assert addresses.address_words("École ß İ") == ["ecole", "ß", "i"] and addresses.address_words(" -- ") == []


def test_typed_addresses_equal_trying_every_place(spark):
    rng = random.Random(7)
    words = ["rue", "rues", "du", "de", "port", "part", "lilas", "12", "13", "a", "", "étoile", "etoil", "zürich"]
    text = lambda: " ".join(rng.choices(words, k=rng.randint(0, 5)))

    def slip(t):
        letters = list(t)
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(letters) + 1)
            letters[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "E"])
        moved = "".join(letters).split(" ")
        rng.shuffle(moved)
        return ", ".join(moved)

    places = [(i, text(), rng.randint(1, 3), f"f{i}", float(i)) for i in range(60)]
    typed = [(i, slip(rng.choice(places)[1]) if i % 3 else text()) for i in range(300)] + [(900, None), (901, "!"), (902, "12"), (903, "12")]
    found = addresses.place_addresses(
        spark.createDataFrame(typed, "entry_id long, address string"),
        spark.createDataFrame(places, "place_id long, source_address string, rank int, formatted_address string, latitude double"),
    ).collect()
    assert len(found) == len(typed)
    for r in found:
        best = min((plain_distance(r.address or "", p[1]), p[2], p[0]) for p in places)
        expected = (best[0], best[2], f"f{best[2]}") if best[0] <= 2 else (None, None, None)
        assert (r.distance, r.place_id, r.formatted_address) == expected, r
