"""Approximate audit within its error bound; radius clusters against a sequential pass."""

import math

from pyspark.sql import functions as F

from arenalytics.operators import catalog as cat
from arenalytics.operators import mapping
from arenalytics.plans import catalog as catalog_jobs
from arenalytics.plans import enrichment
from oracle import data_dir, odd_dir


def test_approx_coverage_within_five_percent(spark):
    for tables in (data_dir("sf0.01"), odd_dir()):
        exact = enrichment.geocode_coverage(spark, tables).collect()[0].asDict()
        approx = enrichment.approx_geocode_coverage(spark, tables).collect()[0].asDict()
        for k, v in exact.items():
            assert abs(approx[k] - v) <= 0.05 * v, (k, v, approx[k])


def test_radius_clusters_conserve_points_and_keep_seeds_apart(spark):
    tables = data_dir("sf0.01")
    c = catalog_jobs.catalog_frame(spark, tables)
    clusters = mapping.radius_clusters(cat.mappable(c)).cache()
    counts = {r.provider: r.venues for r in cat.provider_counts(c, spark.read.parquet(f"{tables}/providers.parquet")).collect()}
    per_zoom = clusters.groupBy("provider", "zoom").agg(F.sum("points").alias("n")).collect()
    for r in per_zoom:
        assert r.n == counts[r.provider]
    assert {r.zoom for r in per_zoom} == set(mapping.ZOOM_LEVELS)
    rows = clusters.where(F.col("zoom") == 12).collect()
    by_provider = {}
    for r in rows:
        by_provider.setdefault(r.provider, []).append(r)
    for members in by_provider.values():
        for i, a in enumerate(members):
            for b in members[i + 1:]:
                assert math.hypot(a.cluster_x - b.cluster_x, a.cluster_y - b.cluster_y) > 0


def sequential_radius(cells, radius):
    """One pass over each provider's and zoom's positions, most markers first: join the nearest earlier seed or seed."""
    groups = {}
    for c in cells:
        groups.setdefault((c.provider, c.zoom), []).append(c)
    out = []
    for (provider, zoom), members in groups.items():
        members.sort(key=lambda c: (-c.points, c.px, c.py))
        seeds = []
        for c in members:
            best = None
            for i, (s, _) in enumerate(seeds):
                d = (s.px - c.px) * (s.px - c.px) + (s.py - c.py) * (s.py - c.py)
                if d <= radius * radius and (best is None or d < best[0]):
                    best = (d, i)
            if best is None:
                seeds.append((c, [c]))
            else:
                seeds[best[1]][1].append(c)
        for _, group in seeds:
            n = sum(m.points for m in group)
            out.append((provider, zoom, n, round(sum(m.px * m.points for m in group) / n, 6),
                        round(sum(m.py * m.points for m in group) / n, 6)))
    return sorted(out)


def clusters_of(frame):
    return sorted((r.provider, r.zoom, r.points, round(r.cluster_x, 6), round(r.cluster_y, 6)) for r in frame.collect())


def lon_at_pixel(px, zoom):
    return px / (256.0 * 2 ** zoom) * 360.0 - 180.0


def test_radius_clusters_match_a_sequential_pass_on_listings(spark):
    mapped = cat.mappable(catalog_jobs.catalog_frame(spark, data_dir("sf0.01")))
    cells = mapping.marker_spots(mapped).collect()
    assert clusters_of(mapping.radius_clusters(mapped)) == sequential_radius(cells, float(mapping.CELL_PIXELS))


def test_radius_clusters_match_a_sequential_pass_on_odd_markers(spark):
    rows = []
    # A chain of markers 30 px apart at zoom 12 across a 64-cell boundary: each
    # one's fate depends on the previous one's.
    for i in range(40):
        rows.append(("chain", 45.0 + (i % 3) * 1e-5, lon_at_pixel(512000 - 600 + 30 * i, 12)))
    # One spot repeated many times (a hot cell), with a light neighbour.
    rows += [("chain", 45.0, lon_at_pixel(512000 + 5, 12))] * 50
    rows.append(("chain", 45.0, lon_at_pixel(512000 + 40, 12)))
    # Equal weights, so ties are broken by position; latitude past the square world.
    rows += [("ties", 10.0, 20.0), ("ties", 10.0, 20.0002), ("ties", 10.0002, 20.0), ("ties", 89.9, -179.9)]
    rows.append(("single", -33.0, 151.0))
    mapped = spark.createDataFrame(rows, "provider string, latitude double, longitude double")
    cells = mapping.marker_spots(mapped).collect()
    got = clusters_of(mapping.radius_clusters(mapped))
    assert got == sequential_radius(cells, float(mapping.CELL_PIXELS))
    per_zoom = {}
    for provider, zoom, n, _, _ in got:
        per_zoom[(provider, zoom)] = per_zoom.get((provider, zoom), 0) + n
    assert per_zoom == {(p, z): c for p, c in (("chain", 91), ("ties", 4), ("single", 1)) for z in mapping.ZOOM_LEVELS}


def test_radius_clusters_cross_large_grid_boundaries(spark):
    # Two markers 20 px apart on either side of pixel 512000 (cell 12800) at zoom 12.
    rows = [("p", 45.0, lon_at_pixel(512000 - 10, 12)), ("p", 45.0, lon_at_pixel(512000 + 10, 12))]
    mapped = spark.createDataFrame(rows, "provider string, latitude double, longitude double")
    out = mapping.radius_clusters(mapped, zooms=(12,)).collect()
    assert [r.points for r in out] == [2]


def test_grid_clusters_sum_to_provider_counts(spark):
    tables = data_dir("sf0.01")
    c = catalog_jobs.catalog_frame(spark, tables)
    counts = {r.provider: r.venues for r in cat.provider_counts(c, spark.read.parquet(f"{tables}/providers.parquet")).collect()}
    sums = mapping.cluster_points(cat.mappable(c)).groupBy("provider", "zoom").agg(F.sum("points").alias("n")).collect()
    assert sums and all(r.n == counts[r.provider] for r in sums)


def test_radius_clusters_never_reach_beyond_the_radius(spark):
    # 54 pixels apart.
    rows = [("p", 45.0, lon_at_pixel(512000 + x, 12)) for x in (0, 54)]
    mapped = spark.createDataFrame(rows, "provider string, latitude double, longitude double")
    assert [r.points for r in mapping.radius_clusters(mapped, zooms=(12,)).collect()] == [1, 1]
