"""Clusters of markers across zoom levels against a sequential pass from the deepest level up."""

from collections import Counter

import pytest

from arenalytics.operators import mapping

RADIUS = float(mapping.CELL_PIXELS)


def sequential_tree(markers, zooms):
    """Points of every cluster per provider and zoom, with those of the cluster above it."""
    out = []
    for provider in {m[0] for m in markers}:
        found = Counter((x, y) for p, x, y in markers if p == provider)
        for deeper, zoom in zip([None, *zooms], zooms):
            scale, seeds, joined = 2.0**zoom, [], {}
            for (x, y), points in sorted(found.items(), key=lambda c: (-c[1], c[0])):
                near = [((sx - x) ** 2 + (sy - y) ** 2, i) for i, (sx, sy) in enumerate(seeds)]
                near = [n for n in near if n[0] * scale**2 <= RADIUS**2]
                if not near:
                    seeds.append((x, y))
                joined[x, y] = seeds[min(near)[1]] if near else (x, y)
            above = Counter()
            for position, points in found.items():
                above[joined[position]] += points
            if deeper is not None:
                out += [(provider, deeper, n, above[joined[position]]) for position, n in found.items()]
            found = above
        out += [(provider, zooms[-1], n, 0) for n in found.values()]
    return sorted(out)


@pytest.mark.parametrize("task_positions", [0, mapping.TASK_POSITIONS])
def test_tree_equals_a_sequential_pass_and_counts_add_up(spark, monkeypatch, task_positions):
    monkeypatch.setattr(mapping, "TASK_POSITIONS", task_positions)
    rows = [("chain", 45.0 + (i % 3) * 1e-3, 2.0 + 0.011 * i) for i in range(25)] + [("chain", 45.0, 2.4)] * 6
    rows += [("far", 10.0, 20.0), ("far", -60.0, -179.9), ("far", 89.9, 179.9)]
    mapped = spark.createDataFrame(rows, "provider string, latitude double, longitude double")
    zooms = (3, 7, 8, 10)
    spots = mapping.marker_spots(mapped, (0,)).collect()
    markers = [(s.provider, s.px, s.py) for s in spots for _ in range(s.points)]
    tree = mapping.cluster_tree(mapped, zooms).collect()
    points = {(r.provider, r.cluster): r.points for r in tree}
    assert len(points) == len(tree)
    got = sorted((r.provider, r.zoom, r.points, points.get((r.provider, r.parent), 0)) for r in tree)
    assert got == sequential_tree(markers, sorted(zooms, reverse=True))
    children = Counter()
    for r in tree:
        children[r.provider, r.parent] += r.points
    assert all(children[r.provider, r.cluster] == r.points for r in tree if r.zoom < 10)
    assert all((r.parent is None) == (r.zoom == 3) for r in tree)


def test_tree_of_no_markers_is_empty(spark):
    nothing = spark.createDataFrame([], "provider string, latitude double, longitude double")
    assert mapping.cluster_tree(nothing, (0, 1)).count() == 0


def test_radius_clusters_are_the_same_in_one_task_and_in_rounds(spark, monkeypatch):
    rows = [(f"p{i % 2}", 45.0 + (i * 37 % 101) * 2e-3, 2.0 + (i * 53 % 97) * 3e-3) for i in range(300)]
    mapped = spark.createDataFrame(rows, "provider string, latitude double, longitude double")

    def found():
        clusters = mapping.radius_clusters(mapped, (6, 9, 11)).collect()
        return sorted((c.provider, c.zoom, c.points, round(c.cluster_x, 6), round(c.cluster_y, 6)) for c in clusters)

    in_one_task = found()
    monkeypatch.setattr(mapping, "TASK_POSITIONS", 0)
    assert in_one_task == found()
