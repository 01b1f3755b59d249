"""Near-duplicate groups against a comparison of all pairs."""

import random

import numpy as np
import pytest
import xxhash

from arenalytics.llm import simhash
from arenalytics.llm.components import connected_components
from texts import frame, odd_texts, prose


def plain_print(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_groups_equal_comparison_of_all_pairs(spark):
    rng = random.Random(1)
    base = [prose(rng, 60) for _ in range(20)]
    near = [b + " " + prose(rng, k) for b in base for k in (1, 2, 3)]
    texts = odd_texts() + base + near + base[:3]
    prints = [plain_print(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    expected = smallest_reachable(range(len(texts)), links)
    got = {r.doc_id: r for r in simhash.near_duplicates(frame(spark, texts)).collect()}
    assert len(got) == len(texts)
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in enumerate(prints)}
    assert {i: r.component_id for i, r in got.items()} == expected


def test_fingerprints_up_to_four_bits_apart_share_a_key():
    rng = np.random.default_rng(2)
    table = simhash.decoding_table()
    left = rng.integers(0, 2**63, 3000, dtype=np.int64)
    right = left.copy()
    for i in range(len(right)):
        for bit in rng.choice(64, rng.integers(0, 5), replace=False):
            right[i] ^= np.int64(np.uint64(1 << int(bit)).astype(np.int64))
    keys = [[set() for _ in left], [set() for _ in left]]
    for side, prints in enumerate((left, right)):
        for row, key in zip(*map(np.ndarray.tolist, simhash.link_keys(prints, table))):
            keys[side][row].add(key)
    assert all(a & b for a, b in zip(*keys))


def test_large_group_under_one_key_is_connected_without_all_pairs():
    rng = np.random.default_rng(3)
    centre = ~np.int64(0x0F0F_1234_5678_9ABC)
    prints = np.unique(centre ^ (np.int64(1) << rng.integers(0, 62, 400)) ^ (np.int64(1) << rng.integers(0, 62, 400)))
    nodes = np.arange(len(prints))
    links = simhash._links_of_keys(np.zeros(len(prints), np.int64), prints, nodes, 4)
    assert len(links) == len(prints) - 1
    assert set(smallest_reachable(nodes.tolist(), links.tolist()).values()) == {0}


def test_components_of_chains_and_stars(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (None, 3)]
    links += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    expected = smallest_reachable({n for p in links[:-61] + links[-60:] for n in p if None not in p}, [p for p in links if None not in p])
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == expected


def test_empty_table_and_limits(spark):
    assert simhash.near_duplicates(frame(spark, [])).count() == 0
    with pytest.raises(ValueError):
        simhash.near_duplicates(frame(spark, []), max_bits=5)
