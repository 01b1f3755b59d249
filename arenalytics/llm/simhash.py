"""Near-duplicate documents by 64-bit SimHash fingerprints and Golay-code keys.

A fingerprint bit is set if it is set in over half of the hashes of a text's
word shingles. Two texts are linked if their fingerprints differ in at most
``MAX_BITS`` bits, and groups are what such links connect.

Links are found with the perfect binary Golay code, whose words of 23 bits each
lie within 3 bits of exactly one of 4096 codewords. A segment of 23 bits is
decoded together with its 23 neighbours at one bit's distance, which gives one
or several codeword numbers; segments at most 2 bits apart have a neighbour in
common and so share a number. Of 4 differing bits, two disjoint segments either
have at most 2 each, and then share a pair of numbers, or one has 3 or more.
Then the other segment and the remaining 18 bits have at most one between them,
and an exact part of them serves as key. Fingerprints that share a key are
compared bit by bit, so no link is missed and none is false.

Equal fingerprints are one node, whatever their number. Fingerprints under one
key are not paired with each other: a large group is searched outward from one
member, and those reached are not compared again, which gives links that
connect the group without listing its pairs.

Null and blank texts have fingerprint zero and are linked like any other. Rows
with one id share a group if their texts do not differ. An empty table gives an
empty result. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import materialize
from .components import connected_components
from .words import row_slices, segment_sums, text_groups

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

# Generator polynomial of the [23, 12] Golay code.
_GOLAY = 0b110001110101
_SEGMENT = 23
_SEGMENT_MASK = (1 << _SEGMENT) - 1
# Groups under one key up to this size are compared pair by pair.
_SMALL_GROUP = 24


def _shingles(text: str, size: int) -> list[bytes]:
    # Bytes fold only A-Z and split only at ASCII white space.
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if len(words) <= size:
        return [b" ".join(words)] if words else []
    return list(map(b" ".join, zip(*(words[i:] for i in range(size)))))


def fingerprints(texts: list[str], size: int = SHINGLE_WORDS) -> np.ndarray:
    """Fingerprint of each text as an unsigned 64-bit integer."""
    from xxhash import xxh64_intdigest

    out = np.zeros(len(texts), np.uint64)
    for start, stop in text_groups(texts, 400_000):
        parts = [_shingles(t, size) for t in texts[start:stop]]
        counts = np.fromiter(map(len, parts), np.int64, len(parts))
        total = int(counts.sum())
        hashes = np.fromiter(
            map(xxh64_intdigest, chain.from_iterable(parts), repeat(HASH_SEED)), np.uint64, total
        )
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(total, 8), axis=1)
        ones = segment_sums(bits, np.concatenate([[0], np.cumsum(counts)]))
        out[start:stop] = np.packbits(2 * ones > counts[:, None], axis=1).view(">u8").ravel()
    return out


def _fingerprint_batches(batches, size):
    for batch in row_slices(batches):
        found = fingerprints([t or "" for t in batch.column(1).to_pylist()], size)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "print"])


def _codewords() -> np.ndarray:
    words = np.zeros(4096, np.int64)
    for bit in range(12):
        words ^= np.where(np.arange(4096) >> bit & 1, _GOLAY << bit, 0)
    return words


def decoding_table() -> np.ndarray:
    """Number of the nearest codeword for each of the 2**23 words."""
    flips = 1 << np.arange(_SEGMENT)
    one, two, three = np.array([0]), [], []
    two = [a | b for i, a in enumerate(flips) for b in flips[:i]]
    three = [ab | c for ab in two for c in flips if c < (ab & -ab)]
    table = np.zeros(1 << _SEGMENT, np.uint16)
    words = _codewords()
    for error in chain(one, flips, two, three):
        table[words ^ error] = np.arange(4096)
    return table


def nearby_codewords(segments: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codeword numbers of each segment and its one-bit neighbours, sorted, and which are first of their kind."""
    near = np.sort(table[segments[:, None] ^ np.concatenate([[0], 1 << np.arange(_SEGMENT)])], axis=1).astype(np.int64)
    first = np.ones(near.shape, bool)
    first[:, 1:] = near[:, 1:] != near[:, :-1]
    return near, first


def link_keys(prints: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(positions, keys)``: fingerprints at most 4 bits apart have a key in common."""
    prints = prints.astype(np.int64)
    a, b = prints & _SEGMENT_MASK, prints >> _SEGMENT & _SEGMENT_MASK
    rest = prints >> 2 * _SEGMENT & ((1 << 18) - 1)
    near_a, first_a = nearby_codewords(a, table)
    near_b, first_b = nearby_codewords(b, table)
    row, i, j = np.nonzero(first_a[:, :, None] & first_b[:, None, :])
    positions, keys = [row], [near_a[row, i] << 12 | near_b[row, j]]
    low, high = (1 << 11) - 1, _SEGMENT_MASK & ~((1 << 11) - 1)
    exact = [a, rest << _SEGMENT | a & low, rest << _SEGMENT | a & high]
    exact += [b, rest << _SEGMENT | b & low, rest << _SEGMENT | b & high]
    for kind, value in enumerate(exact, 1):
        positions.append(np.arange(len(prints)))
        keys.append(kind << 48 | value)
    return np.concatenate(positions), np.concatenate(keys)


def _key_batches(batches):
    table = decoding_table()
    for batch in batches:
        for start in range(0, batch.num_rows, 4096):
            part = batch.slice(start, 4096)
            prints, nodes = part.column(0).to_numpy(), part.column(1).to_numpy()
            positions, keys = link_keys(prints, table)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(prints[positions]), pa.array(nodes[positions])], names=["key", "print", "node"]
            )


def _spanning_links(prints: np.ndarray, nodes: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what pairs within ``max_bits`` would connect; one fewer than nodes at most."""
    left, links = np.arange(len(prints)), []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            close = np.bitwise_count(prints[left] ^ prints[at]) <= max_bits
            found = left[close]
            links.append((np.full(len(found), nodes[at]), nodes[found]))
            reached.extend(found.tolist())
            left = left[~close]
    return links


def _links_of_keys(keys, prints, nodes, max_bits):
    """Links among rows sorted by key."""
    prints = prints.view(np.uint64)  # bits of signed integers are counted in their absolute value
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    links = []
    for start, size in zip(starts[sizes > _SMALL_GROUP].tolist(), sizes[sizes > _SMALL_GROUP].tolist()):
        links += _spanning_links(prints[start : start + size], nodes[start : start + size], max_bits)
    small = np.repeat((sizes > 1) & (sizes <= _SMALL_GROUP), sizes)
    keys, prints, nodes = keys[small], prints[small], nodes[small]
    for lag in range(1, _SMALL_GROUP):
        same = np.flatnonzero(keys[lag:] == keys[:-lag]) if lag < len(keys) else np.zeros(0, np.int64)
        if not len(same):
            break
        same = same[np.bitwise_count(prints[same] ^ prints[same + lag]) <= max_bits]
        links.append((nodes[same], nodes[same + lag]))
    pairs = np.concatenate([np.stack(p, axis=1) for p in links]) if links else np.zeros((0, 2), np.int64)
    return np.unique(pairs, axis=0)


def _link_batches(batches, max_bits):
    held = [np.zeros(0, np.int64)] * 3
    for batch in chain(batches, [None]):
        if batch is not None:
            held = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns)]
        # The last key may go on in the next batch.
        stop = np.searchsorted(held[0], held[0][-1]) if batch is not None and len(held[0]) else len(held[0])
        if stop:
            pairs = _links_of_keys(*[h[:stop] for h in held], max_bits)
            held = [h[stop:] for h in held]
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row of ``docs``.

    ``fingerprint`` is written as 16 hexadecimal digits and ``component_id`` is
    the smallest id of the row's group.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys find fingerprints up to {MAX_BITS} bits apart")
    prints = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: _fingerprint_batches(batches, shingle_words), "doc_id long, print long"
    )
    prints = materialize(prints, "prints")
    nodes = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("node")), "nodes")
    keyed = nodes.where("node is not null").mapInArrow(_key_batches, "key long, print long, node long")
    links = (
        keyed.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(lambda batches: _link_batches(batches, max_bits), "a long, b long")
    )
    groups = nodes.join(connected_components(links), "node", "left").select(
        "print", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(groups, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
