"""Token pieces, best-fit packing and its bounds."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from arenalytics.llm import packing
from arenalytics.llm.subwords import vocabulary_path
from texts import frame, odd_texts, prose


def plain_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]


def test_pieces_cover_each_document(spark):
    texts = odd_texts() + [prose(random.Random(1), n) for n in (0, 1, 20, 24, 25, 26, 300)]
    rows = defaultdict(list)
    for r in packing.token_pieces(frame(spark, texts), vocabulary_path(), 64).collect():
        rows[r.doc_id].append(r)
    for i, ids in enumerate(plain_ids(texts)):
        pieces = sorted(rows[i], key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert all(r.length == 64 for r in pieces[1:]) and 1 <= pieces[0].length <= 64
        at = 0
        for r in pieces:
            assert r.start == at
            part = ids[at : at + r.length]
            assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
            at += r.length
        assert at == len(ids)


def placed_well(rows, capacity):
    fill = defaultdict(list)
    for r in rows:
        fill[r.sequence_id].append((r.offset, r.length))
    for places in fill.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(fill)


def test_partitions_exchange_pieces_until_few_sequences_remain(spark):
    rng = random.Random(2)
    lengths = [rng.randint(1, 100) for _ in range(3000)] + [100] * 50
    pieces = spark.createDataFrame([(i, n, "kept") for i, n in enumerate(lengths)], "doc_id long, length long, row string")
    rows = packing.pack_best_fit(pieces, 100, partition_pieces=200).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(lengths))) and {r.row for r in rows} == {"kept"}
    used = placed_well(rows, 100)
    bound = packing.sequence_bound(np.bincount(lengths, minlength=101), 100)
    assert bound <= used <= 1.02 * bound
    apart = packing.pack_best_fit(pieces, 100, partition_pieces=200, rounds=1).collect()
    assert used <= placed_well(apart, 100)


def test_bound_never_exceeds_the_best_packing():
    rng = random.Random(3)

    def fewest(items, capacity):
        """Exact number of sequences, trying every distinct place."""
        best = len(items)

        def place(i, rooms):
            nonlocal best
            if len(rooms) >= best:
                return
            if i == len(items):
                best = len(rooms)
                return
            for room in set(rooms):
                if room >= items[i]:
                    rest = list(rooms)
                    rest.remove(room)
                    place(i + 1, [*rest, room - items[i]])
            place(i + 1, [*rooms, capacity - items[i]])

        place(0, [])
        return best

    for _ in range(60):
        capacity = rng.randint(5, 30)
        items = sorted((rng.randint(1, capacity) for _ in range(7)), reverse=True)
        bound = packing.sequence_bound(np.bincount(items, minlength=capacity + 1), capacity)
        used = len(packing.best_fit_decreasing(np.array(items), capacity)[2])
        assert bound <= fewest(items, capacity) <= used


def test_empty_table_and_repeated_rows(spark):
    none = packing.token_pieces(frame(spark, []), vocabulary_path(), 64)
    assert packing.pack_best_fit(none, 64).count() == 0
    twice = frame(spark, ["a b c"]).union(frame(spark, ["a b c"]))
    rows = packing.pack_best_fit(packing.token_pieces(twice, vocabulary_path(), 64), 64).collect()
    assert len(rows) == 2 and placed_well(rows, 64) == 1
