"""Packing is complete, gapless and close to the fewest sequences."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from riskledger.llm.bin_evolution import cross, evolve, least_bins
from riskledger.llm.packing import document_pieces, pack_pieces


def fewest(sizes: list[int], capacity: int) -> int:
    """Tries every way to place the items."""
    best = len(sizes)

    def place(at: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(sizes):
            best = len(rooms)
            return
        for i, room in enumerate(rooms):
            if room >= sizes[at]:
                place(at + 1, [*rooms[:i], room - sizes[at], *rooms[i + 1 :]])
        place(at + 1, [*rooms, capacity - sizes[at]])

    place(0, [])
    return best


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=8), st.integers(0, 9))
def test_small_lots_need_no_more_than_the_fewest(sizes, seed):
    best = evolve(sizes, 20, [], seed, population=8, generations=40)
    loads = np.bincount(best, sizes)
    assert loads.min() > 0 and loads.max() <= 20
    assert least_bins(sizes, 20) <= fewest(sizes, 20) <= len(loads) <= fewest(sizes, 20) + (len(sizes) > 6)


def test_crossing_keeps_every_item():
    draw = random.Random(5)
    sizes = [draw.randrange(1, 60) for _ in range(200)]
    solutions = []
    for seed in (1, 2):
        best = evolve(sizes, 100, [], seed, generations=0)
        solutions.append([np.flatnonzero(best == at).tolist() for at in range(best.max() + 1)])
    for _ in range(20):
        child = cross(*solutions, sizes, 100, draw)
        assert sorted(i for members in child for i in members) == list(range(200))
        assert max(sum(sizes[i] for i in members) for members in child) <= 100
        solutions = [child, solutions[0]]


def check(packed, capacity: int) -> int:
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_many_lots(spark):
    draw = random.Random(4)
    rows = [(i // 2, draw.choice([1, draw.randrange(1, 40), draw.randrange(1, 101)]), "x") for i in range(3000)]
    pieces = spark.createDataFrame(rows, "doc_id long, length long, offset string")
    packed = pack_pieces(pieces, capacity=100, lot=500).collect()
    assert sorted((r.doc_id, r.length) for r in packed) == sorted((r[0], r[1]) for r in rows)
    assert check(packed, 100) <= -(-sum(r[1] for r in rows) // 100) + 2
    assert pack_pieces(pieces.limit(0)).count() == 0


def test_tiny_pieces(spark):
    pieces = spark.range(5000).selectExpr("id as doc_id", "1L as length")
    assert check(pack_pieces(pieces, capacity=64, lot=50).collect(), 64) == 79


def test_documents(spark):
    texts = [None, "", "one two", "one two", "long text " * 3000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, piece string")
    packed = pack_pieces(document_pieces(docs)).collect()
    lengths = {}
    for r in packed:
        assert r.start == r.piece * 4096
        lengths[r.doc_id] = lengths.get(r.doc_id, 0) + r.length
    assert lengths == {0: 1, 1: 1, 2: 3, 3: 3, 4: 6001}
    assert check(packed, 4096) == 2
