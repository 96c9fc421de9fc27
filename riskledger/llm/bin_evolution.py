"""Grouping genetic algorithm for bin packing, on one lot of items.

A solution is its bins, and the genes are whole bins. Crossover injects well-filled bins of one
parent into the other, drops the bins that now hold an item twice, and puts their other items
back by best fit. A season ends early once the bins reach the number that the items need anyway.
"""

from __future__ import annotations

import random

import numpy as np

Bins = list[list[int]]


def best_fit(items: list[int], sizes: list[int], capacity: int, bins: Bins | None = None) -> Bins:
    """Put items, in order, each into the fullest bin with room; ``bins`` are filled first."""
    bins = bins if bins is not None else []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set if a bin with room r exists

    def open_room(room: int, at: int) -> int:
        by_room.setdefault(room, []).append(at)
        return rooms | 1 << room

    for at, members in enumerate(bins):
        rooms = open_room(capacity - sum(sizes[i] for i in members), at)
    for item in items:
        size = sizes[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[at].append(item)
        else:
            room, at = capacity, len(bins)
            bins.append([item])
        rooms = open_room(room - size, at)
    return bins


def least_bins(sizes: list[int], capacity: int) -> int:
    """No packing has fewer bins: total size, and items over half a bin that need one each."""
    return max(-(-sum(sizes) // capacity), sum(2 * size > capacity for size in sizes))


def fitness(bins: Bins, sizes: list[int], capacity: int) -> tuple[int, float]:
    """Fewer bins are better, then fuller ones beside emptier ones."""
    return -len(bins), sum((sum(sizes[i] for i in members) / capacity) ** 2 for members in bins)


def cross(giver: Bins, taker: Bins, sizes: list[int], capacity: int, draw: random.Random) -> Bins:
    """Inject a random half of the giver's fuller bins into the taker."""
    fuller = sorted(giver, key=lambda members: -sum(sizes[i] for i in members))[: (len(giver) + 1) // 2]
    injected = [list(members) for members in fuller if draw.random() < 0.5]
    placed = {item for members in injected for item in members}
    kept, displaced = injected, []
    for members in taker:
        if placed.isdisjoint(members):
            kept.append(list(members))
        else:
            displaced += [item for item in members if item not in placed]
    displaced.sort(key=lambda item: -sizes[item])
    return best_fit(displaced, sizes, capacity, kept)


def evolve(
    sizes: list[int], capacity: int, elites: list[np.ndarray], seed: int, population: int = 6, generations: int = 12
) -> np.ndarray:
    """One season of an island; returns the bin of every item in its best solution.

    ``elites`` are solutions from earlier seasons, this island's or its neighbour's.
    """
    if not sizes:
        return np.zeros(0, np.int32)
    draw = random.Random(seed)
    least = least_bins(sizes, capacity)

    def rank(bins: Bins) -> tuple[int, float]:
        return fitness(bins, sizes, capacity)

    people: list[Bins] = []
    for elite in elites:
        bins: Bins = [[] for _ in range(int(elite.max()) + 1)]
        for item, at in enumerate(elite.tolist()):
            bins[at].append(item)
        people.append(bins)
    falling = sorted(range(len(sizes)), key=lambda item: -sizes[item])
    while len(people) < population and min(map(len, people), default=least + 1) > least:
        blur = 1 + len(people) * capacity // 64 if people else 1  # the first is plain best-fit decreasing
        order = sorted(falling, key=lambda item: -(sizes[item] // blur) - draw.random() * (blur > 1))
        people.append(best_fit(order, sizes, capacity))
    people.sort(key=rank, reverse=True)
    for _ in range(generations):
        if len(people[0]) <= least:
            break
        giver, taker = draw.sample(people[: max(2, len(people) // 2)], 2)
        people[-1] = cross(giver, taker, sizes, capacity, draw)
        people.sort(key=rank, reverse=True)
    best = np.empty(len(sizes), np.int32)
    for at, members in enumerate(people[0]):
        best[members] = at
    return best
