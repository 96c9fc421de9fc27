"""Context-tree weighting over bytes, for a trained and then fixed model.

A byte is coded as eight binary choices, each with a tree of its own over the bytes before it.
Every node, a context of some depth, has a Krichevsky-Trofimov estimate from the choices
counted there. A node's weighted probability is the mean of its own estimate and the product of
its children's, and this fixes how much each depth counts in a prediction. A context without
any counts is passed over: the longest counted one then decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BITS = 8
HALF = np.log(0.5)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving small arguments up; exact to about 1e-12."""
    shift = np.zeros_like(x)
    x = x.copy()
    for _ in range(8):
        low = x < 8
        shift[low] -= np.log(x[low])
        x[low] += 1
    inverse = 1 / x
    series = inverse * (1 / 12 - inverse**2 * (1 / 360 - inverse**2 * (1 / 1260 - inverse**2 / 1680)))
    return shift + (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + series


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


class Levels:
    """Nodes of the trees from the depth ``deepest`` up to the depth ``top``.

    A node is one number: the bytes of its context, the nearest lowest, above eight bits for the
    choice. Nodes are distinct. ``below`` are the weighted log sums of their children, or None if
    they have none. ``parents`` are the nodes above the top ones, with ``sums`` of the zeros,
    ones and weighted logs that the given nodes bring them.
    """

    def __init__(
        self, nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None, deepest: int, top: int
    ):
        self.path = []
        for depth in range(deepest, top - 1, -1):
            own = estimate(zeros, ones)
            weighted = own if below is None else np.logaddexp(HALF + own, HALF + below)
            share = np.ones(len(own)) if below is None else np.exp(HALF + own - weighted)
            nodes, parent = np.unique(nodes & ((1 << 8 * depth) - 1), return_inverse=True)
            self.path.append((zeros, ones, share, parent))
            zeros, ones, below = (np.bincount(parent, x, len(nodes)) for x in (zeros, ones, weighted))
        self.parents, self.sums = nodes, (zeros, ones, below)

    def forecast(self, above: np.ndarray) -> np.ndarray:
        """What each of the deepest nodes, with all above it, says about a one.

        Three rows: the chance if no deeper context is counted; else a fixed part, and the weight of
        the deeper context's chance. ``above`` holds the same for ``parents``.
        """
        alone, fixed, passed = above
        for zeros, ones, share, parent in reversed(self.path):
            alone, fixed, passed = alone[parent], fixed[parent], passed[parent]
            own = (ones + 0.5) / (zeros + ones + 1)
            alone = np.where(zeros + ones > 0, fixed + passed * own, alone)
            fixed, passed = fixed + passed * share * own, passed * (1 - share)
        return np.stack([alone, fixed, passed])


#: Above the root: an even chance, which any count replaces.
NOTHING = np.array([[0.5], [0.0], [1.0]])


def _choices(grams: np.ndarray, counts: np.ndarray, depth: int, top: int) -> Iterator[tuple[Levels, np.ndarray, np.ndarray]]:
    """For each of the eight choices: its levels, and each gram's deepest node and value."""
    following = grams & 0xFF
    for bit in range(BITS):
        choice = 1 << bit | following >> (BITS - bit)
        is_one = (following >> (BITS - 1 - bit) & 1).astype(bool)
        nodes, node = np.unique(grams & ~0xFF | choice, return_inverse=True)
        ones = np.bincount(node, counts * is_one, len(nodes))
        zeros = np.bincount(node, counts * ~is_one, len(nodes))
        yield Levels(nodes, zeros, ones, None, depth, top), node, is_one


def upper_sums(grams: np.ndarray, counts: np.ndarray, depth: int, top: int) -> tuple[np.ndarray, ...]:
    """Nodes of the depth ``top`` - 1, and the zeros, ones and weighted logs that these grams add.

    A gram is a context of ``depth`` bytes, the nearest lowest, above the byte that follows. Grams are
    distinct, counts may be 0, and all grams that share the nearest ``top`` bytes must be given.
    """
    parts = [(levels.parents, *levels.sums) for levels, _, _ in _choices(grams, counts, depth, top)]
    return tuple(np.concatenate(column) for column in zip(*parts))


def log10_chances(
    grams: np.ndarray, counts: np.ndarray, depth: int, top: int, upper_nodes: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    """Log10 probability of each gram's last byte after its context.

    ``upper`` is the forecast of ``upper_nodes``, the sorted nodes of the depth ``top`` - 1.
    """
    total = np.zeros(len(grams))
    for levels, node, is_one in _choices(grams, counts, depth, top):
        one = levels.forecast(upper[:, np.searchsorted(upper_nodes, levels.parents)])[0][node]
        total += np.log10(np.where(is_one, one, 1 - one))
    return total
