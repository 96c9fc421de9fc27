"""Exact characteristic polynomials of integer matrices and their real roots.

The polynomial is worked out modulo many primes, by reduction to Hessenberg form, and put together
by the Chinese remainder theorem. All roots of a symmetric matrix are real, so the sign changes of
the polynomial's coefficients about a point count the roots above it exactly, equal ones included.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

#: Primes stay below this, so that a product of two remainders fits a 64-bit integer.
LARGEST_MODULUS = 1 << 31


def is_prime(n: int) -> bool:
    """Exact for every n below 3,215,031,751 (strong tests to the bases 2, 3, 5 and 7)."""
    if n < 2 or any(n % p == 0 for p in (2, 3, 5, 7)):
        return n in (2, 3, 5, 7)
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return all(
        pow(base, odd, n) == 1 or any(pow(base, odd << i, n) == n - 1 for i in range(twos)) for base in (2, 3, 5, 7)
    )


def primes_above(product: int) -> list[int]:
    """The largest primes below LARGEST_MODULUS whose product exceeds ``product``."""
    found, so_far, n = [], 1, LARGEST_MODULUS - 1
    while so_far <= product:
        if is_prime(n):
            found.append(n)
            so_far *= n
        n -= 2
    return found


def coefficient_bound(matrix: list[list[int]]) -> int:
    """No coefficient of the characteristic polynomial is larger, by Hadamard's inequality for minors."""
    return math.prod(1 + math.isqrt(sum(x * x for x in row)) + 1 for row in matrix)


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo the prime p, the constant first."""
    a = matrix.copy()
    size = len(a)
    for done in range(size - 2):
        below = done + 1
        candidates = np.flatnonzero(a[below:, done])
        if not len(candidates):
            continue
        pivot = below + candidates[0]
        a[[below, pivot]] = a[[pivot, below]]
        a[:, [below, pivot]] = a[:, [pivot, below]]
        factors = a[below + 1 :, done] * pow(int(a[below, done]), -1, p) % p
        a[below + 1 :] = (a[below + 1 :] - factors[:, None] * a[below] % p) % p
        a[:, below] = (a[:, below] + (a[:, below + 1 :] * factors % p).sum(1)) % p
    # The polynomials of the leading blocks follow from one another.
    leading = np.zeros((size + 1, size + 1), np.int64)
    leading[0, 0] = 1
    for k in range(size):
        following = np.roll(leading[k], 1)
        following = (following - a[k, k] * leading[k] % p) % p
        product = 1
        for i in range(k - 1, -1, -1):
            product = product * int(a[i + 1, i]) % p
            following = (following - product * int(a[i, k]) % p * leading[i] % p) % p
        leading[k + 1] = following
    return leading[size]


def combine(remainders: dict[int, list[int]]) -> list[int]:
    """The integers, of either sign, that leave these remainders for each prime."""
    modulus = math.prod(remainders)
    total = [0] * len(next(iter(remainders.values())))
    for p, row in remainders.items():
        rest = modulus // p
        weight = rest * pow(rest, -1, p)
        total = [t + weight * int(x) for t, x in zip(total, row)]
    return [t % modulus - (modulus if 2 * (t % modulus) > modulus else 0) for t in total]


def _roots_above(polynomial: list[int], point: int) -> int:
    """Number of roots greater than an integer; all roots must be real."""
    shifted = polynomial[::-1]
    size = len(shifted)
    for end in range(size, 1, -1):
        carried = shifted[0]
        for i in range(1, end):
            carried = shifted[i] = shifted[i] + point * carried
    signs = [x > 0 for x in shifted if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, upper: int, bits: int = 60) -> Iterator[float]:
    """The ``count`` largest positive roots, largest first and equal ones repeated.

    All roots must be real, and none may exceed ``upper``. Each is closed in by halving until its
    interval is narrower than 2^-bits of the root, or than 2^-bits itself.
    """
    degree = len(polynomial) - 1
    scaled = [c << bits * (degree - i) for i, c in enumerate(polynomial)]
    top = (upper + 1) << bits
    intervals = [(0, top, _roots_above(scaled, 0), 0)]
    while intervals and count:
        low, high, above_low, above_high = intervals.pop()
        if above_low == above_high:
            continue
        if high - low <= max(1, low >> bits):
            for _ in range(min(count, above_low - above_high)):
                yield (low + high) / (2 << bits)
            count -= min(count, above_low - above_high)
            continue
        middle = (low + high) // 2
        above = _roots_above(scaled, middle)
        intervals += [(low, middle, above_low, above), (middle, high, above, above_high)]


def unit_eigenvectors(matrix: list[list[int]], values: list[float], rounds: int = 4) -> np.ndarray:
    """One unit vector for each eigenvalue, in rows, by inverse iteration; equal eigenvalues get a basis.

    The matrix is symmetric. Each solution is refined by its remainder, taken in extended precision.
    """
    scale = max(values)
    exact = np.array([[x / int(scale + 1) for x in row] for row in matrix], np.longdouble)
    size, found = len(matrix), np.zeros((0, len(matrix)), np.longdouble)
    for number, value in enumerate(values):
        # A tiny offset keeps the equations solvable, and leaves the direction as it is.
        shift = np.longdouble(value) / int(scale + 1) + np.longdouble(2) ** -50
        shifted = exact - shift * np.eye(size, dtype=np.longdouble)
        inverse = np.linalg.inv(shifted.astype(np.float64)).astype(np.longdouble)
        vector = np.random.default_rng(number).normal(size=size).astype(np.longdouble)
        for _ in range(rounds):
            vector = vector - found.T @ (found @ vector)
            vector /= np.sqrt(vector @ vector)
            solution = inverse @ vector
            solution += inverse @ (vector - shifted @ solution)
            vector = solution
        vector = vector - found.T @ (found @ vector)
        found = np.vstack([found, vector / np.sqrt(vector @ vector)])
    return found
