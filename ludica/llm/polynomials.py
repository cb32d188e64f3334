"""Exact characteristic polynomials of whole-number matrices, and their largest roots.

The polynomial is worked out modulo many primes and put together by the Chinese
remainder theorem.  That of a symmetric matrix has only real roots, so by
Descartes' rule the sign changes of its coefficients, shifted to a point, count
the roots beyond that point exactly.
"""

from __future__ import annotations

from math import prod

import numpy as np


def primes_below(top: int, bits: int) -> list[int]:
    """The largest primes below ``top`` (at most 2**31) whose product has more than ``bits`` bits."""

    def is_prime(n: int) -> bool:
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        for base in (2, 3, 5, 7):  # enough below 3,215,031,751
            x = pow(base, odd, n)
            if x not in (1, n - 1) and not any((x := x * x % n) == n - 1 for _ in range(twos - 1)):
                return False
        return True

    found, candidate, size = [], top - 1 | 1, 0.0
    while size <= bits:
        candidate -= 2
        if is_prime(candidate):
            found.append(candidate)
            size += candidate.bit_length() - 1
    return found


def characteristic_residues(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo ``p``, constant first, through Hessenberg form."""
    h = (matrix % p).astype(np.int64)
    d = len(h)
    for k in range(d - 2):
        pivot = k + 1 + int(np.argmax(h[k + 1:, k] != 0))
        if not h[pivot, k]:
            continue
        if pivot != k + 1:
            h[[k + 1, pivot]] = h[[pivot, k + 1]]
            h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factor = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factor[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factor % p).sum(axis=1)) % p
    minors = np.zeros((d + 1, d + 1), np.int64)  # polynomials of the leading minors
    minors[0, 0] = 1
    for k in range(d):
        minors[k + 1, 1:] = minors[k, :-1]
        chain, weights = 1, np.zeros(k + 1, np.int64)
        for row in range(k, -1, -1):
            weights[row] = h[row, k] * chain % p
            chain = chain * int(h[row, row - 1]) % p if row else 0
        minors[k + 1] = (minors[k + 1] - (weights[:, None] * minors[:k + 1] % p).sum(axis=0)) % p
    return minors[d]


def from_residues(residues: np.ndarray, primes: list[int]) -> list[int]:
    """The whole numbers, of either sign, with these residues: a row per prime, a column per number."""
    product = prod(primes)
    lifts = [(product // p) * pow(product // p, -1, p) for p in primes]
    values = [sum(int(r) * lift for r, lift in zip(column, lifts, strict=True)) % product for column in residues.T]
    return [v - product if 2 * v > product else v for v in values]


def _roots_beyond(poly: list[int], point: int) -> int:
    """How many roots of a polynomial with only real roots lie above ``point``."""
    shifted = list(poly)
    for first in range(len(shifted) - 1):
        for k in range(len(shifted) - 2, first - 1, -1):
            shifted[k] += point * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(poly: list[int], count: int, bits: int) -> list[int]:
    """The ``count`` largest roots times 2**``bits``, rounded up, repeated by multiplicity.

    ``poly`` has whole coefficients, constant first, and only real roots, none of them negative.
    """
    degree = len(poly) - 1
    scaled = [c << bits * (degree - k) for k, c in enumerate(poly)]  # roots times 2**bits

    def sign(point: int) -> int:
        value = 0
        for c in reversed(scaled):
            value = value * point + c
        return (value > 0) - (value < 0)

    top = abs(scaled[-2]) + 1 if degree else 0  # the sum of all roots, and one
    roots: list[int] = []
    while len(roots) < min(count, degree):
        # Between low and high, with ``above`` roots beyond high, and more than len(roots) beyond low.
        low, high, above, beyond = -1, top, 0, degree
        while high - low > 1 and not (above == len(roots) and beyond == above + 1):
            middle = (low + high) // 2
            number = _roots_beyond(scaled, middle)
            if number > len(roots):
                low, beyond = middle, number
            else:
                high, above = middle, number
        side = (-1) ** above
        while high - low > 1:  # a single root: the sign changes there
            middle = (low + high) // 2
            if sign(middle) in (0, side):
                high = middle
            else:
                low = middle
        roots += [high] * (beyond - len(roots))
    return roots[:count]
