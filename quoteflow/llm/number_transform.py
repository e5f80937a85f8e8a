"""Exact correlation of integer sequences by a number-theoretic transform.

A transform of n values is n = a * b small ones: two matrix products over doubles with a twist in
between. The modulus has 23 bits, so a product of up to 32 terms stays below 2**53 and is exact.
"""

import functools

import numpy as np

MODULUS = 7 * 2**20 + 1
_ROOT = 3
MAX_SIZE = 1024


def reduced(values: np.ndarray) -> np.ndarray:
    """Values modulo the modulus, give or take one modulus."""
    values -= np.floor(values * (1 / MODULUS)) * MODULUS
    return values


@functools.cache
def _plan(size: int) -> tuple[np.ndarray, ...]:
    """Matrices of the transform of `size` values and of its inverse."""
    bits = size.bit_length() - 1
    a, b = 1 << (bits + 1) // 2, 1 << bits // 2
    root = pow(_ROOT, (MODULUS - 1) // size, MODULUS)

    def powers(base: int, rows: int, columns: int) -> np.ndarray:
        table = [pow(base, i, MODULUS) for i in range(size)]
        return np.array([[table[i * j % size] for j in range(columns)] for i in range(rows)], float)

    out = []
    for base in (root, pow(root, -1, MODULUS)):
        out += [powers(pow(base, b, MODULUS), a, a), powers(base, a, b), powers(pow(base, a, MODULUS), b, b)]
    shrink = pow(size, -1, MODULUS)
    out[3] = np.array(out[3] * shrink % MODULUS)
    return tuple(out)


def transform(rows: np.ndarray) -> np.ndarray:
    """The transform of each row, in an order that `inverse` undoes. Rows hold reduced values."""
    outer, twist, inner = _plan(rows.shape[1])[:3]
    table = reduced(np.matmul(outer, rows.reshape(-1, *twist.shape)))
    table = reduced(table * twist)
    return reduced(table.reshape(-1, len(inner)) @ inner).reshape(rows.shape)


def inverse(rows: np.ndarray) -> np.ndarray:
    outer, twist, inner = _plan(rows.shape[1])[3:]
    table = reduced(rows.reshape(-1, len(inner)) @ inner).reshape(-1, *twist.shape)
    table = reduced(table * twist)
    return reduced(np.matmul(outer, table)).reshape(rows.shape)


def correlate(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """For each row and offset o, the sum of blocks[i] * windows[o + i] modulo the modulus.

    `windows` has a power of two columns. Offsets at which a block would pass the window's end are
    left out. Results are reduced, give or take one modulus.
    """
    size, width = windows.shape[1], blocks.shape[1]
    turned = np.zeros(windows.shape)
    turned[:, -np.arange(width) % size] = blocks
    return inverse(reduced(transform(windows) * transform(turned)))[:, : size - width + 1]
