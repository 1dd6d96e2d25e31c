"""SetSketch (Ertl, 2021): a mergeable, locality-sensitive summary of a set in a few 16-bit registers.

Each element generates exponentially spaced points and assigns them to pseudorandom registers. A register stores
its minimum point, quantized to an integer power of ``BASE``. The probability that two sets match in a register
approximates their Jaccard similarity, and the sketch of a union is the register-wise maximum.
"""

import numpy as np

from wayclock.llm import ragged

BASE = 1.001
RATE = 20.0
REGISTER_TYPE = np.dtype("<u2")

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def compute_sketches(
    elements: np.ndarray, offsets: np.ndarray, n_registers: int
) -> np.ndarray:
    """Compute one row of registers per row of 64-bit element hashes. An empty set's registers are zero.

    An element's points are increasing, so sampling stops once they exceed its set's largest register minimum.
    A set of n elements therefore needs about n + m log m points for m registers, rather than n * m.
    """
    minima = np.full((len(offsets) - 1, n_registers), np.inf)
    row_indices = ragged.row_numbers(offsets)
    last_points = np.zeros(len(elements))
    n_drawn = 0
    while len(elements):
        n_to_draw = n_drawn // 3 + 1
        random_bits = splitmix64_mix(
            elements
            + np.arange(n_drawn, n_drawn + n_to_draw, dtype=np.uint64)[:, None]
            * _GOLDEN_RATIO
        )
        points = last_points - np.cumsum(
            np.log(((random_bits >> 20) + 0.5) / 2.0**44), axis=0
        )
        flat_indices = row_indices * n_registers + (
            (random_bits & 0xFFFFF) * n_registers >> 20
        ).astype(np.intp)
        np.minimum.at(minima.ravel(), flat_indices.ravel(), points.ravel())
        is_active = points[-1] < minima.max(axis=1)[row_indices]
        elements = elements[is_active]
        row_indices = row_indices[is_active]
        last_points = points[-1][is_active]
        n_drawn += n_to_draw
    levels = np.floor(1 - np.log(minima / (n_registers * RATE)) / np.log(BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER_TYPE).max).astype(REGISTER_TYPE)


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(first, second)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate the Jaccard similarity of one set to each of several others from their sizes and sketches.

    Maximizes the likelihood of the counts of higher, lower and equal registers. For a base this close to one, the
    solution is the root of a quadratic. The gain over counting equal registers is largest when set sizes differ.
    """
    n_higher = (registers > other_registers).sum(axis=-1)
    n_lower = (registers < other_registers).sum(axis=-1)
    fraction = size / (size + other_sizes)
    other_fraction = other_sizes / (size + other_sizes)
    term = fraction**2 * (len(registers) - n_higher)
    other_term = other_fraction**2 * (len(registers) - n_lower)
    sqrt_discriminant = np.sqrt(
        (term - other_term) ** 2
        + 4 * n_higher * n_lower * (fraction * other_fraction) ** 2
    )
    return (term + other_term - sqrt_discriminant) / (
        2 * len(registers) * fraction * other_fraction
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, which makes every output bit depend on all input bits."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
