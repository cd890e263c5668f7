"""Entropy of the wavelet detail coefficients of a short frame of samples.

A single-level wavelet transform is linear, so a whole Arrow batch of frames needs only one matrix
multiplication. Spark SQL has no such operation, and unrolling it generates too much code for the JVM to compile.
"""

import numpy as np
import pyarrow as pa

from skyvet.functions.arrays import to_matrix

# High-pass decomposition filter of the Daubechies wavelet with eight vanishing moments.
DAUBECHIES_8 = (
    -0.054415842243104,
    0.312871590914299,
    -0.675630736297289,
    0.585354683654206,
    0.015829105256349,
    -0.284015542961546,
    -0.000472484573914,
    0.128747426620479,
    0.017369301001807,
    -0.044088253930794,
    -0.013981027917398,
    0.008746094047406,
    0.004870352993452,
    -0.000391740373377,
    -0.000675449406451,
    -0.000117476784125,
)

_WEIGHT_FLOOR = 1e-9


def detail_matrix(size: int) -> np.ndarray:
    """Build the matrix that maps ``size`` samples to their detail coefficients, using symmetric padding."""
    impulses = np.pad(
        np.eye(size), ((0, 0), (len(DAUBECHIES_8) - 1,) * 2), mode="symmetric"
    )
    return np.array(
        [np.convolve(impulse, DAUBECHIES_8, mode="valid")[1::2] for impulse in impulses]
    )


def entropy_bits(samples: np.ndarray) -> np.ndarray:
    """Return the Shannon entropy of each row's detail coefficient magnitudes, or 0 for an all-zero row."""
    with np.errstate(all="ignore"):
        weights = np.abs(samples @ detail_matrix(samples.shape[1])) + _WEIGHT_FLOOR
        weights /= weights.sum(axis=1, keepdims=True)
        return np.where(samples.any(axis=1), -np.vecdot(weights, np.log2(weights)), 0.0)


def detail_entropy(frames: pa.Array, size: int) -> pa.Array:
    """Return the Shannon entropy, in bits, of each frame's detail coefficient magnitudes.

    Each frame is a list of samples, oldest first. The result is 0 for frames that are all zeros or have fewer than
    ``size`` samples, and null for null frames or on overflow.
    """
    is_full = frames.value_lengths().fill_null(0).to_numpy() == size
    entropies = np.zeros(len(frames))
    entropies[is_full] = entropy_bits(to_matrix(frames.filter(is_full), size))
    return pa.array(
        entropies,
        mask=frames.is_null().to_numpy(zero_copy_only=False) | ~np.isfinite(entropies),
    )
