"""Column-wise base-2 softmax.

On many CPUs, NumPy uses SIMD instructions for addition and multiplication but not for exponentiation. For float32
scores, exp2 is therefore approximated with those faster operations: a polynomial and an addition to the exponent bits.
"""

import numpy as np
from numpy.polynomial import Chebyshev, Polynomial

# Up to this magnitude, exponentiated scores and their sums stay well within the float32 range.
_MAX_SAFE_SCORE = 60
_FRACTION_BITS = 23
# Adding this rounds a small float to an integer, which is then stored in the low mantissa bits of the sum.
_ROUNDING_BIAS = np.float32(1.5 * 2**_FRACTION_BITS)
_COEFFICIENTS = (
    Chebyshev.interpolate(np.exp2, 4, (-0.5, 0.5))
    .convert(kind=Polynomial)
    .coef.astype(np.float32)
)


def softmax_parts(
    scores: np.ndarray, mask: np.ndarray | None = None, rough: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax numerators, multiplied by ``mask``, and each column's denominator. May overwrite ``scores``.

    Float32 numerators are accurate to five digits. With ``rough``, they are overestimated by up to 6.2%, which is
    well below the gradient noise of a mini-batch.
    """
    if (
        scores.dtype == np.float32
        and -_MAX_SAFE_SCORE < scores.min()
        and scores.max() < _MAX_SAFE_SCORE
    ):
        numerators = _exp2_schraudolph(scores) if rough else _exp2_polynomial(scores)
    else:
        masked_scores = scores if mask is None else np.where(mask > 0, scores, -np.inf)
        numerators = np.exp2(masked_scores - masked_scores.max(axis=0))
    if mask is not None:
        numerators *= mask
    return numerators, np.ones(len(numerators), numerators.dtype) @ numerators


def _exp2_schraudolph(exponents: np.ndarray) -> np.ndarray:
    """Approximate exp2 in place by linear interpolation between integer powers of two (Schraudolph, 1999).

    The mantissa of a float32 in [512, 1024) holds nine integer bits followed by the fractional part. Shifted left by
    nine, these become the sign bit, the exponent (biased by 127) and a mantissa with the same fractional part.
    """
    exponents += 512 + 127
    bits = exponents.view(np.uint32)
    bits *= 2**9
    return exponents


def _exp2_polynomial(exponents: np.ndarray) -> np.ndarray:
    integer_parts = np.rint(exponents)
    fractional_parts = np.subtract(exponents, integer_parts, out=exponents)
    powers = fractional_parts * _COEFFICIENTS[-1]
    for coefficient in _COEFFICIENTS[-2:0:-1]:
        powers += coefficient
        powers *= fractional_parts
    powers += _COEFFICIENTS[0]
    integer_parts += _ROUNDING_BIAS
    bits = powers.view(np.uint32)
    exponent_offsets = integer_parts.view(np.uint32)
    exponent_offsets <<= _FRACTION_BITS
    bits += exponent_offsets
    return powers
