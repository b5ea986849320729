"""Tail probabilities and the omnibus normality test used in regression summaries."""

from __future__ import annotations

import math

# Above this many degrees of freedom, tail probabilities have converged and ``lgamma`` loses precision.
MAX_DEGREES = 1e8
MIN_NORMALITY_ROWS = 8


def f_tail(value: float, model_df: float, residual_df: float) -> float:
    """Return the probability that an F-distributed variable exceeds ``value``."""
    residual_df = min(residual_df, MAX_DEGREES)
    x = residual_df / (residual_df + model_df * value)
    return _incomplete_beta(x, residual_df / 2, model_df / 2)


def t_two_sided(value: float, df: float) -> float:
    """Return the two-sided p-value of a t statistic with ``df`` degrees of freedom."""
    return f_tail(value * value, 1, df)


def t_critical(confidence: float, df: float) -> float:
    """Find the two-sided critical t value for a confidence level by bisection."""
    low, high = 0.0, 1e6
    for _ in range(72):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if t_two_sided(middle, df) > 1 - confidence
            else (low, middle)
        )
    return high


def omnibus_statistic(n: int, skewness: float, kurtosis: float) -> float | None:
    """Return the D'Agostino-Pearson K-squared from population moments, or ``None`` if undefined."""
    if n < MIN_NORMALITY_ROWS:
        return None
    try:
        return _skewness_z(n, skewness) ** 2 + _kurtosis_z(n, kurtosis) ** 2
    except ZeroDivisionError:
        return None


def _skewness_z(n: int, skewness: float) -> float:
    """Return the skewness z-score (D'Agostino, 1970), in a form that is stable for large ``n``."""
    standardised = skewness * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    excess_kurtosis = (
        36 * (n - 7) * (n * n + 2 * n - 5) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w2_minus_1 = 2 * excess_kurtosis / (math.sqrt(4 + 2 * excess_kurtosis) + 2)
    return math.asinh(standardised * math.sqrt(w2_minus_1 / 2)) / math.sqrt(
        math.log1p(w2_minus_1) / 2
    )


def _kurtosis_z(n: int, kurtosis: float) -> float:
    """Return the kurtosis z-score (Anscombe and Glynn, 1983)."""
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    standardised = (kurtosis - 3 * (n - 1) / (n + 1)) / math.sqrt(variance)
    skew = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
    skew *= math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    shape = 6 + 8 / skew * (2 / skew + math.sqrt(1 + 4 / skew**2))
    cube_root = math.cbrt(
        (1 - 2 / shape) / (1 + standardised * math.sqrt(2 / (shape - 4)))
    )
    return (1 - 2 / (9 * shape) - cube_root) / math.sqrt(2 / (9 * shape))


def _incomplete_beta(x: float, a: float, b: float) -> float:
    """Evaluate the regularised incomplete beta function by continued fraction (DLMF 8.17.22)."""
    if not 0 < x < 1:
        return float(x >= 1)
    if x > (a + 1) / (a + b + 2):
        return 1 - _beta_continued_fraction(1 - x, b, a)
    return _beta_continued_fraction(x, a, b)


def _beta_continued_fraction(x: float, a: float, b: float) -> float:
    """Evaluate the fraction by backward recurrence, with depth growing as ``sqrt(min(a, b))``."""
    tail = 1.0
    for m in range(200 + 8 * int(math.sqrt(min(a, b))), -1, -1):
        even_term = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        odd_term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        tail = 1 + odd_term / (1 + even_term / tail)
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) / (a * tail)
