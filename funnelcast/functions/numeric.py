"""Composable SQL expression strings for probability binning and math functions that Spark lacks."""

from collections.abc import Sequence

# Inclusive upper edge and label of each score reporting bucket.
SCORE_BUCKETS = {
    0.01: "<1%",
    0.05: "1-5%",
    0.1: "5-10%",
    0.25: "10-25%",
    0.5: "25-50%",
    0.75: "50-75%",
    1.0: "75-100%",
}

MIN_BIN_SHARE = 0.0001


def double(value: float) -> str:
    """Return an exact DOUBLE literal. Spark would parse a bare ``0.1`` as a DECIMAL."""
    return f"{float(value)!r}D"


def bin_index(column: str, upper_edges: Sequence[float]) -> str:
    """Return the 1-based index of the first bin whose upper edge the value does not exceed."""
    return (
        "(1"
        + "".join(f" + int({column} > {double(edge)})" for edge in upper_edges[:-1])
        + ")"
    )


def probability_bin(column: str, n_bins: int = 10) -> str:
    """Return the ``bin_index`` for equal-width bins between 0 and 1."""
    return bin_index(column, [i / n_bins for i in range(1, n_bins + 1)])


def score_bucket(column: str) -> str:
    """Return the ``bin_index`` for the score reporting buckets."""
    return bin_index(column, list(SCORE_BUCKETS))


def count_below(sorted_array: str, value: str, max_size: int) -> str:
    """Count the elements of a sorted array that are less than ``value``, using binary search."""
    strides = ", ".join(
        str(2**power) for power in reversed(range(max_size.bit_length()))
    )
    step = f"(found, stride) -> IF(get({sorted_array}, found + stride - 1) < {value}, found + stride, found)"
    return f"aggregate(array({strides}), 0, {step})"


def sigmoid(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1 / (1 + exp(-({log_odds}))))"


def clipped_logit(probability: str) -> str:
    """Convert a probability to log-odds after clipping it to [1e-6, 1 - 1e-6]."""
    clipped = f"least(greatest({probability}, {double(1e-6)}), {double(1 - 1e-6)})"
    return f"ln({clipped} / (1 - {clipped}))"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return the ratio, or 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def psi_term(baseline_share: str, current_share: str) -> str:
    """Return one bin's contribution to the population stability index (PSI)."""
    p, q = (
        f"greatest({share}, {double(MIN_BIN_SHARE)})"
        for share in (baseline_share, current_share)
    )
    return f"(({q} - {p}) * ln({q} / {p}))"


def digamma(x: str) -> str:
    """Approximate digamma for x >= 1 to about 1e-8, using four recurrence steps and the asymptotic series."""
    recurrence_terms = " + ".join(f"1 / ({x} + {step}D)" for step in range(4))
    y = f"({x} + 4D)"
    series = f"ln({y}) - 0.5D / {y} - pow({y}, -2) / 12 + pow({y}, -4) / 120 - pow({y}, -6) / 252"
    return f"({series} - ({recurrence_terms}))"
