"""Statistical randomness tests for tokens, implemented with built-in SQL functions.

The null hypothesis is that a token was drawn uniformly from the alphabet of its encoding, like a
generated key. Three tests are applied: a chi-squared test on symbol frequencies, a runs test above
and below the alphabet's midpoint, and a serial correlation test on adjacent symbols.

A discovery is therefore a token rejected as non-random. The Benjamini-Hochberg procedure bounds the
expected fraction of real keys among the rejections. It is stratified by encoding and length bucket,
because long words are rejected so easily that they would loosen the threshold for short keys.
"""

import math
import re
from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    cbrt,
    ceil,
    coalesce,
    col,
    concat_ws,
    create_map,
    exp,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    log10,
    log2,
    octet_length,
    position,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from shoptrail.llm.expressions import let, total

# Alphabets of common encodings. A token's encoding is the first that contains all its symbols.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}

# Encoded data mixes digits with letters or, if it has no digits, changes case repeatedly.
_MIXED_CHARS_PATTERN = r"^(?=.*[0-9]).*[A-Za-z]|^(?>.*?[a-z][A-Z]){4}"

# P-values are clamped to a minimum and counted in log-scale bins.
_BINS_PER_DECADE, _SMALLEST_P = 20, 1e-30

# Abramowitz and Stegun 7.1.26: erfc(x) is about exp(-x^2) times a polynomial in 1 / (1 + scale * x).
_ERFC_SCALE = 0.3275911
_ERFC_COEFFICIENTS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def detect_encoding(token: Column) -> Column:
    """Return a token's encoding name, or null for plain words and numbers or if no alphabet matches."""
    candidates = [
        when(token.rlike(f"^[{re.escape(alphabet)}]+$"), name)
        for name, alphabet in ALPHABETS.items()
    ]
    return when(token.rlike(_MIXED_CHARS_PATTERN), coalesce(*candidates))


def run_randomness_tests(token: Column) -> Column:
    """Return a token's ``stratum`` and combined ``p_value``, or null if no encoding is detected."""

    def run_for_encoding(encoding: Column) -> Column:
        length_bucket = floor(2 * log2(length(token)))
        result = struct(
            concat_ws(" ", encoding, length_bucket.cast("string")).alias("stratum"),
            let(
                _map_literal(ALPHABETS)[encoding],
                lambda alphabet: _combined_p_value(token, alphabet),
            ).alias("p_value"),
        )
        return when(encoding.isNotNull(), result)

    return let(detect_encoding(token), run_for_encoding)


def compute_rejection_thresholds(
    tokens: DataFrame, false_discovery_rate: float
) -> dict[str, float]:
    """Return the p-value at or below which a ``token`` is rejected, for each stratum with rejections.

    Tokens are deduplicated first. P-values are rounded up to bin edges, which preserves the false
    discovery rate bound and replaces a global sort with a count. There are at most a few hundred strata.
    """
    encoded_tokens = (
        tokens.where(detect_encoding(col("token")).isNotNull())
        .select("token")
        .distinct()
    )
    bin_index = ceil(_BINS_PER_DECADE * log10(greatest("p_value", lit(_SMALLEST_P))))
    bins = (
        encoded_tokens.select(inline(array(run_randomness_tests(col("token")))))
        .groupBy("stratum", F.pow(10.0, bin_index / _BINS_PER_DECADE).alias("edge"))
        .count()
    )
    stratum_window = Window.partitionBy("stratum")
    cumulative_fraction = F.sum("count").over(stratum_window.orderBy("edge")) / F.sum(
        "count"
    ).over(stratum_window)
    significant_bins = bins.withColumn(
        "bar", false_discovery_rate * cumulative_fraction
    ).where("edge <= bar")
    return dict(significant_bins.groupBy("stratum").agg(F.max("edge")).collect())


def looks_random(token: Column, thresholds: Mapping[str, float]) -> Column:
    """Return whether a token has an encoding and is not rejected by :func:`compute_rejection_thresholds`."""
    threshold_map = _map_literal(thresholds).cast("map<string, double>")

    def exceeds_threshold(result: Column) -> Column:
        threshold = coalesce(try_element_at(threshold_map, result["stratum"]), lit(0.0))
        return result.isNotNull() & (result["p_value"] > threshold)

    return let(run_randomness_tests(token), exceeds_threshold)


def _combined_p_value(token: Column, alphabet: Column) -> Column:
    """Combine the three p-values with Simes' method.

    It remains valid even though the runs and serial correlation tests are positively dependent.
    """
    alphabet_size = length(alphabet)
    symbols = transform(split(token, ""), lambda symbol: position(symbol, alphabet) - 1)

    def compute_sorted_p_values(values: Column) -> Column:
        return sort_array(
            array(
                _uniformity_p_value(token, alphabet),
                _runs(values, alphabet_size),
                _serial_correlation_test(values, alphabet_size),
            )
        )

    return array_min(
        transform(
            let(symbols, compute_sorted_p_values),
            lambda p_value, i: 3 * p_value / (i + 1),
        )
    )


def _uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """Return the chi-squared p-value for uniform symbol frequencies.

    For short tokens, adjacent alphabet symbols are pooled into bins with an expected count of about four.
    """

    def compute_p_value(counts: Column) -> Column:
        return let(
            total(counts),
            lambda token_length: _chi_squared_p_value(counts, token_length),
        )

    def count_occurrences(symbol: Column) -> Column:
        return octet_length(token) - octet_length(replace(token, symbol))

    return let(transform(split(alphabet, ""), count_occurrences), compute_p_value)


def _chi_squared_p_value(counts: Column, token_length: Column) -> Column:
    alphabet_size = size(counts)

    def compute_p_value(num_bins: Column) -> Column:
        def compute_term(bin_index: Column) -> Column:
            start, end = (
                ceil(edge * alphabet_size / num_bins).cast("int")
                for edge in (bin_index, bin_index + 1)
            )
            expected = token_length * (end - start) / alphabet_size
            return (
                F.pow(total(F.slice(counts, start + 1, end - start)) - expected, 2)
                / expected
            )

        statistic = total(transform(sequence(lit(0), num_bins - 1), compute_term))
        # Wilson-Hilferty: the cube root of chi-squared over its degrees of freedom is approximately normal.
        variance = 2 / (9 * (num_bins - 1))
        return _normal_upper_tail(
            (cbrt(statistic / (num_bins - 1)) - 1 + variance) / sqrt(variance)
        )

    return let(
        least(alphabet_size, greatest(lit(2), floor(token_length / 4).cast("int"))),
        compute_p_value,
    )


def _runs(symbols: Column, alphabet_size: Column) -> Column:
    """Return the runs test p-value, assuming each symbol switches alphabet halves with probability 0.5."""
    num_pairs = size(symbols) - 1
    transitions = _sum_adjacent_pairs(
        symbols,
        lambda a, b: ((2 * a < alphabet_size) != (2 * b < alphabet_size)).cast("int"),
    )
    return 2 * _normal_upper_tail(
        greatest(F.abs(2 * transitions - num_pairs) - 1, lit(0.0)) / sqrt(num_pairs)
    )


def _serial_correlation_test(symbols: Column, alphabet_size: Column) -> Column:
    """Return the p-value of the lag-1 autocorrelation, using the alphabet's mean and variance."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    product_sum = _sum_adjacent_pairs(symbols, lambda a, b: (a - mean) * (b - mean))
    return 2 * _normal_upper_tail(
        F.abs(product_sum) / variance / sqrt(size(symbols) - 1)
    )


def _sum_adjacent_pairs(symbols: Column, pair_fn) -> Column:
    num_pairs = size(symbols) - 1
    return total(
        zip_with(
            F.slice(symbols, 1, num_pairs), F.slice(symbols, 2, num_pairs), pair_fn
        )
    )


def _normal_upper_tail(z_score: Column) -> Column:
    """Return the probability that a standard normal variable exceeds ``z_score``."""

    def approximate_tail(z: Column) -> Column:
        t = 1 / (1 + _ERFC_SCALE / math.sqrt(2) * F.abs(z))
        polynomial = lit(0.0)
        for coefficient in reversed(_ERFC_COEFFICIENTS):
            polynomial = (polynomial + coefficient) * t
        return F.abs((z < 0).cast("int") - polynomial * exp(-z * z / 2) / 2)

    return let(z_score, approximate_tail)


def _map_literal(entries: Mapping[str, object]) -> Column:
    return create_map(*(lit(part) for entry in entries.items() for part in entry))
