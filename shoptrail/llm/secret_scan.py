"""Detect and redact credentials using only built-in SQL functions.

Regular expressions match known credential formats. Any other long token is reported as ``random``
unless the tests in :mod:`shoptrail.llm.randomness` reject it. One pass over the corpus fits the test
thresholds; the scan itself runs per row and needs no shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from shoptrail.llm.expressions import Measure, let, find_match_spans
from shoptrail.llm.frames import ID_ONLY, carried, text, unpack_passthrough
from shoptrail.llm.randomness import compute_rejection_thresholds, looks_random

# Secret patterns by kind. This order breaks ties between spans with the same start.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "random": r"[A-Za-z0-9+/_-]{20,}",
}
_MIN_ASSIGNED_VALUE_LENGTH = 6


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.01, keep: Sequence[str] = ID_ONLY
) -> DataFrame:
    """Return each document's ``secrets`` as spans of ``kind``, ``start`` and ``end``, sorted by start.

    Positions are zero-based code point offsets with an exclusive end. Spans of different kinds may
    overlap. Null and empty texts have no spans. ``false_discovery_rate`` bounds the expected fraction
    of truly random tokens among those rejected; matches of known formats are never rejected.
    """
    spans = _find_secret_spans(
        col("text"), _fit_thresholds(docs, false_discovery_rate), length
    )
    return unpack_passthrough(docs.select(carried(keep), text()), secrets=spans)


def redact_secrets(
    docs: DataFrame,
    marker: str = "[REDACTED]",
    false_discovery_rate: float = 0.01,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each contiguous range of ``text`` covered by secrets with a single ``marker``.

    All rows and columns are returned. If given, ``length_column`` is updated to the length of the
    redacted text. Rows without secrets, including those with a null text, are unchanged.
    """
    original = col("text").cast("string")
    thresholds = _fit_thresholds(docs, false_discovery_rate)

    def redact_spans(spans: Column) -> Column:
        # With starts and ends sorted independently, the text to keep lies between an end and the next start.
        gap_starts = concat(array(lit(0)), sort_array(spans["end"]))
        gap_ends = concat(spans["start"], array(octet_length(original)))
        gaps = F.filter(
            zip_with(
                gap_starts, gap_ends, lambda start, end: array(start, end - start)
            ),
            lambda gap, i: (gap[1] > 0) | (i == 0) | (i == size(spans)),
        )

        def extract_gaps(data: Column) -> Column:
            return transform(
                gaps, lambda gap: data.substr(gap[0] + 1, gap[1]).cast("string")
            )

        return when(
            size(spans) > 0,
            array_join(let(original.cast("binary"), extract_gaps), marker),
        )

    # Seeking to a byte offset takes constant time, whereas each code point offset would rescan the text.
    redacted = let(_find_secret_spans(original, thresholds, octet_length), redact_spans)
    row = col("carried").withField("text", coalesce("redacted", "carried.text"))
    if length_column:
        row = row.withField(
            length_column, coalesce(length("redacted"), col("carried")[length_column])
        )
    return unpack_passthrough(
        docs.select(carried(docs.columns), redacted.alias("redacted")).withColumn(
            "carried", row
        )
    )


def _fit_thresholds(docs: DataFrame, false_discovery_rate: float) -> dict[str, float]:
    tokens = regexp_extract_all(text(), lit(PATTERNS["random"]), 0)
    return compute_rejection_thresholds(
        docs.select(explode(tokens).alias("token")), false_discovery_rate
    )


def _find_secret_spans(
    content: Column, thresholds: Mapping[str, float], length_fn: Measure
) -> Column:
    def find_spans_for_kind(kind: str) -> Column:
        def is_secret(match: Column) -> Column:
            if kind == "assign":
                assigned_value = regexp_extract(match["value"], PATTERNS[kind], 2)
                return length(assigned_value) >= _MIN_ASSIGNED_VALUE_LENGTH
            return (
                looks_random(match["value"], thresholds)
                if kind == "random"
                else lit(True)
            )

        def to_sortable_span(match: Column) -> Column:
            span = struct(
                lit(kind).alias("kind"),
                *(match[name].alias(name) for name in ("start", "end"))
            )
            rank = lit(list(PATTERNS).index(kind))
            return struct(
                match["start"].alias("start"), rank.alias("rank"), span.alias("span")
            )

        return transform(
            F.filter(find_match_spans(content, PATTERNS[kind], length_fn), is_secret),
            to_sortable_span,
        )

    return sort_array(concat(*map(find_spans_for_kind, PATTERNS)))["span"]
