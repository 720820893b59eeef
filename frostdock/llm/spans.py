"""Text span operations implemented as native column expressions.

A span is a struct of ``start``, ``end`` and ``kind``. Offsets are zero-based code point indices,
and ``end`` is exclusive. No operation is quadratic in the number of spans per text.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as structs of ``value`` and ``end``.

    The pattern must not match the empty string. Spark does not return offsets for a list of
    matches, so they are computed as a cumulative sum of match lengths and the gaps between them.
    """

    def add_end_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        matches = F.zip_with(
            values,
            _prefix_scan(lengths, lambda acc, x: acc + x),
            lambda value, end: F.struct(value.alias("value"), end.alias("end")),
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_end_offsets)


def redact(text: Column, spans: Column, mask: str = "[REDACTED]") -> Column:
    """Replace each group of overlapping spans with ``mask``. Text without spans is unchanged."""

    def extract_gaps(sorted_spans: Column) -> Column:
        starts = F.array_prepend(_prefix_scan(sorted_spans["end"], F.greatest), 0)
        ends = F.array_append(sorted_spans["start"], F.length(text))
        return let(
            F.split(text, ""),
            lambda characters: F.zip_with(
                starts,
                ends,
                lambda start, end: F.when(
                    start <= end,
                    F.array_join(F.slice(characters, start + 1, end - start), ""),
                ),
            ),
        )

    redacted = F.array_join(let(F.sort_array(spans), extract_gaps), mask)
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("bigint")


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of non-negative integers, doubling the stride each step."""

    def apply_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc, lambda x, i: combine(F.coalesce(F.get(acc, i - stride), F.lit(0)), x)
        )

    steps = F.sequence(F.lit(0), F.floor(F.log2(F.greatest(F.size(values), F.lit(1)))))
    return F.aggregate(steps, values.cast("array<int>"), apply_step)
