"""Built-in column expressions that several corpus operators use."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    get,
    ifnull,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    zip_with,
)


def split_at_whitespace(text: Column) -> Column:
    """What lies between any two ASCII whitespace characters, even if that is nothing."""
    return split(regexp_replace(text, r"[\x09-\x0D]", " "), " ")


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even if ``body`` uses it inside a lambda."""
    return transform(array(value), lambda computed: body(computed))[0]


def merge_spans(spans: Column) -> Column:
    """Spans ``(start, end)`` in order, with those that overlap or touch made one."""

    def merge(starts: Column, ends: Column) -> Column:
        # With both sorted by themselves, a gap lies wherever a start is past the previous end.
        opens = F.filter(starts, lambda start, i: (i == 0) | (start > get(ends, i - 1)))
        closes = F.filter(
            ends, lambda end, i: ifnull(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(
            opens, closes, lambda a, b: struct(a.alias("start"), b.alias("end"))
        )

    sides = array(sort_array(spans["start"]), sort_array(spans["end"]))
    return bind_once(sides, lambda both: merge(both[0], both[1]))


def total_span_length(spans: Column) -> Column:
    """The summed length of spans ``(start, end)``."""
    return aggregate(
        spans, lit(0).cast("long"), lambda n, span: n + span.end - span.start
    )
