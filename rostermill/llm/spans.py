"""Column expressions for arrays of (``kind``, ``start``, ``end``) spans, as half-open code point ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    concat_ws,
    size,
    sort_array,
    split,
    transform,
    when,
    zip_with,
)


def format_spans(spans: Column) -> Column:
    """Format the spans as a comma-separated string of ``kind:start:end`` entries."""
    parts = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(parts, ",")


def redact(text: Column, spans: Column, marker: str) -> Column:
    """Replace each span in the text with ``marker``. Overlapping spans share one marker."""

    def sorted_offsets(field: str) -> Column:
        return sort_array(transform(spans, lambda span: span[field].cast("int")))

    # With starts and ends sorted independently, unredacted text lies between one end and the next start.
    def extract_unredacted(characters: Column) -> Column:
        return zip_with(
            array_prepend(sorted_offsets("end"), 0),
            array_append(sorted_offsets("start"), size(characters)),
            lambda start, end: when(
                end >= start,
                array_join(F.slice(characters, start + 1, end - start), ""),
            ),
        )

    segments = transform(array(split(text, "")), extract_unredacted)[0]
    return when(size(spans) > 0, array_join(segments, marker)).otherwise(text)
