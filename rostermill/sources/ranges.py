"""Split files on disk at CSV record boundaries without reading a whole file in one task.

Whether a line break is inside a quoted field depends on the preceding bytes. Each byte range is therefore
summarized for every possible initial parser state, and the small summaries are then combined in order.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rostermill.sources.csv_text import QUOTED_FIELD, RECORD
from rostermill.sources.files import NOT_UTF8, UNCLOSED_QUOTE, UTF_8, ReadOptions
from rostermill.sources.formats import detect_format
from rostermill.storage.paths import RangeReader

# One prefix to put the parser in each state, in which the next quote opens a field, is literal, or closes a field.
_PARSER_STATE_PREFIXES = (b",", b"x", b'"')
_OPENS, _LITERAL, _CLOSES = range(3)

_UP_TO_OPEN_QUOTE = re.compile(
    rf'(?:[^"]++|(?<![^,\r\n])({QUOTED_FIELD})|(?<=[^,\r\n])")*+'.encode()
)
_FIRST_RECORD = re.compile(rf"{RECORD}[\r\n]".encode())
_HEADER = re.compile(rf"(?:[ \t]*+[\r\n])*+{RECORD}[\r\n]".encode())
_UTF8_CONTINUATION_BYTES = re.compile(rb"[\x80-\xbf]{0,3}")

_MAX_SPARK_ROW_BYTES = 2**31 - 1

_FILE_METADATA_FIELDS = {
    "path": pa.string(),
    "file_name": pa.string(),
    "head": pa.binary(),
    "has_zero": pa.bool_(),
}
_FILE_METADATA_FIELDS |= {"utf8": pa.bool_(), "start": pa.int64(), "stop": pa.int64()}
_RANGE_SUMMARY_SCHEMA = pa.schema(
    _FILE_METADATA_FIELDS
    | {"cuts": pa.list_(pa.int64()), "end_states": pa.list_(pa.int32())}
)
_PARTS_SCHEMA = pa.schema(
    _FILE_METADATA_FIELDS
    | {"header_bytes": pa.int64(), "part_no": pa.int32(), "problem": pa.string()}
)


def split_into_parts(
    files: DataFrame, uri: str, options: ReadOptions, num_tasks: int
) -> DataFrame:
    """Split the listed files into parts, returning one row per part.

    A part consists of the first ``header_bytes`` of ``path``, followed by bytes ``start`` up to ``stop``.
    Each row also has its ``part_no``, and its file's ``file_format``, detection ``error`` and any
    ``problem`` already known to prevent parsing it as CSV.
    """
    max_start = greatest(col("size") - 1, lit(0))
    step = options.part_bytes
    ranges = files.withColumn("start", explode(sequence(lit(0), max_start, lit(step))))
    detected_format = detect_format(
        *map(col, ("head", "file_name", "has_zero", "utf8"))
    )
    return (
        ranges.withColumn("stop", least(col("start") + step, "size"))
        .repartition(num_tasks, "path", "start")
        .mapInArrow(
            partial(_summarize_ranges, uri, options.encoding),
            from_arrow_schema(_RANGE_SUMMARY_SCHEMA),
        )
        .repartition(num_tasks, "path")
        .sortWithinPartitions("path", "start")
        .mapInArrow(
            partial(_resolve_splits, uri, options.encoding),
            from_arrow_schema(_PARTS_SCHEMA),
        )
        .select(
            "path",
            "part_no",
            "header_bytes",
            "start",
            "stop",
            "problem",
            inline(array(detected_format)),
        )
    )


def _summarize_ranges(
    uri: str, encoding: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    read_range = RangeReader(uri)
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [_summarize_range(read_range, encoding, row) for row in batch.to_pylist()],
            _RANGE_SUMMARY_SCHEMA,
        )


def _summarize_range(read_range: RangeReader, encoding: str, row: dict) -> dict:
    start = row["start"]
    length = row["stop"] - row["start"]
    # A multi-byte character belongs to the range it starts in, so read up to three bytes ahead.
    buffer = read_range(row["path"], start, min(row["stop"] + 3, row["size"]))
    first_char_offset = _UTF8_CONTINUATION_BYTES.match(buffer).end() if start else 0
    aligned_bytes = buffer[
        first_char_offset : _UTF8_CONTINUATION_BYTES.match(buffer, length).end()
    ]
    is_valid_utf8 = len(aligned_bytes.decode(errors="ignore").encode()) == len(
        aligned_bytes
    )

    data = _mask_bom(buffer[:length], start, encoding)
    split_offsets = []
    end_states = []
    for text in (prefix + data for prefix in _PARSER_STATE_PREFIXES):
        record_match = _FIRST_RECORD.match(text)
        balanced_match = _UP_TO_OPEN_QUOTE.match(text)
        next_quote_opens = text[-1] in b",\r\n" or balanced_match.end(1) == len(text)
        split_offsets.append(record_match and start + record_match.end() - 1)
        end_states.append(
            _CLOSES
            if balanced_match.end() < len(text)
            else _OPENS if next_quote_opens else _LITERAL
        )
    metadata = {"head": buffer[:8], "has_zero": 0 in data, "utf8": is_valid_utf8}
    return row | metadata | {"cuts": split_offsets, "end_states": end_states}


def _resolve_splits(
    uri: str, encoding: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    read_range = RangeReader(uri)
    summaries = (row for batch in batches for row in batch.to_pylist())
    ranges_by_file = groupby(summaries, itemgetter("path"))
    parts = (
        part
        for _, ranges in ranges_by_file
        for part in _resolve_file_splits(read_range, encoding, list(ranges))
    )
    for chunk in batched(parts, 10_000):
        yield pa.RecordBatch.from_pylist(chunk, _PARTS_SCHEMA)


def _resolve_file_splits(
    read_range: RangeReader, encoding: str, ranges: list[dict]
) -> Iterator[dict]:
    file_info = ranges[0] | {
        "has_zero": any(row["has_zero"] for row in ranges),
        "utf8": all(row["utf8"] for row in ranges),
    }
    state, split_offsets, file_size = _OPENS, [], ranges[-1]["stop"]
    for row in ranges:
        if row["start"] and row["cuts"][state] not in (None, file_size):
            split_offsets.append(row["cuts"][state])
        state = row["end_states"][state]

    if encoding == UTF_8 and not file_info["utf8"]:
        file_info["problem"], split_offsets = NOT_UTF8, []
    elif state == _CLOSES:
        file_info["problem"], split_offsets = UNCLOSED_QUOTE, []
    elif any(
        stop - start > _MAX_SPARK_ROW_BYTES
        for start, stop in pairwise([0, *split_offsets, file_size])
    ):
        file_info["problem"], split_offsets = (
            "a single record is larger than a Spark row can be",
            [],
        )

    header_bytes = file_size
    for start, stop in pairwise([0, *split_offsets]):
        if header_match := _HEADER.match(
            _mask_bom(read_range(file_info["path"], start, stop), start, encoding)
        ):
            header_bytes = start + header_match.end()
            break
    bounds = [
        0,
        *(offset for offset in split_offsets if offset >= header_bytes),
        file_size,
    ]
    for part_no, (start, stop) in enumerate(pairwise(bounds)):
        yield dict(
            file_info,
            part_no=part_no,
            header_bytes=min(header_bytes, start),
            start=start,
            stop=stop,
        )


def _mask_bom(data: bytes, start: int, encoding: str) -> bytes:
    """Replace a leading UTF-8 byte-order mark with newlines, preserving all byte offsets."""
    has_bom = start == 0 and encoding == UTF_8 and data.startswith(codecs.BOM_UTF8)
    return b"\n\n\n" + data[3:] if has_bom else data
