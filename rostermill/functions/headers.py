"""Normalize headers to snake_case names that are unique within their table.

The rules are implemented twice: in Python for DataFrame column names, which are known at plan
time, and as a column expression for header arrays (one per sheet or file), which are data.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    btrim,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    lower,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from rostermill.functions.text import WHITESPACE

_SEPARATORS = f"[-._{WHITESPACE}]+"


def normalize_names(headers: Sequence[str | None]) -> list[str]:
    """Normalize one list of headers.

    A blank header becomes ``unnamed_<position>``. When normalized names collide, the first keeps
    the name and each later duplicate gets the lowest unused suffix ``_1``, ``_2``, ...
    """
    base_names = [
        re.sub(_SEPARATORS, "_", (header or "").lower()).strip("_")
        or f"unnamed_{position}"
        for position, header in enumerate(headers)
    ]
    used_names = set(base_names)
    names: list[str] = []
    for name in base_names:
        if name in names:
            name = next(
                f"{name}_{n}" for n in count(1) if f"{name}_{n}" not in used_names
            )
            used_names.add(name)
        names.append(name)
    return names


def normalize_headers(headers: Column) -> Column:
    """:func:`normalize_names` for an ``array<string>`` column. A null list gives an empty one."""

    def normalize_header(header: Column, position: Column) -> Column:
        name = btrim(regexp_replace(lower(header), _SEPARATORS, "_"), lit("_"))
        default_name = concat(lit("unnamed_"), position.cast("string"))
        return _let(name, lambda text: when(text != "", text).otherwise(default_name))

    def make_unique(names: Column) -> Column:
        is_unique = size(array_distinct(names)) == size(names)
        return when(is_unique, names).otherwise(_suffix_duplicate_names(names))

    return _let(transform(coalesce(headers, array()), normalize_header), make_unique)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``; Spark does no subexpression elimination inside lambdas."""
    return get(transform(array(value), body), 0)


def _suffix_duplicate_names(names: Column) -> Column:
    """Append numeric suffixes to duplicate names.

    Sorting makes duplicates adjacent, which avoids pairwise comparison. This matters for very
    large header arrays, such as the one parsed from a single-line file that is not really CSV.
    """

    def rename_duplicates(context: Column) -> Column:
        columns = context["columns"]
        suffixed_names = context["numbered"]

        def is_group_boundary(index: Column) -> Column:
            return ~get(columns, index)["name"].eqNullSafe(
                get(columns, index - 1)["name"]
            )

        def assign_group_names(start: Column, end: Column) -> Column:
            name = get(columns, start)["name"]
            suffixes = sequence(lit(1), end - start + size(suffixed_names))
            candidates = transform(
                suffixes, lambda n: concat_ws("_", name, n.cast("string"))
            )
            available = concat(array(name), array_except(candidates, suffixed_names))
            return when(end - start > 1, F.slice(available, 1, end - start)).otherwise(
                array(name)
            )

        group_starts = F.filter(sequence(lit(0), size(columns) - 1), is_group_boundary)
        group_ends = F.filter(sequence(lit(1), size(columns)), is_group_boundary)
        renamed = zip_with(
            columns,
            flatten(zip_with(group_starts, group_ends, assign_group_names)),
            lambda column, name: struct(column["position"], name.alias("name")),
        )
        return sort_array(renamed)["name"]

    columns = transform(
        names, lambda name, index: struct(name.alias("name"), index.alias("position"))
    )
    suffixed_names = array_distinct(
        F.filter(names, lambda name: name.rlike(r"_[0-9]+\z"))
    )
    return _let(
        struct(sort_array(columns).alias("columns"), suffixed_names.alias("numbered")),
        rename_duplicates,
    )
