"""Record schema definitions: fields, header aliases and validation rules."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import date
from enum import Enum
from typing import Any

from rostermill.rules import Rule, rule_from_config


class Kind(Enum):
    """The output type of a field in a typed record."""

    TEXT = "text"
    DATE = "date"
    NATIVE = "native"


@dataclass(frozen=True)
class Field:
    """A column that a table must have.

    ``name`` and ``aliases`` are written as normalised headers: lower case, with single
    underscores. ``required`` applies to the value; the column itself must always exist. A date
    outside the inclusive ``date_range`` is treated as invalid.
    """

    name: str
    aliases: tuple[str, ...] = ()
    required: bool = True
    rules: tuple[Rule, ...] = ()
    kind: Kind = Kind.TEXT
    date_range: tuple[date, date] | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "aliases", tuple(self.aliases))
        object.__setattr__(self, "rules", tuple(self.rules))


@dataclass(frozen=True)
class RecordSchema:
    """An ordered list of fields. Output columns and error messages follow this order."""

    fields: tuple[Field, ...]

    def __post_init__(self) -> None:
        object.__setattr__(self, "fields", tuple(self.fields))
        headers = [
            header for field in self.fields for header in {field.name, *field.aliases}
        ]
        duplicate_headers = sorted(
            {header for header in headers if headers.count(header) > 1}
        )
        if duplicate_headers:
            raise ValueError(
                f"More than one field claims the header(s) {duplicate_headers}."
            )

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(field.name for field in self.fields)

    @property
    def alias_targets(self) -> dict[str, str]:
        """A mapping from each alias to its field name."""
        return {alias: field.name for field in self.fields for alias in field.aliases}

    def with_aliases(self, extra_aliases: Mapping[str, Iterable[str]]) -> RecordSchema:
        """Return a copy with additional aliases. Entries for unknown field names are ignored."""
        return RecordSchema(
            tuple(
                replace(
                    field, aliases=(*field.aliases, *extra_aliases.get(field.name, ()))
                )
                for field in self.fields
            )
        )

    def with_field(self, name: str, **changes: Any) -> RecordSchema:
        """Return a copy that overrides attributes of one field, such as its ``rules``."""
        if name not in self.names:
            raise ValueError(f"There is no field {name!r}.")
        return RecordSchema(
            tuple(
                replace(field, **changes) if field.name == name else field
                for field in self.fields
            )
        )

    @classmethod
    def from_config(cls, fields: Iterable[Mapping[str, Any]]) -> RecordSchema:
        """Build a schema from plain data, such as a parsed JSON list.

        Each entry has a ``name`` and optionally ``aliases``, ``required``, ``kind``, ``rules`` and
        a ``date_range`` of two ISO dates.
        """
        return cls(
            tuple(
                Field(
                    name=entry["name"],
                    aliases=entry.get("aliases", ()),
                    required=entry.get("required", True),
                    rules=tuple(
                        rule_from_config(rule) for rule in entry.get("rules", ())
                    ),
                    kind=Kind(entry.get("kind", "text")),
                    date_range=tuple(
                        map(date.fromisoformat, entry.get("date_range", ()))
                    )
                    or None,
                )
                for entry in fields
            )
        )
