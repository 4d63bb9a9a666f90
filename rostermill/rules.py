"""Validation rules. A rule is applied to a cell's stripped text, and only if the value is not missing."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from string import ascii_letters, digits

from pyspark.sql import Column

from rostermill.functions.text import WHITESPACE

# Patterns must match the whole value. Integers are validated as strings, so there is no length limit.
_POSITIVE_INT_PATTERN = r"\+?(?=[0_]*+[1-9])[0-9]++(?:_[0-9]++)*+"
_EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
_PHONE_PATTERN = r"\+?[\d\s.()-]{7,20}"

# The four non-ASCII characters that match an ASCII letter case-insensitively.
_CASE_VARIANTS = r"\x{130}\x{131}\x{17F}\x{212A}"

# All Unicode decimal digits. Tangsa, Kawi and Nag Mundari are newer than Java 17's Unicode tables.
_ALL_DIGITS = r"\p{Nd}\x{16AC0}-\x{16AC9}\x{11F50}-\x{11F59}\x{1E4F0}-\x{1E4F9}"


@dataclass(frozen=True)
class Rule:
    """A named predicate. A value that fails is reported as ``'<field>' <complaint>: <value>.``"""

    name: str
    accepts: Callable[[Column], Column]
    complaint: str = "is invalid"


def matches(pattern: str, name: str = "pattern", complaint: str = "is invalid") -> Rule:
    """Build a rule that requires the whole value to match a Java regular expression."""
    return Rule(name, lambda text: text.rlike(rf"\A(?:{pattern})\z"), complaint)


def _to_unicode_pattern(pattern: str) -> str:
    """Extend a pattern to match Unicode case variants, digits and whitespace.

    Java matches explicitly listed ASCII characters several times faster, so that alternative comes first.
    """

    def expand_char_classes(
        letter_chars: str, digit_chars: str, whitespace_chars: str
    ) -> str:
        expanded = pattern.replace("A-Za-z", letter_chars).replace("0-9", digits)
        return expanded.replace(r"\d", digit_chars).replace(r"\s", whitespace_chars)

    ascii_pattern = expand_char_classes(ascii_letters, digits, " ")
    return f"{ascii_pattern}|{expand_char_classes(ascii_letters + _CASE_VARIANTS, _ALL_DIGITS, WHITESPACE)}"


def email_allowing(extra_chars: str) -> Rule:
    """Build an email rule that also allows ``extra_chars`` in the local part."""
    escaped_chars = "".join(f"\\x{{{ord(char):X}}}" for char in extra_chars)
    return matches(
        _to_unicode_pattern(_EMAIL_PATTERN.replace("[", f"[{escaped_chars}", 1)),
        "email",
    )


POSITIVE_INT = matches(
    _POSITIVE_INT_PATTERN, "positive_int", "must be a positive integer, got"
)
EMAIL = email_allowing("")
PHONE = matches(_to_unicode_pattern(_PHONE_PATTERN), "phone")

BUILT_IN_RULES = {rule.name: rule for rule in (POSITIVE_INT, EMAIL, PHONE)}


def rule_from_config(entry: str | Mapping[str, str]) -> Rule:
    """Look up a built-in rule by name, or build a pattern rule from a mapping of :func:`matches` arguments."""
    if not isinstance(entry, str):
        return matches(**entry)
    if entry not in BUILT_IN_RULES:
        raise ValueError(
            f"Unknown rule {entry!r}; the built-in rules are {list(BUILT_IN_RULES)}."
        )
    return BUILT_IN_RULES[entry]
