"""Extract candidate personal data spans from a text and compute the labeler votes for each."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import regex

BASE_KINDS = ("email", "ip", "card", "phone")

_STREET_TYPES = "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Court|Place|Way"

# The lookbehinds in the email and ip patterns do not change what matches. They prevent quadratic
# rescanning of a long run from each of its characters.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "local_phone": r"(?<![\w+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
    "national_id": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "birth_date": r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
    "address": rf"\b[0-9]{{1,5}} (?:\p{{Lu}}\p{{Ll}}++ ){{1,3}}(?:{_STREET_TYPES})\b",
    "name": r"\b(?!(?:Mrs?|Ms|Dr|Prof|Dear|Contact)\b)\p{Lu}\p{Ll}++ \p{Lu}\p{Ll}++\b",
}
KINDS = tuple(_PATTERNS)

# A text is only searched for a kind if it matches that kind's prefilter.
PREFILTER_PATTERNS = dict.fromkeys(KINDS, "[0-9]") | {
    "email": "@",
    "name": r"\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}",
}

# Common given names in English, German, French and Spanish.
_GIVEN_NAMES = """
    alice ana andreas anna antonio barbara camille carlos carmen charles claire daniel david elena
    elizabeth emily emma francisco george hans isabel jacques james jane javier jean jennifer john jose
    joseph juan julia karl klaus laura linda louis lucia luis manuel maria marie mark martin mary michael
    michel monika nicolas olivia pablo patricia paul peter pierre richard robert sabine sarah sophie
    stefan susan thomas ursula william wolfgang
""".split()

# Words in the names of organisations, places and documents.
_IMPERSONAL_WORDS = """
    agreement association attribution bank city college commons company conditions corporation
    department foundation general inc institute international licence license limited ltd national new
    policy public reserved rights school service software states terms united university
""".split()

# Positive and negative gazetteers, as patterns matched against the full lower-cased span.
_GAZETTEER_PATTERNS = {
    "email": r".*@(?:gmail|outlook|hotmail|yahoo|icloud|proton|gmx)\..*",
    "card": r"(?:4|5[1-5]|3[47]|6011).*",
    "iban": r"(?:at|be|ch|de|dk|es|fi|fr|gb|ie|it|nl|no|pl|pt|se).*",
    "address": rf".* (?:{_STREET_TYPES.lower()})",
    "name": rf"(?:{'|'.join(_GIVEN_NAMES)}) .*",
}
_IMPERSONAL_PATTERNS = {
    "email": r"(?:no-?reply|info|support|admin|sales|webmaster)@.*",
    "ip": r"(?:0|10|127|192\.168|255)\..*",
    "local_phone": r"\(?8(?:00|66|77|88).*",
    "name": rf".*\b(?:{'|'.join(_IMPERSONAL_WORDS)})\b.*",
}

# Keywords just before a span that indicate its kind, or indicate that it is not personal data.
_PHONE_CUES = "phone|tel|telephone|call|mobile|cell|fax"
_CONTEXT_CUES = {
    "email": "e-?mail|mail|contact|write to",
    "ip": "ip|client|logged in from",
    "card": "card|visa|mastercard|amex",
    "phone": _PHONE_CUES,
    "local_phone": _PHONE_CUES,
    "national_id": "ssn|social security|national id|tax id",
    "iban": "iban|account|transfer",
    "birth_date": "born|birth|birthday|dob",
    "address": "address|lives at|resides at|ship to",
    "name": "mrs?|ms|dr|prof|dear|name|contact|signed|patient",
}
_NEGATIVE_CUES = "order|invoice|isbn|version|serial|tracking|sku|build|released|published|licen[sc]ed"
_CONTEXT_CHARACTERS = 24

# Prior reliability of each labeler.
LABELERS = {
    "regex_check": 0.9,
    "regex_layout": 0.7,
    "gazetteer_listed": 0.85,
    "gazetteer_impersonal": 0.85,
    "context_cue": 0.85,
    "context_other": 0.85,
    "context_missing": 0.7,
}
# Input features of the span classifier, in addition to the candidate's kind.
FEATURE_NAMES = (
    "passes",
    "fails",
    "glued",
    "monotonous",
    "separated",
    "listed",
    "impersonal",
    "cued",
    "other",
    "field",
)


class Candidate(NamedTuple):
    """A candidate span. ``certain`` marks a validated base kind. Votes are 1 (for), -1 (against) or 0 (abstain)."""

    kind: str
    start: int
    end: int
    certain: bool
    votes: tuple[int, ...]
    traits: tuple[int, ...]


class Labelers:
    """Labeling functions and their patterns, compiled once per task."""

    def __init__(self) -> None:
        self._patterns, self._listed, self._impersonal = (
            {kind: regex.compile(patterns.get(kind, "(?!)")) for kind in KINDS}
            for patterns in (_PATTERNS, _GAZETTEER_PATTERNS, _IMPERSONAL_PATTERNS)
        )
        self._cues = {
            kind: regex.compile(rf"(?i)\b(?:{words})\b")
            for kind, words in _CONTEXT_CUES.items()
        }
        self._other_cues = regex.compile(rf"(?i)\b(?:{_NEGATIVE_CUES})\b")

    def candidates(self, text: str, kinds: list[str]) -> Iterator[Candidate]:
        """Yield candidates ordered by kind, then start, skipping uncertain ones that overlap a certain one."""
        matches = [
            (kind, match, _validate_match(kind, match[0]))
            for kind in kinds
            for match in self._patterns[kind].finditer(text)
            if kind != "card" or len(match[0]) >= 13
        ]
        certain_mask = bytearray(len(text))
        for kind, match, is_valid in matches:
            if is_valid and kind in BASE_KINDS:
                certain_mask[match.start() : match.end()] = b"\1" * len(match[0])
        for kind, match, is_valid in matches:
            certain = bool(is_valid) and kind in BASE_KINDS
            if certain or certain_mask.find(1, *match.span()) < 0:
                yield Candidate(
                    kind, *match.span(), certain, *self._judge(kind, match, is_valid)
                )

    def _judge(
        self, kind: str, match: regex.Match, is_valid: bool | None
    ) -> tuple[tuple, tuple]:
        value, (start, end) = match[0].lower(), match.span()
        left_context = match.string[
            max(start - _CONTEXT_CHARACTERS, 0) : start
        ].rpartition("\n")[2]
        has_adjacent_alnum = (
            left_context[-1:].isalnum() or match.string[end : end + 1].isalnum()
        )
        is_repetitive = len(set(filter(str.isalnum, value))) <= 2
        # Plain or hyphenated digits are not evidence, since order numbers and similar ids use the same format.
        has_separators = not value.replace("-", "").isalnum()
        in_gazetteer, is_impersonal = (
            bool(patterns[kind].fullmatch(value))
            for patterns in (self._listed, self._impersonal)
        )
        has_cue = bool(self._cues[kind].search(left_context))
        has_negative_cue = bool(self._other_cues.search(left_context))
        # Format alone cannot identify a name or a date as personal data.
        needs_cue = kind in ("name", "birth_date")
        votes = (
            (is_valid is True) - (is_valid is False),
            (
                -1
                if has_adjacent_alnum or is_repetitive
                else int(has_separators and not needs_cue)
            ),
            int(in_gazetteer),
            -is_impersonal,
            int(has_cue),
            -has_negative_cue,
            -(not has_cue and (needs_cue or is_valid is False)),
        )
        is_field_value = left_context.rstrip().endswith((":", "="))
        features = (
            is_valid is True,
            is_valid is False,
            has_adjacent_alnum,
            is_repetitive,
            has_separators,
            in_gazetteer,
            is_impersonal,
            has_cue,
            has_negative_cue,
            is_field_value,
        )
        return votes, tuple(map(int, features))


def _validate_match(kind: str, value: str) -> bool | None:
    """Return whether a match passes its kind's checksum or range check, or None if the kind has no check."""
    digits = [int(character) for character in value if "0" <= character <= "9"]
    match kind:
        case "email":
            return True
        case "ip":
            octets = (octet.lstrip("0") for octet in value.split("."))
            return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
        case "card":
            doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
            return (
                13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
            )
        case "phone":
            return 9 <= len(digits) <= 15
        case "national_id":
            area, group, serial = map(int, value.split("-"))
            return 0 < area < 900 and area != 666 and group > 0 and serial > 0
        case "iban":
            rotated = (value[4:] + value[:4]).replace(" ", "")
            return (
                int("".join(str(int(character, 36)) for character in rotated)) % 97 == 1
            )
    return None
