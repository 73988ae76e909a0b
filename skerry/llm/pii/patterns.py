"""Regex detection and validation of email addresses, IPv4 addresses, card numbers and international phone numbers.

Matches are leftmost and non-overlapping within each kind. A match that fails validation is dropped,
and its characters are not rescanned. Every search runs in time linear in the text length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehinds avoid retrying inside a run of characters that already failed to match from its start.
_NEXT_EMAIL = re.compile(rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")


class Span(NamedTuple):
    """A PII span of the given `kind`, from code point `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> list[int]:
    return list(map(int, _DIGIT.findall(value)))


def luhn_sum(digits: list[int]) -> int:
    return sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )


def is_card(value: str) -> bool:
    digits = extract_digits(value)
    return 13 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_phone(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15


def _find_emails(text: str) -> Iterator[re.Match]:
    position = 0
    while match := _EMAIL.match(text, position) or _NEXT_EMAIL.search(text, position):
        yield match
        position = match.end()


def find_pattern_spans(text: str) -> list[Span]:
    """Return the matching spans, ordered by kind ('email', 'ip', 'card', 'phone') and then by start offset."""
    spans = (
        [Span("email", *match.span()) for match in _find_emails(text)]
        if "@" in text
        else []
    )
    if _DIGIT.search(text):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, is_card),
            ("phone", _PHONE, _is_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans
