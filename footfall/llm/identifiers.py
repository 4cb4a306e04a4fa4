"""Pattern-based detection of structured PII: email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterator
from typing import NamedTuple

PII_TYPES = ("email", "ip", "card", "phone")

_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_LOCAL_PART_CHAR}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match that fails at the start of a run of local-part characters also fails inside it.
# Skipping those positions keeps the search linear.
_EMAIL_AT_BOUNDARY = re.compile(rf"(?<!{_LOCAL_PART_CHAR}){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """The PII type and code point range of a match. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ipv4_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(text: str) -> bool:
    """Return whether the text has 16 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(text)
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        16 <= len(digits) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
    )


def _find_emails(text: str) -> Iterator[re.Match]:
    position = 0
    # The next address may start right where the previous one ended, which the boundary pattern would miss.
    while match := _EMAIL.match(text, position) or _EMAIL_AT_BOUNDARY.search(
        text, position
    ):
        yield match
        position = match.end()


def find_identifiers(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each PII type, ordered by type and then start offset.

    A match that fails validation is discarded entirely. Spans of different types may overlap.
    """
    spans = (
        [Span("email", *match.span()) for match in _find_emails(text)]
        if "@" in text
        else []
    )
    if any(digit in text for digit in "0123456789"):
        spans += [
            Span("ip", *match.span())
            for match in _IP.finditer(text)
            if _is_ipv4_address(match[0])
        ]
        spans += [
            Span("card", *match.span())
            for match in _CARD.finditer(text)
            if _is_card_number(match[0])
        ]
        spans += [
            Span("phone", *match.span())
            for match in _PHONE.finditer(text)
            if 8 <= len(_extract_digits(match[0])) <= 15
        ]
    return spans


def canonicalise_identifier(kind: str, raw_value: str) -> str:
    """Return a canonical key shared by differently formatted versions of the same identifier."""
    return f"{kind}:{_extract_digits(raw_value) if kind in ('card', 'phone') else raw_value.lower()}"
