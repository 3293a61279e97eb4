"""Rule-based detection of standard PII formats, using regular expressions and checksums."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Starting only at the first digit of a number keeps the search linear.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII match covering the character offsets ``[start, end)``."""

    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> Iterator[Span]:
    """Yield the valid leftmost matches of each PII kind. Rejected matches are not rescanned."""
    yield from _find_email_spans(text)
    for match in _IP.finditer(text):
        if is_ip_address(match[0]):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(text):
        if is_card_number(match[0]):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(text):
        if is_phone_number(match[0]):
            yield Span("phone", *match.span())


def is_email_address(text: str) -> bool:
    """Check for "@" and ".", literal or spelled out. A bare "at" requires a spelled-out "dot"."""
    parts = set(re.findall(r"@|[\[(]at[\])]|\bat\b|\bdot\b|\b\.\b", text.lower()))
    return {"at", "dot"} <= parts or bool(
        parts & {"@", "[at]", "(at)"} and parts & {".", "dot"}
    )


def is_ip_address(text: str) -> bool:
    """Check for an IPv4 address: four dot-separated octets of at most 255."""
    match = re.fullmatch(r"\.".join(["0*([0-9]{1,3})"] * 4), text)
    return bool(match) and max(map(int, match.groups())) <= 255


def is_card_number(text: str, least_digits: int = 16) -> bool:
    """Check that the text has ``least_digits`` to 19 digits and passes the Luhn check."""
    digits = _extract_digits(text)[::-1]
    doubled = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return least_digits <= len(digits) <= 19 and (sum(digits[::2]) + doubled) % 10 == 0


def is_phone_number(text: str) -> bool:
    """Check for 8 to 15 digits, the length of a phone number with an area or country code."""
    return 8 <= len(_extract_digits(text)) <= 15


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in string.digits]


def _find_email_spans(text: str) -> Iterator[Span]:
    """Find emails in linear time by scanning back from each ``@``; a mailbox regex is quadratic."""
    last_match_end = last_at_sign = 0
    for domain in _DOMAIN.finditer(text):
        left = max(last_match_end, last_at_sign)
        start = left + len(text[left : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        last_at_sign = domain.start()
        if start < last_at_sign:
            last_match_end = domain.end()
            yield Span("email", start, last_match_end)
