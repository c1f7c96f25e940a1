"""Detect email addresses, IP addresses, card numbers and phone numbers with regexes and validators.

Each kind is matched independently, left to right and without overlaps. A match that fails
validation is dropped, and no part of it is rescanned. All searches run in linear time.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII character range [`start`, `end`), and whether a pattern or the model detected it."""

    kind: str
    start: int
    end: int
    by_pattern: bool = False


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each email address.

    Domains are matched first, since trying a local part at every position takes quadratic time.
    """
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start()


def _extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char in string.digits]


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_card(match: str) -> bool:
    """Return whether the digits in `match` have a valid card number length and Luhn checksum."""
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


def find_pattern_spans(text: str) -> list[Span]:
    """Return all pattern spans, ordered by kind and then by start. Different kinds may overlap."""
    spans = [Span("email", *offsets, True) for offsets in _find_emails(text)]
    detectors = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in detectors:
        valid_matches = (
            match for match in pattern.finditer(text) if is_valid(match[0])
        )
        spans += [Span(kind, *match.span(), True) for match in valid_matches]
    return spans
