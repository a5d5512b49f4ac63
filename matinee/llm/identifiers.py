"""Detection of direct identifiers (PII) in text: e-mail addresses, IP addresses, card numbers and phone numbers."""

from collections.abc import Sequence
from typing import NamedTuple

import regex

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

# Cheap prefilter that matches part of every identifier, so most texts can skip the full patterns below.
PREFILTER_PATTERN = r"@[A-Za-z0-9-]|[0-9]\.[0-9]+\.[0-9]|[0-9]([ -]?[0-9]){11}|\+[0-9]"


class Span(NamedTuple):
    """A text span in code points, with an exclusive end."""

    kind: str
    start: int
    end: int


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip_address(match: str) -> bool:
    return all(
        len(octet) <= 3 and int(octet or 0) <= 255
        for octet in (octet.lstrip("0") for octet in match.split("."))
    )


def _is_card_number(match: str) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


# (*SKIP) does not change the matches. It stops the engine from retrying a long non-matching run at every position.
_PATTERNS = {
    "email": (
        regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _is_ip_address),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}


def find_identifiers(content: str, names: Sequence[str] = ()) -> list[Span]:
    """Return the leftmost matches of each kind that pass validation. Substrings of a rejected match are not retried.

    Matches of different kinds may overlap. ``names`` are matched as whole words, ignoring case, with the kind "name".
    """
    patterns = dict(_PATTERNS)
    if names:
        patterns["name"] = (
            regex.compile(r"(?i)(?<!\w)\L<names>(?!\w)", names=names),
            bool,
        )
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in pattern.finditer(content)
        if is_valid(match[0])
    ]
