"""Regexes for fixed-format PII: email and IP addresses, card and international phone numbers."""

from collections.abc import Callable, Iterator

import regex


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 8 <= len(_extract_digits(text)) <= 15


# (*SKIP) resumes a failed search after the run just consumed, so long runs take linear instead of
# quadratic time. No match is lost, since every later start in the run would fail the same way.
PATTERNS: dict[str, tuple[str, Callable[[str], bool]]] = {
    "email": (r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+", bool),
    "ip": (r"[0-9]++(*SKIP)\.[0-9]++\.[0-9]++\.[0-9]+", _is_ip),
    "card": (r"[0-9](?:[ -]?[0-9])+", _is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}
_COMPILED = {
    kind: (regex.compile(pattern), validator)
    for kind, (pattern, validator) in PATTERNS.items()
}

# Every match contains at least one of these bytes.
PREFILTER_BYTES = b"@0123456789"


def find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for each pattern's valid leftmost, non-overlapping matches."""
    for kind, (pattern, is_valid) in _COMPILED.items():
        for match in pattern.finditer(text):
            if is_valid(match[0]):
                yield kind, *match.span()
