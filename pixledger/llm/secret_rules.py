"""Secret detection rules and the checksum validators used to filter out false positives."""

import re
import string
import zlib
from collections.abc import Callable
from typing import NamedTuple

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase

# The alphabet and the generator of the Bech32 checksum (BIP 173).
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


class Rule(NamedTuple):
    """A detection rule for one kind of secret. Every match of ``pattern`` must begin with one of the ``keywords``.

    Keyword matching is case-insensitive and treats all hex digits as equivalent. The secret is the named group
    ``secret`` if the pattern has one, otherwise the whole match. Matches whose secret fails ``valid`` are dropped.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    valid: Callable[[str], bool]


def has_crc32_suffix(token: str) -> bool:
    """Return whether the last six characters are the base62-encoded CRC-32 of the preceding 30."""
    expected_crc = sum(
        _BASE62.index(digit) * 62**power for power, digit in enumerate(token[:-7:-1])
    )
    return expected_crc == zlib.crc32(token[-36:-6].encode())


def passes_luhn(number: str) -> bool:
    """Return whether the digits pass the Luhn check used for payment card numbers."""
    digits = [int(character) for character in reversed(number) if character.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_bech32(key: str) -> bool:
    """Return whether the last six characters are the Bech32 checksum of the prefix and the data."""
    prefix, _, data = key.lower().rpartition("1")
    values = [
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
        *map(_BECH32.index, data),
    ]
    remainder = 1
    for value in values:
        high_bits = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (high_bits >> bit & 1)
    return remainder == 1


def _min_length_validator(min_length: int) -> Callable[[str], bool]:
    return lambda secret: len(secret) >= min_length


def _compile_rule(
    kind: str, keywords: list[str], pattern: str, validator: Callable[[str], bool]
) -> Rule:
    return Rule(kind, tuple(keywords), re.compile(pattern, re.ASCII), validator)


# Secrets detected by pattern and length only.
PATTERN_RULES = (
    _compile_rule(
        "assign",
        ["password", "passwd", "secret", "token", "apikey", "api_key"],
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<secret>[A-Za-z0-9+/_.=-]+)""",
        _min_length_validator(12),
    ),
    _compile_rule("access", ["AKIA"], r"AKIA[A-Z0-9]+", _min_length_validator(18)),
    _compile_rule("hex", ["0" * 16], r"[0-9a-f]+", _min_length_validator(16)),
)

# Secrets in published formats that include a checksum: GitHub and npm access tokens, age keys and payment cards.
CHECKSUM_RULES = (
    _compile_rule(
        "access_token",
        ["ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"],
        r"(?:gh[pousr]|npm)_[A-Za-z0-9]{36}(?![A-Za-z0-9])",
        has_crc32_suffix,
    ),
    _compile_rule(
        "age_key",
        ["AGE-SECRET-KEY-1"],
        r"AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}",
        passes_bech32,
    ),
    _compile_rule(
        "card",
        ["0" * 15, "0000 0000", "0000-0000"],
        r"(?<!\w)(?<!\d[.,-])(?:[2-6]\d{3}([ -]?)\d{4}\1\d{4}\1\d{4}|3[47]\d\d([ -]?)\d{6}\2\d{5})(?!\w|[.,-]\d)",
        passes_luhn,
    ),
)

DEFAULT_RULES = PATTERN_RULES + CHECKSUM_RULES
