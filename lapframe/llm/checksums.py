"""Validate the checksums embedded in credential formats to rule out placeholders and false positives."""

import hashlib
import string
import zlib
from functools import reduce

# Alphabets of the standard encodings, ordered by digit value.
BASE62 = (string.digits + string.ascii_uppercase + string.ascii_lowercase).encode()
BASE58 = BASE62.translate(None, b"0IOl")
BECH32 = b"QPZRY9X8GF2TVDW0S3JN54KHCE6MUA7L"

# Generator coefficients for Bech32's BCH code, from BIP 173.
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def crc32_holds(token: bytes) -> bool:
    """Check that the last six Base62 digits encode the CRC-32 of the payload between the underscore and them."""
    body = token.partition(b"_")[2]
    return zlib.crc32(body[:-6]) == _decode_base_n(body[-6:], BASE62)


def base58check_holds(token: bytes) -> bool:
    """Check that the last four decoded bytes match the first four bytes of the payload's double SHA-256."""
    number = _decode_base_n(token, BASE58)
    decoded = number.to_bytes((number.bit_length() + 7) // 8)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def bech32_holds(token: bytes) -> bool:
    """Check that an uppercase Bech32 string, including its human-readable prefix, has a valid checksum."""
    prefix, _, data = token.rpartition(b"1")
    prefix = prefix.lower()
    checksum = 1
    for value in (
        *(byte >> 5 for byte in prefix),
        0,
        *(byte & 31 for byte in prefix),
        *map(BECH32.index, data),
    ):
        top_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, coefficient in enumerate(_BECH32_GENERATOR):
            checksum ^= coefficient * (top_bits >> bit & 1)
    return checksum == 1


def luhn_holds(number: bytes) -> bool:
    """Check that a card number has a valid Luhn checksum, ignoring spaces and hyphens."""
    digits = [byte - ord("0") for byte in reversed(number.translate(None, b" -"))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _decode_base_n(digits: bytes, alphabet: bytes) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )
