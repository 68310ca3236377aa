"""Tests for the secret scanner, checked against plain regular expressions. All credentials here are fake."""

import hashlib
import random
import re
import zlib

import pytest

from lapframe.llm.checksums import BASE58, BASE62, bech32_holds
from lapframe.llm.secret_scan import RULES, SecretScanner, find_secrets
from tests.llm.support import make_documents_df, make_edge_case_documents
from tests.support import assert_same_rows

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
FRAGMENTS = (
    *(
        "password",
        "PassWd",
        "secret",
        "secretoken",
        "TOKEN",
        "api_key",
        "ApiKey",
        "toKen",
        "ſecret",
        "AKIA",
        "akia",
    ),
    *(
        "=",
        ":",
        " = ",
        '"',
        "'",
        " ",
        "\n",
        "é",
        "İ",
        "😀",
        "abc",
        "x.y-z/1",
        "0123456789ab",
        "ABCDEFGH",
        "=",
    ),
)


def brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def make_fuzz_texts(count):
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(count)]


def encode_base_n(number, alphabet, width):
    base = len(alphabet)
    return bytes(
        alphabet[number // base**exponent % base] for exponent in reversed(range(width))
    ).decode()


def test_prefilter_has_no_false_negatives():
    scanner = SecretScanner(RULES)
    texts = make_fuzz_texts(5_000)
    assert [scanner.scan(text.encode()) for text in texts] == list(
        map(brute_force, texts)
    )
    assert {
        kind for text in texts for kind, _, _ in brute_force(text)
    } == REFERENCE_RULES.keys()


def test_find_secrets_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        *enumerate(make_fuzz_texts(30)),
        (50, "é" * 300_000 + "token: " + "a" * 24),
        *make_edge_case_documents(),
    ]
    actual = [
        (row.doc_id, list(map(tuple, row.secrets)))
        for row in find_secrets(make_documents_df(spark, rows)).collect()
    ]
    assert_same_rows(actual, [(doc_id, brute_force(text)) for doc_id, text in rows])
    assert find_secrets(make_documents_df(spark, [])).isEmpty()


def make_fake_tokens():
    body = "madeUpForThisTest".ljust(30, "X")
    checksum = encode_base_n(zlib.crc32(body.encode()), BASE62, 6)
    payload = bytes.fromhex("0488ade4") + b"made up for this test".rjust(74, b"\0")
    payload_with_checksum = (
        payload + hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    )
    return {
        "github_token": f"ghp_{body}{checksum}",
        "npm_token": f"npm_{body}{checksum}",
        "wallet_key": encode_base_n(int.from_bytes(payload_with_checksum), BASE58, 111),
        "card": "Card number: 4111 1111 1111 1111",
    }


@pytest.mark.parametrize("kind", make_fake_tokens())
def test_detects_token_only_with_valid_checksum(kind):
    scanner = SecretScanner(RULES)
    token = make_fake_tokens()[kind]
    assert scanner.scan(f"é {token}.".encode()) == [(kind, 2, 2 + len(token))]
    assert (
        scanner.scan(f"é {token[:-1]}{'3' if token.endswith('2') else '2'}.".encode())
        == []
    )


def test_bech32_accepts_spec_test_vectors_and_rejects_invalid_checksum():
    assert bech32_holds(b"A12UEL5L") and bech32_holds(
        b"ABCDEF1QPZRY9X8GF2TVDW0S3JN54KHCE6MUA7LMQQQXW"
    )
    assert not bech32_holds(b"A12UEL5M")
