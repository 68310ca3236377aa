"""Scan texts for credentials in a single pass, without a shuffle.

An Aho-Corasick automaton finds the keywords of all rules at once. Each rule's regex then runs only at the start of
its keyword matches, anchored at that offset. Formats that embed a checksum must also pass validation.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from lapframe.llm.arrays import iter_text_chunks
from lapframe.llm.checksums import (
    base58check_holds,
    bech32_holds,
    crc32_holds,
    luhn_holds,
)
from lapframe.llm.corpus import document_id, document_text

CHUNK_BYTES = 4 << 20

# Bare hex keys have no keyword. To find them, the text is translated so that hex digits become 0 and all other
# bytes become spaces. This placeholder keyword then matches the start of a long hex run.
HEX_RUN = "0" * 24
_HEX_TRANSLATION_TABLE = bytes(
    ord("0") if byte in b"0123456789abcdef" else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one ``kind`` of secret.

    ``pattern`` is an ASCII regex whose matches start with one of the case-insensitive ``keywords``. A match is
    reported if the ``holds`` validator accepts its ``value`` group, or the whole match if there is no such group.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    holds: Callable[[bytes], bool] = bool


RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        lambda value: len(value) >= 6,
    ),
    SecretRule("access", ("akia",), r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", (HEX_RUN,), r"[0-9a-f]{24,}"),
    SecretRule(
        "github_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_[0-9A-Za-z]{36}\b",
        crc32_holds,
    ),
    SecretRule("npm_token", ("npm_",), r"\bnpm_[0-9A-Za-z]{36}\b", crc32_holds),
    SecretRule(
        "age_key",
        ("age-secret-key-1",),
        r"\bAGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}\b",
        bech32_holds,
    ),
    SecretRule(
        "wallet_key", ("xprv",), r"\bxprv[1-9A-HJ-NP-Za-km-z]{107}\b", base58check_holds
    ),
    SecretRule(
        "card",
        ("card",),
        r"""(?i)\bcard(?:[ _-]?(?:number|no\.?))?["' :=#]{1,6}(?P<value>[2-6](?:[ -]?\d){12,18})\b""",
        luhn_holds,
    ),
)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, an array of (``kind``, ``start``, ``end``) spans.

    A span covers a rule's whole match, in code point offsets with an exclusive end. Spans are sorted by start, then
    by rule order. Matches of the same kind are leftmost and never overlap, even with a match that fails validation.
    Matches of different kinds may overlap.

    Null and empty texts get an empty array, and long texts are not truncated. Every input row produces an output
    row, including duplicates and rows with a null id. Empty input returns no rows, and extra columns are ignored.
    """

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = SecretScanner(rules)
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            findings = [
                scanner.scan(text)
                for text in chunk["text"].cast(pa.large_binary()).to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "secrets": pa.array(findings, pa.list_(span_type)),
                }
            )

    schema = (
        "doc_id bigint, secrets array<struct<kind: string, start: bigint, end: bigint>>"
    )
    return docs.select(document_id(), document_text()).mapInArrow(scan_batches, schema)


class SecretScanner:
    """A scanner that compiles secret rules into regexes and a keyword automaton."""

    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern.encode("ascii")) for rule in rules]
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                rule_ids_by_keyword[keyword.lower()].append(rule_id)
        self._hex_rules = rule_ids_by_keyword.pop(HEX_RUN, [])
        self._automaton = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self._automaton.add_word(keyword, (len(keyword), rule_ids))
        self._automaton.make_automaton()

    def scan(self, text: bytes) -> list[tuple[str, int, int]]:
        """Return the kind, start and end of each secret in a UTF-8 text."""
        spans = []
        last_match_ends = [0] * len(self._rules)
        for start, rule_id in sorted(self._hits(text)):
            if start >= last_match_ends[rule_id] and (
                match := self._patterns[rule_id].match(text, start)
            ):
                last_match_ends[rule_id] = match.end()
                if self._rules[rule_id].holds(match.groupdict().get("value", match[0])):
                    spans.append((self._rules[rule_id].kind, start, match.end()))
        return _to_code_point_spans(text, spans) if spans else spans

    def _hits(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Yield (start byte offset, rule index) for each keyword match and each rule that uses the keyword."""
        if len(self._automaton):
            for last_index, (length, rule_ids) in self._automaton.iter(
                text.lower().decode("latin-1")
            ):
                yield from ((last_index + 1 - length, rule_id) for rule_id in rule_ids)
        hex_mask = text.translate(_HEX_TRANSLATION_TABLE) + b" "
        end = 0
        while (start := hex_mask.find(HEX_RUN.encode(), end)) >= 0:
            yield from ((start, rule_id) for rule_id in self._hex_rules)
            end = hex_mask.index(b" ", start)


def _to_code_point_spans(
    text: bytes, spans: list[tuple[str, int, int]]
) -> list[tuple[str, int, int]]:
    byte_offsets = sorted(
        {offset for _, start, end in spans for offset in (start, end)}
    )
    lengths = (
        len(text[start:end].decode(errors="replace"))
        for start, end in pairwise([0, *byte_offsets])
    )
    code_point_offsets = dict(zip(byte_offsets, accumulate(lengths)))
    return [
        (kind, code_point_offsets[start], code_point_offsets[end])
        for kind, start, end in spans
    ]
