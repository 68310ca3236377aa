"""Parse byte-level BPE vocabularies in the ``tokenizer.json`` format and pre-tokenize text."""

import json
import re
import unicodedata
from functools import cached_property
from typing import Any

import numpy as np
import regex
import tokenizers

# Default word pattern for a byte-level pre-tokenizer with no custom regex.
BYTE_LEVEL_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches anything but Latin, Greek, Cyrillic, common punctuation, kana, common ideographs and Hangul. Case mappings,
# character classes and composition for those blocks are stable across all Unicode versions still in use.
_UNICODE_VERSION_SENSITIVE_RE = re.compile(
    "[^\x00-\u024f\u0370-\u0482\u1e00-\u1eff\u2000-\u2064\u3000-\u30ff\u4e00-\u9fa5\uac00-\ud7a3]"
)

_COLLAPSE_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


def build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    return [
        (
            chr(byte)
            if chr(byte).isprintable() and byte != ord(" ")
            else next(fallback_chars)
        )
        for byte in range(256)
    ]


def parse_vocabulary(spec: dict[str, Any]) -> dict[str, Any]:
    """Parse a tokenizer spec into lookup tables. Raise ``ValueError`` for features that would encode incorrectly."""
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    decoder = (spec["decoder"] or {}).get("type")
    pre_tokenizers = _steps(spec["pre_tokenizer"], "pretokenizers")
    unsupported = {
        "models other than BPE": model["type"] != "BPE",
        "dropout, subword prefixes and ignore_merges": any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "vocabularies that are not byte-level": not pre_tokenizers
        or pre_tokenizers[-1]["type"] != "ByteLevel",
        "decoders other than ByteLevel": decoder not in (None, "ByteLevel"),
        "added tokens that are not matched literally": any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ),
    }
    if any(unsupported.values()):
        raise ValueError(
            f"Not supported: {'; '.join(name for name, is_used in unsupported.items() if is_used)}"
        )

    vocab = model["vocab"]
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    tokens = [""] * (max([*vocab.values(), *special_tokens.values()]) + 1)
    for token, token_id in (vocab | special_tokens).items():
        tokens[token_id] = token
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    suffix = model.get("end_of_word_suffix") or ""
    return {
        "tokens": tokens,
        "special": special_tokens,
        "merges": np.array(merges, np.int32).reshape(-1, 3),
        "inner_ids": np.array([vocab[char] for char in build_byte_alphabet()]),
        "final_ids": np.array([vocab[char + suffix] for char in build_byte_alphabet()]),
        "decodes_bytes": decoder == "ByteLevel",
        "normalizer": spec["normalizer"],
        "pre_tokenizer": spec["pre_tokenizer"],
    }


class PreTokenizer:
    """Normalises text and splits it into the words within which BPE merges are applied.

    Python's Unicode tables differ from those used to build the vocabulary. Text with version-sensitive characters and
    uncommon configurations therefore fall back to the ``tokenizers`` package, configured with no merges.
    """

    def __init__(self, normalizer: dict | None, pre_tokenizer: dict):
        self._spec = {"normalizer": normalizer, "pre_tokenizer": pre_tokenizer}
        self._steps = _steps(normalizer, "normalizers")
        self._uneven_space = regex.compile(r"\s(?:\s+|(?<!\x20))")
        pattern = _extract_word_pattern(_steps(pre_tokenizer, "pretokenizers"))
        use_fast_path = pattern and all(
            step["type"] in ("NFC", "Lowercase") or step == _COLLAPSE_SPACE
            for step in self._steps
        )
        self._words = regex.compile(pattern) if use_fast_path else None
        self._byte_of = {
            ord(char): byte for byte, char in enumerate(build_byte_alphabet())
        }

    def split(self, text: str) -> list[str] | list[bytes]:
        """Split ``text`` into words, as strings or UTF-8 bytes. The text must not contain special tokens."""
        if (
            self._words is None
            or not text.isascii()
            and _UNICODE_VERSION_SENSITIVE_RE.search(text)
        ):
            return self._split_with_tables(text)
        for step in self._steps:
            if step["type"] == "NFC":
                text = unicodedata.normalize("NFC", text)
            elif step["type"] == "Lowercase":
                # Match per-character lowercasing, where a word-final sigma does not take its final form.
                text = text.replace("Σ", "σ").lower()
            else:
                text = self._uneven_space.sub(" ", text)
        return self._words.findall(text)

    @cached_property
    def _tables(self) -> tokenizers.Tokenizer:
        model = {"type": "BPE", "vocab": {}, "merges": []}
        return tokenizers.Tokenizer.from_str(json.dumps({**self._spec, "model": model}))

    def _split_with_tables(self, text: str) -> list[bytes]:
        if self._steps:
            text = self._tables.normalizer.normalize_str(text)
        words = self._tables.pre_tokenizer.pre_tokenize_str(text)
        return [word.translate(self._byte_of).encode("latin-1") for word, _ in words]


def _steps(component: dict | None, field: str) -> list[dict]:
    if component is None:
        return []
    return component[field] if component["type"] == "Sequence" else [component]


def _extract_word_pattern(pre_tokenizers: list[dict]) -> str | None:
    """Return a single word-matching regex equivalent to the pre-tokenizers, or ``None`` if there is none."""
    match pre_tokenizers:
        case [{"add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_WORD_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(pattern).groups:
            return pattern
    return None
