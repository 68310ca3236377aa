"""Encode and decode documents with a pretrained byte-level BPE vocabulary, without a shuffle.

Token ids are packed as little-endian unsigned 32-bit integers, the layout that training data loaders memory-map.
"""

import re
from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from lapframe.llm.arrays import from_flat_bytes, to_flat_bytes, iter_text_chunks
from lapframe.llm.bpe_merges import MergeTable
from lapframe.llm.bpe_vocabulary import (
    PreTokenizer,
    build_byte_alphabet,
    parse_vocabulary,
)
from lapframe.llm.corpus import document_id, document_text
from lapframe.sources import files

CHUNK_BYTES = 4 << 20
TOKEN_ID_DTYPE = np.dtype("<u4")


def encode_documents(
    docs: DataFrame, vocabulary_path: str, decode: bool = False
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens`` and packed ``token_ids``, plus ``decoded`` text if ``decode`` is set.

    ``vocabulary_path`` points to a ``tokenizer.json`` on any file system that Spark can read. Texts are encoded in
    full, with no truncation, padding or extra tokens. A special token that appears in a text maps to its single id.

    Null and empty texts produce no tokens. Every input row produces an output row, including duplicates and rows with
    a null id. Empty input produces empty output, and other columns are ignored.
    """
    vocabulary = _broadcast_vocabulary(docs.sparkSession, vocabulary_path)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BpeCodec(vocabulary.value)
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            ids, offsets = codec.encode(chunk["text"].to_pylist())
            packed_ids = from_flat_bytes(ids, offsets * TOKEN_ID_DTYPE.itemsize)
            columns = {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(offsets),
                "token_ids": packed_ids,
            }
            yield pa.record_batch(
                columns | {"decoded": codec.decode(ids, offsets)} if decode else columns
            )

    schema = "doc_id bigint, n_tokens bigint, token_ids binary" + (
        ", decoded string" if decode else ""
    )
    return docs.select(document_id(), document_text()).mapInArrow(
        encode_batches, schema
    )


def decode_documents(encoded_df: DataFrame, vocabulary_path: str) -> DataFrame:
    """Decode each row's packed ``token_ids`` and return its ``doc_id`` and ``text``.

    Special tokens are kept and unknown ids are skipped; null ``token_ids`` decode to an empty string. If the
    vocabulary defines no decoder, tokens are joined with spaces.
    """
    vocabulary = _broadcast_vocabulary(encoded_df.sparkSession, vocabulary_path)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BpeCodec(vocabulary.value)
        for chunk in iter_text_chunks(batches, CHUNK_BYTES, "token_ids"):
            packed_ids, offsets = to_flat_bytes(chunk["token_ids"])
            text = codec.decode(
                packed_ids.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "text": text})

    token_ids_col = coalesce("token_ids", lit(b"")).alias("token_ids")
    return encoded_df.select(document_id(), token_ids_col).mapInArrow(
        decode_batches, "doc_id bigint, text string"
    )


class BpeCodec:
    """Batch BPE encoder and decoder. Token ids are represented as a flat array with per-text offsets."""

    def __init__(self, vocabulary: dict[str, Any]):
        self._vocabulary = vocabulary
        self._special = vocabulary["special"]
        self._merges = MergeTable(vocabulary["merges"])
        self._splitter = PreTokenizer(
            vocabulary["normalizer"], vocabulary["pre_tokenizer"]
        )
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._spellings = pa.array(self._spell_tokens(), pa.binary())

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``texts`` as token ids and per-text offsets. Merges are computed once per distinct word."""
        words = []
        word_offsets = [0]
        special_ids_by_index = {}
        for text in texts:
            for i, part in enumerate(self._special_pattern.split(text)):
                if i % 2:
                    # A one-byte placeholder yields exactly one id, which is replaced with the special token's id below.
                    special_ids_by_index[len(words)] = self._special[part]
                    words.append(" ")
                else:
                    words += self._splitter.split(part)
            word_offsets.append(len(words))

        dict_encoded = pa.array(words, pa.large_binary()).dictionary_encode()
        data, offsets = to_flat_bytes(dict_encoded.dictionary)
        symbols = self._vocabulary["inner_ids"][data]
        last_byte_indices = offsets[1:] - 1
        symbols[last_byte_indices] = self._vocabulary["final_ids"][
            data[last_byte_indices]
        ]
        tokens, offsets = self._merges.merge_words(symbols, offsets)

        ids_by_word = pa.LargeListArray.from_arrays(
            offsets, tokens.astype(TOKEN_ID_DTYPE)
        ).take(dict_encoded.indices)
        ids = ids_by_word.flatten().to_numpy().copy()
        token_offsets = ids_by_word.offsets.to_numpy()
        ids[token_offsets[list(special_ids_by_index)]] = list(
            special_ids_by_index.values()
        )
        return ids, token_offsets[word_offsets]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode ``ids`` into the texts delimited by ``offsets``."""
        unknown_indices = np.flatnonzero(ids >= len(self._spellings))
        ids = np.delete(ids, unknown_indices)
        offsets = offsets - np.searchsorted(unknown_indices, offsets)
        tokens = pa.LargeListArray.from_arrays(offsets, self._spellings.take(ids))
        if not self._vocabulary["decodes_bytes"]:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        texts = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _spell_tokens(self) -> list[str] | list[bytes]:
        tokens = self._vocabulary["tokens"]
        if not self._vocabulary["decodes_bytes"]:
            return tokens
        char_to_byte = {char: byte for byte, char in enumerate(build_byte_alphabet())}
        return [
            (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token in tokens
        ]


def _broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Load and broadcast a vocabulary. It is only a few megabytes, regardless of corpus size."""
    files.require(spark, path)
    spec = files.read_json(spark, path)
    if spec is None:
        raise ValueError(f"{path} is not a JSON file")
    return spark.sparkContext.broadcast(parse_vocabulary(spec))
