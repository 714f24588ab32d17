"""Tokenize documents with a byte-level BPE tokenizer and split the token ids into pieces."""

import json
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapcast.llm.arrays import (
    to_binary_array,
    blocks,
    flatten_to_bytes,
    is_whitespace,
    expand_counts,
)
from lapcast.llm.text import to_utf8_bytes

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_BLOCK_BYTES = 2**22
# A space or newline followed by Latin, Greek or Cyrillic letters. Such words tokenize the same when concatenated.
_PLAIN_WORD_PATTERN = r"\A[ \n][A-Za-zÀ-ÖØ-öø-ɏΆΈ-ΊΑ-ΡΣ-ώЀ-ҁ]{1,64}\z"
# Byte-level vocabularies map printable bytes to themselves, and the rest to consecutive code points from U+0100.
_UNPRINTABLE_BYTE_MAP = dict(enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD], 0x100))


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split the ids into pieces of at most ``max_length`` tokens.

    Returns one row per piece with ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``
    and ``ids`` (binary). ``tokenizer_file`` must be in the ``tokenizers`` library format; it is read on the driver
    and sent to the executors.

    A null or empty text produces only ``end_id``. Every row is tokenized, including duplicates and rows with a null
    id. Other columns are ignored. Empty input produces empty output.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    _require_plain_bpe(json.loads(definition))
    texts = docs.select(
        F.col("doc_id").cast("bigint"), to_utf8_bytes("text").alias("text")
    )
    tokenize_fn = partial(
        _tokenize_batches, definition=definition, end_id=end_id, max_length=max_length
    )
    return texts.mapInArrow(
        tokenize_fn, "doc_id long, start long, length long, doc_tokens long, ids binary"
    )


def _require_plain_bpe(definition: dict) -> None:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_cross_word_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or set(token["content"]) & set(" \t\n\v\f\r.,")
        for token in definition["added_tokens"]
    )
    if (
        not splits_words
        or pre_tokenizer["add_prefix_space"]
        or definition["normalizer"]
        or has_cross_word_tokens
    ):
        raise ValueError(
            "The tokenizer must be byte-level, leave the text unchanged and split it by words."
        )
    model = definition["model"]
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != sorted(set(merge_ids)):
        raise ValueError(
            "The tokenizer must number its tokens in the order of their merges."
        )


class _WordEncoder:
    """Produces the same ids as the tokenizer several times faster, by encoding each distinct word once per block.

    Nearly all words match ``_PLAIN_WORD_PATTERN`` and are encoded in one ``tiktoken`` call with the same vocabulary.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        ranks = {
            token.translate(_UNPRINTABLE_BYTE_MAP).encode("latin-1"): rank
            for token, rank in vocabulary.items()
        }
        self.merger = tiktoken.Encoding(
            "words", pat_str=r"\n| ?[^ \n]+", mergeable_ranks=ranks, special_tokens={}
        )
        self.token_bytes = np.bincount(
            list(ranks.values()), list(map(len, ranks))
        ).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts``, and each text's start offset plus the final end offset."""
        data, offsets = flatten_to_bytes(texts)
        split_offsets = _find_safe_split_offsets(data, offsets)
        dict_array = to_binary_array(data, split_offsets).dictionary_encode()
        distinct = dict_array.dictionary.cast(pa.large_string())
        is_plain = pc.match_substring_regex(distinct, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )

        encoded = pa.concat_arrays(
            [
                self._plain(distinct.filter(is_plain)),
                self._other(distinct.filter(~is_plain)),
            ]
        )
        encoded_idx = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        ids, word_offsets = flatten_to_bytes(
            encoded.take(encoded_idx[dict_array.indices.to_numpy()])
        )
        return (
            ids.view(ID_TYPE),
            word_offsets[np.searchsorted(split_offsets, offsets)] // ID_TYPE.itemsize,
        )

    def _plain(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_to_bytes(words)
        ids = np.array(self.merger.encode_to_numpy(data.tobytes().decode()), ID_TYPE)
        return to_binary_array(
            ids,
            np.searchsorted(np.cumsum(self.token_bytes[ids]), offsets, "right")
            * ID_TYPE.itemsize,
        )

    def _other(self, words: pa.Array) -> pa.Array:
        encodings = (
            self.tokenizer.encode(word, add_special_tokens=False)
            for word in words.to_pylist()
        )
        return pa.array(
            [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings],
            pa.large_binary(),
        )


def _find_safe_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return offsets no token can span: text boundaries, word ends before whitespace, letters before ``.`` or ``,``."""
    prev_byte, next_byte = data[:-1], data[1:]
    # Outside ASCII, only two-byte characters from U+00C0 upward are treated as known non-whitespace.
    ends_word = (prev_byte > 0x20) & (prev_byte < 0x7F)
    ends_word[1:] |= (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
    is_letter = (prev_byte | 0x20) - np.uint8(ord("a")) < 26
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (ends_word & is_whitespace(next_byte)) | (
        is_letter & ((next_byte == ord(".")) | (next_byte == ord(",")))
    )
    is_split[offsets] = True
    return np.flatnonzero(is_split)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int, max_length: int
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for block in blocks(batches, "text", _BLOCK_BYTES):
        encoder = encoder or _WordEncoder(definition)
        ids, offsets = encoder.encode(block["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_tokens = np.diff(offsets) + 1
        doc_idx, piece_idx = expand_counts(-(-doc_tokens // max_length))
        lengths = np.minimum(doc_tokens[doc_idx] - piece_idx * max_length, max_length)
        columns = {
            "doc_id": block["doc_id"].take(doc_idx),
            "start": piece_idx * max_length,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_idx],
            "ids": to_binary_array(
                ids, np.append(0, np.cumsum(lengths)) * ID_TYPE.itemsize
            ).cast(pa.binary()),
        }
        yield pa.record_batch(columns)
