import os
import struct
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapcast.llm import tokens
from lapcast.llm.packing import assemble_sequences, pack_pieces, shortest_pack_first
from lapcast.llm.recipe import TOKENIZER_FILE
from lapcast.llm.tokens import tokenize_into_pieces
from tests.llm.corpus import make_documents, edge_case_rows, text
from tests.support import table

_TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x85",
    "\x1c",
    "a",
    "Word",
    "é",
    "ко",
    "字",
    "😀",
    "12",
]
_TEXT_FRAGMENTS += [
    ".",
    ",",
    "...",
    "'s",
    "'",
    "!",
    "<|endoftext|>",
    "\x00",
    "×",
    "ß",
    "÷",
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return tokens._WordEncoder(tokenizer.to_str())


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_word_encoder_matches_tokenizer_ids(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    actual = [
        ids[start:end].tolist()
        for start, end in zip(offsets, offsets[1:], strict=False)
    ]
    assert actual == [
        tokenizer.encode(content, add_special_tokens=False).ids for content in texts
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 15)))
def test_packing_patterns_match_sequential_packing(histogram):
    packs = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        packs = sorted(
            [packs[0] + length, *packs[1:]]
            if packs and packs[0] + length <= 24
            else [length, *packs]
        )
    patterns = shortest_pack_first(histogram, 24)
    packed_counts = Counter()
    for pattern in patterns:
        packed_counts.update(
            {length: count * pattern.sequences for length, count in pattern.runs}
        )
    assert (
        sorted(pattern.used for pattern in patterns for _ in range(pattern.sequences))
        == packs
    )
    assert packed_counts == Counter(histogram)
    assert len(patterns) <= 3 * len(histogram)


def test_sequences_contain_every_token_once_with_little_padding(
    spark, tokenizer, tokenizer_file
):
    rows = (
        [(n, text(n, n * 7 % 60, "south")) for n in range(300)]
        + edge_case_rows(20_000)
        + [(900, None)] * 100
    )
    pieces = tokenize_into_pieces(
        make_documents(spark, rows), tokenizer_file, end_id=1, max_length=128
    )
    packed = pack_pieces(
        pieces.withColumns({name: F.lit("x") for name in ("row", "rank", "offset")}),
        128,
    )
    sequences = assemble_sequences(packed, 128, pad_id=50256).collect()
    actual_pieces = Counter()
    for sequence in sequences:
        ids, offset = struct.unpack("<128I", sequence.ids), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            offset += piece.length
            actual_pieces[piece.doc_id, piece.start, ids[piece.offset : offset]] += 1
        assert offset == sequence.n_tokens
        assert set(ids[offset:]) <= {50256}

    encoded = [
        (row[0], (*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 1))
        for row in rows
    ]
    assert actual_pieces == Counter(
        (i, start, ids[start : start + 128])
        for i, ids in encoded
        for start in range(0, len(ids), 128)
    )
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )
    assert sum(len(ids) for _, ids in encoded) > 0.97 * 128 * len(sequences)


def test_rejects_invalid_piece_lengths_and_unsupported_tokenizers(
    spark, tokenizer_file
):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            table(
                spark,
                "doc_id long, start long, length long",
                [(1, 0, 9), (2, 0, None), (3, 0, 8)],
            ),
            8,
        )
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_into_pieces(
            make_documents(spark, []),
            tokenizer_file.replace(TOKENIZER_FILE, "word_bpe_49k.json"),
            1,
            8,
        )


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    assert (
        pack_pieces(
            tokenize_into_pieces(make_documents(spark, []), tokenizer_file, 1, 8), 8
        ).collect()
        == []
    )
