import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfrank.llm import packing, queries, tokens
from shelfrank.sources.tables import read_table
from tests.llm.support import documents, random_text, with_clashing_columns
from tests.support import rows

FRAGMENTS = [
    "<|endoftext|>",
    "'s",
    "ΟΣ",
    "!!",
    "\N{COMBINING ACUTE ACCENT}",
    *"' \n\x1c\xa0İeÉß1.字",
]


@pytest.fixture(scope="module")
def vocabulary():
    return tokens.resolve_vocabulary_path(queries.VOCABULARY)


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return Tokenizer.from_file(vocabulary)


def encode_with_eos(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@settings(deadline=None, max_examples=1500)
@given(
    st.text(max_size=30)
    | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
)
def test_per_word_encoding_matches_tokenizer(tokenizer, text):
    encode = tokens.build_encoder(tokenizer)
    assert encode.__name__ == "of_text"
    assert (
        np.frombuffer(encode(text.encode()), "<u4").tolist()
        == encode_with_eos(tokenizer, text)[:-1]
    )


def test_whitespace_preserving_vocabulary_encodes_full_text():
    tokenizer = Tokenizer.from_file(tokens.resolve_vocabulary_path("byte_bpe_50k.json"))
    text = "Two  spaces\nand a line."
    assert (
        np.frombuffer(tokens.build_encoder(tokenizer)(text.encode()), "<u4").tolist()
        == encode_with_eos(tokenizer, text)[:-1]
    )


@settings(deadline=None)
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_best_fit_assigns_each_piece_to_fullest_sequence_with_capacity(case):
    capacity, lengths = case
    sequence_sizes = defaultdict(int)
    for length, (sequence_id, offset) in zip(
        lengths, packing.pack_best_fit(lengths, capacity), strict=True
    ):
        best_fit_size = max(
            (size for size in sequence_sizes.values() if size + length <= capacity),
            default=0,
        )
        assert offset == best_fit_size == sequence_sizes[sequence_id]
        sequence_sizes[sequence_id] += length


def test_documents_can_be_reconstructed_from_packed_sequences(
    spark, tokenizer, vocabulary
):
    rng = Random(0)
    texts = [
        None,
        "",
        " \n",
        "a " * 63,
        "a " * 64,
        random_text(rng, 30_000),
        *[random_text(rng, n) for n in range(60)] * 2,
    ]
    docs_df = with_clashing_columns(documents(spark, texts))
    packed_df = packing.assign_pieces_to_sequences(
        packing.split_into_pieces(docs_df, vocabulary, 64), 64, group_pieces=500
    )
    sequences = {}
    for sequence_id, size, padding, _, _, ids in rows(
        packing.assemble_sequences(packed_df, 64, pad_id=7)
    ):
        sequences[sequence_id] = np.frombuffer(ids, "<u4").tolist()
        assert (
            size + padding
            == len(sequences[sequence_id])
            == (size if size.bit_count() == 1 else 64)
        )
        assert set(sequences[sequence_id][size:]) <= {7}

    reconstructed = defaultdict(list)
    pieces = rows(
        packed_df, "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"
    )
    for doc_id, start, length, doc_tokens, sequence_id, offset in pieces:
        assert (start, length) == (
            len(reconstructed[doc_id]),
            min(64, doc_tokens - start),
        )
        reconstructed[doc_id] += sequences[sequence_id][offset : offset + length]
    assert reconstructed == {
        doc_id: encode_with_eos(tokenizer, text) for doc_id, text in enumerate(texts)
    }


def test_packed_pieces_query_is_lossless_and_contiguous_with_high_utilization(
    spark, data_dir, tokenizer
):
    texts = rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    expected = {
        doc_id: np.array(encode_with_eos(tokenizer, text), "<u4")
        for doc_id, text in texts
    }
    sequence_sizes = defaultdict(int)
    for piece in queries.packed_pieces(spark, data_dir).orderBy("offset").collect():
        assert piece.ids_crc32 == zlib.crc32(
            expected[piece.doc_id][piece.start : piece.start + piece.length]
        )
        assert (piece.offset, piece.doc_tokens) == (
            sequence_sizes[piece.sequence_id],
            len(expected[piece.doc_id]),
        )
        sequence_sizes[piece.sequence_id] += piece.length
    assert max(sequence_sizes.values()) <= 4096
    assert (
        sum(map(len, expected.values()))
        == sum(sequence_sizes.values())
        > 0.99 * 4096 * len(sequence_sizes)
    )


def test_handles_empty_input_and_null_or_duplicate_ids(spark, vocabulary):
    assert rows(packing.pack_documents(documents(spark, []), vocabulary)) == []
    packed_df = packing.pack_documents(
        documents(spark, [(1, "a"), (1, "a"), (None, None)]), vocabulary
    )
    assert rows(packed_df, "doc_id", "length", "offset") == [
        (None, 1, 4),
        (1, 2, 0),
        (1, 2, 2),
    ]
