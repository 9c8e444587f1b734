from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df, random_text, with_conflicting_columns
from tests.support import assert_same_rows, physical_plan, rows
from touchline.llm.packing import OpenBins, assemble_sequences, pack_documents
from touchline.llm.queries import packed_sequences, read_corpus_table
from touchline.llm.tokenizing import TOKEN_DTYPE, encode_texts, load_vocabulary

FRAGMENTS = [
    *" \n\t\r\x85\xa0\u2003\u3000\x1c\x00'.é東😀",
    "  ",
    "\n\n",
    "'s",
    "the",
    " the",
    "42",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary(tokenizer_file):
    return load_vocabulary(tokenizer_file)


def expected_pieces(vocabulary, documents, capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in documents:
        ids = np.array(
            [*vocabulary[0].encode(text or "", add_special_tokens=False).ids, 0],
            TOKEN_DTYPE,
        )
        for piece, stop in enumerate(
            range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        ):
            start = max(stop - capacity, 0)
            pieces.append(
                (doc_id, piece, start, stop - start, ids[start:stop].tobytes())
            )
    return pieces


def get_sequence_lengths(pieces_df) -> Counter:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in rows(
        pieces_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return sequence_lengths


@settings(max_examples=400, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, texts):
    encoded = encode_texts(pa.array(texts, pa.large_string()), vocabulary).to_pylist()
    expected = [
        vocabulary[0].encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [np.frombuffer(ids, TOKEN_DTYPE).tolist() for ids in encoded] == expected


def test_selects_best_fit_bin_and_closes_fullest_bin():
    bins = OpenBins(capacity=10, limit=2)
    placements = [bins.place(length) for length in (6, 7, 2, 10, 5, 1, 3, 5)]
    # The first piece of length 5 closes bin 1, so the piece of length 1 cannot use that bin's remaining slot.
    assert placements == [
        (0, 0),
        (1, 0),
        (1, 7),
        (2, 0),
        (3, 0),
        (0, 6),
        (0, 7),
        (3, 5),
    ]


def test_edge_case_rows_round_trip_through_packed_sequences(
    spark, tokenizer_file, vocabulary
):
    documents = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (None, "b"),
        (4, random_text(random.Random(1), 100_000)),
    ]
    documents += [
        (10 + num_words, " the" * num_words) for num_words in (62, 63, 64, 127, 128)
    ]
    df = with_conflicting_columns(
        create_documents_df(spark, documents), "length", "offset", "ids"
    )
    pieces_df = pack_documents(df, tokenizer_file, capacity=64, open_bins=3)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(pieces_df).collect()
    }
    unpacked = [
        (*x[:4], sequences[x.sequence_id][4 * x.offset : 4 * (x.offset + x.length)])
        for x in pieces_df.collect()
    ]
    assert_same_rows(unpacked, expected_pieces(vocabulary, documents, 64))
    assert max(get_sequence_lengths(pieces_df).values()) == 64
    assert pack_documents(df.limit(0), tokenizer_file).isEmpty()


def test_packed_sequences_query_packs_efficiently_without_shuffle(
    spark, larger_sample_dir, vocabulary
):
    pieces_df = packed_sequences(spark, larger_sample_dir)
    assert "Exchange" not in physical_plan(pieces_df)
    documents = rows(
        read_corpus_table(spark, larger_sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(vocabulary, documents, 2048)
    ]
    assert_same_rows(
        rows(pieces_df, "doc_id", "piece", "start", "length", "ids_crc32"), expected
    )
    lengths = get_sequence_lengths(pieces_df)
    assert max(lengths.values()) == 2048 and len(lengths) <= 1.01 * math.ceil(
        lengths.total() / 2048
    )
