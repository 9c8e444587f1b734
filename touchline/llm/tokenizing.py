"""Batched byte-level BPE tokenization that encodes each distinct word only once per batch."""

from __future__ import annotations

from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from touchline.llm.batches import (
    to_buffers,
    split_texts,
    from_buffers,
    sizes_to_offsets,
)

TOKEN_DTYPE = np.dtype("<u4")

_WORDS_PER_CHUNK = 64
_CHUNKS_PER_CALL = 128

# A tokenizer and the byte length of each token, indexed by token id.
Vocabulary = tuple[Tokenizer, np.ndarray]


def load_vocabulary(tokenizer_file: str) -> Vocabulary:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    splits_words = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel) and pre_tokenizer.use_regex
    )
    if (
        not splits_words
        or pre_tokenizer.add_prefix_space
        or tokenizer.normalizer is not None
    ):
        raise ValueError(
            "expected a byte-level tokenizer that splits words and does not alter the text"
        )
    # A byte-level vocabulary represents each byte as one character.
    token_to_id = tokenizer.get_vocab()
    token_lengths = np.zeros(max(token_to_id.values()) + 1, np.int32)
    token_lengths[list(token_to_id.values())] = list(map(len, token_to_id))
    return tokenizer, token_lengths


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode each text as one binary value of ``TOKEN_DTYPE`` ids, identical to tokenizing the whole text."""
    tokenizer, token_lengths = vocabulary
    words = split_texts(texts, _word_ends)
    data, offsets = to_buffers(words.distinct)
    # Encode distinct words in chunks, splitting wherever the tokenizer might merge adjacent words.
    is_chunk_boundary = ~np.isin(offsets, _word_ends(data), kind="table")
    is_chunk_boundary[::_WORDS_PER_CHUNK] = True
    chunks = from_buffers(
        pa.large_string(), data, offsets[is_chunk_boundary]
    ).to_pylist()
    encodings = chain.from_iterable(
        tokenizer.encode_batch_fast(list(batch), add_special_tokens=False)
        for batch in batched(chunks, _CHUNKS_PER_CALL)
    )
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_DTYPE
    )
    token_offsets = np.searchsorted(sizes_to_offsets(token_lengths[ids]), offsets)
    return words.join(
        from_buffers(pa.large_binary(), ids, token_offsets * TOKEN_DTYPE.itemsize)
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return offsets where a space or line feed follows a known non-whitespace character. No token crosses these.

    The known characters are printable ASCII, and U+00C0 to U+07FF, whose UTF-8 lead byte is 0xC3 to 0xDF.
    """
    is_non_whitespace = (data[1:-1] > 0x20) & (data[1:-1] < 0x7F) | (
        data[:-2] >= 0xC3
    ) & (data[:-2] <= 0xDF)
    return (
        np.flatnonzero(is_non_whitespace & ((data[2:] == 0x20) | (data[2:] == 0x0A)))
        + 2
    )
