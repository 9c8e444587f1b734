"""Split text batches into dictionary-encoded words, so that Python processes each distinct word only once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Arrow batches are processed in smaller chunks, because working memory is about 30 times the input size.
BATCH_BYTES = 4 << 20
CHUNK_BYTES = 1 << 20


class TextSegments(NamedTuple):
    """Dictionary-encoded text segments: text ``i`` consists of ``distinct[index[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray

    def join(self, replacements: pa.Array) -> pa.Array:
        """Reassemble each text from one ``large_string`` or ``large_binary`` value per distinct segment."""
        data, offsets = to_buffers(replacements.take(self.index))
        return from_buffers(replacements.type, data, offsets[self.bounds])


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield whole texts in consecutive chunks of about ``chunk_bytes`` to bound memory. Nulls become empty strings."""
    filled = texts.cast(pa.large_string()).fill_null("")
    chunk_ids = np.cumsum(pc.binary_length(filled).to_numpy()) // chunk_bytes
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(filled)]
    ):
        yield filled[start:stop]
    # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> TextSegments:
    """Split texts into non-empty words on ASCII whitespace (space and U+0009 to U+000D)."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_word).dictionary_encode()
    return TextSegments(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        sizes_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def split_texts(
    texts: pa.Array, find_boundaries: Callable[[np.ndarray], np.ndarray]
) -> TextSegments:
    """Split texts losslessly at the offsets that ``find_boundaries`` returns for their concatenated UTF-8 bytes."""
    data, text_offsets = to_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = is_boundary[find_boundaries(data)] = True
    offsets = np.flatnonzero(is_boundary)
    encoded = from_buffers(pa.large_string(), data, offsets).dictionary_encode()
    return TextSegments(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(offsets, text_offsets),
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based value offsets of a ``large_string`` or ``large_binary`` array."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(
    data_type: pa.DataType, data: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
