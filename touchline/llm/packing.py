"""Pack documents into training sequences with bounded-space best fit, splitting only those longer than a sequence.

The algorithm is from Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First" (2001).
Each task tokenizes and packs its own partition, so neither texts nor tokens are shuffled. It processes a few
megabytes of text at a time and assigns the resulting pieces to bins longest first.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from touchline.llm.batches import (
    BATCH_BYTES,
    to_buffers,
    from_buffers,
    sizes_to_offsets,
    iter_text_chunks,
)
from touchline.llm.frames import column, limit_arrow_batches
from touchline.llm.tokenizing import TOKEN_DTYPE, encode_texts, load_vocabulary


class OpenBins:
    """Track at most ``limit`` partially filled bins. Bit ``n`` of the bitset is set if a bin has ``n`` free slots."""

    def __init__(self, capacity: int, limit: int) -> None:
        self._capacity, self._limit = capacity, limit
        self._by_free: dict[int, list[int]] = defaultdict(list)
        self._bitset = self._open = self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the fullest bin with enough space, or in a new bin. Return the bin id and item offset."""
        if fit_mask := self._bitset >> length:
            free_space = length + _lowest_bit(fit_mask)
            bin_id = self._remove(free_space)
        else:
            if length < self._capacity and self._open == self._limit:
                self._remove(_lowest_bit(self._bitset))
            free_space, bin_id = self._capacity, self._started
            self._started += 1
        if free_space > length:
            self._by_free[free_space - length].append(bin_id)
            self._bitset |= 1 << (free_space - length)
            self._open += 1
        return bin_id, self._capacity - free_space

    def _remove(self, free_space: int) -> int:
        bin_id = self._by_free[free_space].pop()
        if not self._by_free[free_space]:
            self._bitset ^= 1 << free_space
        self._open -= 1
        return bin_id


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    open_bins: int = 2048,
    end_id: int = 0,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per piece.

    Columns: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id``, ``offset``.

    Each document is encoded as its token ids followed by the EOS token ``end_id``. Only documents longer than
    ``capacity`` are split; the first piece may be shorter and the rest are full. ``ids`` holds little-endian uint32
    values. The tokenizer file only needs to exist on the driver.

    Null or empty text is encoded as ``end_id`` alone. Every row is packed, even with a null or duplicate key. Pieces
    of equal length are placed in key order. Other columns are ignored, and empty input yields empty output.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be positive")
    limit_arrow_batches(documents.sparkSession)
    vocabulary = documents.sparkSession.sparkContext.broadcast(
        load_vocabulary(tokenizer_file)
    )
    eos_bytes = np.array([end_id], TOKEN_DTYPE).tobytes()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism because Spark allocates one core to this task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        bins = OpenBins(capacity, open_bins)
        base_id = TaskContext.get().partitionId() << 32
        suffix = pa.scalar(eos_bytes, pa.large_binary())
        separator = pa.scalar(b"", pa.large_binary())
        for batch in batches:
            keys = batch["doc_id"]
            for texts in iter_text_chunks(batch["text"], BATCH_BYTES):
                tokens = pc.binary_join_element_wise(
                    encode_texts(texts, vocabulary.value), suffix, separator
                )
                pieces, keys = (
                    _split_into_pieces(keys, tokens, capacity),
                    keys[len(texts) :],
                )
                order = np.argsort(-pieces["length"], kind="stable")
                placements = np.empty((len(order), 2), np.int64)
                placements[order] = [
                    bins.place(length) for length in pieces["length"][order].tolist()
                ]
                yield pa.record_batch(
                    pieces
                    | {
                        "sequence_id": base_id + placements[:, 0],
                        "offset": placements[:, 1],
                    }
                )

    # Sort within partitions so that packing is deterministic across task retries.
    rows = documents.select(
        column(key_col).alias("doc_id"), column(text_col).alias("text")
    )
    fields = "piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint"
    return rows.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, f"doc_id {rows.dtypes[0][1]}, {fields}"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and the ``offsets`` where the attention mask should reset."""
    parts = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return parts.select(
        "sequence_id", ids.alias("ids"), col("parts.offset").alias("offsets")
    )


def _split_into_pieces(
    keys: pa.Array, tokens: pa.Array, capacity: int
) -> dict[str, pa.Array | np.ndarray]:
    data, offsets = to_buffers(tokens)
    lengths = np.diff(offsets) // TOKEN_DTYPE.itemsize
    piece_counts = -(-lengths // capacity)
    doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_idx = np.arange(len(doc_idx)) - sizes_to_offsets(piece_counts)[doc_idx]
    stop = lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    start = np.maximum(stop - capacity, 0)
    return {
        "doc_id": keys.take(doc_idx),
        "piece": piece_idx.astype(np.int32),
        "start": start,
        "length": stop - start,
        "ids": from_buffers(
            pa.large_binary(),
            data,
            sizes_to_offsets(stop - start) * TOKEN_DTYPE.itemsize,
        ).cast(pa.binary()),
    }


def _lowest_bit(bitset: int) -> int:
    return (bitset & -bitset).bit_length() - 1
