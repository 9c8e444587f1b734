"""Compute word shingles and their SuperMinHash signatures for batches of texts.

The signature is from Ertl, "SuperMinHash: A New Minwise Hashing Algorithm for Jaccard Similarity Estimation" (2017).
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from touchline.llm.batches import split_words

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB

_UNSET = np.iinfo(np.int64).max


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_bytes = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )[words.index]
    shingles = _hash_shingles(hashes, width)
    sets = []
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start > width:
            ordered = np.sort(shingles[start : stop - width + 1])
            is_duplicate = ordered[1:] == ordered[:-1]
            sets.append(
                np.delete(ordered, np.flatnonzero(is_duplicate))
                if is_duplicate.any()
                else ordered
            )
        else:
            sets.append(_hash_shingles(hashes[start:stop], max(stop - start, 1)))
    return sets


def compute_signatures(sets: list[np.ndarray], size: int, seed: int = 0) -> np.ndarray:
    """Return a signature of ``size`` slots per set. A slot's collision probability equals the Jaccard similarity.

    Each element ranks the slots with its own Fisher-Yates shuffle, and its hash value for a slot is that rank plus a
    random fraction. Each slot keeps the minimum. All shuffles advance one step at a time. A set stops once all its
    slots are filled, since later ranks cannot produce smaller values. Large sets stop after the first step.
    """
    slots = np.full((len(sets), size), _UNSET)
    counts = np.array([len(elements) for elements in sets], np.int64)
    states = np.concatenate([np.empty(0, np.uint64), *sets]) ^ np.uint64(seed % 2**64)
    set_ids = np.repeat(np.arange(len(sets)), counts)
    swap_idx, hash_values = _step(states, 0, size)
    np.minimum.at(slots.reshape(-1), set_ids * size + swap_idx, hash_values)

    # Only elements of unfinished sets need their shuffle state. Each has ``size`` entries in ``permutations``.
    is_active = (slots.max(axis=1) == _UNSET) & (counts > 0)
    mask = np.repeat(is_active, counts)
    states = states[mask]
    set_ids = set_ids[mask]
    swap_idx = swap_idx[mask]
    permutations = np.tile(
        np.arange(size, dtype=np.min_scalar_type(size - 1)), len(states)
    )
    offsets = np.arange(len(states)) * size
    permutations[offsets + swap_idx] = 0
    active_sets, rank = np.flatnonzero(is_active), 0
    while len(active_sets):
        rank += 1
        swap_idx, hash_values = _step(states, rank, size)
        np.minimum.at(
            slots.reshape(-1),
            set_ids * size + permutations[offsets + swap_idx],
            hash_values,
        )
        permutations[offsets + swap_idx] = permutations[offsets + rank]
        if not (is_active := slots[active_sets].max(axis=1) == _UNSET).all():
            mask = np.repeat(is_active, counts[active_sets])
            active_sets = active_sets[is_active]
            states = states[mask]
            set_ids = set_ids[mask]
            offsets = offsets[mask]
    return slots


def _step(states: np.ndarray, rank: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's swap index in ``[rank, size)`` and hash value (``rank << 32`` plus a 32-bit fraction)."""
    fraction, random_bits = (
        mix64(states + (rank + 1) * _GAMMA % 2**64).view("<u4").reshape(-1, 2).T
    )
    return rank + (
        random_bits.astype(np.int64) * (size - rank) >> 32
    ), fraction + np.int64(rank << 32)


def _hash_shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    count = max(len(hashes) - width + 1, 0)
    shingles = np.zeros(count, np.uint64)
    for position in range(width):
        shingles *= _MIX_1
        shingles += hashes[position : position + count]
    return shingles


def mix64(states: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = states ^ (states >> 30)
    mixed *= _MIX_1
    mixed ^= mixed >> 27
    mixed *= _MIX_2
    mixed ^= mixed >> 31
    return mixed
