"""Restore words obfuscated by leetspeak, spacing or repetition, such as ``1d10t`` or ``l o s e r``.

The observed text is modeled as the output of a noisy channel. Each character of a suspicious word has a few
candidate decodings with associated channel costs, forming a lattice. Viterbi decoding finds the path with the
lowest combined channel and character language model cost. The language model is trained on the corpus itself.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from touchline.llm.batches import (
    to_buffers,
    split_texts,
    sizes_to_offsets,
    iter_text_chunks,
)
from touchline.llm.frames import column, limit_arrow_batches

# Candidate letters for each leetspeak character, and separators that may be inserted between letters.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "tl",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
}
SEPARATORS = " .-_*~"

# Channel costs in nats: substituted letter, inserted separator, doubled letter, and repeat within a longer run.
_REPLACED = 1.0
_SPACED = 2.0
_DOUBLED = 6.0
_REPEATED = 0.1
# Penalties for keeping a leetspeak character before a letter, or a separator within a run of single letters.
_KEPT_SIGN, _KEPT_GAP = 7.0, 3.0
# Prune paths whose cost exceeds the best path's by more than this.
_BEAM_THRESHOLD = 14.0

# Alphabet of the 4-gram model: 0 for word boundaries, 1 to 26 for a to z, and one symbol for all other letters.
_OTHER, _SYMBOLS, _ORDER = 27, 28, 4
_NUM_CONTEXTS = _SYMBOLS ** (_ORDER - 1)
_SMOOTHING = 4.0
_LETTER_TO_SYMBOL = {
    letter: index % 26 + 1 for index, letter in enumerate(string.ascii_letters)
}

_LEET_CHARS = re.escape("".join(LEETSPEAK))
_TRIPLED_LETTER_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)
_SUSPICIOUS_PATTERN = rf"[{_LEET_CHARS}]\pL|\pL[{_LEET_CHARS}]|[\pL{_LEET_CHARS}][{re.escape(SEPARATORS)}]\pL|{_TRIPLED_LETTER_PATTERN}"
# Trailing exclamation marks, trailing runs of special characters, URLs and emails do not count as obfuscation.
_URL_OR_EMAIL_PATTERN = r"://|@[\w-]+(?:\.[\w-]+)*\.[a-z]{2,}"
_UNOBFUSCATED_PATTERN = r"^\s?\pL+[.,]?(?:!+|[$@+|]{3,})$|" + _URL_OR_EMAIL_PATTERN
_DOUBLED_LETTER_PATTERN = "|".join(letter * 2 for letter in string.ascii_lowercase)
_WORD_CACHE_SIZE = 200_000


def count_char_ngrams(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Count character 4-grams in the words of all documents. The result size is bounded by the alphabet."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_CONTEXTS * _SYMBOLS, np.int64)
        for batch in batches:
            for texts in iter_text_chunks(batch[0]):
                counts += count_batch_ngrams(texts)
        yield pa.record_batch(
            {"gram": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    limit_arrow_batches(documents.sparkSession)
    partial_counts = documents.select(column(text)).mapInArrow(
        count_partition, "gram bigint, count bigint"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(_NUM_CONTEXTS * _SYMBOLS, np.int64)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    return counts


def count_batch_ngrams(texts: pa.Array) -> np.ndarray:
    """Count character 4-grams in a single batch. See ``count_char_ngrams``."""
    counts = np.bincount(_encode_ngrams(texts), minlength=_NUM_CONTEXTS * _SYMBOLS)
    counts[0] = 0
    return counts


def compute_character_costs(counts: np.ndarray) -> np.ndarray:
    """Compute each symbol's negative log probability per context, smoothing rare contexts toward the lower order."""
    ngram_counts = counts.reshape((_SYMBOLS,) * _ORDER)
    probability = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for num_summed_axes in reversed(range(_ORDER)):
        marginals = ngram_counts.sum(axis=tuple(range(num_summed_axes)))
        probability = (marginals + _SMOOTHING * probability) / (
            marginals.sum(axis=-1, keepdims=True) + _SMOOTHING
        )
    costs = -np.log(probability).astype(np.float32).reshape(-1)
    # A gap between words costs the same regardless of its length.
    costs[0] = 0
    return costs


def deobfuscate_texts(
    documents: DataFrame,
    costs: np.ndarray,
    text: str = "text",
    output: str = "restored",
) -> DataFrame:
    """Add or replace the ``output`` column with the deobfuscated text. Nulls are preserved."""
    limit_arrow_batches(documents.sparkSession)
    broadcast_costs = documents.sparkSession.sparkContext.broadcast(costs)

    @arrow_udf("string")
    def restore(texts: pa.Array) -> pa.Array:
        decoder = Decoder(broadcast_costs.value)
        restored = pa.concat_arrays(
            [decoder.restore(chunk) for chunk in iter_text_chunks(texts)]
        )
        return pc.if_else(texts.is_valid(), restored.cast(pa.string()), None)

    return documents.withColumn(output, restore(column(text)))


class Decoder:
    def __init__(self, costs: np.ndarray) -> None:
        self._costs = memoryview(costs)
        self._known: dict[str, str] = {}

    def restore(self, texts: pa.Array) -> pa.Array:
        """Decode each distinct suspicious word in a batch once, leaving all other words unchanged."""
        words = split_texts(_append_newlines(texts), _word_starts)
        is_suspicious = pa.array(self._is_suspicious(words.distinct))
        suspicious_words = words.distinct.filter(is_suspicious).to_pylist()
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        self._known.update(
            (word, self.decode(word))
            for word in suspicious_words
            if word not in self._known
        )
        decoded_words = pa.array(
            [self._known[word] for word in suspicious_words], pa.large_string()
        )
        restored = words.join(
            pc.replace_with_mask(words.distinct, is_suspicious, decoded_words)
        )
        return pc.binary_slice(restored.cast(pa.large_binary()), 0, -1).view(
            pa.large_string()
        )

    def _is_suspicious(self, words: pa.Array) -> np.ndarray:
        """Flag words with leetspeak, separators, a tripled letter, or both a doubled letter and an unlikely n-gram."""
        mask = _matches_pattern(words, _SUSPICIOUS_PATTERN)
        flagged = words.filter(mask)
        mask[np.flatnonzero(mask)] = ~_matches_pattern(
            flagged, _UNOBFUSCATED_PATTERN
        ) | _matches_pattern(flagged, _TRIPLED_LETTER_PATTERN)

        doubled = words.take(
            indices := np.flatnonzero(_matches_pattern(words, _DOUBLED_LETTER_PATTERN))
        )
        starts = sizes_to_offsets(pc.utf8_length(doubled).to_numpy() + 1)[:-1]
        max_costs = np.maximum.reduceat(
            np.asarray(self._costs)[_encode_ngrams(doubled)], starts
        )
        mask[
            indices[
                (max_costs > _DOUBLED)
                & ~_matches_pattern(doubled, _URL_OR_EMAIL_PATTERN)
            ]
        ] = True
        return mask

    def decode(self, word: str) -> str:
        """Return the lowest-cost decoding. Paths are linked lists, and only the best one per context is kept."""
        costs = self._costs
        paths: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        for candidates in _build_lattice(word):
            beam_cutoff = min(cost for cost, _ in paths.values()) + _BEAM_THRESHOLD
            next_paths: dict[int, tuple[float, tuple | None]] = {}
            for context, (path_cost, path) in paths.items():
                if path_cost > beam_cutoff:
                    continue
                for output, symbol, channel_cost in candidates:
                    cost, next_context = path_cost + channel_cost, context
                    if symbol is not None:
                        ngram = context * _SYMBOLS + symbol
                        cost, next_context = cost + costs[ngram], (
                            ngram % _NUM_CONTEXTS if symbol else 0
                        )
                    elif not context:
                        # A character can only be dropped as an insertion if it follows a letter.
                        continue
                    if (
                        next_context not in next_paths
                        or cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = cost, (path, output)
            paths = next_paths

        outputs, path = [], paths[0][1]
        while path:
            path, output = path
            outputs.append(output)
        return "".join(reversed(outputs))


def _build_lattice(word: str) -> Iterator[list[tuple[str, int | None, float]]]:
    """Yield each character's candidates as ``(output, symbol, channel_cost)``. The symbol is None for a deletion."""
    padded = f"\n\n{word}\n\n"
    for i, char in enumerate(word, 2):
        symbol = _LETTER_TO_SYMBOL.get(char, _OTHER if char.isalpha() else 0)
        prev_char = padded[i - 1]
        next_char = padded[i + 1]
        if char in LEETSPEAK:
            is_likely_leet = (
                next_char.isalpha() or char.isdigit() and not prev_char.isdigit()
            )
            candidates = [(char, 0, _KEPT_SIGN if is_likely_leet else _REPLACED)]
            candidates += [
                (letter, _LETTER_TO_SYMBOL[letter], _REPLACED)
                for letter in LEETSPEAK[char]
            ]
        elif char in SEPARATORS and (next_char.isalpha() or next_char in LEETSPEAK):
            is_spelled_out = not (padded[i - 2].isalnum() or padded[i + 2].isalnum())
            candidates = [
                (char, 0, _KEPT_GAP * is_spelled_out),
                ("", None, _SPACED * (not is_spelled_out)),
            ]
        else:
            candidates = [(char, symbol, 0.0)]
        if (symbol or char in LEETSPEAK) and prev_char.lower() == char.lower():
            is_long_run = char.lower() in (padded[i - 2].lower(), next_char.lower())
            candidates.append(("", None, _REPEATED if is_long_run else _DOUBLED))
        yield candidates
    yield [("", 0, 0.0)]


def _encode_ngrams(texts: pa.Array) -> np.ndarray:
    """Return an n-gram ID per character and per end of text, using up to three preceding symbols of the same word."""
    byte_to_symbol = np.zeros(256, np.uint8)
    byte_to_symbol[list(map(ord, _LETTER_TO_SYMBOL))], byte_to_symbol[0xC3:] = (
        list(_LETTER_TO_SYMBOL.values()),
        _OTHER,
    )
    # 0xE2 is the UTF-8 lead byte for punctuation and special characters; 0x80 to 0xBF are continuation bytes.
    byte_to_symbol[0xE2] = 0
    data, _ = to_buffers(_append_newlines(texts))
    symbols = np.frombuffer(
        bytes(_ORDER - 1)
        + data.tobytes().translate(byte_to_symbol, bytes(range(0x80, 0xC0))),
        np.uint8,
    )
    second = symbols[1:-2] * (symbols[2:-1] > 0)
    first = symbols[:-3] * (second > 0)
    base = np.uint16(_SYMBOLS)
    return (first * base + second) * np.int32(_SYMBOLS**2) + (
        symbols[2:-1] * base + symbols[3:]
    )


def _matches_pattern(words: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(words, pattern, ignore_case=True).to_numpy(
        zero_copy_only=False
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return the offsets of whitespace before words, except spaces within a run of four or more single characters."""
    is_boundary = data <= 0x20
    is_word_byte = np.pad(
        ((data | 0x20) - 0x61 < 26) | (data - 0x30 < 10) | (data >= 0x80), 2
    )
    is_letter_gap = (data == 0x20) & ~is_word_byte[:-4] & ~is_word_byte[4:]
    is_letter_gap[1:-1] &= ~is_boundary[:-2] & ~is_boundary[2:]
    run_starts = np.flatnonzero(
        is_letter_gap[:-4] & is_letter_gap[2:-2] & is_letter_gap[4:]
    )
    is_boundary[run_starts] = is_boundary[run_starts + 2] = is_boundary[
        run_starts + 4
    ] = False
    return np.flatnonzero(is_boundary)


def _append_newlines(texts: pa.Array) -> pa.Array:
    """Append a newline to each text to separate its last word from the first word of the next."""
    return pc.binary_join_element_wise(
        texts, pa.scalar("\n", texts.type), pa.scalar("", texts.type)
    )
