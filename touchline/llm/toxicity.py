"""Toxicity scoring for deobfuscated text.

The score is a noisy-OR over lexical features (``cues``): each feature in a text independently contributes a
probability that the text is toxic, so one insult counts as much in a long text as in a short one. A feature is an
exact word (``idiot``), any word with a stem (``idio*``), or multiple distinct words with that stem (``idio**``).
The last type handles stems that also appear occasionally in non-toxic texts. Features and their weights are learned
from labelled texts; there is no built-in word list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    broadcast,
    col,
    count_if,
    expr,
    inline,
    log,
    sort_array,
    when,
    xxhash64,
)

from touchline.llm.batches import (
    to_buffers,
    from_buffers,
    sizes_to_offsets,
    split_words,
    iter_text_chunks,
)
from touchline.llm.deobfuscation import (
    Decoder,
    compute_character_costs,
    count_char_ngrams,
)
from touchline.llm.frames import column, limit_arrow_batches
from touchline.sources.scratch import materialize

MAX_EXAMPLES = 20_000

# Lowercases ASCII letters and maps all other ASCII to spaces. Non-ASCII punctuation is trimmed from words separately.
_LETTERS_ONLY = bytes(
    byte if byte > 127 else byte | 32 if chr(byte).isalpha() else 32
    for byte in range(256)
)
_UNICODE_PUNCTUATION = "¡«»¿–—‘’‚“”„…"

_STEM_LENGTHS = (4, 6)
_ANY, _SEVERAL = "*", "**"
# Minimum G statistic (p of about 1e-4) for a candidate feature's overrepresentation in toxic texts.
_MIN_EVIDENCE = 15.0
# A stem can also qualify on word counts. Words within a text are not independent, so the threshold is higher.
_MIN_WORD_EVIDENCE = 25.0
# Per feature: the pseudocount of non-toxic texts, and the minimum expected number of toxic texts it must explain.
_CLEAN_PRIOR, _LEAST_EXPLAINED = 0.5, 0.5
# A feature is predictive if at least this share of its texts is toxic. It then gets a pseudocount of one toxic text.
_PREDICTIVE_SHARE = 0.8
_EM_ITERATIONS = 200
# Keep chunks small: extracting all features of a text takes many times its size in memory.
_EXAMPLE_CHUNK_BYTES = 1 << 19


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Character ``costs`` for deobfuscation, feature weights (``cues``), and the base rate when no feature matches."""

    costs: np.ndarray
    cues: dict[str, float]
    base_rate: float


class _FeatureMatches(NamedTuple):
    """Distinct (``text``, ``cue``) index pairs with their counts of distinct ``words``. ``cue`` indexes ``names``."""

    text: np.ndarray
    cue: np.ndarray
    words: np.ndarray
    names: pa.Array


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit the character model on all texts and the feature weights on at most ``max_examples`` labelled texts.

    Examples are sampled by a hash of their key. Null labels and labels with a null key are dropped, and a key
    with multiple labels is toxic if any label is toxic. Duplicate rows and identical texts count as one example.
    Unless both classes are present, the model has no features and every text scores the base rate.
    """
    costs = compute_character_costs(count_char_ngrams(documents, text_col))

    valid_labels = labels.select(
        column(key_col).alias("key"),
        (column(label_col).cast("int") == 1).alias("toxic"),
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("key")
        .agg(bool_or("toxic").alias("toxic"))
        .orderBy(xxhash64("key"))
        .limit(max_examples)
    )
    texts = documents.select(
        column(key_col).alias("key"), column(text_col).alias("text")
    ).join(broadcast(sampled_labels), "key")
    deduped_by_key = texts.groupBy("key", "toxic").agg(F.min("text").alias("text"))
    distinct_texts = deduped_by_key.groupBy("text").agg(bool_or("toxic").alias("toxic"))
    features = _extract_features(documents.sparkSession, col("text"), costs)
    examples = materialize(distinct_texts.select("toxic", features.alias("cues")))
    return ToxicityModel(costs, *_fit_feature_weights(examples))


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    output_col: str = "score",
) -> DataFrame:
    """Add or replace ``output_col`` with a toxicity score from 0 to 1 that depends only on the row's full text.

    Rows are scored independently, without a shuffle, so duplicates are kept. Null or empty text scores the base rate.
    """
    return documents.withColumn(
        output_col, _score(documents.sparkSession, column(text_col), model)
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.7,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows whose ``score_toxicity`` score is below ``threshold``, without adding columns."""
    return documents.filter(
        _score(documents.sparkSession, column(text_col), model) < threshold
    )


def fit_noisy_or(
    example_ids: np.ndarray,
    feature_ids: np.ndarray,
    is_toxic: np.ndarray,
    num_features: int,
) -> tuple[np.ndarray, float]:
    """Fit the feature weights and base rate by expectation maximisation over (example, feature) pairs.

    The responsibility for each toxic example is split among its features. Weights decay for words that merely
    co-occur with insults, while the prior preserves some weight for an insult that never appears alone.
    """
    smoothed_counts = np.bincount(feature_ids, minlength=num_features) + _CLEAN_PRIOR
    example_ids, feature_ids = (
        example_ids[is_toxic[example_ids]],
        feature_ids[is_toxic[example_ids]],
    )
    toxic_share = np.bincount(feature_ids, minlength=num_features) / smoothed_counts
    weights = toxic_share * _is_independent(
        example_ids, feature_ids, toxic_share >= _PREDICTIVE_SHARE
    )
    prior = weights >= _PREDICTIVE_SHARE
    base_rate = is_toxic.sum() / (len(is_toxic) + 1)
    for iteration in range(_EM_ITERATIONS):
        scores = _noisy_or(example_ids, weights[feature_ids], base_rate, len(is_toxic))
        responsibility = (
            np.bincount(
                feature_ids, weights[feature_ids] / scores[example_ids], num_features
            )
            + prior
        )
        if 2 * iteration >= _EM_ITERATIONS:
            responsibility[responsibility < _LEAST_EXPLAINED] = 0
        weights = responsibility / (smoothed_counts + prior)
        base_rate = (np.sum(base_rate / scores[is_toxic]) + _CLEAN_PRIOR) / (
            len(is_toxic) + 1
        )
    return weights, float(base_rate)


def _is_independent(
    example_ids: np.ndarray, feature_ids: np.ndarray, is_predictive: np.ndarray
) -> np.ndarray:
    """Return a mask that is False for features whose toxic examples are all covered by one other predictive feature.

    This excludes redundant features, such as the other words of a frequently copied toxic text.
    """
    # One bitset per feature, with one bit per example.
    example_bitsets = [0] * len(is_predictive)
    for example_id, feature_id in zip(map(int, example_ids), feature_ids, strict=True):
        example_bitsets[feature_id] |= 1 << example_id
    is_independent = np.zeros(len(is_predictive), bool)
    predictive_bitsets = []
    for feature_id in np.argsort(
        [-bitset.bit_count() for bitset in example_bitsets], kind="stable"
    ):
        is_independent[feature_id] = all(
            example_bitsets[feature_id] & ~other for other in predictive_bitsets
        )
        if is_independent[feature_id] and is_predictive[feature_id]:
            predictive_bitsets.append(example_bitsets[feature_id])
    return is_independent


def _fit_feature_weights(examples: DataFrame) -> tuple[dict[str, float], float]:
    total_count, toxic_count = examples.agg(F.count("*"), count_if("toxic")).first()
    if toxic_count in (0, total_count):
        return {}, toxic_count / (total_count + 1)

    candidates = _select_candidate_features(examples, toxic_count / total_count)

    @arrow_udf("array<int>")
    def encode_features(features: pa.Array) -> pa.Array:
        feature_ids = pc.index_in(features.flatten(), candidates)
        valid_offsets = sizes_to_offsets(
            feature_ids.is_valid().to_numpy(zero_copy_only=False)
        )
        offsets = valid_offsets[
            sizes_to_offsets(pc.list_value_length(features).to_numpy())
        ]
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), feature_ids.drop_null()
        )

    # Sort the examples to fix the floating-point summation order, so that scores are reproducible.
    encoded = examples.select(
        "toxic", sort_array(encode_features("cues.cue")).alias("cues")
    )
    table = (
        encoded.withColumn("order", xxhash64("toxic", "cues"))
        .toArrow()
        .sort_by("order")
    )
    features = table["cues"].combine_chunks()
    weights, base_rate = fit_noisy_or(
        pc.list_parent_indices(features).to_numpy(),
        features.flatten().to_numpy(),
        table["toxic"].to_numpy(),
        len(candidates),
    )
    return {
        feature: float(weight)
        for feature, weight in zip(candidates.to_pylist(), weights, strict=True)
        if weight
    }, base_rate


def _select_candidate_features(examples: DataFrame, toxic_rate: float) -> pa.Array:
    """Select features whose toxic share significantly exceeds ``toxic_rate``, ordered by descending G statistic."""

    def g_term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(
            0.0
        )

    def g_statistic(positives: Column, count: Column) -> Column:
        return when(
            positives > count * toxic_rate,
            g_term(positives, count * toxic_rate)
            + g_term(count - positives, count * (1 - toxic_rate)),
        )

    toxic_texts = count_if("toxic")
    total_words = F.sum("words")
    toxic_words = F.sum(expr("if(toxic, words, 0)"))
    text_g_stat = g_statistic(toxic_texts, F.count("*"))
    word_g_stat = g_statistic(toxic_words, total_words)
    is_predictive = (toxic_texts > 1) & (toxic_words >= _PREDICTIVE_SHARE * total_words)
    is_candidate = (text_g_stat >= _MIN_EVIDENCE) | is_predictive & (
        word_g_stat >= _MIN_WORD_EVIDENCE
    )
    by_feature = examples.select("toxic", inline("cues")).groupBy("cue")
    candidates = (
        by_feature.agg(
            is_candidate.alias("is_candidate"), word_g_stat.alias("evidence")
        )
        .filter("is_candidate")
        .collect()
    )
    # When features match the same words, the most specific one sorts first and takes precedence.
    candidates.sort(
        key=lambda row: (-row.evidence, row.cue.count(_ANY), -len(row.cue), row.cue)
    )
    return pa.array([row.cue for row in candidates], pa.string())


def _extract_features(spark: SparkSession, text: Column, costs: np.ndarray) -> Column:
    broadcast_costs = spark.sparkContext.broadcast(costs)

    @arrow_udf("array<struct<cue: string, words: int>>")
    def extract_batch_features(texts: pa.Array) -> pa.Array:
        decoder = Decoder(broadcast_costs.value)
        feature_lists = []
        for chunk in iter_text_chunks(texts, _EXAMPLE_CHUNK_BYTES):
            matches = _match_features(decoder.restore(chunk))
            fields = [
                matches.names.take(matches.cue).cast(pa.string()),
                matches.words.astype(np.int32),
            ]
            offsets = np.searchsorted(matches.text, np.arange(len(chunk) + 1)).astype(
                np.int32
            )
            feature_lists.append(
                pa.ListArray.from_arrays(
                    offsets, pa.StructArray.from_arrays(fields, ["cue", "words"])
                )
            )
        return pa.concat_arrays(feature_lists)

    return extract_batch_features(text)


def _score(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    limit_arrow_batches(spark)
    broadcast_model = spark.sparkContext.broadcast(
        (model.costs, model.cues, model.base_rate)
    )

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        costs, feature_weights, base_rate = broadcast_model.value
        decoder = Decoder(costs)
        vocabulary = pa.array([*feature_weights], pa.large_string())
        weights = np.array([*feature_weights.values()])
        for texts in batches:
            scores = []
            for chunk in iter_text_chunks(texts):
                matches = _match_features(decoder.restore(chunk), vocabulary)
                scores.append(
                    _noisy_or(matches.text, weights[matches.cue], base_rate, len(chunk))
                )
            yield pa.array(np.concatenate(scores))

    return score(text)


def _match_features(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> _FeatureMatches:
    """Match each text against the feature ``vocabulary``, which defaults to all features found in the texts."""
    data, offsets = to_buffers(texts)
    tokens = split_words(
        from_buffers(texts.type, data.tobytes().translate(_LETTERS_ONLY), offsets)
    )
    normalized = pc.utf8_lower(
        pc.utf8_trim(tokens.distinct, _UNICODE_PUNCTUATION)
    ).dictionary_encode()
    normalized_ids = normalized.indices.to_numpy()
    word_features = list(_word_features(normalized.dictionary))
    vocabulary = (
        pa.concat_arrays(word_features).drop_null().unique()
        if vocabulary is None
        else vocabulary
    )
    feature_lookup = (
        pc.index_in(pa.concat_arrays(word_features), vocabulary)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(word_features), -1)
    )

    # Pack each pair into one integer: the text id in the high 32 bits, the word or feature id in the low 32 bits.
    token_positions = np.flatnonzero(
        (feature_lookup >= 0).any(axis=0)[normalized_ids][tokens.index]
    )
    token_text_ids = np.searchsorted(tokens.bounds, token_positions, "right") - 1
    text_word_pairs = np.sort(
        token_text_ids << 32 | normalized_ids[tokens.index[token_positions]]
    )
    text_ids, word_ids = np.divmod(
        text_word_pairs[np.diff(text_word_pairs, prepend=-1) > 0], 1 << 32
    )
    word_feature_ids = feature_lookup[:, word_ids]
    text_feature_pairs, word_counts = np.unique(
        (text_ids << 32 | word_feature_ids)[word_feature_ids >= 0], return_counts=True
    )
    text_ids, feature_ids = np.divmod(text_feature_pairs, 1 << 32)
    is_match = (word_counts > 1) | ~pc.ends_with(vocabulary, _SEVERAL).to_numpy(
        zero_copy_only=False
    )[feature_ids]
    return _FeatureMatches(
        text_ids[is_match], feature_ids[is_match], word_counts[is_match], vocabulary
    )


def _word_features(words: pa.Array) -> Iterator[pa.Array]:
    """Yield one array per feature type, aligned with ``words``. Entries are null for words shorter than the stem."""
    yield words
    for stem_length in _STEM_LENGTHS:
        eligible_words = pc.if_else(
            pc.greater_equal(pc.utf8_length(words), stem_length), words, None
        )
        yield from (
            pc.utf8_replace_slice(eligible_words, stem_length, 2**31, wildcard)
            for wildcard in (_ANY, _SEVERAL)
        )


def _noisy_or(
    text_ids: np.ndarray, weights: np.ndarray, base_rate: float, num_texts: int
) -> np.ndarray:
    return -np.expm1(
        np.log1p(-base_rate) + np.bincount(text_ids, np.log1p(-weights), num_texts)
    )
