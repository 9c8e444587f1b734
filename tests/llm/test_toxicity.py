"""Tests for deobfuscation and toxicity scoring. All insults and their obfuscated forms are synthetic test data."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_documents_df,
    random_text,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import rows
from touchline.llm.deobfuscation import (
    Decoder,
    _build_lattice,
    count_char_ngrams,
    count_batch_ngrams,
    deobfuscate_texts,
)
from touchline.llm.queries import read_corpus_table, toxicity_scores
from touchline.llm.toxicity import (
    drop_toxic,
    fit_noisy_or,
    fit_toxicity,
    score_toxicity,
)
from touchline.sources.tables import create_control_table

INSULTS = ("imbecile", "slob", "dolt", "nitwit", "buffoon")
LABELS_SCHEMA = "doc_id bigint, toxic int"
OBFUSCATION_CASES = {
    "1mb3c1l3": "imbecile",
    "imbeci1e": "imbecile",
    "$l0b": "slob",
    "s|ob!": "slob!",
    "d o l t": "dolt",
    "n.i.t.w.i.t": "nitwit",
    "n 1 t w 1 t": "nitwit",
    "D-O-L-T": "DOLT",
    "doooooolt": "dolt",
    "niitwitt": "nitwit",
    "bufffff00000n": "buffoon",
    "nit_wi7,": "nitwit,",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    toxic_texts = [
        " ".join(
            f"{random_text(rng, 30)} {insult}"
            for insult in rng.sample(INSULTS, 1 + n % 2)
        )
        for n in range(100)
    ]
    texts = toxic_texts + [random_text(rng, 60) for _ in range(400)]
    labels_df = create_control_table(
        spark,
        [(n, int(n < len(toxic_texts))) for n in range(len(texts))],
        LABELS_SCHEMA,
    )
    return fit_toxicity(create_texts_df(spark, texts), labels_df)


def restore(model, *texts: str) -> list[str]:
    return Decoder(model.costs).restore(pa.array(texts, pa.large_string())).to_pylist()


@pytest.mark.parametrize(("written", "meant"), OBFUSCATION_CASES.items())
def test_restores_obfuscated_words(model, written, meant):
    assert restore(model, written, f"the {written} is\nhere") == [
        meant,
        f"the {meant} is\nhere",
    ]


@pytest.mark.parametrize(
    "text",
    [
        "good book!!",
        "in 1984 for $15",
        "1 2 3 4 5",
        "river-stone",
        "l3tter@mail1.example.com",
        " a\t| b ",
        "é 東",
        "",
    ],
)
def test_unobfuscated_text_is_unchanged(model, text):
    assert restore(model, text) == [text]


@settings(max_examples=200, deadline=None, database=None)
@given(texts=st.lists(st.text("dolt 01$.\né", max_size=20), min_size=1, max_size=4))
def test_deobfuscation_is_independent_of_batching(model, texts):
    assert restore(model, *texts) == [restore(model, text)[0] for text in texts]


@pytest.mark.parametrize(
    "written", ["r1v3r", "l 1 7 7 l e", "g00ood", "5t.0n3", "a11", "x|9q"]
)
def test_viterbi_finds_minimum_cost_path(model, written):
    def path_cost(path: tuple) -> float:
        total, context = 0.0, 0
        for _, symbol, channel_cost in path:
            if symbol is None:
                total += channel_cost if context else np.inf
            else:
                total += channel_cost + model.costs[context * 28 + symbol]
                context = (context * 28 + symbol) % 28**3 if symbol else 0
        return total

    best_path = min(product(*_build_lattice(written)), key=path_cost)
    assert Decoder(model.costs).decode(written) == "".join(
        output for output, *_ in best_path
    )


def test_char_ngrams_are_counted_per_word_across_texts(spark):
    counts = count_char_ngrams(
        create_texts_df(spark, ["Ab, c", None, "abé", "", "c  AB"])
    )
    expected = sum(
        count_batch_ngrams(pa.array([word], pa.large_string()))
        for word in ("ab", "c", "abü", "c", "ab")
    )
    assert (counts == expected).all() and counts.sum() == 3 + 2 + 4 + 2 + 3


def test_only_insults_are_selected_as_cues(model):
    assert {cue[:4] for cue in model.cues} == {insult[:4] for insult in INSULTS}


def test_benign_word_in_near_duplicate_toxic_texts_gets_zero_weight():
    # Cues 0 to 2 are insults, which never occur alone. Cue 3 is a benign word in a text with 500 near-duplicates.
    texts = [[0, 1, 3]] * 500 + [[0, 1], [1, 2], [0, 2]] * 5 + [[]] * 500
    example_ids, cue_ids = np.array(
        [(i, cue) for i, cues in enumerate(texts) for cue in cues]
    ).T
    weights, base_rate = fit_noisy_or(
        example_ids, cue_ids, np.array([bool(cues) for cues in texts]), 4
    )
    assert min(weights[:3]) > 0.6 and weights[3] == 0 and base_rate < 0.01


def test_stem_shared_with_benign_texts_requires_multiple_distinct_words(spark):
    rng = random.Random(4)
    forms = [f"grub{vowel}{consonant}" for vowel in "aeiou" for consonant in "klmnrst"]
    toxic_texts = [
        f"{random_text(rng, 30)} {' '.join(rng.sample(forms, 3))}" for _ in range(12)
    ]
    texts = (
        toxic_texts
        + [f"{random_text(rng, 30)} {form}" for form in forms]
        + [random_text(rng, 30) for _ in range(100)]
    )
    labels_df = create_control_table(
        spark,
        [(n, int(n < len(toxic_texts))) for n in range(len(texts))],
        LABELS_SCHEMA,
    )
    model = fit_toxicity(create_texts_df(spark, texts), labels_df)
    unseen_df = create_texts_df(
        spark,
        ["the grubish grubhead", "the grubish river", "Grubish «grubish» grubish"],
    )
    assert rows(drop_toxic(unseen_df, model), "doc_id") == [(1,), (2,)]


def test_obfuscated_and_plain_insults_have_equal_scores(spark, model):
    texts = [
        f"{random_text(random.Random(2), 200)} {word}"
        for word in [*OBFUSCATION_CASES, *OBFUSCATION_CASES.values(), "river"]
    ]
    *scores, benign_score = (
        score
        for _, score in rows(
            score_toxicity(create_texts_df(spark, texts), model), "doc_id", "score"
        )
    )
    assert scores[: len(OBFUSCATION_CASES)] == scores[len(OBFUSCATION_CASES) :]
    assert min(scores) > 0.7 and benign_score < 0.05


def test_handles_edge_case_rows(spark, model):
    long_text = random_text(random.Random(3), 800_000)
    documents = [
        (1, None),
        (2, ""),
        (3, "«Dolt»"),
        (3, "«Dolt»"),
        (None, "river"),
        (4, long_text),
        (5, f"{long_text} sl0b"),
    ]
    df = with_conflicting_columns(
        create_documents_df(spark, documents), "score", "toxic", "key"
    )
    assert (
        rows(score_toxicity(df.filter("doc_id < 3"), model), "score")
        == [(pytest.approx(model.base_rate),)] * 2
    )
    assert rows(drop_toxic(df, model), "doc_id", "score") == [
        (doc_id, "extra") for doc_id in (1, 2, 4, None)
    ]
    assert rows(
        deobfuscate_texts(df.filter("doc_id < 3"), model.costs), "restored"
    ) == [("",), (None,)]
    assert score_toxicity(df.limit(0), model).isEmpty()


@pytest.mark.parametrize("texts", [[], [None, "", "dolt"]])
def test_scores_are_zero_without_usable_labels(spark, texts):
    df = with_conflicting_columns(create_texts_df(spark, texts), "toxic", "key")
    empty_model = fit_toxicity(
        df,
        create_control_table(
            spark, [(0, 0), (0, 0), (2, None), (None, 1), (9, 1)], LABELS_SCHEMA
        ),
    )
    assert rows(score_toxicity(df, empty_model), "score") == [(0.0,)] * len(texts)


def test_precision_and_recall_on_held_out_documents(spark, larger_sample_dir):
    labels_df = read_corpus_table(spark, larger_sample_dir, "labels")
    held_out_df = (
        toxicity_scores(spark, larger_sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    predicted, actual = np.array(rows(held_out_df, "predicted", "toxic"), bool).T
    assert actual[predicted].mean() >= 0.9 and predicted[actual].mean() >= 0.5
