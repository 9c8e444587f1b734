"""Tests for secret detection and masking. All credentials are fake."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    create_documents_df,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import physical_plan, rows
from touchline.llm.queries import secret_findings
from touchline.llm.secret_scan import (
    CHARACTER_CLASSES,
    find_secrets,
    mask_secrets,
    max_window_entropy,
)

RANDOM_KEY = "q7Zr2LmX9vB4kTn8Wc3YhP6dJs1GfA5u"
KNOWN_FORMATS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def find_known_format_spans(text: str) -> list[str]:
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            KNOWN_FORMATS.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def collect_secret_spans(spark, texts, **options) -> list[list[tuple]]:
    results = (
        find_secrets(create_texts_df(spark, texts), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [[tuple(span[:3]) for span in row.secrets] for row in results]


def test_known_formats_match_reference_regex_without_udfs_or_shuffle(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        "token",
        "API_KEY",
        "Passwd",
        "ſecret",
        "=",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀é",
        "AKIA",
        "AKIA",
        "abc",
    ]
    parts += ["TESTTEST", "0a1b2c3d4e5f", "123456789012", RANDOM_KEY]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(400)] + [
        "token=token: abcdefg",
        None,
    ]
    create_texts_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    findings_df = secret_findings(spark, str(tmp_path))
    assert not [
        node
        for node in ("Python", "Arrow", "Exchange")
        if node in physical_plan(findings_df)
    ]
    for text, (_, *counts, digest, spans) in zip(texts, rows(findings_df), strict=True):
        expected = find_known_format_spans(text or "")
        assert [
            span for span in spans.split(",") if span.startswith(tuple(KNOWN_FORMATS))
        ] == expected
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind in KNOWN_FORMATS
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()


def test_incremental_entropy_matches_per_window_recomputation(spark):
    def entropy(window: str) -> float:
        return -sum(
            count / 8 * math.log2(count / 8) for count in Counter(window).values()
        )

    rng = random.Random(2)
    texts = [
        "".join(rng.choices("abcdef"[: rng.randint(1, 6)], k=rng.randint(8, 60)))
        for _ in range(100)
    ]
    actual = rows(
        create_texts_df(spark, texts).select(
            "doc_id", max_window_entropy(col("text"), "abcdef", 8)
        )
    )
    expected = [
        max(entropy(text[start : start + 8]) for start in range(len(text) - 7))
        for text in texts
    ]
    assert [max_entropy for _, max_entropy in actual] == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize("characters", CHARACTER_CLASSES, ids=lambda entry: entry.kind)
def test_detects_random_keys_with_high_recall(spark, characters):
    rng = random.Random(3)
    alphabet = (
        "0123456789ABCDEF" if characters.kind == "entropy_hex" else characters.alphabet
    )
    spans = collect_secret_spans(
        spark, [f"use {''.join(rng.choices(alphabet, k=32))}." for _ in range(300)]
    )
    assert spans.count([(characters.kind, 4, 36)]) >= 0.97 * 300


def test_detects_key_inside_low_entropy_padding(spark):
    assert collect_secret_spans(spark, ["A" * 300 + RANDOM_KEY + "A" * 300]) == [
        [("entropy_base64", 0, 632)]
    ]


def test_allow_list_suppresses_entropy_findings_but_not_known_formats(spark):
    false_positives = [
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "docs/v2/quick-brown_fox/Jumping-2025",
        "id-7F3e9A1b-C4d2-48E6-b5F0-D92c6aB8e713",
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
    ]
    assert all(collect_secret_spans(spark, false_positives, allow_list=()))
    assert collect_secret_spans(spark, [*false_positives, "token=example"]) == [
        []
    ] * len(false_positives) + [[("assign", 0, 13)]]


def test_mask_secrets_handles_edge_cases(spark):
    cases = [
        (1, None, None),
        (2, "", ""),
        (
            3,
            "😀 token=" + "ab12" * 8 + f" and {RANDOM_KEY}",
            "😀 [SECRET] and [SECRET]",
        ),
        (4, "nothing to see", "nothing to see"),
        (4, "nothing to see", "nothing to see"),
        (5, "é passwd=hunter22 " * 3000, "é [SECRET] " * 3000),
        (6, "word-" * 200_000 + " " + "f" * 1_000_000, "word-" * 200_000 + " [SECRET]"),
        (None, "AKIA" + "TEST" * 4 + "f" * 24, "[SECRET][SECRET]"),
    ]
    df = with_conflicting_columns(
        create_documents_df(spark, [row[:2] for row in cases]), "secrets", "start", "x"
    )
    masked_df = mask_secrets(df)
    assert masked_df.columns == df.columns
    assert rows(masked_df, "doc_id", "text") == [
        (doc_id, text) for doc_id, _, text in cases
    ]
    assert rows(find_secrets(df.filter("doc_id < 3")), "secrets") == [([],), ([],)]
    assert mask_secrets(df.limit(0)).isEmpty()
