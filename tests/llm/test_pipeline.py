"""End-to-end tests for the corpus pipeline. The insult and the password are synthetic test data."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.support import configured
from touchline.llm.frames import ARROW_BATCH_BYTES, limit_arrow_batches
from touchline.sources.scratch import materialize
from touchline.sources.tables import create_control_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_each_stage_affects_only_expected_rows(spark, tmp_path):
    rng = random.Random(1)
    texts = {n: random_text(rng, 80) + " dolt" * (n < 40) for n in range(200)}
    texts |= {
        200: f"{random_text(rng, 80)} d 0 l t",
        201: texts[50],
        202: f"{texts[51]} more",
        203: "passwd=hunter22 ok",
    }
    texts |= {204: None, 205: "", 206: random_text(rng, 60_000), None: "no id"}
    documents = [
        (doc_id, text, None, rng.choice(["a", "b", None]), None)
        for doc_id, text in texts.items()
    ]
    docs = with_conflicting_columns(
        create_control_table(spark, [*documents, documents[60]], DOCUMENTS_SCHEMA),
        "score",
        "kept",
        "size",
    )
    create_control_table(
        spark, [(n, int(n < 40)) for n in range(200)], LABELS_SCHEMA
    ).write.parquet(f"{tmp_path}/labels.parquet")

    columns, results = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, str(tmp_path)))
        results.append(docs.collect())
    non_toxic, deduplicated, redacted, mixed = (
        Counter(row.doc_id for row in result) for result in results[:4]
    )

    assert non_toxic == Counter([*texts, 60]) - Counter([*range(40), 200])
    assert deduplicated == redacted == non_toxic - Counter([60, 201, 202])
    assert [(x.text, x.n_chars) for x in results[2] if x.text != texts[x.doc_id]] == [
        ("[SECRET] ok", 11)
    ]
    assert set(mixed) <= set(redacted) and max(mixed.values()) == 2
    assert Counter(row.doc_id for row in results[4] if row.piece == 0) == mixed


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "labels": LABELS_SCHEMA,
    }.items():
        create_control_table(spark, [], schema).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_limits_arrow_batch_size_unless_already_configured(spark):
    with configured(spark, {ARROW_BATCH_BYTES: "1000"}):
        limit_arrow_batches(spark)
        assert spark.conf.get(ARROW_BATCH_BYTES) == "1000"
        spark.conf.unset(ARROW_BATCH_BYTES)
        limit_arrow_batches(spark)
        assert spark.conf.get(ARROW_BATCH_BYTES) == str(4 << 20)
