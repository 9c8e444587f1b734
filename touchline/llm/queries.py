"""Corpus operators with their production parameters, each exposed as a function of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from touchline.llm import mixing, toxicity
from touchline.llm.embedding_duplicates import embedding_duplicate_groups
from touchline.llm.html_text import extract_text
from touchline.llm.near_duplicates import near_duplicate_groups
from touchline.llm.packing import pack_documents
from touchline.llm.secret_scan import SECRET_FORMATS, find_secrets
from touchline.llm.sharding import shuffle_into_shards
from touchline.llm.top_k import quantize, top_inner_products
from touchline.llm.url_filter import filter_urls

ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")
TOXICITY_THRESHOLD = 0.7


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page."""
    texts = extract_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and the matching rule for each page's URL."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, ALLOWED_URLS, BLOCKED_URLS).drop("url")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into 24 shards of equal row count, returning each record's position, size and checksum."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    content = coalesce("text", lit("")).cast("binary")
    return shuffle_into_shards(documents, shards=24).select(
        "doc_id",
        (length(content).cast("bigint") + 8).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ids."""
    chunks = pack_for_training(read_corpus_table(spark, data_dir, "documents"))
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_training_mix(
        read_corpus_table(spark, data_dir, "documents")
    ).repetitions()


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vector to a near-duplicate group within its label, based on cosine similarity."""
    return embedding_duplicate_groups(
        read_corpus_table(spark, data_dir, "embeddings"), 0.93, within="label"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(
        documents, train_toxicity_model(documents, data_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for every 50th vector, after quantizing to steps of 1/256."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    quantized = vectors.select(
        "vec_id", quantize(col("embedding"), 256).alias("embedding")
    )
    return top_inner_products(quantized.filter("vec_id % 50 = 0"), quantized, k=5)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's secrets: counts per known format, a digest of those spans, and all spans."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    known_kinds = [secret_format.kind for secret_format in SECRET_FORMATS]
    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(serialize_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("secrets")).alias("spans"),
    )


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity_model(documents: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on two thirds of the labels, holding out the rest for evaluation."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return toxicity.fit_toxicity(documents, labels.filter(~_is_held_out()))


def plan_training_mix(documents: DataFrame) -> mixing.MixPlan:
    """Plan a 1.5-epoch mix, with source weights cycling through 5, 2 and 1 and at most two epochs per source."""
    return mixing.plan_mix(
        documents,
        mixing.cycled_weights(documents, (5, 2, 1)),
        total_epochs=1.5,
        max_epochs=2,
    )


def pack_for_training(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 2,048 byte-level tokens. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(
        documents,
        os.path.join(resolved_dir, "byte_bpe_50k.json"),
        capacity=2048,
        end_id=0,
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
