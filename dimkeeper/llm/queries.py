"""Jobs that run each corpus operator on a data directory with production parameters.

The directory contains the Parquet tables ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). For operators with large outputs,
the job reports counts and a SHA-256 digest that can be used to compare runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, sha2, unhex

from dimkeeper.frames import aggregate, broadcast_if_small
from dimkeeper.llm import bpe, language_model, personal_data, quality, secret_scan
from dimkeeper.llm.batches import encode_utf8
from dimkeeper.llm.decontamination import compute_benchmark_overlap
from dimkeeper.llm.line_dedup import remove_repeated_lines
from dimkeeper.llm.neighbours import build_index
from dimkeeper.llm.personal_data_examples import generate_labelled_examples
from dimkeeper.llm.sharding import assign_shards
from dimkeeper.llm.simhash import find_near_duplicate_groups

NEIGHBOURS = 5
QUERY_EVERY = 50
SHARDS = 24
RANK_FILE = "byte_bpe_50k.tiktoken"


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest other vectors by cosine similarity for each vector whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    neighbours = build_index(embeddings).search(
        embeddings.where(col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        model.score("text").alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate connected component."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "key.id AS doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "first.id AS component_id",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of rule matches, plus all rule and model spans."""
    docs = read_table(spark, data_dir, "documents")
    model = secret_scan.train(secret_scan.generate_labelled_samples(docs))
    findings = docs.select("doc_id", model.find("text").alias("spans"))
    rule_spans = F.filter("spans", lambda span: span.kind != secret_scan.MODEL_KIND)
    return _build_span_report(findings, rule_spans, list(secret_scan.RULES))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark overlap per document: overlapping word count, matched items and a contamination flag."""
    overlap = compute_benchmark_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.selectExpr(
        "key.id AS doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(sort_array(CAST(items AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, and digests of its token ids and decoded bytes."""
    round_trip = load_tokenizer(spark).round_trip("text")
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", round_trip.alias("tokens"))
        .selectExpr(
            "doc_id",
            "length(tokens.ids) DIV 4 AS n_tokens",
            "sha2(tokens.ids, 256) AS ids_sha256",
            "sha2(tokens.decoded, 256) AS decoded_sha256",
        )
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen line sequences from each document and report which lines were removed."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and perplexity under a trigram model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", _in_fold(2, 7).alias("held_out")
    )
    model = language_model.train(docs.where("NOT held_out"))
    return docs.select(
        "doc_id", "held_out", model.score("text").alias("scored")
    ).select(
        "doc_id",
        "held_out",
        "scored.n_tokens",
        "scored.n_known",
        lit(model.vocabulary.tokens).cast("bigint").alias("train_tokens"),
        "scored.base_score",
        "scored.score",
        "scored.perplexity",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards balanced by byte size, co-locating identical texts.

    A document's size is its text length in bytes plus 8 bytes for its id. Null text is treated as empty.
    """
    text = encode_utf8("text")
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text).cast("bigint") + 8).alias("size"),
        crc32(text).alias("text_crc32"),
        unhex(sha2(text, 256)).alias("digest"),
    )
    return assign_shards(
        doc_sizes, SHARDS, size=col("size"), group=col("digest"), order=col("doc_id")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of rule matches, plus all rule and model spans."""
    docs = read_table(spark, data_dir, "documents")
    model = personal_data.train(generate_labelled_examples(docs))
    findings = docs.select("doc_id", model.find("text").alias("spans"))
    return _build_span_report(
        findings,
        F.filter("spans", lambda span: span.by_rule),
        list(personal_data.RULES),
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Train the quality model, excluding the holdout set and documents with conflicting labels."""
    consistent_labels = aggregate(
        labels.select("doc_id", "quality").where(~_is_quality_holdout()),
        ["doc_id"],
        "min(quality) AS label",
        "max(quality) AS highest",
    ).where("label = highest")
    train_docs = docs.select("doc_id", "text").where(~_is_quality_holdout())
    return quality.train(
        train_docs.join(broadcast_if_small(consistent_labels.drop("highest")), "doc_id")
    )


def load_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.Tokenizer:
    """Load the tokenizer from the rank file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Tokenizer(
        spark,
        bpe.read_ranks(
            os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
        ),
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns the row to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def _is_quality_holdout() -> Column:
    return _in_fold(1, 3)


def _build_span_report(
    findings: DataFrame, rule_spans: Column, kinds: list[str]
) -> DataFrame:
    def format_spans_sql(spans_column: str) -> str:
        return f"array_join(transform({spans_column}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return findings.withColumn("ruled", rule_spans).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(ruled, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans_sql('ruled')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )
