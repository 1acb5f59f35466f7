"""Pipeline that turns raw documents into training token ids: filter, deduplicate, decontaminate, tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve the input schema. ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark``
tables. Every stage reads texts without truncation, accepts empty input, and passes through nulls and
arbitrarily named columns. See each stage for how it handles null texts, ties and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from dimkeeper.llm.batches import encode_utf8
from dimkeeper.llm.decontamination import drop_contaminated
from dimkeeper.llm.line_dedup import drop_repeated_lines
from dimkeeper.llm.queries import load_tokenizer, read_table, train_quality_model
from dimkeeper.llm.simhash import drop_near_duplicates
from dimkeeper.session import new_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and drop documents that score below 0.5.

    Null text is scored as empty text, and duplicate rows get the same score. Without labels, all documents are kept.
    """
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.score("text") >= 0.5)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of duplicate line sequences, and drop documents that contain nothing else.

    The document with the smallest id keeps the sequence. ``n_chars`` is recomputed. Null texts and
    duplicate rows are kept.
    """
    deduplicated_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    length = coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType)
    return deduplicated_df.withColumn("n_chars", length)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near-duplicates.

    Duplicate rows share a cluster. All texts that are null or contain no words form a single cluster.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps benchmark passages. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids`` (little-endian 32-bit integers) and flag whether it round-trips.

    Null text produces no tokens.
    """
    encoded_df = docs.select(
        "doc_id", "text", load_tokenizer(spark).round_trip("text").alias("tokens")
    )
    return encoded_df.select(
        "doc_id",
        expr("length(tokens.ids) DIV 4").alias("n_tokens"),
        col("tokens.ids").alias("token_ids"),
        (col("tokens.decoded") == encode_utf8("text")).alias("round_trip"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage writes to ``output_dir/<stage>``, which the next one reads.

    ``output_dir`` defaults to a new directory under the shared folder.
    """
    output_dir = output_dir or new_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{name}")
    return docs
