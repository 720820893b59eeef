"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. Its
result is checkpointed to Parquet, so executor loss only recomputes the current stage. All stages
process texts without truncation and return an empty result for empty input. All but the last
preserve every input column, regardless of its name.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostdock.llm import (
    decontamination,
    jaccard,
    language,
    packing,
    queries,
    secret_scan,
)
from frostdock.sources.scratch import ScratchDirectory

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents where one corpus language is more probable than all others combined.

    Null texts and texts with no letters are dropped. A null or incorrect ``lang`` or a null id does
    not exclude a row, and duplicate rows are preserved.
    """
    return language.filter_by_language_confidence(
        docs, language.train_language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at Jaccard similarity >= 0.8 on 5-word shingles, keeping each cluster's min id.

    Rows that share an id are reduced to one. Rows with a null id or no words are not clustered.
    """
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain ten consecutive words of a benchmark item, or an entire shorter item.

    Each row is checked on its own text, regardless of id. Null and empty texts are kept.
    """
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for modified texts.

    No rows are dropped. Rows without secrets, including null and empty texts, are unchanged.
    """
    model = secret_scan.train_model(secret_scan.samples_from_corpus(docs))
    redacted = secret_scan.redact_secrets(
        docs.select(F.struct("*").alias("row"), "text"), model
    )
    row, text = F.col("row"), F.col("text")
    n_chars = F.when(text != row["text"], F.length(text)).otherwise(row["n_chars"])
    updated_row = row.withField("text", text).withField("n_chars", n_chars)
    return redacted.select(updated_row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 4,096-token sequences, returning one row per piece.

    Each piece has binary token ``ids`` and starts at ``offset`` in sequence ``sequence_id``.
    A null or empty text yields only the end-of-document token. Rows with null or duplicate ids are
    also packed.
    """
    pieces = packing.tokenize_and_split(
        docs, queries.default_encoder(), queries.SEQUENCE_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(pieces, queries.SEQUENCE_TOKENS).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take ``documents`` through all stages, storing each under ``spark.checkpoint.dir``."""
    checkpoints = ScratchDirectory(spark, "corpus-pipeline")
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoints.store(stage(spark, docs, sf_dir))
    return docs
