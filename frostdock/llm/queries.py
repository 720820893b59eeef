"""Predefined queries that each apply one operator to a full table and summarise the result.

The tables are ``documents``, ``pages``, ``benchmark`` and ``embeddings``, as ``<table>.parquet``.
The vocabulary is loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostdock.llm import language, packing, pii, secret_scan, spans, token_files
from frostdock.llm.decontamination import find_contamination
from frostdock.llm.embeddings import CosineSearch, link_embeddings
from frostdock.llm.html.extraction import extract_main_text, train_labeller
from frostdock.llm.jaccard import JaccardJoin, cluster_documents
from frostdock.llm.sharding import assign_shards
from frostdock.llm.tokens import TextEncoder
from frostdock.sources.scratch import new_scratch_path

VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 4096
SHARDS = 24


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and comments."""
    pages_df = read_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages_df, train_labeller(pages_df))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars, "n_blocks", "n_kept")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the 4,096-token training sequences."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect credentials in each document. The counts and hash cover only the fixed patterns."""
    docs = read_table(spark, data_dir, "documents")
    model = secret_scan.train_model(secret_scan.samples_from_corpus(docs))
    return _summarise_spans(
        secret_scan.find_secrets(docs, model), secret_scan.PATTERN_KINDS
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document's token ids through grammar-compressed files and checksum them."""
    path = new_scratch_path(spark, "token-files")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), default_encoder(), path
    )
    stored_df = token_files.read_token_files(spark, path)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of equal byte size, clustered by language, source and length."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    size = F.octet_length(content).cast("bigint") + 8
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        size.alias("size"),
        F.log(size).alias("magnitude"),
        F.crc32(content).alias("text_crc32"),
    )
    dimensions = ["lang", "source", "magnitude"]
    return assign_shards(
        metadata_df, "doc_id", "size", dimensions, shards=SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    model = language.train_language_model(docs.filter(~_is_held_out()))
    predictions_df = language.identify_languages(docs, model)
    return predictions_df.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document. The counts and hash cover only the four core kinds."""
    spans_df = pii.find_personal_data(read_table(spark, data_dir, "documents"))
    return _summarise_spans(
        spans_df, tuple(recognizer.kind for recognizer in pii.CORE_RECOGNIZERS)
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    config = JaccardJoin(threshold=Fraction(90, 100), shingle_words=3)
    return cluster_documents(read_table(spark, data_dir, "documents"), config)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors with a cosine similarity of at least 0.95 and flag one to keep per cluster."""
    clusters_df = link_embeddings(
        read_table(spark, data_dir, "embeddings"), CosineSearch(0.95)
    )
    return clusters_df.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def default_encoder(tokenizer_dir: str | None = None) -> TextEncoder:
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return TextEncoder(os.path.join(vocab_dir, VOCABULARY), END_OF_DOCUMENT)


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return the packed document pieces, with a checksum in place of their token ids."""
    pieces = packing.tokenize_and_split(docs, default_encoder(), SEQUENCE_TOKENS)
    checksummed_df = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed_df, SEQUENCE_TOKENS).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _summarise_spans(spans_df: DataFrame, base_kinds: tuple[str, ...]) -> DataFrame:
    base_spans = F.filter("spans", lambda span: span["kind"].isin(*base_kinds))
    return spans_df.select(
        "doc_id",
        *(
            spans.count_kind(F.col("spans"), kind).alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(spans.format_spans(base_spans), 256).alias("base_sha256"),
        spans.format_spans(F.col("spans")).alias("spans"),
    )
