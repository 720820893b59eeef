"""Apply a corpus operator to a Parquet table, and write its result to a folder that is new."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostdock.llm import language, packing, pii, secret_scan
from frostdock.llm.decontamination import drop_contaminated
from frostdock.llm.embeddings import CosineSearch, link_embeddings
from frostdock.llm.html.extraction import extract_main_text, train_labeller
from frostdock.llm.jaccard import JaccardJoin, drop_near_duplicates
from frostdock.llm.sharding import assign_shards
from frostdock.llm.token_files import write_token_files
from frostdock.llm.tokens import TextEncoder
from frostdock.session import build_session

# A command returns the rows to write, unless it writes its own files.
Command = Callable[[DataFrame, Namespace], DataFrame | None]


def extract(pages: DataFrame, args: Namespace) -> DataFrame:
    """Turn pages (page_id, url, html) into their main texts."""
    return extract_main_text(pages, train_labeller(pages))


def keep_languages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep the documents whose language can be told, learning from those that have a lang."""
    return language.filter_by_language_confidence(
        docs, language.train_language_model(docs), args.min_score
    )


def deduplicate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document of each cluster of near duplicates."""
    return drop_near_duplicates(docs, JaccardJoin(args.similarity, args.shingle_words))


def cluster_embeddings(vectors: DataFrame, args: Namespace) -> DataFrame:
    """Give each vector (vec_id, embedding) its cluster of near duplicates."""
    return link_embeddings(vectors, CosineSearch(args.cosine))


def decontaminate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop the documents that share a passage with a benchmark (item_id, text)."""
    return drop_contaminated(
        docs, docs.sparkSession.read.parquet(args.benchmark), args.window
    )


def redact_secrets(docs: DataFrame, args: Namespace) -> DataFrame:
    """Mask credentials."""
    model = secret_scan.train_model(secret_scan.samples_from_corpus(docs))
    return secret_scan.redact_secrets(docs, model)


def redact_personal_data(docs: DataFrame, args: Namespace) -> DataFrame:
    """Mask addresses, and card, account and phone numbers."""
    return pii.redact_personal_data(docs)


def shard(docs: DataFrame, args: Namespace) -> DataFrame:
    """Assign documents to shards of equal bytes and similar metadata."""
    sized = docs.select("doc_id", *args.by, F.octet_length("text").alias("bytes"))
    return assign_shards(
        sized, "doc_id", "bytes", args.by, target_bytes=args.shard_bytes
    )


def pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Make padded training sequences of token ids."""
    pieces = packing.tokenize_and_split(
        docs, TextEncoder(args.tokenizer, args.end_id), args.length
    )
    return packing.assemble_sequences(
        packing.pack_pieces(pieces, args.length), args.length
    )


def compress(docs: DataFrame, args: Namespace) -> None:
    """Store the documents as grammar-compressed token ids."""
    write_token_files(docs, TextEncoder(args.tokenizer, args.end_id), args.target)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m frostdock.llm", description=__doc__
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run: Command) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        command.add_argument(
            "source", help="the input table; documents have doc_id and text"
        )
        command.add_argument("target", help="a folder that does not exist yet")
        return command

    for run in (extract, redact_secrets, redact_personal_data):
        add(run)
    add(keep_languages).add_argument("--min-score", type=float, default=0.5)
    add(cluster_embeddings).add_argument(
        "--cosine", type=float, default=CosineSearch.min_cosine
    )

    deduplicating = add(deduplicate)
    deduplicating.add_argument(
        "--similarity", type=Fraction, default=JaccardJoin.threshold
    )
    deduplicating.add_argument(
        "--shingle-words", type=int, default=JaccardJoin.shingle_words
    )

    cleaning = add(decontaminate)
    cleaning.add_argument(
        "--benchmark", required=True, help="the table of benchmark items"
    )
    cleaning.add_argument(
        "--window", type=int, default=10, help="the words of a shared passage"
    )

    sharding = add(shard)
    sharding.add_argument("--by", required=True, nargs="+", help="the metadata columns")
    sharding.add_argument("--shard-bytes", type=int, default=1 << 30)

    sequencing = add(pack)
    sequencing.add_argument(
        "--length", type=int, default=4096, help="the tokens of a sequence"
    )
    for command in (sequencing, add(compress)):
        command.add_argument(
            "--tokenizer", required=True, help="a file of the tokenizers library"
        )
        command.add_argument(
            "--end-id", required=True, type=int, help="ends each document"
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    result = args.run(spark.read.parquet(args.source), args)
    if result is not None:
        result.write.parquet(args.target)


if __name__ == "__main__":
    main()
