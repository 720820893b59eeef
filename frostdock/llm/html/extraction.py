"""Train the block labeller on a sample of a crawl and apply it to the full crawl."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostdock.llm.arrays import lengths_to_offsets
from frostdock.llm.html import lstm
from frostdock.llm.html.blocks import Page, parse_page
from frostdock.llm.html.features import (
    NUM_FEATURES,
    vectorize_blocks,
    label_from_markup,
)
from frostdock.llm.html.layouts import generate_page
from frostdock.llm.sampling import sample_by_hash
from frostdock.llm.tasks import Columns, map_chunks, unpack_binary

# Maximum training sequence length. Longer pages are split into windows, of which only one is used.
_TRAINING_BLOCKS = 96
_WORDS_FOR_LAYOUTS = 2000


def train_labeller(
    pages_df: DataFrame, sample_size: int = 400, num_layouts: int = 2400, seed: int = 0
) -> lstm.BiLstm:
    """Train the labeller on up to ``sample_size`` random pages, without manual labels.

    Sampled pages whose markup identifies the article are labelled from that markup. The sampled
    text is also used to generate about ``num_layouts`` synthetic pages, so the labeller generalizes
    to pages without semantic markup.
    """
    sample_df = sample_by_hash(
        pages_df.select("page_id", "html"), "page_id", sample_size, seed
    ).drop("page_id")
    # Add a blank page so that synthetic pages are generated even when the crawl is empty.
    sample_df = sample_df.union(
        pages_df.sparkSession.range(0, 1, 1, 1).select(F.lit(""), F.lit(seed))
    )
    num_sampled = 1 + min(pages_df.count(), sample_size)
    examples = map_chunks(
        sample_df,
        partial(_build_training_examples, -(-num_layouts // num_sampled)),
        "lot bigint, length bigint, vectors binary, labels binary",
        sized_by="html",
    )
    examples = examples.toArrow().sort_by("lot")
    return lstm.fit(
        unpack_binary(examples["vectors"], np.float16)
        .reshape(-1, NUM_FEATURES)
        .astype(np.float32),
        examples["length"].to_numpy(),
        unpack_binary(examples["labels"], bool),
        np.random.default_rng(seed),
    )


def extract_main_text(pages_df: DataFrame, labeller: lstm.BiLstm) -> DataFrame:
    """Return each row's ``page_id`` and ``url`` with the article ``text`` extracted from ``html``.

    Each block is labelled using the whole page as context, regardless of page length. Blocks with
    a content probability of at least 0.5 are kept and joined with newlines. A page that is null,
    empty or has no article yields an empty string. Rows are processed independently, so null and
    duplicate ids and URLs are passed through. Empty input returns an empty result.
    """
    extract = partial(
        _extract_articles, pages_df.sparkSession.sparkContext.broadcast(labeller)
    )
    return map_chunks(
        pages_df.select(
            F.col("page_id").cast("bigint"), F.col("url").cast("string"), "html"
        ),
        extract,
        "page_id bigint, url string, text string, n_blocks bigint, n_kept bigint",
        sized_by="html",
        chunk_bytes=1 << 20,
    )


def label_blocks(labeller: lstm.BiLstm, pages: Sequence[Page]) -> list[np.ndarray]:
    """Return a boolean mask of the predicted article blocks for each page."""
    lengths = np.array([len(page.blocks) for page in pages], np.int64)
    is_content = labeller.probabilities(vectorize_blocks(pages), lengths) >= 0.5
    return np.split(is_content, lengths_to_offsets(lengths)[1:-1])


def _extract_articles(
    labeller: Broadcast[lstm.BiLstm], rows: pa.RecordBatch
) -> Columns:
    pages = [parse_page(html) for html in rows["html"].to_pylist()]
    articles = [
        [block.text for block in compress(page.blocks, is_content)]
        for page, is_content in zip(pages, label_blocks(labeller.value, pages))
    ]
    return {
        "page_id": rows["page_id"],
        "url": rows["url"],
        "text": ["\n".join(article) for article in articles],
        "n_blocks": [len(page.blocks) for page in pages],
        "n_kept": [len(article) for article in articles],
    }


def _build_training_examples(layouts_per_page: int, rows: pa.RecordBatch) -> Columns:
    sample_hashes, vectors, labels = [], [], []
    for html, sample_hash in zip(rows["html"].to_pylist(), rows["lot"].to_pylist()):
        for page, is_content in _generate_labelled_pages(
            parse_page(html), sample_hash, layouts_per_page
        ):
            window_starts = range(0, len(is_content), _TRAINING_BLOCKS)
            start = window_starts[sample_hash % len(window_starts)]
            window = slice(start, start + _TRAINING_BLOCKS)
            sample_hashes.append(sample_hash)
            vectors.append(vectorize_blocks([page])[window].astype(np.float16))
            labels.append(is_content[window])
    return {
        "lot": sample_hashes,
        "length": [len(sequence) for sequence in labels],
        "vectors": [sequence.tobytes() for sequence in vectors],
        "labels": [bytes(sequence) for sequence in labels],
    }


def _generate_labelled_pages(
    page: Page, seed: int, num_layouts: int
) -> Iterator[tuple[Page, list[bool]]]:
    if any(markup_labels := label_from_markup(page)):
        yield page, markup_labels
    words = (word for block in page.blocks for word in block.text.split())
    layout_words = list(islice(words, _WORDS_FOR_LAYOUTS))
    for i in range(num_layouts):
        yield generate_page(layout_words, seed + i)
