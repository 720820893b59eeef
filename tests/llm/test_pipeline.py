from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from frostdock.llm import packing, queries
from frostdock.llm.tokens import TOKEN_ID
from frostdock.sources.scratch import materialize
from tests.llm.corpus import create_documents_df, make_near_duplicate, generate_text

LEAKED_BENCHMARK_TEXT = generate_text(500, 30)
CLEAN_ROWS = [
    (n, generate_text(n, 120, lang), lang)
    for n, lang in enumerate(["en", "de", "es"] * 4)
]
CLEAN_EDGE_CASE_ROWS = [
    (20, generate_text(20, 20_000), None),
    (None, generate_text(21, 40), "en"),
]
# The password below is a dummy value.
DIRTY_ROWS = [
    (30, None, "en"),
    (31, "", None),
    (32, "12 34 !!", "en"),
    (33, CLEAN_ROWS[0][1], "en"),
    (34, make_near_duplicate(CLEAN_ROWS[1][1], 1, 1), "de"),
    (
        35,
        f"{generate_text(35, 50)} {LEAKED_BENCHMARK_TEXT} {generate_text(36, 50)}",
        "en",
    ),
    (36, f"{generate_text(37, 50)} password = hunter2hunter2", "en"),
    CLEAN_ROWS[2],
]


def write_corpus(spark, data_dir, rows):
    docs_df = create_documents_df(spark, rows).withColumns(
        {
            "source": F.lit(None).cast("string"),
            "n_chars": F.length("text").cast("bigint"),
        }
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    create_documents_df(spark, [(1, LEAKED_BENCHMARK_TEXT)], "item_id").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_expected_dirty_data(spark, tmp_path, plain_ids):
    data_dir = write_corpus(
        spark, tmp_path, CLEAN_ROWS + CLEAN_EDGE_CASE_ROWS + DIRTY_ROWS
    )
    docs_df, removed_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, data_dir), "stage")
        assert output_df.dtypes == docs_df.dtypes
        before, after = (
            Counter(row.doc_id for row in df.collect()) for df in (docs_df, output_df)
        )
        removed_ids.append(sorted(before - after))
        docs_df = output_df
    assert removed_ids == [[30, 31, 32], [2, 33, 34], [35], []]

    expected_texts = {
        doc_id: text for doc_id, text, _ in CLEAN_ROWS + CLEAN_EDGE_CASE_ROWS
    }
    expected_texts[36] = f"{generate_text(37, 50)} password = [REDACTED]"
    assert {row.doc_id: (row.text, row.n_chars) for row in docs_df.collect()} == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }
    token_counts = Counter()
    for piece in corpus_pipeline.pack_sequences(spark, docs_df, data_dir).collect():
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(plain_ids(text)) for doc_id, text in expected_texts.items()
    }


def test_packing_stage_preserves_token_ids(spark, tmp_path, plain_ids):
    rows = CLEAN_ROWS + CLEAN_EDGE_CASE_ROWS
    packed_df = corpus_pipeline.pack_sequences(
        spark, create_documents_df(spark, rows), str(tmp_path)
    )
    expected = {doc_id: plain_ids(text) for doc_id, text, _ in rows}
    actual = {doc_id: [None] * len(ids) for doc_id, ids in expected.items()}
    for sequence in packing.assemble_sequences(
        packed_df, queries.SEQUENCE_TOKENS
    ).collect():
        ids = np.frombuffer(sequence.ids, TOKEN_ID).tolist()
        for offset, length, doc_id, start in sequence.pieces:
            actual[doc_id][start : start + length] = ids[offset : offset + length]
    assert actual == expected


@pytest.mark.parametrize("rows", [[], CLEAN_ROWS[:3]], ids=["empty", "clean"])
def test_pipeline_end_to_end(spark, tmp_path, rows):
    pieces = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows)).collect()
    assert sorted(piece.doc_id for piece in pieces) == [row[0] for row in rows]
