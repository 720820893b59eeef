import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from frostdock.llm import queries, token_files
from frostdock.llm.grammar import Grammar
from frostdock.llm.tokens import TOKEN_ID
from tests.llm.corpus import create_documents_df, generate_text

RUNS = st.lists(
    st.tuples(
        st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=4), st.integers(1, 90)
    )
)


def as_list(ids: bytes) -> list[int]:
    return np.frombuffer(ids, TOKEN_ID).tolist()


@settings(max_examples=200)
@given(RUNS, st.randoms())
def test_serialized_grammar_decodes_any_range_to_original_ids(runs, rng):
    ids = [token_id for phrase, repeats in runs for token_id in phrase * repeats]
    grammar = Grammar.from_bytes(Grammar.compress(np.array(ids, np.int64)).to_bytes())
    start, stop = sorted(rng.randint(0, len(ids)) for _ in range(2))
    assert grammar.decode(0, len(ids)).tolist() == ids
    assert grammar.decode(start, stop).tolist() == ids[start:stop]


def test_nested_rules_store_expanded_lengths():
    phrase = random.Random(1).sample(range(1000), 50)
    grammar = Grammar.compress(np.array(phrase * 200))
    assert len(grammar.sequence) < 100 and grammar.lengths.max() >= 50
    symbol_lengths = np.concatenate([np.ones(grammar.first_rule), grammar.lengths])
    assert (symbol_lengths[grammar.rules].sum(axis=1) == grammar.lengths).all()
    with pytest.raises(IndexError):
        grammar.decode(0, 10_001)


def test_sparsely_repeated_passage_compresses_to_one_rule():
    passage, ids = list(range(100)), []
    for block in range(1, 9):
        ids += [*range(10_000 * block, 10_000 * (block + 1)), *passage]
    grammar = Grammar.compress(np.array(ids))
    assert len(grammar.sequence) == 80_008 and grammar.lengths.max() == 100
    assert grammar.decode(0, len(ids)).tolist() == ids


@pytest.mark.parametrize("alphabet", [1, 2, 5, 30])
def test_remaining_pair_counts_are_below_rule_threshold(alphabet):
    ids = random.Random(alphabet).choices(range(alphabet), k=20_000)
    pair_counts, last_match_end = Counter(), {}
    for position, pair in enumerate(
        pairwise(Grammar.compress(np.array(ids)).sequence.tolist())
    ):
        if position >= last_match_end.get(pair, 0):
            pair_counts[pair], last_match_end[pair] = (
                pair_counts[pair] + 1,
                position + 2,
            )
    assert max(pair_counts.values()) < 6


def test_token_files_round_trip_documents_and_ranges(
    spark, encoder, plain_ids, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(i * 7 % 101 - 20, generate_text(i % 30, i)) for i in range(101)]
    rows += [
        (500, None),
        (501, generate_text(1, 20_000)),
        (None, "no id"),
        (5, "id taken"),
        rows[9],
    ]
    path = str(tmp_path / "corpus")
    token_files.write_token_files(
        create_documents_df(spark, rows), encoder, path, shard_tokens=500
    )

    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    stored_rows = sorted(
        token_files.read_token_files(spark, path).collect(), key=lambda row: row.start
    )
    all_ids = []
    for (doc_id, text), row in zip(sorted_rows, stored_rows, strict=True):
        assert (row.doc_id, row.start, as_list(row.ids)) == (
            doc_id,
            len(all_ids),
            plain_ids(text),
        )
        all_ids += as_list(row.ids)
    chunks = sorted(token_files.read_token_range(spark, path, 1234, 4321).collect())
    assert len(chunks) > 1
    assert as_list(b"".join(chunk.ids for chunk in chunks)) == all_ids[1234:4321]
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write_token_files(
            create_documents_df(spark, rows[:1]), encoder, path
        )


def test_empty_input_produces_empty_corpus(spark, encoder, tmp_path):
    token_files.write_token_files(
        create_documents_df(spark, []), encoder, str(tmp_path / "corpus")
    )
    assert token_files.read_token_files(spark, str(tmp_path / "corpus")).collect() == []


def test_sample_corpus_round_trips_through_token_files(spark, data_root, plain_ids):
    data_dir = str(data_root / "sf0.001")
    expected = []
    start = 0
    for doc in sorted(queries.read_table(spark, data_dir, "documents").collect()):
        ids = np.array(plain_ids(doc.text), TOKEN_ID)
        expected.append((doc.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.stored_token_ids(spark, data_dir).collect()))
        == expected
    )
