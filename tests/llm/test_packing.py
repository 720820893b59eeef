import random
from collections import Counter

import numpy as np
import pytest

from frostdock.llm import packing, queries
from frostdock.llm.tokens import TOKEN_ID
from tests.llm.corpus import create_documents_df, generate_text


def test_tournament_tree_matches_linear_first_fit():
    rng = random.Random(3)
    tree = packing.TournamentTree(300, 50)
    bin_loads = [0] * 300
    for size in (rng.randint(1, 50) for _ in range(300)):
        first_fit = next(
            index for index, load in enumerate(bin_loads) if load + size <= 50
        )
        assert tree.place(size) == (first_fit, bin_loads[first_fit])
        bin_loads[first_fit] += size
    with pytest.raises(ValueError, match="no bin"):
        tree.place(51)


def test_sequences_contain_every_token_exactly_once(spark, encoder, plain_ids):
    rows = [(doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(120)]
    rows += [
        (200, None),
        (201, generate_text(1, 5000)),
        (None, "no id"),
        (5, "id taken"),
        rows[7],
        rows[7],
    ]
    pieces_df = packing.tokenize_and_split(
        create_documents_df(spark, rows), encoder, 64, docs_per_group=50
    )
    sequences = packing.assemble_sequences(
        packing.pack_pieces(pieces_df, 64), 64, pad_id=9
    ).collect()

    piece_counts = Counter()
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.ids, TOKEN_ID).tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            piece_counts[
                piece.doc_id, piece.start, *ids[offset : offset + piece.length]
            ] += 1
            offset += piece.length
        assert sequence.n_tokens == offset and ids[offset:] == [9] * (64 - offset)
    assert piece_counts == Counter(
        (doc_id, start, *ids[start : start + 64])
        for doc_id, ids in ((doc_id, plain_ids(text)) for doc_id, text in rows)
        for start in range(0, len(ids), 64)
    )
    assert sum(sequence.n_tokens for sequence in sequences) > 0.98 * 64 * len(sequences)


def test_duplicate_rows_are_distributed_across_groups(spark, encoder):
    pieces_df = packing.tokenize_and_split(
        create_documents_df(spark, [(1, "same")] * 400), encoder, 64, 50
    )
    assert max(Counter(row.group for row in pieces_df.collect()).values()) < 100


def test_packing_plan_is_independent_of_partitioning(spark):
    docs_df = create_documents_df(
        spark, [(doc_id, generate_text(doc_id % 9, 700)) for doc_id in range(40)]
    )
    assert sorted(queries.build_packing_plan(docs_df).collect()) == sorted(
        queries.build_packing_plan(docs_df.repartition(5)).collect()
    )


def test_empty_input_produces_no_pieces(spark):
    assert queries.build_packing_plan(create_documents_df(spark, [])).collect() == []


def test_sample_corpus_padding_is_under_one_percent(spark, sample_dir):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    sequence_ids = {piece.sequence_id for piece in pieces}
    assert sum(piece.length for piece in pieces) > 0.99 * 4096 * len(sequence_ids)
