import random
import re

import numpy as np
import pytest

from frostdock.llm.decontamination import drop_contaminated, find_contamination, winnow
from tests.llm.corpus import create_documents_df, generate_text


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(text, items, window):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        length = min(window, len(item_words))
        windows = {
            item_words[start : start + length]
            for start in range(len(item_words) - length + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + length] in windows:
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_ids - {None})


def test_winnowing_selects_rightmost_minimum_hash_per_window():
    hashes = np.array([7, 4, 9, 4, 8, 8, 8, 1], np.uint64) << np.uint64(32)
    assert winnow(hashes, np.arange(6), 3).tolist() == [1, 3, 6, 7]


@pytest.mark.parametrize(("window", "gram"), [(10, 5), (10, 1), (6, 6)])
def test_contamination_matches_brute_force(spark, window, gram):
    rng = random.Random(4)

    def generate_repetitive_text(num_words):
        return "".join(rng.choice(["a ", "A, ", "É_", "É\n"]) for _ in range(num_words))

    items = [
        (item_id, generate_repetitive_text(rng.randint(7, 16))) for item_id in range(25)
    ]
    items += [
        (30, None),
        (31, "?!"),
        (32, "Solo"),
        (None, "no id"),
        (3, generate_text(1, 40)),
        items[0],
    ]
    texts = [generate_repetitive_text(rng.randrange(40)) for _ in range(200)]
    texts += [
        None,
        "",
        "solo",
        "solos; no ID",
        f"{generate_text(2, 20_000)} {generate_text(1, 25).upper()}",
    ]
    result_df = find_contamination(
        create_documents_df(spark, list(enumerate(texts))),
        create_documents_df(spark, items, "item_id"),
        window,
        gram,
    )
    for text, row in zip(texts, sorted(result_df.collect()), strict=True):
        hit_positions = [
            position for span in row.spans for position in range(span.start, span.end)
        ]
        assert (row.n_words, hit_positions, row.item_ids) == brute_force_contamination(
            text, items, window
        )
        assert row.n_hit == len(hit_positions)


def test_drops_contaminated_rows_by_text_not_id(spark):
    contaminated_text = generate_text(1, 12)
    clean_text = generate_text(1, 9)
    docs_df = create_documents_df(
        spark,
        [
            (1, contaminated_text),
            (1, clean_text),
            (1, clean_text),
            (None, contaminated_text),
            (None, None),
        ],
    )
    benchmark_df = create_documents_df(spark, [(1, contaminated_text)], "item_id")
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert sorted((row.text or "" for row in clean_df.collect())) == [
        "",
        clean_text,
        clean_text,
    ]
    assert find_contamination(docs_df, benchmark_df).count() == 4


def test_handles_empty_inputs(spark):
    rows = [(1, "two words")]
    result = find_contamination(
        create_documents_df(spark, rows), create_documents_df(spark, [], "item_id")
    ).first()
    assert (result.n_words, result.n_hit, result.item_ids) == (2, 0, [])
    assert find_contamination(
        create_documents_df(spark, []), create_documents_df(spark, rows, "item_id")
    ).isEmpty()
