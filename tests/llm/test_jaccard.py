import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from frostdock.llm.jaccard import JaccardJoin, drop_near_duplicates, cluster_documents
from tests.llm.corpus import (
    connected_components,
    create_documents_df,
    make_near_duplicate,
    generate_text,
)


def brute_force_links(rows, config):
    def get_shingles(text):
        words = tuple((text or "").encode().lower().split())
        width = config.shingle_words
        return {
            words[start : start + width]
            for start in range(max(len(words) - width, 0) + 1)
        } - {()}

    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    links = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and len(shingles[a] & shingles[b])
        >= config.threshold * len(shingles[a] | shingles[b])
    ]
    component_ids = connected_components(shingles, links)
    degrees = Counter(doc_id for link in links for doc_id in link)
    return sorted(
        (doc_id, len(shingles[doc_id]), component_ids[doc_id], degrees[doc_id])
        for doc_id in shingles
    )


def run_document_linking(spark, rows, config):
    return sorted(
        map(
            tuple, cluster_documents(create_documents_df(spark, rows), config).collect()
        )
    )


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(Fraction(9, 10), 3, block_tokens=3000, min_hot_postings=8),
        JaccardJoin(Fraction(1, 2), 2, block_tokens=6000, min_hot_postings=30),
    ],
)
def test_links_and_clusters_match_brute_force(spark, join):
    rng = random.Random(7)
    shared_prefix = generate_text(100, 60)
    texts = [
        make_near_duplicate(generate_text(seed % 3, 200), seed, seed % 7)
        for seed in range(120)
    ]
    texts += [
        f"{shared_prefix} {generate_text(seed, seed % 12)}" for seed in range(200, 240)
    ]
    texts += [" ".join(rng.choices("abA", k=rng.randrange(14))) for _ in range(120)]
    texts += [
        None,
        "",
        " \t",
        "É",
        "é",
        "a\xa0b",
        generate_text(5, 6000),
        make_near_duplicate(generate_text(5, 6000), 1, 60),
    ]
    chained_text = generate_text(6, 150)
    texts += [
        chained_text := make_near_duplicate(chained_text, seed, 2) for seed in range(15)
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert run_document_linking(spark, rows, join) == brute_force_links(rows, join)


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (3, "a b c d e f g h k"),
    ]
    assert run_document_linking(spark, rows, JaccardJoin(Fraction(9, 10), 1)) == [
        (1, 10, 1, 1),
        (2, 9, 1, 1),
        (3, 9, 3, 0),
    ]


def test_deduplication_keeps_one_row_per_cluster_and_id(spark):
    text = generate_text(1, 100)
    rows = [
        (4, make_near_duplicate(text, 1, 1)),
        (3, text),
        (3, text),
        (5, "b"),
        (5, "a"),
        (6, None),
        (7, None),
    ]
    docs_df = create_documents_df(spark, [*rows, (None, text), (None, text)])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter(
        [(3, text), (5, "b"), (6, None), (7, None), (None, text), (None, text)]
    )


def test_handles_empty_input(spark):
    assert run_document_linking(spark, [], JaccardJoin()) == []
