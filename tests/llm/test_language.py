import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from frostdock.llm import language, queries
from tests.llm.corpus import SYLLABLES, create_documents_df, generate_text


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 200, lang), lang)
        for seed in range(8)
        for lang in SYLLABLES
    ]
    edge_case_rows = [
        (50, None, "xx"),
        (51, generate_text(51, 50), None),
        (None, "", "en"),
        rows[0],
    ]
    return language.train_language_model(
        create_documents_df(spark, rows + edge_case_rows)
    )


def test_prefers_known_words_and_backs_off_to_character_ngrams(spark):
    rows = [(1, "aaab aaac aaad", "a"), (2, "zzzy zzzx aaaa", "z")]
    model = language.train_language_model(create_documents_df(spark, rows))
    predicted, scores, _ = model.predict(
        pa.array(["AAAA!", "aaaq", "qzq", "qbq", "qqq"])
    )
    assert predicted.tolist() == ["z", "a", "z", "a", "a"]
    assert scores[0] == pytest.approx(1 / (1 + math.exp(-1)))
    assert scores[4] == 0.5


def test_handles_edge_case_texts(spark, model):
    texts = [
        None,
        "",
        "12 !? \u0301",
        generate_text(90, 50_000, "de"),
        generate_text(91, 9000, "es").replace(" ", ""),
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(92, 20)),
        (0, generate_text(92, 20)),
    ]
    results = language.identify_languages(
        create_documents_df(spark, rows), model
    ).collect()
    assert [row.doc_id for row in results] == [doc_id for doc_id, _ in rows]
    assert [row.lang_pred for row in results] == [
        "und",
        "und",
        "und",
        "de",
        "es",
        "en",
        "en",
    ]
    assert [round(row.score, 3) for row in results] == [0, 0, 0, 1, 1, 1, 1]


def test_filter_drops_rows_without_identifiable_language(spark, model):
    rejected_rows = enumerate(
        ["123", None, "漢字 漢字", "xkcdq wvvzjh qqpfx ähxjq"], start=2
    )
    docs_df = create_documents_df(
        spark, [(1, generate_text(70, 9), "xx"), *rejected_rows]
    )
    assert (
        language.filter_by_language_confidence(docs_df, model).collect()
        == docs_df.filter("doc_id = 1").collect()
    )


def test_model_respects_max_entries(spark):
    docs_df = create_documents_df(
        spark,
        [(n, generate_text(n, 900, lang), lang) for n, lang in enumerate(SYLLABLES)],
    )
    capped_model = language.train_language_model(docs_df, max_entries=300)
    assert 150 < len(capped_model.entries) <= 300
    assert capped_model.predict(pa.array([generate_text(9, 30, "es")]))[0].tolist() == [
        "es"
    ]


def generate_chinese_text(seed: int) -> str:
    """Generate synthetic text of random Chinese characters without spaces."""
    rng = random.Random(seed)
    characters = [chr(0x4E00 + n) for n in range(40)]
    return "。".join("".join(rng.choices(characters, k=15)) for _ in range(10))


def test_filter_keeps_unsegmented_text_when_features_exceed_max_entries(spark):
    valid_rows = [(n, generate_chinese_text(n), "zh") for n in range(20)] + [
        (20, generate_text(20, 300), "en")
    ]
    # The unlabelled text has no clause separators, so only rare 4-grams can identify it.
    valid_rows += [
        (None, generate_chinese_text(0).replace("。", ""), None),
        valid_rows[0],
    ]
    rejected_rows = [
        (30, None, "zh"),
        (31, "12", "en"),
        (32, "xkcdq wvvzjh", None),
        (0, "", None),
    ]
    docs_df = create_documents_df(spark, valid_rows + rejected_rows)
    filtered_df = language.filter_by_language_confidence(
        docs_df, language.train_language_model(docs_df, max_entries=500)
    )
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(filtered_df.collect()) == Counter(
        create_documents_df(spark, valid_rows).collect()
    )


@pytest.mark.parametrize("max_entries", [0, 400])
def test_predictions_are_independent_of_max_entries(spark, max_entries):
    rows = [(n, generate_text(n, 300, lang), lang) for n, lang in enumerate(SYLLABLES)]
    training_df = create_documents_df(
        spark, [*rows, (3, "shared " * 50, "en"), (4, "shared", "de")]
    )
    texts = [None, "", "12", "shared", "qqq", *(text for _, text, _ in rows)]
    texts += [
        generate_text(seed, 1 + seed % 3, lang)
        for seed in range(20)
        for lang in SYLLABLES
    ]
    expected = language.train_language_model(training_df).predict(pa.array(texts))

    capped_model = language.train_language_model(training_df, max_entries=max_entries)
    results = language.identify_languages(
        create_documents_df(spark, list(enumerate(texts))), capped_model
    ).collect()
    _, *distributed_predictions = zip(*sorted(results))
    for predicted, scores, coverage in (
        distributed_predictions,
        capped_model.predict(pa.array(texts)),
    ):
        assert list(predicted) == expected.lang_pred.tolist()
        assert list(scores) == pytest.approx(expected.score.tolist())
        assert list(coverage) == pytest.approx(expected.coverage.tolist())


def test_handles_empty_training_data(spark):
    empty_model = language.train_language_model(create_documents_df(spark, []))
    docs_df = create_documents_df(spark, [(1, "some words"), (2, "12")])
    assert (
        language.identify_languages(
            create_documents_df(spark, []), empty_model
        ).collect()
        == []
    )
    assert {
        row.lang_pred
        for row in language.identify_languages(docs_df, empty_model).collect()
    } == {"und"}
    assert [
        row.doc_id
        for row in language.filter_by_language_confidence(
            docs_df, empty_model
        ).collect()
    ] == [1]


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    predictions_df = queries.predicted_languages(spark, sample_dir).filter("held_out")
    docs_df = queries.read_table(spark, sample_dir, "documents")
    held_out = predictions_df.join(docs_df, "doc_id").collect()
    assert len(held_out) > 200
    assert sum(row.lang == row.lang_pred for row in held_out) >= 0.98 * len(held_out)


def test_filter_keeps_all_sample_documents(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    model = language.train_language_model(docs_df.filter("doc_id % 2 = 0"))
    assert (
        language.filter_by_language_confidence(docs_df, model).count()
        == docs_df.count()
    )
