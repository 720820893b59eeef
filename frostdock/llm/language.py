"""Word-based language identification with character n-gram backoff for unknown words.

The method is that of Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for
Language Identification" (2016).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostdock.llm.arrays import (
    hash_spans,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from frostdock.llm.tasks import (
    Columns,
    chunks,
    map_chunks,
    map_cogroups,
    map_partitions,
    utf8_bytes,
)
from frostdock.sources.scratch import ScratchDirectory, materialize

UNDETERMINED = "und"

# Sentinel ``size`` for whole-word features. For n-grams, ``size`` is the number of characters.
_WHOLE_WORD = 0
# Scripts without spaces produce unbounded runs of letters, which are split into several words.
_MAX_WORD_LETTERS = 48
# A feature missing from a language scores this far below the model's rarest feature, in nats.
_ABSENCE_PENALTY = 1.0

_ENTRY_SCHEMA = "key bigint, language int, gain double"
_PREDICTION_SCHEMA = "lang_pred string, score double, coverage double"


class Prediction(NamedTuple):
    """The most likely language of each text, with its probability and vocabulary coverage."""

    lang_pred: np.ndarray
    score: np.ndarray
    coverage: np.ndarray


class _FeatureMatches(NamedTuple):
    """Parallel arrays with the word index, feature index, weight and extent of each match.

    Also holds a mask of out-of-vocabulary words and the feature keys that were not found.
    """

    word: np.ndarray
    feature: np.ndarray
    weight: np.ndarray
    extent: np.ndarray
    is_unknown: np.ndarray
    missing_keys: np.ndarray


@dataclass(frozen=True)
class _Scorer:
    """An in-memory subset of a model's features, each with entries for all languages that have it.

    An entry holds the feature ``key``, a ``language`` index, and the feature's ``gain`` in that
    language relative to an absent feature.
    """

    languages: list[str]
    longest_gram: int
    entries: pa.Table

    def predict(self, texts: pa.Array) -> Prediction:
        if not self.languages:
            return Prediction(
                np.full(len(texts), UNDETERMINED), *np.zeros((2, len(texts)))
            )
        text_idx, word_idx, words = _split(texts)
        return self.decide(
            self.tally(len(texts), text_idx, word_idx, words, self.back_off(words))
        )

    def back_off(self, words: pa.Array) -> _FeatureMatches:
        """Find the features used to score each word.

        A word in any language's vocabulary is its own feature. Other words are scored by the mean
        of their known n-grams, using the largest size with a match. The extent is a feature's
        contribution to word coverage. It is 0 for short n-grams, which also occur in gibberish.
        """
        data, offsets = utf8_bytes(pc.binary_join_element_wise("", words, "", " "))
        is_lead_byte = np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80
        char_offsets = np.flatnonzero(is_lead_byte)
        word_starts = np.searchsorted(char_offsets, offsets)
        matches = []
        missing_keys = []
        pending = np.arange(len(words))
        for size in (_WHOLE_WORD, *range(self.longest_gram, 0, -1)):
            if size == _WHOLE_WORD:
                word_idx = pending
                starts = offsets[:-1] + 1
                ends = offsets[1:] - 1
            else:
                ngram_counts = np.maximum(np.diff(word_starts)[pending] - size + 1, 0)
                word_idx = np.repeat(pending, ngram_counts)
                ngram_starts = concat_ranges(word_starts[pending], ngram_counts)
                starts = char_offsets[ngram_starts]
                ends = char_offsets[ngram_starts + size]
            keys = _feature_keys(data, starts, ends, size)
            feature_idx = self._features.get_indexer(keys)
            missing_keys.append(keys[feature_idx < 0])
            if size == _WHOLE_WORD:
                is_unknown = feature_idx < 0
            lookup_counts = np.bincount(word_idx, minlength=len(words))
            word_idx = word_idx[feature_idx >= 0]
            feature_idx = feature_idx[feature_idx >= 0]
            match_counts = np.bincount(word_idx, minlength=len(words))
            adds_coverage = size in (_WHOLE_WORD, self.longest_gram)
            matches.append(
                (
                    word_idx,
                    feature_idx,
                    1 / match_counts[word_idx],
                    adds_coverage / lookup_counts[word_idx],
                )
            )
            pending = pending[match_counts[pending] == 0]
        return _FeatureMatches(
            *map(np.concatenate, zip(*matches)),
            is_unknown,
            pd.unique(np.hstack(missing_keys)),
        )

    def tally(
        self,
        texts: int,
        text_idx: np.ndarray,
        word_idx: np.ndarray,
        words: pa.Array,
        matches: _FeatureMatches,
    ) -> np.ndarray:
        """Return one row per text: gains and known-word counts by language, then the word count.

        The values are additive, so partial results for a text can be summed.
        """

        def sum_by_text(per_feature: np.ndarray) -> np.ndarray:
            per_word = np.bincount(matches.word, per_feature, len(words))
            return np.bincount(text_idx, per_word[word_idx], texts)

        totals, known_counts = np.zeros((2, len(self.languages), texts))
        for lang_idx, (features, gains) in enumerate(self._gains):
            dense_gains = np.zeros(len(self._features))
            dense_gains[features] = gains
            totals[lang_idx] = sum_by_text(
                matches.weight * dense_gains[matches.feature]
            )
            known_counts[lang_idx] = sum_by_text(
                matches.extent * (dense_gains[matches.feature] > 0)
            )
        has_letter = pc.match_substring_regex(words, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return np.vstack(
            [totals, known_counts, np.bincount(text_idx, has_letter[word_idx], texts)]
        ).T

    def decide(self, scores: np.ndarray) -> Prediction:
        (totals, known_counts), word_counts = np.split(scores.T[:-1], 2), scores.T[-1]
        best_idx = totals.argmax(axis=0)
        return Prediction(
            np.where(word_counts > 0, np.array(self.languages)[best_idx], UNDETERMINED),
            (word_counts > 0) / np.exp(totals - totals.max(axis=0)).sum(axis=0),
            np.minimum(known_counts[best_idx, np.arange(len(scores))], word_counts)
            / np.maximum(word_counts, 1),
        )

    def completed(self, matches: _FeatureMatches, fetched: pa.Table) -> _Scorer:
        """Return a scorer with the matched features plus those fetched for the missing keys."""
        is_matched = np.zeros(len(self._features), bool)
        is_matched[matches.feature] = True
        matched = self.entries.filter(is_matched[self._entry_features])
        fetched = fetched.select(matched.column_names).cast(matched.schema)
        return replace(self, entries=pa.concat_tables([matched, fetched]))

    @cached_property
    def _features(self) -> pd.Index:
        return pd.Index(pd.unique(self.entries["key"].to_numpy()))

    @cached_property
    def _entry_features(self) -> np.ndarray:
        return self._features.get_indexer(self.entries["key"].to_numpy())

    @cached_property
    def _gains(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Each language's feature indices and their gains relative to an absent feature."""
        lang_idx = self.entries["language"].to_numpy()
        gains = self.entries["gain"].to_numpy()
        features = self._entry_features
        return [
            (features[lang_idx == i], gains[lang_idx == i])
            for i in range(len(self.languages))
        ]


@dataclass(frozen=True)
class LanguageModel:
    """A model with frequent features in memory (``head``) and any others in a table (``rest``)."""

    head: _Scorer
    rest: DataFrame | None

    @property
    def languages(self) -> list[str]:
        return self.head.languages

    @property
    def entries(self) -> pa.Table:
        """The entries that are held in memory and broadcast."""
        return self.head.entries

    def predict(self, texts: pa.Array) -> Prediction:
        """Score a few texts on the driver. For a DataFrame, use ``identify_languages``."""
        if self.rest is None:
            return self.head.predict(texts)
        matches = self.head.back_off(_split(texts)[2])
        missing_keys = self.rest.sparkSession.createDataFrame(
            pa.table({"key": matches.missing_keys})
        )
        return self.head.completed(
            matches, self.rest.join(missing_keys, "key").toArrow()
        ).predict(texts)


def train_language_model(
    docs: DataFrame, max_ngram_size: int = 4, max_entries: int = 1_000_000
) -> LanguageModel:
    """Train a model on word and n-gram counts from the ``text`` of documents with a ``lang`` label.

    No features are pruned. Up to ``max_entries`` of the most frequent entries are held in memory
    and the rest are stored under ``spark.checkpoint.dir``, so the limit affects performance but not
    results. Rows with a null text or label are ignored, and duplicate rows are counted each time.
    """
    labelled = docs.select(F.col("lang").cast("string"), "text").dropna()
    partial_counts = map_chunks(
        labelled, _count_words, "lang string, word string, count bigint"
    )
    word_counts = partial_counts.groupBy("lang", "word").agg(
        F.sum("count").alias("count")
    )
    corpus_frequency = F.sum("count").over(Window.partitionBy("size", "feature"))
    with ScratchDirectory(docs.sparkSession, "language-words") as scratch:
        features = _count_features(scratch.store(word_counts), max_ngram_size)
        counts = materialize(
            features.withColumn("uses", corpus_frequency), "language-counts"
        )

    stats = counts.groupBy("lang", "size").agg(F.sum("count"), F.min("count")).collect()
    languages = sorted({row.lang for row in stats})
    totals = np.ones((len(languages), max_ngram_size + 1))
    rarest = np.zeros(max_ngram_size + 1)
    for lang, size, total, min_count in stats:
        totals[languages.index(lang), size] = total
        rarest[size] = min(rarest[size], np.log(min_count / total))

    compute_weights = partial(_compute_feature_weights, languages, totals, rarest)
    is_frequent = _belongs_in_head(counts, max_entries)
    frequent, rest = (
        map_chunks(
            counts.where(condition), compute_weights, _ENTRY_SCHEMA, sized_by="feature"
        )
        for condition in (is_frequent, ~is_frequent)
    )
    head = _Scorer(
        languages, max((row.size for row in stats), default=0), frequent.toArrow()
    )
    return LanguageModel(head, rest if len(head.entries) < counts.count() else None)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``coverage`` for each row's full ``text``.

    ``score`` is the predicted language's probability among the model's languages. ``coverage`` is
    the fraction of words known in that language, which is low for gibberish and for languages not
    seen in training. Both range from 0 to 1.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model
    has no languages. Ties go to the language that sorts first. Rows are scored independently, so
    null and duplicate ids are passed through, and empty input returns an empty result.
    """
    if model.rest is None:
        predictions = _predict(docs, model, F.struct("doc_id"), returned=["row"])
    else:
        predictions = _predict_by_join(docs, model, F.struct("doc_id"))
    return predictions.select("row.doc_id", *Prediction._fields)


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    min_coverage: float = 0.2,
) -> DataFrame:
    """Keep rows whose ``text`` meets the score and coverage thresholds, preserving all columns.

    If the model has no languages, only texts without any letters are dropped.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    is_confident = (F.col("score") >= min_score) & (F.col("coverage") >= min_coverage)
    is_confident &= F.col("score") > 0
    if model.rest is not None:
        # Shuffle a digest of each text instead of the full text.
        digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
        low_confidence = _predict_by_join(docs, model, digest).where(~is_confident)
        rejected = materialize(
            low_confidence.select("row").distinct(), "language-rejects"
        )
        return docs.join(rejected, digest == rejected["row"], "left_anti")
    without_text = F.struct("*").withField("text", F.lit(""))
    predictions = _predict(docs, model, without_text, returned=["row", "text"])
    accepted = predictions.where(is_confident)
    return accepted.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _predict(
    docs: DataFrame, model: LanguageModel, row: Column, returned: list[str]
) -> DataFrame:
    """Score texts with the broadcast head. Return predictions with ``row``, the text, or both."""
    inputs = docs.select(row.alias("row"), "text")
    passthrough_ddl = inputs.select(returned).schema.toNullable().toDDL()
    predict = partial(
        _predict_chunk, docs.sparkSession.sparkContext.broadcast(model.head)
    )
    return map_chunks(inputs, predict, f"{passthrough_ddl}, {_PREDICTION_SCHEMA}")


def _predict_chunk(head: Broadcast[_Scorer], docs: pa.RecordBatch) -> Columns:
    prediction = head.value.predict(docs["text"])
    return {"row": docs["row"], "text": docs["text"], **prediction._asdict()}


def _predict_by_join(docs: DataFrame, model: LanguageModel, row: Column) -> DataFrame:
    """Score texts with both ``model.head`` and ``model.rest``. Return predictions with ``row``.

    Words in the broadcast head are scored map-side. For the remaining words, each chunk of texts
    fetches candidate entries by joining with ``model.rest`` and then finalizes its scores.
    """
    inputs = docs.select(
        row.alias("row"), "text", F.monotonically_increasing_id().alias("number")
    )
    passthrough_ddl = inputs.select("row").schema.toNullable().toDDL()
    head = docs.sparkSession.sparkContext.broadcast(model.head)
    schema = f"chunk bigint, key bigint, {passthrough_ddl}, tally array<double>, words array<string>"
    partial_scores = materialize(
        map_partitions(inputs, partial(_compute_partial_scores, head), schema),
        "language-tallies",
    )
    texts = partial_scores.where(F.isnull("key")).select(
        "chunk", "row", "tally", "words"
    )
    missing_keys = (
        partial_scores.where(F.isnotnull("key"))
        .select("chunk", "key")
        .toDF("chunk", "key")
    )
    fetched = missing_keys.join(model.rest, "key")
    finalize = partial(_finalize_predictions, head)
    return map_cogroups(
        texts, fetched, "chunk", finalize, f"{passthrough_ddl}, {_PREDICTION_SCHEMA}"
    )


def _compute_partial_scores(
    head: Broadcast[_Scorer], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """For each chunk, yield per-text partial scores and unscored ``words``, then missing keys."""
    for docs in chunks(batches):
        chunk_id, (text_idx, word_idx, words) = docs["number"][0].as_py(), _split(
            docs["text"]
        )
        matches = head.value.back_off(words)
        is_pending = matches.is_unknown[word_idx]
        scores = head.value.tally(
            len(docs), text_idx[~is_pending], word_idx[~is_pending], words, matches
        )
        pending_offsets = lengths_to_offsets(
            np.bincount(text_idx[is_pending], minlength=len(docs))
        )
        yield {
            "chunk": np.full(len(docs), chunk_id),
            "row": docs["row"],
            "tally": list(scores),
            "words": pa.ListArray.from_arrays(
                pending_offsets, words.take(word_idx[is_pending])
            ),
        }
        yield {
            "chunk": np.full(len(matches.missing_keys), chunk_id),
            "key": matches.missing_keys,
        }


def _finalize_predictions(
    head: Broadcast[_Scorer], texts: pa.Table, fetched: pa.Table
) -> Columns:
    pending_words = texts["words"].combine_chunks()
    encoded = pending_words.flatten().cast(pa.string()).dictionary_encode()
    word_idx = encoded.indices.to_numpy()
    words = encoded.dictionary
    text_idx = segment_ids(pending_words.value_lengths().to_numpy())
    scorer = head.value.completed(head.value.back_off(words), fetched)
    scores = scorer.tally(len(texts), text_idx, word_idx, words, scorer.back_off(words))
    scores += pc.list_flatten(texts["tally"]).to_numpy().reshape(scores.shape)
    return {"row": texts["row"], **scorer.decide(scores)._asdict()}


def _split(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokenize into lowercase words. Return text indices, word indices and the distinct words."""
    # Split on whitespace first, which is cheap, so the expensive steps run once per distinct token.
    token_lists = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    tokens = token_lists.flatten().dictionary_encode()
    letters = pc.replace_substring_regex(
        pc.utf8_lower(tokens.dictionary), r"[^\pL\pM]+", " "
    )
    letters = pc.replace_substring_regex(
        letters, f"[^ ]{{{_MAX_WORD_LETTERS}}}", r"\0 "
    )
    subtokens = pc.split_pattern(letters, " ")
    is_word = pc.binary_length(subtokens.flatten()).to_numpy() > 0
    words = subtokens.flatten().filter(is_word).dictionary_encode()

    word_offsets = lengths_to_offsets(is_word)[subtokens.offsets.to_numpy()]
    token_idx = tokens.indices.to_numpy()
    words_per_token = np.diff(word_offsets)[token_idx]
    text_idx = np.repeat(
        segment_ids(np.diff(token_lists.offsets.to_numpy())), words_per_token
    )
    word_idx = words.indices.to_numpy()[
        concat_ranges(word_offsets[token_idx], words_per_token)
    ]
    return text_idx, word_idx, words.dictionary


def _count_words(docs: pa.RecordBatch) -> Columns:
    text_idx, word_idx, words = _split(docs["text"])
    labels = docs["lang"].dictionary_encode()
    num_languages = len(labels.dictionary)
    pair_codes, pairs = pd.factorize(
        word_idx.astype(np.int64) * num_languages + labels.indices.to_numpy()[text_idx]
    )
    return {
        "lang": labels.dictionary.take(pairs % num_languages),
        "word": words.take(pairs // num_languages),
        "count": np.bincount(pair_codes),
    }


def _count_features(word_counts: DataFrame, max_ngram_size: int) -> DataFrame:
    """Count the character n-grams of space-padded words and union them with the word counts."""
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    sizes = F.sequence(F.lit(1), F.least(F.length("padded"), F.lit(max_ngram_size)))
    ngram_counts = (
        word_counts.select("lang", "count", padded.alias("padded"))
        .withColumn("size", F.explode(sizes))
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(1), F.length("padded") - F.col("size") + 1)),
        )
        .groupBy("lang", "size", F.substr("padded", "start", "size").alias("feature"))
        .agg(F.sum("count").alias("count"))
        .where(F.col("feature") != " ")
    )
    return ngram_counts.union(
        word_counts.select("lang", F.lit(_WHOLE_WORD), "word", "count")
    )


def _belongs_in_head(counts: DataFrame, max_entries: int) -> Column:
    """Return a predicate for head entries. Words and n-grams each get half of ``max_entries``.

    The cutoffs come from a histogram of ``uses``, which avoids sorting the features.
    """
    is_word = F.col("size") == _WHOLE_WORD
    histogram = counts.groupBy(is_word.alias("is_word"), "uses").count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy("is_word").orderBy(F.desc("uses"))
    )
    over_limit = histogram.withColumn("entries", cumulative_count).where(
        F.col("entries") > max_entries // 2
    )
    cutoffs = dict(over_limit.groupBy("is_word").agg(F.max("uses")).collect())
    return F.col("uses") > F.when(is_word, cutoffs.get(True, 0)).otherwise(
        cutoffs.get(False, 0)
    )


def _compute_feature_weights(
    languages: list[str], totals: np.ndarray, rarest: np.ndarray, counts: pa.RecordBatch
) -> Columns:
    """Convert feature counts to model entries.

    ``totals`` is the total count by language and size. ``rarest`` is the minimum log relative
    frequency by size.
    """
    data, offsets = utf8_bytes(counts["feature"])
    sizes = counts["size"].to_numpy()
    lang_idx = pc.index_in(counts["lang"], pa.array(languages)).to_numpy()
    log_frequency = np.log(counts["count"].to_numpy() / totals[lang_idx, sizes])
    return {
        "key": _feature_keys(data, offsets[:-1], offsets[1:], sizes),
        "language": lang_idx,
        "gain": log_frequency - rarest[sizes] + _ABSENCE_PENALTY,
    }


def _feature_keys(
    data: bytes, starts: np.ndarray, ends: np.ndarray, size: int | np.ndarray
) -> np.ndarray:
    return (hash_spans(data, starts, ends - starts) + np.asarray(size, np.uint64)).view(
        np.int64
    )
