"""Detect credentials in text using only built-in DataFrame functions.

Fixed patterns match well-known formats. Any other long token is scored by two character-level
Markov models, one of random strings and one of ordinary identifiers, and is reported if it is much
more likely under the first.
"""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostdock.llm.literals import literal_array
from frostdock.llm.sampling import sample_by_hash
from frostdock.llm.spans import let, find_matches, redact

# Kinds matched by the fixed patterns. Their order breaks ties between spans with the same start.
PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
_HEX_KEY = r"[0-9a-f]{24,}"
_CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}"

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/",
    "_-",
)
_ASCII_SIZE = 128
# Interpolation weight of the character-class estimate in each transition probability. This
# smoothing keeps bigrams unseen in the training samples from being scored as random.
_CLASS_SHARE = 0.5


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of character bigrams in random strings versus identifiers.

    Attributes:
        log_ratios: Ratios in nats, indexed by ``128 * ord(first) + ord(second)``.
        min_evidence: Minimum total log-likelihood ratio for a token to be classified as random.
        min_rate: Minimum log-likelihood ratio per character, which must also be met.
    """

    log_ratios: tuple[float, ...]
    min_evidence: float = 8.0
    min_rate: float = 0.35

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio of an ASCII token. Positive values suggest randomness."""
        ratios = literal_array(self.log_ratios, "double")
        return F.aggregate(
            _bigram_indices(token), F.lit(0.0), lambda acc, bigram: acc + ratios[bigram]
        )

    def looks_random(self, token: Column) -> Column:
        threshold = F.greatest(
            F.lit(self.min_evidence), self.min_rate * F.length(token)
        )
        return self.log_likelihood_ratio(token) >= threshold


def train_model(samples_df: DataFrame) -> RandomnessModel:
    """Fit the model by counting bigrams in samples with a ``value`` and an ``is_random`` label.

    Samples with a null are ignored, as are characters outside the candidate alphabet. With no
    samples, both Markov models are identical and no token is classified as random.
    """
    value = F.regexp_replace("value", "[^A-Za-z0-9+/_-]", "")
    bigrams_df = samples_df.filter(F.isnotnull("is_random")).select(
        F.col("is_random").cast("int"), F.explode(_bigram_indices(value)).alias("pair")
    )
    counts = np.zeros((2, _ASCII_SIZE * _ASCII_SIZE))
    for is_random, bigram, count in (
        bigrams_df.groupBy("is_random", "pair").count().collect()
    ):
        counts[is_random, bigram] = count
    identifier_logp, random_logp = (
        _log_probabilities(row.reshape(_ASCII_SIZE, _ASCII_SIZE)) for row in counts
    )
    return RandomnessModel(
        tuple((random_logp - identifier_logp).round(3).ravel().tolist())
    )


def samples_from_corpus(docs: DataFrame, max_documents: int = 4000) -> DataFrame:
    """Generate labelled samples from up to ``max_documents`` random texts of an unlabelled corpus.

    Identifier samples are a text's words in common naming styles, plus numbers, placeholders and
    separator lines. Random samples are the text's digest in common encodings.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit("[a-z]{2,20}"), 0)
    sampled_df = sample_by_hash(docs.select("doc_id", "text"), "doc_id", max_documents)
    words_df = sampled_df.select("lot", words.alias("words")).filter(
        F.size("words") > 0
    )
    slice_start = (
        F.pmod("lot", F.greatest(F.size("words") - 5, F.lit(1))).cast("int") + 1
    )
    seeds_df = words_df.select(
        F.slice("words", slice_start, 6).alias("words"),
        F.pmod("lot", F.lit(3000)).cast("string").alias("number"),
        F.sha2(F.concat_ws(" ", "lot", "words"), 256).alias("digest"),
    )
    capitalised = F.transform("words", F.initcap)
    encoded = F.base64(F.unhex("digest"))
    identifiers = [
        F.array_join("words", ""),
        F.array_join("words", "-"),
        F.array_join("words", "/"),
        F.array_join(capitalised, ""),
        F.concat_ws("_", "words", "number"),
        F.concat_ws("", capitalised, "number"),
        F.upper(F.array_join("words", "")),
        F.upper(F.array_join("words", "_")),
        F.concat_ws("-", F.crc32("digest"), "number", F.crc32("number")),
        F.repeat(F.substring(encoded, 1, 1), 8),
        F.repeat(F.substr(F.lit("-_/+"), F.crc32("digest") % 4 + 1, F.lit(1)), 4),
    ]
    alphanumeric = F.translate(encoded, "+/", "")
    random_strings = [
        F.col("digest"),
        F.upper("digest"),
        encoded,
        F.translate(F.reverse(encoded), "+/", "-_"),
        alphanumeric,
        F.lower(alphanumeric),
        F.upper(alphanumeric),
    ]
    labelled_samples = [
        F.struct(value.alias("value"), F.lit(is_random).alias("is_random"))
        for is_random, values in ((False, identifiers), (True, random_strings))
        for value in values
    ]
    return seeds_df.select(F.inline(F.array(labelled_samples)))


def secret_spans(
    text: Column, model: RandomnessModel, values_only: bool = False
) -> Column:
    """Return the spans of the secrets in ``text``, sorted by start position.

    An assignment's span runs from its name to the end of its value. With ``values_only``, it covers
    just the value.
    """
    matches_by_kind = {
        "assign": F.filter(
            find_matches(text, _ASSIGNMENT),
            lambda match: F.length(_extract_assigned_value(match))
            >= _MIN_ASSIGNED_LENGTH,
        ),
        "access": find_matches(text, _ACCESS_KEY),
        "hex": find_matches(text, _HEX_KEY),
    }
    random_matches = F.filter(
        find_matches(text, _CANDIDATE), lambda match: model.looks_random(match["value"])
    )

    def build_sorted_spans(found: Column) -> Column:
        values = F.transform(found, _to_value_spans)
        random_only = F.array_except(random_matches, F.flatten(values))
        kinds = F.lit([*PATTERN_KINDS, RANDOM_KIND])
        ranked = F.transform(
            F.concat(values if values_only else found, F.array(random_only)),
            _to_ranked_spans,
        )
        return F.transform(
            F.sort_array(F.flatten(ranked)),
            lambda span: span.withField("kind", kinds[span["rank"]]).dropFields("rank"),
        )

    return let(
        F.array([matches_by_kind[kind] for kind in PATTERN_KINDS]), build_sorted_spans
    )


def find_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` of secrets in its full, untruncated ``text``.

    Null or empty text has no spans. Rows are scanned independently, so null and duplicate ids are
    passed through, and empty input produces an empty result.
    """
    return docs.select("doc_id", secret_spans(F.col("text"), model).alias("spans"))


def redact_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Redact secrets in ``text``, keeping all rows and columns. Text without secrets is unchanged.

    For an assignment, only the value is redacted and the name is preserved.
    """
    text = F.col("text")
    return docs.withColumn(
        "text",
        let(
            secret_spans(text, model, values_only=True),
            lambda found: redact(text, found),
        ),
    )


def _extract_assigned_value(assignment: Column) -> Column:
    return F.regexp_extract(assignment["value"], _ASSIGNMENT, 2)


def _to_value_spans(found: Column, rank: Column) -> Column:
    """Return the matches of one kind, with assignments narrowed to their values."""
    values = F.transform(
        found, lambda match: match.withField("value", _extract_assigned_value(match))
    )
    return F.when(rank == PATTERN_KINDS.index("assign"), values).otherwise(found)


def _to_ranked_spans(found: Column, rank: Column) -> Column:
    def to_span(match: Column) -> Column:
        start = match["end"] - F.length(match["value"])
        return F.struct(
            start.alias("start"), rank.alias("rank"), match["end"].alias("end")
        )

    return F.transform(found, to_span)


def _bigram_indices(token: Column) -> Column:
    """Return the lookup table index of each character bigram in ``token``."""

    def to_indices(codes: Column) -> Column:
        next_codes = F.slice(codes, 2, F.size(codes))
        return F.transform(next_codes, lambda code, i: codes[i] * _ASCII_SIZE + code)

    return let(
        F.transform(F.split(F.coalesce(token, F.lit("")), ""), F.ascii), to_indices
    )


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate log P(second | first) from bigram counts, smoothed with a character-class model."""
    char_to_class = np.full(_ASCII_SIZE, len(_CHARACTER_CLASSES))
    for class_id, characters in enumerate(_CHARACTER_CLASSES):
        char_to_class[list(characters.encode())] = class_id
    membership = np.eye(len(_CHARACTER_CLASSES) + 1)[char_to_class]
    class_counts = membership.T @ counts @ membership + 1
    class_probs = class_counts / class_counts.sum(axis=1, keepdims=True)
    class_probs = 0.97 * class_probs + 0.03 / len(class_probs)
    prior_probs = (class_probs / membership.sum(axis=0))[
        np.ix_(char_to_class, char_to_class)
    ]
    bigram_probs = (counts + prior_probs) / (counts.sum(axis=1, keepdims=True) + 1)
    return np.log(_CLASS_SHARE * prior_probs + (1 - _CLASS_SHARE) * bigram_probs)
