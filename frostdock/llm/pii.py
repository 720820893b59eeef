"""PII detection using regex matching, validation and context-based scoring."""

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostdock.llm.spans import redact
from frostdock.llm.tasks import Columns, map_chunks

_SPANS_SCHEMA = "spans array<struct<start: int, end: int, kind: string, score: double>>"
_CONTEXT_BEFORE, _CONTEXT_AFTER = 48, 24
_CONTEXT_WEIGHT = 0.3
# Words that mark a number as a business reference.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order sku ticket tracking version".split()
)
_WORD = regex.compile(r"\p{L}+")
_NOT_A_DIGIT = regex.compile(r"[^0-9]+")


@dataclass(frozen=True)
class Recognizer:
    """Detects one kind of PII.

    Attributes:
        pattern: Regex whose leftmost non-overlapping matches are the candidates.
        hint: RE2 prefilter that must match every text with a candidate. Other texts are skipped.
        confirm: Validator for candidates. Those that fail are dropped.
        score: Base score of a validated span, before the context adjustment.
        context: Lowercase, space-separated words that raise the score when found nearby.
        may_overrun: Whether the pattern can also match trailing words. If so, an invalid candidate
            is retried, dropping its last word each time.
    """

    kind: str
    pattern: str
    hint: str
    confirm: Callable[[str], bool]
    score: float
    context: str
    may_overrun: bool = False

    def scan(self, text: str) -> Iterator[dict]:
        context_words = set(self.context.split())
        for match in regex.finditer(self.pattern, text):
            if value := self._confirmed_part(match[0]):
                start = match.start()
                end = match.start() + len(value)
                before = text[max(start - _CONTEXT_BEFORE, 0) : start]
                after = text[end : end + _CONTEXT_AFTER]
                nearby = set(_WORD.findall(f"{before} {after}".lower()))
                context_sign = bool(nearby & context_words) - bool(
                    nearby & _NEGATIVE_CONTEXT_WORDS
                )
                score = round(
                    min(max(self.score + _CONTEXT_WEIGHT * context_sign, 0.0), 1.0), 2
                )
                yield {"start": start, "end": end, "kind": self.kind, "score": score}

    def _confirmed_part(self, candidate: str) -> str:
        while candidate and not self.confirm(candidate):
            candidate = candidate.rpartition(" ")[0] if self.may_overrun else ""
        return candidate


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Validate the length and mod-97 checksum of an IBAN (ISO 13616)."""
    compact = account.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _has_digit_count(least: int, most: int, value: str) -> bool:
    return least <= len(_NOT_A_DIGIT.sub("", value)) <= most


def _is_card_number(least: int, most: int, value: str) -> bool:
    return _has_digit_count(least, most, value) and passes_luhn(
        _NOT_A_DIGIT.sub("", value)
    )


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        return not ipaddress.IPv6Address(value).is_reserved
    except ValueError:
        return False


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_routing_number(value: str) -> bool:
    return (
        sum(int(digit) * weight for digit, weight in zip(value, (3, 7, 1) * 3)) % 10
        == 0
    )


# These score high enough to be reported in any context. (*SKIP) resumes after a run that failed to
# match, since any later start in it would also fail. This keeps the search linear without changing
# the matches.
CORE_RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        hint="@",
        confirm=bool,
        score=0.9,
        context="contact correo courriel email mail mailto",
    ),
    Recognizer(
        kind="ip",
        pattern=r"[0-9]++(*SKIP)(?:\.[0-9]+){3}",
        hint=r"[0-9]\.[0-9]",
        confirm=_is_ipv4,
        score=0.8,
        context="address client host ip login server",
    ),
    Recognizer(
        kind="card",
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        hint="[0-9]",
        confirm=partial(_is_card_number, 16, 19),
        score=0.8,
        context="card carte credit debit karte mastercard tarjeta visa",
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        confirm=partial(_has_digit_count, 8, 15),
        score=0.8,
        context="call fax mobile phone tel telefon teléfono téléphone",
    ),
)

# Recognizers with a base score below 0.5 report a match only when a context word is nearby.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        kind="iban",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b",
        hint="[A-Z]{2}[0-9]{2}",
        confirm=passes_mod_97,
        score=0.85,
        context="account bank compte cuenta iban konto transfer",
        may_overrun=True,
    ),
    Recognizer(
        kind="ipv6",
        pattern=r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        hint=":[0-9A-Fa-f]{0,4}:",
        confirm=_is_ipv6,
        score=0.7,
        context="address client host ip ipv login server",
    ),
    Recognizer(
        kind="ssn",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        hint="[0-9]-[0-9]{2}-[0-9]",
        confirm=_is_social_security_number,
        score=0.55,
        context="security social ssn taxpayer",
    ),
    Recognizer(
        kind="short_card",
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        hint="[0-9]",
        confirm=partial(_is_card_number, 13, 15),
        score=0.4,
        context="amex card carte credit debit diners karte tarjeta",
    ),
    Recognizer(
        kind="national_phone",
        pattern=(
            r"(?<![\w+-]|[0-9]\x20)(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}\b"
        ),
        hint="[0-9]{4}",
        confirm=bool,
        score=0.4,
        context="call fax mobile phone tel telefon teléfono téléphone",
    ),
    Recognizer(
        kind="routing_number",
        pattern=r"\b[0-9]{9}\b",
        hint="[0-9]{9}",
        confirm=_is_routing_number,
        score=0.3,
        context="aba bank routing wire",
    ),
)
RECOGNIZERS = CORE_RECOGNIZERS + EXTENDED_RECOGNIZERS


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id`` and the scored PII ``spans`` in its full, untruncated ``text``.

    Spans are ordered by recognizer, then by position. Spans of different kinds may overlap. Null or
    empty text has no spans. Rows are scanned independently, so null and duplicate ids are passed
    through, and empty input produces an empty result.
    """
    scan = partial(_scan_chunk, recognizers, min_score)
    return map_chunks(_texts(docs), scan, f"doc_id bigint, {_SPANS_SCHEMA}")


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Return ``doc_id`` and ``text``, redacting the spans that ``find_personal_data`` reports."""
    scan = partial(_scan_chunk, recognizers, min_score)
    scanned_df = map_chunks(
        _texts(docs), scan, f"doc_id bigint, text string, {_SPANS_SCHEMA}"
    )
    return scanned_df.select(
        "doc_id", redact(F.col("text"), F.col("spans")).alias("text")
    )


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), "text")


def _scan_chunk(
    recognizers: Sequence[Recognizer], min_score: float, docs: pa.RecordBatch
) -> Columns:
    spans: list[list[dict]] = [[] for _ in range(len(docs))]
    candidate_rows = _find_matching_rows(
        docs["text"], "|".join(rec.hint for rec in recognizers)
    )
    texts = docs["text"].take(candidate_rows)
    for recognizer in recognizers:
        for row in _find_matching_rows(texts, recognizer.hint):
            matches = recognizer.scan(texts[row].as_py())
            spans[candidate_rows[row]].extend(
                span for span in matches if span["score"] >= min_score
            )
    return {"doc_id": docs["doc_id"], "text": docs["text"], "spans": spans}


def _find_matching_rows(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_numpy()
