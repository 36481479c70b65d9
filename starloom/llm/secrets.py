"""Detect passwords, keys and tokens in text, entirely in the JVM and without a shuffle.

Regex rules match secrets in known formats. In addition, every long run of key characters is scored
by two first-order character Markov models, one for random strings and one for ordinary
identifiers, and is reported if the log-likelihood ratio favours the random model. Both models are
fitted on labelled samples. Offsets are zero-based code point positions with exclusive ends.
"""

import math
import string
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    explode,
    get,
    greatest,
    isnotnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from starloom.functions.names import quoted
from starloom.llm.tasks import text_or_empty


@dataclass(frozen=True)
class Rule:
    """A regex rule that matches the prefix ``lead`` followed by ``secret``.

    Leftmost matches are found first, then those with a secret shorter than ``least_length`` are
    discarded.
    """

    kind: str
    secret: str
    lead: str = ""
    least_length: int = 1

    @property
    def pattern(self) -> str:
        return f"{self.lead}({self.secret})"


RULES = (
    Rule(
        "assign",
        "[A-Za-z0-9+/_.=-]+",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        least_length=12,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
)
# Matches the candidates to score. Those classified as random are reported with this rule's kind.
CANDIDATE_RULE = Rule("random", "[A-Za-z0-9+/_-]{16,}")

# Marks the start of a string and replaces any character outside the classes below.
_BOUNDARY_CHAR = " "
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
    _BOUNDARY_CHAR,
)
_ALPHABET = "".join(_CHAR_CLASSES)
# Interpolation weight of the character-class estimate against the per-character estimate.
_CLASS_WEIGHT = 0.25
_ASCII_SIZE = 128
_SCAN_BLOCK = 256


@dataclass(frozen=True)
class SecretModel:
    """Stores log P(b | a, random) - log P(b | a, ordinary) for each key-character bigram ``ab``."""

    log_ratios: Mapping[str, float]

    @classmethod
    def fit(cls, samples: DataFrame) -> "SecretModel":
        """Fit the model by counting character bigrams in ``sample`` per ``is_random`` label.

        Rows with a null are ignored. A label with no samples gets a uniform distribution over
        character classes. Fewer than 9,000 counts are collected to the driver for any input size.
        """
        unknown_char_pattern = f"[^{_ALPHABET.replace('-', '')}-]"
        padded = concat(
            lit(_BOUNDARY_CHAR),
            regexp_replace("sample", unknown_char_pattern, _BOUNDARY_CHAR),
        )
        bigrams = explode(regexp_extract_all(padded, lit("(?=(..))"))).alias("pair")
        counts_df = (
            samples.select("is_random", bigrams)
            .dropna()
            .groupBy("is_random", "pair")
            .count()
        )
        counts = {True: Counter(), False: Counter()}
        for is_random, bigram, count in counts_df.collect():
            counts[bool(is_random)][bigram] = count
        random_probs = _estimate_transition_probabilities(counts[True])
        ordinary_probs = _estimate_transition_probabilities(counts[False])
        ratios = {
            bigram: math.log(random_probs[bigram] / ordinary_probs[bigram])
            for bigram in random_probs
        }
        # Cap self-transitions at 0, or a first-order chain would score a long run of one character
        # as random.
        return cls(ratios | {a + a: min(ratios[a + a], 0) for a in _ALPHABET})

    def log_ratio(self, candidate: Column) -> Column:
        """Return the log-likelihood ratio of a string of key characters; positive means random."""
        bigrams = (
            chr(a) + chr(b) for a in range(_ASCII_SIZE) for b in range(_ASCII_SIZE)
        )
        ratios_csv = ",".join(
            f"{self.log_ratios.get(bigram, 0):.5g}" for bigram in bigrams
        )

        def sum_log_ratios(lookup_table: Column) -> Column:
            return aggregate(
                transform(split(candidate, ""), lambda character: F.ascii(character)),
                struct(lit(ord(_BOUNDARY_CHAR)).alias("last"), lit(0.0).alias("total")),
                lambda acc, code: struct(
                    code.alias("last"),
                    (
                        acc.total + get(lookup_table, acc.last * _ASCII_SIZE + code)
                    ).alias("total"),
                ),
                lambda acc: acc.total,
            )

        return _evaluate_once(
            split(lit(ratios_csv), ",").cast("array<double>"), sum_log_ratios
        )


def find_secret_spans(
    text: Column,
    model: SecretModel,
    threshold: float = 8.0,
    *,
    whole_matches: bool = False,
) -> Column:
    """Return the ``kind``, ``start`` and ``end`` of each secret in a non-null text.

    Spans are sorted by start, then by kind in `RULES` order. Spans of different kinds may overlap.
    A candidate whose log-likelihood ratio exceeds ``threshold`` is reported as ``random`` unless a
    rule matched the identical span. A rule's span covers only the secret; with ``whole_matches`` it
    also includes the prefix, such as ``token = "``.
    """
    spans_per_rule = [
        _find_rule_spans(text, rule, rank, whole=whole_matches)
        for rank, rule in enumerate(RULES)
    ]
    random_spans = _find_rule_spans(
        text,
        CANDIDATE_RULE,
        len(RULES),
        lambda candidate: model.log_ratio(candidate) > threshold,
    )
    kinds = lit([rule.kind for rule in (*RULES, CANDIDATE_RULE)])

    def add_random_spans(rule_spans: Column) -> Column:
        already_matched = transform(
            rule_spans, lambda span: _make_span(span.start, len(RULES), span.end)
        )
        return sort_array(
            concat(rule_spans, array_except(random_spans, already_matched))
        )

    return transform(
        _evaluate_once(concat(*spans_per_rule), add_random_spans),
        lambda span: struct(
            kinds[span.rank].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    *,
    threshold: float = 8.0,
    whole_matches: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the unchanged ``doc_id`` and the secret ``spans`` of every row, including duplicates.

    Null and empty texts have no spans. See `find_secret_spans`.
    """
    spans = find_secret_spans(
        text_or_empty(text_column), model, threshold, whole_matches=whole_matches
    )
    return docs.select(col(quoted(id_column)).alias("doc_id"), spans.alias("spans"))


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    *,
    threshold: float = 8.0,
    mask: str = "<SECRET>",
    text_column: str = "text",
) -> DataFrame:
    """Replace secrets with ``mask``, preserving all rows and columns of ``docs``.

    Overlapping or adjacent spans get a single mask. Texts without secrets, including nulls, are
    left unchanged.
    """
    text = col(quoted(text_column))

    def redact_spans(spans: Column) -> Column:
        def build_segment(span: Column, prev_end: Column) -> Column:
            gap = substring(
                text, prev_end + 1, coalesce(span.start, F.length(text)) - prev_end
            )
            is_run_start = (span.start > prev_end) | (prev_end == 0)
            return when(span.isNull(), gap).when(is_run_start, concat(gap, lit(mask)))

        segments = zip_with(spans, _scan(spans.end, greatest), build_segment)
        return when(size(spans) > 0, array_join(segments, "")).otherwise(text)

    spans = find_secret_spans(text_or_empty(text_column), model, threshold)
    return docs.withColumn(text_column, _evaluate_once(spans, redact_spans))


def _estimate_transition_probabilities(counts: Counter) -> dict[str, float]:
    """Estimate P(b | a), smoothed towards the transition probability of their character classes."""
    probabilities = {}
    for prev_class in _CHAR_CLASSES:
        class_counts = {
            next_class: 1 + sum(counts[a + b] for a in prev_class for b in next_class)
            for next_class in _CHAR_CLASSES
        }
        class_total = sum(class_counts.values())
        priors = {
            b: class_counts[next_class] / class_total / len(next_class)
            for next_class in _CHAR_CLASSES
            for b in next_class
        }
        for a in prev_class:
            char_total = sum(counts[a + b] for b in _ALPHABET)
            for b, prior in priors.items():
                char_prob = (counts[a + b] + len(_ALPHABET) * prior) / (
                    char_total + len(_ALPHABET)
                )
                probabilities[a + b] = (
                    1 - _CLASS_WEIGHT
                ) * char_prob + _CLASS_WEIGHT * prior
    return probabilities


def _find_rule_spans(
    text: Column,
    rule: Rule,
    rank: int,
    predicate: Callable[[Column], Column] = isnotnull,
    whole: bool = False,
) -> Column:
    """Return the spans that match ``rule`` and whose secret satisfies ``predicate``.

    Spark does not report match offsets, so they are derived from cumulative match and gap lengths.
    """
    pattern = lit(rule.pattern)

    def locate_spans(secrets: Column) -> Column:
        matches = regexp_extract_all(text, pattern, 0)
        segment_lengths = zip_with(
            split(text, rule.pattern),
            matches,
            lambda gap, match: F.length(gap) + coalesce(F.length(match), lit(0)),
        )
        span_lengths = zip_with(
            secrets,
            matches if whole else secrets,
            lambda secret, span_text: when(is_valid(secret), F.length(span_text)),
        )
        spans = zip_with(
            span_lengths,
            F.slice(_scan(segment_lengths, lambda a, b: a + b), 2, size(secrets)),
            lambda length, end: when(
                length.isNotNull(), _make_span(end - length, rank, end)
            ),
        )
        return when(exists(secrets, is_valid), array_compact(spans)).otherwise(array())

    def is_valid(secret: Column) -> Column:
        return (F.length(secret) >= rule.least_length) & predicate(secret)

    return _evaluate_once(regexp_extract_all(text, pattern, 1), locate_spans)


def _make_span(start: Column, rank: int, end: Column) -> Column:
    return struct(start.alias("start"), lit(rank).alias("rank"), end.alias("end"))


def _scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan: 0 followed by the running aggregates of ``numbers``.

    Values are processed in blocks because each append copies the array.
    """

    def scan_block(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            array(initial).cast("array<int>"),
            lambda acc, value: array_append(acc, combine(element_at(acc, -1), value)),
        )

    def scan_in_blocks(values: Column) -> Column:
        block_starts = sequence(lit(1), size(values) + 1, lit(_SCAN_BLOCK))
        return aggregate(
            transform(block_starts, lambda start: F.slice(values, start, _SCAN_BLOCK)),
            array(lit(0)).cast("array<int>"),
            lambda acc, block: concat(
                acc, F.slice(scan_block(block, element_at(acc, -1)), 2, _SCAN_BLOCK)
            ),
        )

    return _evaluate_once(numbers, scan_in_blocks)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]
