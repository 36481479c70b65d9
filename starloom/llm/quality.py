"""Select documents that resemble known high-quality ones, using importance resampling (DSIR).

Implements Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Two
bag-of-n-grams models are fitted over hashed unigrams and bigrams, one on the target documents and
one on the whole corpus. A document's log weight is its log-likelihood ratio under the two models.
The method assumes fixed-length texts, so the weights of longer texts are normalized to that length.
Adding Gumbel noise and taking the top k samples k documents without replacement, in proportion to
their weights.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asinh,
    col,
    count_if,
    desc,
    floor,
    lit,
    log,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from starloom.functions.names import quoted
from starloom.llm.ragged import Ragged, mark_run_starts
from starloom.llm.tasks import (
    Batches,
    select_id_and_text,
    map_batches,
    ship_package,
    slice_batches,
    stage,
)
from starloom.llm.words import SPACE, Words, hash128, rolling_hashes
from starloom.operators.numbering import number_rows

_IS_LETTER_OR_DIGIT = np.array(
    [byte > 127 or chr(byte).isalnum() for byte in range(256)]
)
# Replaces a word that repeats the previous one, so all such repetition maps to the same n-grams.
_REPEAT_MARKER = np.uint64(1)
# Pseudocount per bucket for smoothing the target model towards the raw model.
_PRIOR_PER_BUCKET = 1
# Number of n-grams in a text of typical length (128 tokens).
_TYPICAL_NGRAM_COUNT = 256
# Histogram bins per unit of asinh(log weight), used to count the labelled documents.
_THRESHOLD_RESOLUTION = 50
# Cost of dropping a good document, relative to keeping a bad one.
_FALSE_NEGATIVE_COST = 10


def hash_ngrams(texts: pa.Array, buckets: int) -> Ragged:
    """Return the hash buckets of each text's unigrams and bigrams.

    A token is a run of alphanumeric characters or a run of other symbols. The last token forms a
    bigram with the end of the text.
    """
    words = Words.split(texts)
    data = words.spaced.values
    is_start = mark_run_starts(_IS_LETTER_OR_DIGIT[data])
    is_start[1:] &= data[:-1] != SPACE
    starts = np.flatnonzero(is_start | (data == SPACE))
    tokens = Ragged(data, np.append(starts, len(data))).to_binary().dictionary_encode()
    offsets = np.searchsorted(starts, words.spaced.offsets[words.bounds])

    unigrams = hash128(tokens.dictionary)[0][tokens.indices.to_numpy()]
    word_bytes = words.spaced.to_binary()
    is_repeat = np.zeros(len(word_bytes) + 1, bool)
    is_repeat[1:-1] = pc.equal(word_bytes[1:], word_bytes[:-1]).to_numpy(
        zero_copy_only=False
    )
    is_repeat[words.bounds] = False
    unigrams[is_repeat[np.cumsum(data[starts] == SPACE) - 1]] = _REPEAT_MARKER
    last_indices = offsets[1:][np.diff(offsets) > 0] - 1
    bigrams = rolling_hashes(unigrams, 2)
    bigrams[last_indices] = rolling_hashes(unigrams[last_indices], 1)
    ngrams = np.column_stack([unigrams, bigrams]).ravel().astype(np.uint32)
    return Ragged(ngrams % np.uint32(buckets), 2 * offsets)


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log-probability ratios: log p(target) - log p(raw)."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls, texts: DataFrame, target_ids: pa.Array, buckets: int
    ) -> "ImportanceModel":
        """Fit the target and raw models in one pass. Each task emits at most one row per bucket."""

        def count_ngrams(batches: Batches) -> Batches:
            raw, target = np.zeros((2, buckets), np.int64)
            for batch in slice_batches(batches):
                ngrams = hash_ngrams(batch["text"], buckets)
                is_target = pc.is_in(batch["doc_id"], target_ids).to_numpy(
                    zero_copy_only=False
                )
                target_ngrams = ngrams.values[np.repeat(is_target, ngrams.lengths)]
                raw += np.bincount(ngrams.values, minlength=buckets)
                target += np.bincount(target_ngrams, minlength=buckets)
            bucket_ids = np.flatnonzero(raw)
            yield pa.record_batch(
                {
                    "bucket": bucket_ids,
                    "raw": raw[bucket_ids],
                    "target": target[bucket_ids],
                }
            )

        partial_counts = map_batches(
            texts, count_ngrams, "bucket long, raw long, target long"
        )
        bucket_ids, *totals = (
            partial_counts.groupBy("bucket").sum("raw", "target").toArrow().columns
        )
        raw, target = counts = np.zeros((2, buckets))
        counts[:, bucket_ids.to_numpy()] = [column.to_numpy() for column in totals]
        raw_probs = (raw + 1) / (raw.sum() + buckets)
        prior = _PRIOR_PER_BUCKET * buckets
        return cls(np.log((target / raw_probs + prior) / (target.sum() + prior)))

    def log_weight(self, text: Column) -> Column:
        """Return the log importance weight of a non-null text, or 0 if it has no tokens."""

        @arrow_udf("double")
        def log_weight(texts: pa.Array) -> pa.Array:
            weights = [np.zeros(0)]
            for batch in slice_batches([pa.record_batch({"text": texts})]):
                ngrams = hash_ngrams(batch["text"], len(self.log_ratios))
                total = Ragged(self.log_ratios[ngrams.values], ngrams.offsets).sums()
                weights.append(
                    total / np.maximum(ngrams.lengths / _TYPICAL_NGRAM_COUNT, 1)
                )
            return pa.array(np.concatenate(weights))

        return log_weight(text)


class QualitySample:
    """A sample of ``docs`` weighted towards documents resembling those labelled good.

    ``labels`` has the id column and ``quality`` (1 for good, 0 for bad). Rows with a null in either
    are ignored, and conflicting labels resolve to the lower one. The raw model is fitted on every
    document, and the target model on at most ``max_target_docs`` good ones, sampled by hash.

    ``size`` is the k of the Gumbel top-k. It defaults to the number of documents whose weight
    reaches the threshold that best separates the good labelled documents from the bad. If either
    class has no labels, the default selects every document.

    Null and blank texts have log weight 0. The noise is a hash of ``seed``, id and text, so the
    sample is deterministic across reruns and task retries. Duplicate rows tie, and all rows tied
    with the k-th are selected. Rows with a null id are treated as unlabelled.
    """

    def __init__(
        self,
        docs: DataFrame,
        labels: DataFrame,
        *,
        size: int | None = None,
        id_column: str = "doc_id",
        text_column: str = "text",
        buckets: int = 4096,
        max_target_docs: int = 200_000,
        seed: int = 0,
    ):
        ship_package(docs.sparkSession)
        self._rows = select_id_and_text(
            docs, id_column, text_column, struct("*").alias("row")
        )
        self._seed = seed
        deduped_labels = _deduplicate_labels(labels, id_column)
        positives = deduped_labels.where("good").orderBy(xxhash64("doc_id"), "doc_id")
        target_ids = (
            positives.limit(max_target_docs).toArrow()["doc_id"].combine_chunks()
        )
        self.model = ImportanceModel.fit(self._rows.drop("row"), target_ids, buckets)
        self._scores = stage(self._keyed().select("doc_id", "log_weight", "sample_key"))
        size = (
            _estimate_sample_size(self._scores, deduped_labels)
            if size is None
            else size
        )
        self._is_selected = col("sample_key") >= _kth_largest(
            self._scores, "sample_key", size
        )

    def scores(self) -> DataFrame:
        """Return ``doc_id``, ``log_weight``, ``sample_key`` and a ``kept`` flag for every row."""
        return self._scores.withColumn("kept", self._is_selected)

    def selected(self) -> DataFrame:
        """Return the selected rows unchanged. Weights are recomputed to avoid shuffling text."""
        return self._keyed().where(self._is_selected).select("row.*")

    def _keyed(self) -> DataFrame:
        random_bits = shiftrightunsigned(
            xxhash64(lit(self._seed), "doc_id", "text"), 12
        )
        gumbel = -log(-log((random_bits + 0.5) / 2.0**52))
        weighted = self._rows.withColumn(
            "log_weight", self.model.log_weight(col("text"))
        )
        return weighted.withColumn("sample_key", col("log_weight") + gumbel)


def _deduplicate_labels(labels: DataFrame, id_column: str) -> DataFrame:
    doc_id = col(quoted(id_column)).cast("bigint").alias("doc_id")
    valid_labels = labels.select(
        doc_id, (col("quality").cast("int") > 0).alias("good")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.min("good").alias("good"))


def _estimate_sample_size(scores: DataFrame, labels: DataFrame) -> int:
    """Estimate the sample size. Collects a log-scale histogram of at most a few thousand bins."""
    bin_id = floor(asinh("log_weight") * _THRESHOLD_RESOLUTION).alias("step")
    doc_counts = scores.groupBy("doc_id", bin_id).count().join(labels, "doc_id", "left")
    histogram = doc_counts.groupBy("step").agg(
        F.sum("count"), count_if("good"), count_if(~col("good"))
    )
    bins, counts, positives, negatives = (
        np.array(sorted(histogram.collect()), np.int64).reshape(-1, 4).T
    )
    if not (positives.any() and negatives.any()):
        return int(counts.sum())
    # Threshold i lies between edges i and i + 1. If several are optimal, use their midpoint.
    costs = np.append(0, np.cumsum(_FALSE_NEGATIVE_COST * positives - negatives))
    edges = np.array([-1e300, *np.sinh(bins / _THRESHOLD_RESOLUTION), 1e300])
    optimal = np.flatnonzero(costs == costs.min())
    return int(
        counts[edges[1:-1] >= (edges[optimal[0]] + edges[optimal[-1] + 1]) / 2].sum()
    )


def _kth_largest(df: DataFrame, column: str, k: int) -> float:
    if k <= 0:
        return float("inf")
    ranked = number_rows(df.select(column), [desc(column)], "place")
    rows = ranked.where(col("place") == k).collect()
    return rows[0][column] if rows else float("-inf")
