"""Score documents with a causal self-attention model trained on the corpus itself.

Each text is ASCII-lowercased, split into words and terminated with an end-of-text token. The
`AttentionModel` reads the words' subword ids. A word-level unigram model provides a baseline.

Both models train on every token of every training document. Gradient descent runs in rounds: each
task trains a copy of the current model on one bounded-size shard, and the updates are averaged.
"""

import math
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    xxhash64,
)

from starloom.llm.attention import Architecture, AttentionModel
from starloom.llm.bpe import ENCODING_SLICE_BYTES, Tokenizer, load_tokenizer
from starloom.llm.ragged import Ragged, to_contiguous_array
from starloom.llm.tasks import (
    Batches,
    select_id_and_text,
    map_batches,
    slice_batches,
    stage,
)
from starloom.llm.words import Words
from starloom.operators.lookup import lookup_join

# Words are stored with a leading space, so the empty word is free to mark the end of a text.
_END_OF_TEXT = b""
# A task aggregates and flushes its word counts once it has buffered more than this many.
_MAX_BUFFERED_COUNTS = 1_000_000
# Number of values per row when shuffling a shard's parameter updates.
_BLOCK_SIZE = 512

_SCORED_SCHEMA = "doc_id long, n_tokens long, score double, n_known long, log_counts double, rare array<binary>"


@dataclass(frozen=True)
class TrainingSchedule:
    """Gradient descent settings: ``epochs`` passes over the corpus, each split into ``rounds``.

    Each task trains on about ``shard_tokens`` words in at most ``steps`` steps. The learning rate
    decays from ``rate`` to ``rate / 20``.
    """

    epochs: int = 1
    rounds: int = 4
    shard_tokens: int = 1_000_000
    steps: int = 400
    rate: float = 0.02


class LanguageScorer:
    """Scores text with an attention model and a unigram baseline trained on all rows of ``docs``.

    Null and blank texts contain only the end-of-text token. Duplicate rows all contribute to the
    word counts but are deduplicated for gradient descent. Counts for up to ``frequent_words`` of
    the most common words are broadcast and the rest are joined, which affects only performance.
    Without any training text, both models are uniform.
    """

    def __init__(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        architecture: Architecture = Architecture(),
        schedule: TrainingSchedule = TrainingSchedule(),
        frequent_words: int = 1 << 18,
    ):
        self._columns = id_column, text_column
        self._tokenizer = load_tokenizer(docs.sparkSession, tokenizer_path)
        texts = select_id_and_text(docs, id_column, text_column)
        partial_counts = map_batches(
            texts.select("text"), _count_words, "word binary, count long"
        )
        self._counts = stage(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        totals = self._counts.agg(coalesce(F.sum("count"), lit(0)), count("*"))
        self.train_tokens, self._distinct_tokens = totals.first()
        sc = docs.sparkSession.sparkContext
        self._frequent = sc.broadcast(self._most_frequent(frequent_words))

        self.model = AttentionModel(
            _count_subwords(self._counts, self._tokenizer), architecture
        )
        num_shards = self.train_tokens // (schedule.rounds * schedule.shard_tokens) + 1
        _train(self.model, texts, self._tokenizer, self._frequent, num_shards, schedule)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score every row of ``docs``, including duplicates. Return its original ``doc_id`` and:

        - ``n_tokens``: the number of words, plus one for the end-of-text token.
        - ``n_known``: how many of those tokens occur in the training data.
        - ``base_score``: the log10 probability under the unigram model, with add-0.5 smoothing.
        - ``score``: the log10 probability under the attention model.
        """
        tokenizer = self._tokenizer
        top_words = self._frequent
        model = docs.sparkSession.sparkContext.broadcast(self.model)

        def score_batches(batches: Batches) -> Batches:
            for batch in slice_batches(batches, size=ENCODING_SLICE_BYTES):
                yield _score_batch(batch, tokenizer.value, model.value, top_words.value)

        scored = map_batches(
            select_id_and_text(docs, *self._columns), score_batches, _SCORED_SCHEMA
        )
        scored = stage(scored.withColumn("row", monotonically_increasing_id()))
        rare_words = scored.select("row", explode("rare").alias("word"))
        known_by_row = lookup_join(rare_words, self._counts, ["word"], "inner").groupBy(
            "row"
        )
        sum_logs = F.sum(log10(col("count") + 0.5))
        rare_stats = known_by_row.agg(
            count("*").alias("more_known"), sum_logs.alias("more_logs")
        )
        log_total = math.log10(self.train_tokens + 0.5 * (self._distinct_tokens + 1))
        base_score = col("log_counts") + col("more_logs") - col("n_tokens") * log_total
        num_unknown = col("n_tokens") - col("n_known")
        return (
            scored.join(rare_stats, "row", "left")
            .fillna(0, ["more_known", "more_logs"])
            .withColumn("n_known", col("n_known") + col("more_known"))
            .withColumn("base_score", base_score + num_unknown * math.log10(0.5))
            .select("doc_id", "n_tokens", "n_known", "base_score", "score")
        )

    def _most_frequent(self, limit: int) -> pa.Table:
        """Return up to ``limit`` of the most frequent words with their counts and subword ids.

        The minimum count for inclusion is a power of two.
        """
        count_bucket = floor(log2("count")).alias("size")
        min_bucket, total_words = math.inf, 0
        for bucket, size in sorted(
            self._counts.groupBy(count_bucket).count().collect(), reverse=True
        ):
            if (total_words := total_words + size) <= limit:
                min_bucket = bucket
        top_words = (
            self._counts.where(count_bucket >= min_bucket).toArrow().combine_chunks()
        )
        ids = self._tokenizer.value.encode(top_words["word"])
        return top_words.append_column("ids", ids.to_binary())


def _split_lowercase_words(batch: pa.RecordBatch) -> Words:
    return Words.split(pc.ascii_lower(batch["text"]))


def _count_words(batches: Batches) -> Batches:
    def merge_counts(tables: list[pa.Table]) -> Batches:
        grouped = pa.concat_tables(tables).group_by("word", use_threads=False)
        return (
            grouped.aggregate([("count", "sum")])
            .rename_columns(["word", "count"])
            .to_batches()
        )

    buffer = []
    for batch in slice_batches(batches, size=ENCODING_SLICE_BYTES):
        vocabulary, indices = _split_lowercase_words(batch).distinct()
        words = pa.concat_arrays([vocabulary, pa.array([_END_OF_TEXT])])
        counts = np.append(np.bincount(indices.values), len(batch))
        buffer.append(pa.table({"word": words, "count": counts}))
        if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _count_subwords(word_counts: DataFrame, tokenizer: Broadcast) -> np.ndarray:
    """Return counts indexed by subword id, with the end-of-text count last."""
    end_of_text_id = tokenizer.value.vocabulary_size

    def count_partition(batches: Batches) -> Batches:
        totals = np.zeros(end_of_text_id + 1, np.int64)
        for batch in batches:
            ids = tokenizer.value.encode(batch["word"])
            counts = batch["count"].to_numpy()
            np.add.at(totals, ids.values, np.repeat(counts, ids.lengths))
            totals[end_of_text_id] += counts[ids.lengths == 0].sum()
        yield pa.record_batch(
            {"index": np.flatnonzero(totals), "value": totals[totals > 0]}
        )

    partial_counts = map_batches(word_counts, count_partition, "index long, value long")
    return _collect_dense_array(
        partial_counts.groupBy("index").sum("value"), end_of_text_id + 1
    )


def _train(
    model: AttentionModel,
    texts: DataFrame,
    tokenizer: Broadcast,
    top_words: Broadcast,
    num_shards: int,
    schedule: TrainingSchedule,
) -> None:
    """Train ``model`` in place. Hash sharding makes it independent of the input partitioning."""
    rates = np.linspace(
        schedule.rate, schedule.rate / 20, schedule.epochs * schedule.rounds + 1
    )
    for global_round, rate_range in enumerate(zip(rates, rates[1:])):
        epoch, round_index = divmod(global_round, schedule.rounds)
        hashed_docs = texts.withColumn("place", xxhash64(lit(epoch), "doc_id", "text"))
        bucket = pmod("place", lit(schedule.rounds * num_shards))
        round_docs = hashed_docs.where(
            bucket % schedule.rounds == round_index
        ).distinct()
        # Partition by shard id, since hashing would give some tasks several shards and others none.
        round_docs = round_docs.withColumn(
            "shard", floor(bucket / schedule.rounds).cast("int")
        )
        round_docs = round_docs.repartitionById(num_shards, "shard")
        updates = _compute_shard_updates(
            round_docs, model, tokenizer, top_words, rate_range, schedule.steps
        )
        model.parameters += _sum_blocks(updates, len(model.parameters)) / num_shards


def _compute_shard_updates(
    docs: DataFrame,
    model: AttentionModel,
    tokenizer: Broadcast,
    top_words: Broadcast,
    rates: tuple,
    steps: int,
) -> DataFrame:
    """Train on each shard and return its parameter deltas in `_split_into_blocks` format."""

    def train_shard(shard: pa.Table) -> pa.Table:
        windows = []
        for batch in slice_batches(
            shard.sort_by("place").to_batches(), size=ENCODING_SLICE_BYTES
        ):
            vocabulary, indices = _split_lowercase_words(batch).distinct()
            cached = _lookup_frequent_words(vocabulary, top_words.value)
            windows.append(
                model.windows(
                    _encode_subwords(vocabulary, indices, cached, tokenizer.value)
                )
            )
        replica = deepcopy(model)
        replica.descend(
            np.random.default_rng(0).permutation(np.concatenate(windows)), rates, steps
        )
        return _split_into_blocks(replica.parameters - model.parameters)

    return docs.groupBy("shard").applyInArrow(
        train_shard, "start long, values array<float>"
    )


def _split_into_blocks(array: np.ndarray) -> pa.Table:
    """Split an array into rows of consecutive ``values``, each with its ``start`` offset."""
    starts = np.arange(0, len(array), _BLOCK_SIZE)
    blocks = Ragged(array, np.append(starts, len(array)))
    return pa.table({"start": starts, "values": blocks.to_lists()})


def _sum_blocks(blocks: DataFrame, size: int) -> np.ndarray:
    """Sum fixed-size arrays in `_split_into_blocks` format, exploding blocks after the shuffle."""
    exploded = blocks.repartition("start").select("start", posexplode("values"))
    totals = exploded.groupBy("start", "pos").agg(F.sum("col").alias("total"))
    return _collect_dense_array(
        totals.selectExpr("start + pos AS index", "total"), size
    )


def _collect_dense_array(indexed_sums: DataFrame, size: int) -> np.ndarray:
    """Collect (index, sum) rows into a dense array of length ``size``."""
    indices, sums = stage(indexed_sums).toArrow().columns
    totals = np.zeros(size)
    totals[indices.to_numpy()] = sums.to_numpy()
    return totals


def _lookup_frequent_words(vocabulary: pa.Array, top_words: pa.Table) -> pa.Table:
    """Return the ``count`` and ``ids`` of each word, or nulls if it is not in ``top_words``."""
    return top_words.select(["count", "ids"]).take(
        pc.index_in(vocabulary, top_words["word"])
    )


def _encode_subwords(
    vocabulary: pa.Array, indices: Ragged, cached: pa.Table, tokenizer: Tokenizer
) -> Ragged:
    """Return each text's subword ids plus the end-of-text id, tokenizing only uncached words."""
    ids_by_word = to_contiguous_array(cached["ids"])
    missing_ids = tokenizer.encode(vocabulary.filter(ids_by_word.is_null())).to_binary()
    ids_by_word = pc.replace_with_mask(ids_by_word, ids_by_word.is_null(), missing_ids)
    ids = Ragged.from_binary(ids_by_word.take(indices.values), np.int32).merge_rows(
        indices.offsets
    )
    return ids.append_to_rows(tokenizer.vocabulary_size)


def _score_batch(
    batch: pa.RecordBatch,
    tokenizer: Tokenizer,
    model: AttentionModel,
    top_words: pa.Table,
) -> pa.RecordBatch:
    vocabulary, indices = _split_lowercase_words(batch).distinct()
    tokens = indices.append_to_rows(len(vocabulary))
    vocabulary = pa.concat_arrays([vocabulary, pa.array([_END_OF_TEXT])])
    cached = _lookup_frequent_words(vocabulary, top_words)
    counts = cached["count"].fill_null(0).to_numpy()
    score = model.log_probabilities(
        _encode_subwords(vocabulary, indices, cached, tokenizer)
    ).sums()

    is_frequent = counts[tokens.values] > 0
    known = tokens.where(is_frequent)
    rare = tokens.where(~is_frequent)
    rare_words = vocabulary.take(rare.values)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": tokens.lengths,
            "score": score / math.log(10),
            "n_known": known.lengths,
            "log_counts": Ragged(
                np.log10(counts + 0.5)[known.values], known.offsets
            ).sums(),
            "rare": pa.ListArray.from_arrays(
                pa.array(rare.offsets, pa.int32()), rare_words
            ),
        }
    )
