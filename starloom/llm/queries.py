"""Predefined queries for every corpus operator, each a function of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``embeddings`` and ``pages``.
Long outputs are reported as digests so that runs are easy to compare. The vocabulary is loaded from
the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    transform,
)

from starloom.llm.bpe import encode_documents
from starloom.llm.exact_dedup import find_exact_duplicates
from starloom.llm.lm_scoring import LanguageScorer
from starloom.llm.neighbours import NeighbourIndex
from starloom.llm.packing import pack_documents
from starloom.llm.quality import QualitySample
from starloom.llm.secret_samples import build_training_samples
from starloom.llm.secrets import CANDIDATE_RULE, RULES, SecretModel, scan_secrets
from starloom.llm.simhash import find_near_duplicates
from starloom.llm.substrings import remove_repeated_passages

VOCABULARY_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_path() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{VOCABULARY_FILE}"


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether quality resampling selects it."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return QualitySample(docs, labels).scores()


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate cluster."""
    clusters = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbours for each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return NeighbourIndex(vectors).search(vectors.where("vec_id % 50 = 0"), k=5)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    ids = array_join(col("token_ids").cast("array<string>"), ",")
    return encode_documents(docs, vocabulary_path(), round_trip=True).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return pack_with_checksums(read_table(spark, data_dir, "documents")).drop("tokens")


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` and add the CRC-32 of each piece's token ids."""
    pieces = pack_documents(docs, vocabulary_path(), end_token=END_OF_DOCUMENT)
    other_columns = ["doc_tokens", "sequence_id", "offset", "cost", "tokens"]
    return pieces.select(
        "doc_id", "start", "length", crc32("tokens").alias("ids_crc32"), *other_columns
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on an 80% split."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    scorer = LanguageScorer(docs.where(~is_held_out), vocabulary_path())
    return scorer.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(scorer.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word passages; return word counts and a digest of the remaining text."""
    deduped = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = sha2("text", 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, counts and a digest of rule matches."""
    docs = read_table(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    kinds = [rule.kind for rule in RULES]
    model = SecretModel.fit(build_training_samples(docs))
    return scan_secrets(docs, model, whole_matches=True).select(
        "doc_id",
        *map(count_spans, kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(CANDIDATE_RULE.kind),
    )
