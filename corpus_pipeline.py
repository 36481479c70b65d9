"""Turn a raw corpus into packed training sequences.

Each stage takes ``(spark, docs, data_dir)``, where ``data_dir`` contains the ``documents`` and
``labels`` tables, and processes the previous stage's full output. All stages except the last
return documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from starloom.llm.exact_dedup import drop_exact_duplicates
from starloom.llm.quality import QualitySample
from starloom.llm.queries import pack_with_checksums, read_table
from starloom.llm.secret_samples import build_training_samples
from starloom.llm.secrets import SecretModel, redact_secrets
from starloom.llm.simhash import drop_near_duplicates
from starloom.llm.tasks import stage


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter documents by quality using importance resampling."""
    return QualitySample(docs, read_table(spark, data_dir, "labels")).selected()


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the first of each group."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove near-duplicates with SimHash, keeping the first document of each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact secrets in every document and recompute ``n_chars`` where the text changed."""
    model = SecretModel.fit(build_training_samples(docs))
    redacted_df = redact_secrets(docs.select("text", struct("*").alias("row")), model)
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    row = when(col("text") != col("row.text"), updated_row).otherwise(col("row"))
    return redacted_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 2,048 tokens."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each result as Parquet in the shared directory."""
    docs = read_table(spark, data_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, data_dir))
    return docs
