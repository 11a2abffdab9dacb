"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize documents.

Each stage takes the Spark session, the previous stage's output and the directory of Parquet tables.
All stages except the last preserve their input columns, regardless of name. Every stage accepts
missing or duplicate ids, processes texts without truncation and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm.bpe import ByteBpe, round_trip
from shoptrail.llm.decontamination import drop_contaminated
from shoptrail.llm.frames import read_table
from shoptrail.llm.minhash import drop_near_duplicates
from shoptrail.llm.quality import drop_low_quality
from shoptrail.llm.queries import benchmark_items, quality_model, token_digests
from shoptrail.llm.secret_scan import redact_secrets
from shoptrail.storage.scratch import materialize, release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty documents and those scored below 0.5 by a model trained on the labelled data in ``sf_dir``."""
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark; keep empty documents."""
    return drop_contaminated(docs, benchmark_items(spark, sf_dir))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` for redacted texts. No rows are dropped."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and the decoded text. Empty text has no tokens."""
    return round_trip(docs, ByteBpe()).select("doc_id", *token_digests(), "token_ids")


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (name, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        if stage_index:
            release(previous_docs)
    return docs
