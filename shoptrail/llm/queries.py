"""Predefined corpus reports that take a Spark session and a directory of Parquet tables.

Each report applies one operator to a whole table and returns one narrow row per input row. Long
outputs are replaced by digests so that runs are easy to compare. Reports that train a model flag the
rows excluded from training as ``held_out``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from shoptrail.llm.bpe import ByteBpe, round_trip
from shoptrail.llm.decontamination import find_contamination
from shoptrail.llm.embeddings import find_near_duplicate_vectors
from shoptrail.llm.frames import read_table
from shoptrail.llm.language import fit_language_classifier, identify_languages
from shoptrail.llm.maxent import fit_language_model, score_texts
from shoptrail.llm.minhash import near_duplicate_groups
from shoptrail.llm.quality import QualityModel, fit_quality, score_quality
from shoptrail.llm.repeats import remove_repeats
from shoptrail.llm.secret_scan import find_secrets
from shoptrail.llm.warc import read_archives, write_archives
from shoptrail.storage.scratch import scratch_folder

_WITH_FOLD = ("doc_id", "held_out")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a maximum-entropy model trained on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, of=10)
    )
    model = fit_language_model(docs.where("NOT held_out"))
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    scores = score_texts(docs, model, _WITH_FOLD)
    return scores.select(
        *_WITH_FOLD, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    return round_trip(read_table(spark, data_dir, "documents"), ByteBpe()).select(
        "doc_id", *token_digests()
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the web pages to WARC archives and read back each page's record."""
    archive_dir = scratch_folder(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans; ``base_sha256`` covers only known-pattern matches."""

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    kinds = ("assign", "access", "hex")
    return find_secrets(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        "sha2("
        + format_spans_sql("filter(secrets, s -> s.kind != 'random')")
        + ", 256) AS base_sha256",
        format_spans_sql("secrets") + " AS spans",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words match benchmark items, and which items they match."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"), benchmark_items(spark, data_dir)
    )
    item_ids = expr("sort_array(array_distinct(array_compact(matches.item_id)))")
    return contamination.withColumn("items", item_ids).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, of=3)
    )
    scores = score_quality(docs, quality_model(spark, data_dir), _WITH_FOLD)
    return scores.selectExpr(*_WITH_FOLD, "score", "int(score >= 0.5) AS predicted")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of words in repeated passages and a digest of the remaining text."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents"))
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate group and the audited recall of the search."""
    vectors, recall = find_near_duplicate_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
    )
    return vectors.withColumn("audited_recall", lit(round(recall, 4)))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents and flag the one to keep in each group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with a classifier trained on 75% of the corpus."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    return identify_languages(
        docs, fit_language_classifier(docs.where("NOT held_out")), _WITH_FOLD
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit a quality model on the documents in ``data_dir``, holding out one third of the labels."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~_in_fold(1, of=3))
    return fit_quality(read_table(spark, data_dir, "documents"), labels)


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items used to check documents for contamination."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def token_digests() -> list[Column]:
    """Return ``n_tokens`` and SHA-256 columns for the token ids and decoded text of a BPE round trip."""
    return [
        col("n_tokens"),
        expr(
            "sha2(array_join(cast(token_ids AS array<string>), ','), 256) AS ids_sha256"
        ),
        expr("sha2(decoded, 256) AS decoded_sha256"),
    ]


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a document hashes to ``fold`` among ``of`` folds; false for a null id."""
    return expr(f"crc32(string(doc_id)) % {of} <=> {fold}")
