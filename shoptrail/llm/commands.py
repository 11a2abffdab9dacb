"""Corpus operators exposed as Parquet-to-Parquet jobs.

Each function's parameters become its CLI options, and the returned DataFrame is written as output.
Document cleaning jobs preserve their input columns so that they can be chained.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm import bpe
from shoptrail.llm.decontamination import drop_contaminated, longest_matches
from shoptrail.llm.embeddings import find_near_duplicate_vectors
from shoptrail.llm.language import fit_language_classifier, identify_languages
from shoptrail.llm.maxent import fit_language_model, score_texts
from shoptrail.llm.minhash import MinHash, drop_near_duplicates
from shoptrail.llm.quality import drop_low_quality, fit_quality
from shoptrail.llm.repeats import remove_repeats
from shoptrail.llm.secret_scan import redact_secrets
from shoptrail.llm.warc import read_archives, write_archives

logger = logging.getLogger(__name__)


def filter_quality(
    docs: DataFrame, labels: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels."""
    return drop_low_quality(docs, fit_quality(docs, labels), min_score)


def deduplicate(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 75
) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping one per cluster."""
    return drop_near_duplicates(docs, MinHash(shingle_words, min_percent))


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop documents contaminated with benchmark text."""
    return drop_contaminated(docs, benchmark, window, min_percent)


def redact(
    docs: DataFrame, marker: str = "[REDACTED]", false_discovery_rate: float = 0.01
) -> DataFrame:
    """Replace the credentials in each document with a marker."""
    return redact_secrets(docs, marker, false_discovery_rate)


def cut_repeats(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """Remove duplicate passages from the texts and record their positions."""
    return remove_repeats(docs, min_words, docs.columns)


def label_languages(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """Add each document's language using a classifier trained on examples with ``text`` and ``lang``."""
    return identify_languages(docs, fit_language_classifier(examples), docs.columns)


def score(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """Score each document's likelihood under a language model trained on the examples."""
    return score_texts(docs, fit_language_model(examples))


def trace_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find each benchmark item's longest verbatim match in the documents."""
    return longest_matches(docs, benchmark)


def group_vectors(embeddings: DataFrame, min_cosine: float = 0.95) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity."""
    clusters_df, recall = find_near_duplicate_vectors(embeddings, min_cosine)
    logger.info("The audit found a recall of %.4f", recall)
    return clusters_df


def encode(docs: DataFrame, tokenizer: str = "") -> DataFrame:
    """Encode texts as token ids, using the tokenizer in ``$TOKENIZER_DIR`` by default."""
    return bpe.encode(docs, bpe.ByteBpe(tokenizer))


def decode(tokens: DataFrame, tokenizer: str = "") -> DataFrame:
    """Decode token ids back to text."""
    return bpe.decode(tokens, bpe.ByteBpe(tokenizer))


def archive(pages: DataFrame, folder: str, min_revisit_bytes: int = 1000) -> None:
    """Write web pages to WARC archives in a new folder."""
    logger.info("Wrote %d records", write_archives(pages, folder, min_revisit_bytes))


def unpack(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from the WARC archives under a folder."""
    return read_archives(spark, folder)


COMMANDS = (
    filter_quality,
    deduplicate,
    decontaminate,
    redact,
    cut_repeats,
    label_languages,
    score,
    trace_benchmark,
    group_vectors,
    encode,
    decode,
    archive,
    unpack,
)
