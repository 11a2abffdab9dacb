"""DataFrame helpers for applying vectorized functions to documents and keying them by content hash."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    sha2,
    struct,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.llm.arrays import run_start_mask, run_bounds
from shoptrail.llm.texts import Texts
from shoptrail.session import core_count
from shoptrail.storage.files import Location

Columns = Mapping[str, np.ndarray | pa.Array | list]

ID_ONLY = ("doc_id",)

# Limit the text a task processes at once, since intermediate arrays take about 30 times its size.
CHUNK_BYTES = 2 << 20

_SMALL_TABLE_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return read_and_repartition(spark, f"{data_dir}/{name}.parquet")


def read_and_repartition(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, repartitioning it only if it is small and has fewer files than cores."""
    df = spark.read.parquet(path)
    num_cores = core_count(spark)
    is_small = (
        len(df.inputFiles()) < num_cores
        and Location(spark, path).size() < _SMALL_TABLE_BYTES
    )
    return df.repartition(num_cores) if is_small else df


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_hash_key() -> Column:
    """Return a 128-bit hash of the text, for use as a join key independent of the document id."""
    return unhex(substring(sha2(text(), 256), 1, 32)).alias("key")


def carried(keep: Sequence[str]) -> Column:
    """Pack passthrough columns into a ``carried`` struct to avoid name clashes with intermediate columns."""
    return struct(*(col("`" + name.replace("`", "``") + "`") for name in keep)).alias(
        "carried"
    )


def unpack_passthrough(df: DataFrame, **results: Column | str) -> DataFrame:
    """Select the :func:`carried` columns, then ``results``, which replace same-named columns."""
    names = [
        name
        for name in df.schema["carried"].dataType.names
        if name.lower() not in results
    ]
    return df.select(
        *(col("carried")[name].alias(name) for name in names),
        *(
            (expr(value) if isinstance(value, str) else value).alias(name)
            for name, value in results.items()
        ),
    )


def join_to_representative(docs: DataFrame, representatives: DataFrame) -> DataFrame:
    """Join each per-text row to its representative document on ``key`` and ``doc_id``.

    Both inputs need both columns. Other copies of a text do not match and, because their ids differ,
    are not all shuffled to the same task.
    """
    renamed = representatives.withColumnsRenamed(
        {"key": "wanted_key", "doc_id": "wanted_id"}
    )
    join_condition = expr("key = wanted_key AND doc_id <=> wanted_id")
    return docs.join(renamed, join_condition).drop("wanted_key", "wanted_id")


def iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield chunks with about ``chunk_bytes`` of ``text``. Rows are never split, so long ones can exceed it."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
        for first, last in zip(
            *run_bounds(run_start_mask(np.cumsum(sizes, dtype=np.int64) // chunk_bytes))
        ):
            yield batch[first : last + 1]


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df`` (see :func:`iter_chunks`) and return the resulting rows."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_bytes):
            yield pa.RecordBatch.from_pydict(func(chunk), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterator[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over rows, passing column values positionally. Requires a ``text`` column."""
    names = StructType.fromDDL(schema).names

    def process_chunk(chunk: pa.RecordBatch) -> Columns:
        input_rows = zip(*(column.to_pylist() for column in chunk.columns))
        output_rows = [row for values in input_rows for row in func(*values)]
        return {name: [row[i] for row in output_rows] for i, name in enumerate(names)}

    return map_chunks(df, process_chunk, schema)


def annotate(
    df: DataFrame,
    func: Callable[[Texts], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace the ``text`` column with the columns computed by ``func``, one value per text."""
    passthrough_fields = [field for field in df.schema if field.name != "text"]

    def process_chunk(chunk: pa.RecordBatch) -> Columns:
        return {field.name: chunk[field.name] for field in passthrough_fields} | func(
            Texts.of(chunk["text"])
        )

    return map_chunks(
        df,
        process_chunk,
        StructType([*passthrough_fields, *StructType.fromDDL(schema)]),
        chunk_bytes,
    )
