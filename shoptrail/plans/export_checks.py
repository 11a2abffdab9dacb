"""Pre-load checks for CSV exports: structure validation, duplicate detection and type inference.

``records`` come from :func:`~shoptrail.sources.csv_exports.parse_csv_records` for whole objects,
or :func:`~shoptrail.sources.csv_exports.read_file_records` for a store. An object's top-level
folder identifies its source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    inline,
    isnull,
    lit,
    min_by,
    sha2,
    size,
    struct,
    substring_index,
    transform,
    when,
)

from shoptrail.functions.csv import csv_records, csv_value
from shoptrail.functions.numbers import NUMBER_PATTERN
from shoptrail.functions.times import STRICT_TIME_PATTERN, lenient_time
from shoptrail.operators.joins import lookup_join
from shoptrail.sources.catalog import FACT_SOURCES
from shoptrail.sources.csv_exports import parse_csv_records, missing_columns
from shoptrail.storage.scratch import materialize

# Column types from narrowest to widest. Each numeric type can also hold the ones before it.
_TYPES = ("int", "bigint", "double", "timestamp", "string")
_INT, _BIGINT, _DOUBLE, _TIMESTAMP, _STRING = range(len(_TYPES))


def validate_exports(records: DataFrame) -> DataFrame:
    """Validate each export file's header and count rows with too few or too many fields."""
    file_stats = (
        records.withColumn("surplus", array_size("fields") - array_size("header"))
        .groupBy("object_name", "header")
        .agg(
            count("surplus").alias("data_rows"),
            count_if(col("surplus") < 0).alias("short_rows"),
            count_if(col("surplus") > 0).alias("long_rows"),
        )
    )
    missing = coalesce(
        *(
            when(
                _top_folder() == source.export_folder,
                missing_columns(col("header"), source),
            )
            for source in FACT_SOURCES
        )
    )
    return file_stats.withColumn("missing_columns", missing).selectExpr(
        "object_name",
        "CASE WHEN header IS NULL THEN 'empty' WHEN missing_columns IS NULL THEN 'ok'"
        " ELSE 'missing_columns' END AS status",
        "missing_columns",
        "data_rows",
        "short_rows",
        "long_rows",
    )


def infer_column_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type for each source and column that fits its values across all files."""
    values = (
        records.select(
            _top_folder().alias("source"),
            isnull("fields").alias("opens_file"),
            expr(
                "inline(arrays_zip(header, ifnull(fields, array()))) AS (column_name, field)"
            ),
        )
        .where("column_name IS NOT NULL")
        .withColumn("value", csv_value(col("field")))
        .withColumn("kind", _narrowest_type(col("value")))
    )
    return values.groupBy("source", "column_name").agg(
        expr("count_if(opens_file) AS files"),
        expr("count(kind) AS filled_values"),
        _common_type(col("kind")).alias("inferred_type"),
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest type that fits all its values. Triggers a full scan.

    Intended for data exploration. Jobs keep ids as strings, because inference turns ``007`` into ``7``.
    """
    positional_df = df.toDF(*(f"_c{position}" for position in range(len(df.columns))))
    type_indexes = positional_df.select(
        *(_narrowest_type(col(name)).alias(name) for name in positional_df.columns)
    )
    inferred_types = type_indexes.agg(
        *(_common_type(col(name)) for name in positional_df.columns)
    ).first()
    typed_columns = (
        (
            lenient_time(col(name))
            if data_type == "timestamp"
            else col(name).cast(data_type)
        )
        for name, data_type in zip(positional_df.columns, inferred_types, strict=True)
    )
    return positional_df.select(*typed_columns).toDF(*df.columns)


def unpivot_typed_cells(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Unpivot a typed table to one row per non-null cell, with the value in the column for its type.

    The first column is kept as ``object_name``, and ``column_names`` labels the remaining columns.
    """
    value_columns = {
        "whole_value": "bigint",
        "double_value": "double",
        "time_value": "timestamp",
        "text_value": "string",
    }

    def build_cell(name: str, data_type: str, value: Column) -> Column:
        target_type = "bigint" if data_type == "int" else data_type
        values = (
            (value if dtype == target_type else lit(None)).cast(dtype).alias(column)
            for column, dtype in value_columns.items()
        )
        return struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("inferred_type"),
            *values,
        )

    positional_df = df.toDF(
        "object_name", *(f"_c{position}" for position in range(len(column_names)))
    )
    cells = [
        build_cell(name, dtype, col(column))
        for name, (column, dtype) in zip(
            column_names, positional_df.dtypes[1:], strict=True
        )
    ]
    unpivoted = positional_df.select(
        "object_name", inline(array(*cells or [build_cell("", "string", lit(None))]))
    )
    return unpivoted.dropna(how="all", subset=list(value_columns))


def describe_objects(objects: DataFrame) -> DataFrame:
    """Return each object's size and SHA-256, plus record and field counts for CSVs in multiline mode."""
    is_csv = col("object_name").endswith(".csv")
    named_fields = F.slice("fields", 1, array_size("header"))
    non_null_values = array_compact(
        transform(named_fields, lambda field: csv_value(field))
    )
    csv_stats = (
        parse_csv_records(objects.where(is_csv), multiline=True)
        .withColumn("filled", non_null_values)
        .groupBy("object_name")
        .agg(
            expr("bigint(ifnull(max(array_size(header)), 0)) AS header_fields"),
            expr("count(filled) AS records"),
            expr("ifnull(sum(array_size(filled)), 0) AS filled_fields"),
            expr(
                r"ifnull(sum(array_size(filter(filled, f -> contains(f, '\n')))), 0) AS multiline_fields"
            ),
        )
    )
    metadata_exprs = (
        "bigint(octet_length(content)) AS size_bytes",
        "sha2(content, 256) AS sha256",
    )
    return objects.selectExpr("object_name", *metadata_exprs).join(
        csv_stats, "object_name", "left"
    )


def find_duplicate_exports(objects: DataFrame) -> DataFrame:
    """Find exports that duplicate an earlier file from the same source, double-counting its ``data_rows``.

    File digests are shuffled instead of file contents.
    """
    files = objects.select(
        "object_name",
        "updated_at",
        _top_folder().alias("source"),
        sha2("content", 256).alias("digest"),
        (size(csv_records(col("content"))) - 1).cast("bigint").alias("data_rows"),
    )
    files = materialize(files, "digests").where("data_rows > 0")
    originals = files.groupBy("source", "digest").agg(
        min_by("object_name", struct("updated_at", "object_name")).alias(
            "original_name"
        )
    )
    return (
        lookup_join(files, originals, ["source", "digest"], "inner")
        .where("object_name != original_name")
        .select("object_name", "original_name", "data_rows")
    )


def _top_folder() -> Column:
    return substring_index("object_name", "/", 1)


def _common_type(type_index: Column) -> Column:
    """Aggregate ``_TYPES`` indexes into the name of their narrowest common type."""
    is_compatible = (F.max(type_index) <= _DOUBLE) | (
        F.min(type_index) == F.max(type_index)
    )
    return get(
        lit(list(_TYPES)), when(is_compatible, F.max(type_index)).otherwise(_STRING)
    )


def _narrowest_type(value: Column) -> Column:
    """Return the ``_TYPES`` index of the narrowest type that fits ``value``.

    Failed casts are slow, so only strings that match a type's pattern are cast.
    """
    number = value.try_cast("bigint")
    integer_type = (
        when(number.between(-(2**31), 2**31 - 1), _INT)
        .when(number.isNotNull(), _BIGINT)
        .otherwise(_DOUBLE)
    )
    timestamp_type = when(
        value.try_cast("timestamp_ntz").isNotNull(), _TIMESTAMP
    ).otherwise(_STRING)
    sorts_after_digits = value > ":"
    return (
        when(sorts_after_digits, _STRING)
        .when(value.rlike(r"^[+-]?\d++\z"), integer_type)
        .when(value.rlike(rf"^{STRICT_TIME_PATTERN}(?:\.\d+)?\z"), timestamp_type)
        .when(value.rlike(rf"^{NUMBER_PATTERN}\z"), _DOUBLE)
        .when(value.isNotNull(), _STRING)
    )
