"""Read CSV files by header name when column order varies between files.

Spark's CSV reader applies one header to all files and would silently shift values into the
wrong columns. Instead, tasks fetch only the first line of each file, Spark parses the data lines by
position, splitting large files as usual, and each line is joined to its own file's header.
Files that Spark treats as hidden or cannot open because of their names are read by Python tasks
and then processed the same way.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    broadcast,
    col,
    get,
    lit,
    nullif,
    posexplode,
    transform,
    when,
)

from shoptrail.functions.csv import split_csv_fields, csv_header, csv_records, csv_value
from shoptrail.operators.joins import lookup_join, union_by_name
from shoptrail.session import small_file_settings
from shoptrail.sources.catalog import Source
from shoptrail.sources.listing import list_files, escape_glob
from shoptrail.sources.object_store import read_objects, relative_name, uri_path
from shoptrail.sources.text_lines import (
    VISIBLE_SPECIAL_NAME_PATTERN,
    read_body_lines,
    is_spark_readable,
    with_first_lines,
)
from shoptrail.storage.files import Location
from shoptrail.storage.scratch import materialize

logger = logging.getLogger(__name__)

GENERIC_CSV_SOURCE = Source(table="CSV", export_folder="", required=(), optional=())

# Exceeding this many distinct column names indicates that headerless files are being read.
_MAX_COLUMN_NAMES = 5_000

# Fits the column positions of about a million files. Larger inputs fall back to a shuffle join.
_MAX_BROADCAST_BYTES = 256 * 2**20


class CsvExport:
    """Reader for one source's ``.csv`` files, given as files, folders or glob patterns in one store.

    The constructor reads the headers and fails on a missing path. All values are read as untrimmed
    strings; empty and missing fields are null, and extra fields are dropped. A file missing a required
    column is rejected: it yields no rows, is logged and is listed in :attr:`refused`.

    To read only some of the files, pass a bounded subset of the paths' file listing as ``only``.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: str | Sequence[str],
        source: Source,
        only: DataFrame | None = None,
    ):
        paths = [paths] if isinstance(paths, str) else list(paths)
        self.spark = spark
        self.source = source
        self._store, _ = Location(spark, paths[0]).for_tasks()
        self._store_uri = Location(spark, paths[0]).store_uri()

        files = (
            list_files(spark, paths)
            if only is None
            else only.withColumn("root", col("file"))
        )
        files = files.where(col("file").endswith(".csv")).withColumn(
            "plain", is_spark_readable()
        )
        headers = with_first_lines(files, self._store).withColumn(
            "header", csv_header(col("first_line"))
        )
        missing = missing_columns(headers["header"], source)
        self._headers = materialize(
            headers.withColumn("missing_columns", missing).drop("first_line"), "headers"
        )
        self._totals = totals = self._headers.selectExpr(
            "count(*) AS files",
            "count_if(NOT plain) AS odd_files",
            "collect_set(root) FILTER (WHERE plain) AS plain_roots",
            "ifnull(sum(octet_length(file)), 0) AS name_bytes",
            "ifnull(max(array_size(header)) FILTER (WHERE missing_columns IS NULL), 1) AS width",
            "count(missing_columns) AS refused",
            "min(file || ' lacks ' || missing_columns) AS example",
        ).first()
        if totals.refused:
            logger.warning(
                "Refused %d %s file(s), e.g. %s",
                totals.refused,
                source.table,
                totals.example,
            )

    @property
    def refused(self) -> DataFrame:
        """The ``file`` and ``missing_columns`` of every rejected file."""
        return self._headers.where("missing_columns IS NOT NULL").select(
            "file", "missing_columns"
        )

    def column_names(self) -> list[str]:
        """Return the source's declared columns, followed by any others found in accepted files."""
        header_columns = (
            self._accepted()
            .select(posexplode("header"))
            .groupBy("col")
            .agg(F.min("pos").alias("pos"))
        )
        names = [
            row.col
            for row in header_columns.orderBy("pos", "col").take(_MAX_COLUMN_NAMES + 1)
        ]
        if len(names) > _MAX_COLUMN_NAMES:
            raise ValueError(
                f"The {self.source.table} files name over {_MAX_COLUMN_NAMES} columns"
            )
        declared_columns = self.source.text_columns
        return [
            *declared_columns,
            *(name for name in names if name not in declared_columns),
        ]

    def rows(
        self, columns: Sequence[str] | None = None, file_column: str | None = None
    ) -> DataFrame:
        """Return one row per data line with ``columns``, defaulting to the source's declared columns.

        If given, ``file_column`` is added as the first column and holds the file's path within the store.
        """
        columns = list(columns or self.source.text_columns)
        positions_df = self._accepted().select(
            "file", _header_positions(columns).alias("positions")
        )
        if (
            self._totals.name_bytes + self._totals.files * (64 + 4 * len(columns))
            <= _MAX_BROADCAST_BYTES
        ):
            positions_df = broadcast(positions_df)
        select_exprs = [
            f"get(fields, positions[{index}])" for index in range(len(columns))
        ]
        if file_column:
            columns, select_exprs = [file_column, *columns], ["file", *select_exprs]
        joined_df = lookup_join(self._lines(), positions_df, ["file"], "inner")
        return joined_df.selectExpr(*select_exprs).toDF(
            *_disambiguate_column_names(columns)
        )

    def records(self) -> DataFrame:
        """Return the ``file``, ``header`` and raw ``fields`` (quotes preserved) of each data line.

        Each file also gets one row with null ``fields``.
        """
        # With no effective separator or quote character, the reader only drops headers and blank lines.
        native_lines = self._plain_lines("line string", sep="\uffff", quote="")
        lines = union_by_name(native_lines, self._odd_lines()).select(
            "file", split_csv_fields(col("line")).alias("fields")
        )
        headers = self._headers.select("file", "header")
        return union_by_name(headers, lookup_join(lines, headers, ["file"], "inner"))

    def _accepted(self) -> DataFrame:
        return self._headers.where("header IS NOT NULL AND missing_columns IS NULL")

    def _lines(self) -> DataFrame:
        field_names = [f"_c{position}" for position in range(self._totals.width)]
        # An unused column triggers column pruning, so the parser pads or truncates ragged rows instead of rejecting them.
        native_lines = self._plain_lines(
            ", ".join(f"{name} string" for name in [*field_names, "_unused"]),
            escape='"',
        )
        values = transform(
            split_csv_fields(col("line")), lambda field: csv_value(field)
        )
        return union_by_name(
            native_lines.selectExpr(
                "file", f"array({', '.join(field_names)}) AS fields"
            ),
            self._odd_lines().select("file", values.alias("fields")),
        )

    def _plain_lines(self, schema: str, **options: str) -> DataFrame:
        """Parse the Spark-readable files with the native CSV reader, adding a ``file`` column."""
        roots = [
            escape_glob(self._store_uri + root) for root in self._totals.plain_roots
        ]
        reader = self.spark.read.schema(schema).options(
            recursiveFileLookup=True, pathGlobFilter="*.csv"
        )
        with small_file_settings(self.spark):
            lines = reader.csv(roots, header=True, **options)
        lines = lines.withColumn("file", uri_path(col("_metadata.file_path")))
        # Prune files with unsupported names from the listing where Spark does not already skip them.
        return (
            lines.where(~col("file").rlike(VISIBLE_SPECIAL_NAME_PATTERN))
            if self._totals.odd_files
            else lines
        )

    def _odd_lines(self) -> DataFrame:
        """Read unparsed data lines from the files that Spark's native reader skips or cannot open."""
        if not self._totals.odd_files:
            return self.spark.sql("SELECT '' AS file, '' AS line LIMIT 0")
        return read_body_lines(self._accepted().where("NOT plain"), self._store)


def read_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read all columns of arbitrary CSV files as strings, matched by header name."""
    export = CsvExport(spark, paths, GENERIC_CSV_SOURCE)
    return export.rows(export.column_names())


def read_csv_object(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read all columns of a single stored CSV object. Quoted fields may span lines."""
    object_df = materialize(read_objects(spark, root, name, exact=True), "object")
    first_row = parse_csv_records(object_df, multiline=True).select("header").first()
    if first_row is None:
        raise FileNotFoundError(f"{root} has no object {name}")
    records = read_multiline_csv(object_df, first_row.header or [])
    positional_df = records.toDF(
        *(f"_c{position}" for position in range(len(records.columns)))
    )
    return positional_df.drop("_c0", "_c1").toDF(
        *_disambiguate_column_names(first_row.header or [])
    )


def missing_columns(header: Column, source: Source) -> Column:
    """Return the required columns missing from ``header``, sorted and comma-separated, or null if none."""
    missing = array_except(lit(sorted(source.required)).cast("array<string>"), header)
    return nullif(array_join(missing, ","), lit(""))


def parse_csv_records(objects: DataFrame, multiline: bool = False) -> DataFrame:
    """Parse whole CSV objects into rows of ``object_name``, ``header`` and raw ``fields`` (quotes preserved).

    Data records have a 1-based ``record_number``. Each object, even an empty one, also gets one row
    with null ``fields``.
    """
    return (
        objects.withColumn("records", csv_records(col("content"), multiline))
        .withColumn("header", csv_header(get("records", 0)))
        .selectExpr(
            "object_name", "header", "posexplode_outer(records) AS (position, record)"
        )
        .select(
            "object_name",
            "header",
            col("position").cast("bigint").alias("record_number"),
            when(col("position") > 0, split_csv_fields(col("record"))).alias("fields"),
        )
    )


def read_file_records(
    spark: SparkSession, root: str, folders: Sequence[str]
) -> DataFrame:
    """Read CSV files of any size in ``folders`` like :func:`parse_csv_records`, without record numbers."""
    records = CsvExport(
        spark,
        [escape_glob(f"{root}/{folder}") for folder in folders],
        GENERIC_CSV_SOURCE,
    ).records()
    return records.select(
        relative_name(spark, root, "file").alias("object_name"), "header", "fields"
    )


def read_multiline_csv(objects: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Read numbered records from CSV objects whose quoted fields may contain quotes and line breaks."""
    values = transform(
        _header_positions(columns), lambda position: csv_value(get("fields", position))
    )
    return (
        parse_csv_records(objects, multiline=True)
        .where("record_number > 0")
        .withColumn("values", values)
        .selectExpr(
            "object_name",
            "record_number",
            *(f"values[{i}]" for i in range(len(columns))),
        )
        .toDF("object_name", "record_number", *columns)
    )


def _header_positions(columns: Sequence[str]) -> Column:
    """Return the 0-based index of each of ``columns`` in a row's ``header``, or -1 if it is missing."""
    names = lit(list(columns)).cast("array<string>")
    return transform(
        names, lambda name: (array_position("header", name) - 1).cast("int")
    )


def _disambiguate_column_names(names: Sequence[str]) -> list[str]:
    """Append underscores to names that collide with an earlier one under Spark's case-insensitive matching."""
    unique_names: dict[str, str] = {}
    for name in names:
        while name.lower() in unique_names:
            name += "_"
        unique_names[name.lower()] = name
    return list(unique_names.values())
