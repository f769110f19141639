"""Source readers. A source ``name`` resolves to ``name.parquet``, the stored table ``name``, or ``name.csv``."""

from collections import defaultdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    isnull,
    lit,
    raise_error,
    regexp_count,
    when,
)
from pyspark.sql.types import DoubleType

from tillroll.functions.numbers import nan_as_null
from tillroll.session import run_concurrently, job_dir, create_small_df
from tillroll.sources.files import glob_paths
from tillroll.sources.schemas import SCHEMAS, SourceError, conform_to_schema
from tillroll.sources.tables import Table

MAIN_SOURCES = ("purchases", "customers", "articles")

# Quotes inside a quoted field are escaped by doubling; backslashes are treated as literals.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def resolve_source_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the first existing path for a source, trying Parquet, then a stored table, then CSV."""
    base_path = f"{data_dir.rstrip('/')}/{name}"
    for path in (f"{base_path}.parquet", base_path, f"{base_path}.csv"):
        if glob_paths(spark, path):
            return path
    raise SourceError(
        f"{base_path}.parquet does not exist, nor does {name}.csv or a stored table {name}"
    )


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source in any supported format and enforce its declared schema."""
    return read_as(spark, resolve_source_path(spark, data_dir, name), name)


def read_as(spark: SparkSession, source: DataFrame | str, name: str) -> DataFrame:
    """Read a DataFrame or a Parquet, stored table or CSV path, enforcing the schema of ``name``.

    CSV is staged in the shared directory, so it is parsed and validated only once however often a job scans it.
    """
    if isinstance(source, DataFrame):
        return conform_to_schema(source, name)
    if source.endswith(".csv"):
        return Table(spark, job_dir(spark, None)).replace(read_csv(spark, source, name))
    table = Table(spark, source)
    is_table = not source.endswith(".parquet") and table.exists()
    return conform_to_schema(
        table.read() if is_table else spark.read.parquet(source), name
    )


def read_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read CSV files with a header row, enforcing the schema of ``name``.

    Empty fields and NaN become null; all other values are preserved. Any quoted field may contain a line break.
    Only files with such fields are read in multiline mode, which prevents splitting them across tasks.
    """
    if not glob_paths(spark, path):
        raise SourceError(f"{path} does not exist")
    columns = SCHEMAS[name].names
    files_by_dialect = _group_csv_files_by_dialect(spark, path, columns)
    if not files_by_dialect:
        return create_small_df(spark, [], SCHEMAS[name])

    def read_dialect(line_sep: str, multi_line: bool) -> DataFrame:
        records = spark.read.options(**CSV_DIALECT, columnPruning=False).csv(
            path,
            schema=", ".join(f"{column} string" for column in [*columns, "_misshapen"]),
            multiLine=multi_line,
            # Without an explicit line separator, Spark also normalizes line breaks inside quoted fields.
            lineSep=line_sep,
            columnNameOfCorruptRecord="_misshapen",
        )
        file_filter = (
            col("_metadata.file_path").isin(files_by_dialect[line_sep, multi_line])
            if len(files_by_dialect) > 1
            else lit(True)
        )
        return records.filter(file_filter)

    error_message = format_string(
        f"{name} has a record without exactly {len(columns)} fields: '%s'", "_misshapen"
    )
    validated_col = when(isnull("_misshapen"), col(columns[0])).otherwise(
        raise_error(error_message)
    )
    raw_df = reduce(
        DataFrame.union, [read_dialect(*dialect) for dialect in files_by_dialect]
    )
    return nan_to_null(
        conform_to_schema(raw_df.withColumn(columns[0], validated_col), name)
    )


def read_main_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read purchases, customers and articles concurrently and return them in that order."""
    return run_concurrently(
        spark, *[partial(read_source, spark, data_dir, name) for name in MAIN_SOURCES]
    )


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "purchases")


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "customers")


def read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "articles")


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a Parquet source as a file stream, including files that arrive later."""
    # A literal path must be a directory, whereas a glob pattern can also match a single file.
    pattern = f"{data_dir}/{name}[.]parquet"
    # By default, Spark ignores files modified more than a week before the newest file.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(SCHEMAS[name]).parquet(pattern)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column, since exporters write missing numbers as NaN."""
    double_cols = [field.name for field in df.schema if field.dataType == DoubleType()]
    return df.withColumns({name: nan_as_null(name) for name in double_cols})


def _group_csv_files_by_dialect(
    spark: SparkSession, path: str, columns: list[str]
) -> dict[tuple[str, bool], list[str]]:
    """Validate each file's header and group the files by line separator and presence of multiline fields."""
    line = col("value")
    is_header = line.rlike(
        r"(?i)\A\uFEFF?" + ",".join(f'"?{column}"?' for column in columns) + r"\r?\z"
    )
    has_unbalanced_quotes = line.contains('"') & (regexp_count(line, lit('"')) % 2 == 1)
    file_dialects = (
        spark.read.text(path, lineSep="\n")
        .groupBy("_metadata.file_path")
        .agg(F.max(when(is_header, line.endswith("\r"))), F.max(has_unbalanced_quotes))
    )
    files_by_dialect = defaultdict(list)
    for file_path, uses_crlf, multi_line in file_dialects.collect():
        if uses_crlf is None:
            raise SourceError(f"{file_path} lacks the header {','.join(columns)}")
        files_by_dialect["\r\n" if uses_crlf else "\n", multi_line].append(file_path)
    return files_by_dialect
