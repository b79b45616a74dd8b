"""Reading and writing batch tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise import schemas

SUPPORTED_FORMATS = ("csv", "parquet", "json", "orc")
#: Written and read alike, so that text comes back unchanged: quotes are doubled, a backslash is
#: an ordinary character, white space stays, and a record may hold line breaks.
CSV_OPTIONS = {"quote": '"', "escape": '"', "lineSep": "\n", "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
#: What the reader puts for a field with nothing in it, not even quotes.  It must differ from every
#: text, the empty one too, and holds characters that Unicode keeps out of texts.
CSV_NULL = "\ufdd0null\ufdd0"
#: Records in a written CSV file at most, because one task reads a whole file.
CSV_FILE_RECORDS = 500_000


def _check_format(fmt: str) -> str:
    fmt = fmt.lower()
    if fmt not in SUPPORTED_FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {SUPPORTED_FORMATS}")
    return fmt


def load_table(spark: SparkSession, path: str, fmt: str = "parquet",
               schema: T.StructType | None = None, encoding: str | None = None,
               header: bool = True) -> DataFrame:
    """Read a CSV, JSON, ORC or Parquet table, with a declared schema when given.

    Without a schema, CSV and JSON fall back to inference (one extra pass over
    the data), which is meant for exploration only.  A CSV file is read by one
    task, because a line break does not always end a record; large exports
    should come as several files.
    """
    fmt = _check_format(fmt)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    elif fmt in ("csv", "json"):
        reader = reader.option("inferSchema", "true")
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS | {"nullValue": CSV_NULL}).option("header", str(header).lower())
        if encoding:
            reader = reader.option("encoding", encoding)
    return reader.load(path)


def save_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
               partition_by: Sequence[str] | None = None) -> str:
    """Write a table (overwriting by default); CSV gets a header row."""
    fmt = _check_format(fmt)
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS).option("header", "true").option("maxRecordsPerFile", CSV_FILE_RECORDS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and read it back, so that its rows are worked out once."""
    return df.sparkSession.read.schema(df.schema).parquet(save_table(df, path))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _utc_timestamps(df: DataFrame) -> DataFrame:
    """Local-time timestamps (timestamp_ntz) become UTC instants."""
    casts = {f.name: F.col(f.name).cast("timestamp") for f in df.schema.fields
             if isinstance(f.dataType, T.TimestampNTZType)}
    return df.withColumns(casts) if casts else df


def read_named(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None, partitions: int | None = None) -> DataFrame:
    """Read the Parquet table ``<data_dir>/<name>.parquet``.

    ``partitions`` spreads a table that is stored as one row group over more tasks.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = _utc_timestamps(reader.parquet(table_path(data_dir, name)))
    return df.repartition(partitions) if partitions else df


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw invoice-line export, read with its declared 8-column schema."""
    return read_named(spark, data_dir, "invoice_lines", schemas.RAW_TRANSACTIONS)


def stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the live transaction topic as stored (batch view)."""
    return read_named(spark, data_dir, "stream_records", schemas.STREAM_RECORDS)


def stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest stock count per product (one row per code; bounded by the product range)."""
    return read_named(spark, data_dir, "stock_levels", schemas.STOCK_LEVELS)


def holiday_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "holiday_dates", schemas.HOLIDAY_DATES)
