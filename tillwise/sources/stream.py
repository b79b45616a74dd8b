"""The live transaction feed: reading records, decoding JSON messages, encoding lines.

Records have the column layout of a Kafka source (key, value, topic, partition,
offset, timestamp, timestampType).  ``read_transaction_stream`` reads them from
Kafka when its connector is on the classpath, or from a folder of Parquet
record files with the same columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise import schemas
from tillwise.functions.ranking import with_positions

ISO_LOCAL = "yyyy-MM-dd'T'HH:mm:ss"


def read_transaction_stream(spark: SparkSession, source: str, fmt: str = "files",
                            topic: str | None = None, max_per_trigger: int | None = None,
                            starting_offsets: str = "latest") -> DataFrame:
    """A streaming DataFrame of topic records.

    ``fmt='kafka'``: ``source`` is the bootstrap servers and ``topic`` the
    subscription; ``max_per_trigger`` caps offsets per micro-batch.
    If the topic has dropped records that were not read yet, the query fails.
    ``fmt='files'``: ``source`` is a Parquet record table, a folder of files or a
    single file; ``max_per_trigger`` caps files per micro-batch.
    """
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", source)
                  .option("subscribe", topic).option("startingOffsets", starting_offsets))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        return reader.load()
    if fmt != "files":
        raise ValueError("fmt must be 'kafka' or 'files'")
    reader = spark.readStream.schema(schemas.STREAM_RECORDS)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isFile():
        # a stream reads folders, so a single file is picked out of its folder by name
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)


def message_id() -> Column:
    """A digest that records share only if their key and value bytes are equal."""
    parts = [F.coalesce(F.sha2(c, 256), F.lit("none")) for c in ("key", "value")]
    return F.concat(*parts).alias("message_id")


def decode_transactions(records: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """JSON message value to typed transaction fields; one row per record.

    Malformed JSON, a null value or a missing field gives null fields and keeps
    the row.  EventTime is parsed with its zone offset into a UTC instant.
    Works on streaming and batch record frames alike.  ``extra`` columns of the
    records are added at the end.
    """
    data = F.from_json(F.col("value").cast("string"), schemas.TRANSACTION_MESSAGE, {"mode": "PERMISSIVE"})
    decoded = records.select(data.alias("d"), F.col("timestamp").alias("kafka_timestamp"), *extra)
    return decoded.select(
        "d.InvoiceNo", "d.StockCode", "d.Description", "d.Quantity", "d.InvoiceDate", "d.UnitPrice",
        "d.CustomerID", "d.Country", "d.TotalAmount",
        F.try_to_timestamp(F.col("d.EventTime")).alias("EventTime"), "kafka_timestamp", *decoded.columns[2:])


def encode_transactions(clean: DataFrame) -> DataFrame:
    """Clean dated lines to keyed JSON messages, numbered in invoice-time order.

    ``seq`` comes from the distributed ranking (ties in any order), the key is
    the invoice number and the value carries the line with its amount and an
    ISO event time in UTC.  A null description stays null.
    """
    dated = clean.filter(F.col("InvoiceDate").isNotNull())
    ordered = with_positions(dated, [F.col("InvoiceDate"), F.col("InvoiceNo"), F.col("StockCode")], "seq")
    iso = F.date_format("InvoiceDate", ISO_LOCAL)
    body = F.struct(
        "InvoiceNo", "StockCode", "Description", "Quantity", iso.alias("InvoiceDate"), "UnitPrice",
        "CustomerID", "Country", (F.col("Quantity") * F.col("UnitPrice")).alias("TotalAmount"),
        F.concat(iso, F.lit("+00:00")).alias("EventTime"))
    return ordered.select(
        F.col("seq").cast("long").alias("seq"),
        F.encode("InvoiceNo", "UTF-8").alias("key"),
        F.encode(F.to_json(body, {"ignoreNullFields": "false"}), "UTF-8").alias("value"))


def write_messages(messages: DataFrame, path: str, fmt: str = "files", servers: str | None = None,
                   topic: str | None = None) -> None:
    """Write messages to a topic (Kafka sink) or to Parquet files, in the order they have."""
    if fmt == "kafka":
        (messages.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
        return
    messages.write.mode("overwrite").parquet(path)
