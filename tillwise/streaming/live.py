"""Live tables: one decoded transaction stream feeding several window tables.

The feed is decoded once and its lines are stored.  Each table follows them with
a streaming query and a checkpoint of its own.  Per micro-batch it reduces the
new lines to parts, merges those with the stored parts of the same time, and
computes the windows that changed; earlier lines are not read again.  Lines count however late they
come, so a table equals a batch run over the same records, whatever the
micro-batches were, and an alert that no longer holds disappears.

A table's folder holds ``parts`` and ``rows`` by micro-batch, and an ``index``
that names, for each stretch of time, the micro-batch whose parts and rows
count.  A micro-batch writes only folders of its own number and then the index,
so a replayed one changes nothing.  If a table can't be written, all queries
stop and the call raises.
``trigger='availableNow'`` processes what is available and stops;
``trigger='<n> seconds'`` keeps the queries running.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.operators import alerts as A
from tillwise.operators import metrics as M
from tillwise.operators.windows import WindowTable, seconds
from tillwise.sources.stream import decode_transactions, message_id

INDEX = "stretch long, parts long, rows long, batch long"


def _trigger(trigger: str) -> dict:
    return {"availableNow": True} if trigger == "availableNow" else {"processingTime": trigger}


def _start(records: DataFrame, store: Callable[[DataFrame, int], None], checkpoint: str, trigger: str) -> StreamingQuery:
    """Start to run ``store`` on each micro-batch."""
    return (records.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
            .trigger(**_trigger(trigger)).start())


def _wait(queries: list[StreamingQuery]) -> None:
    """Return when all queries have ended; if one fails, stop the others and raise."""
    try:
        running = queries
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def decode_to_table(records: DataFrame, out_dir: str, trigger: str = "availableNow") -> str:
    """Append decoded stream rows to ``<out_dir>/decoded_transactions`` with a checkpoint."""
    path = f"{out_dir}/decoded_transactions"
    decoded = decode_transactions(records)
    records.sparkSession.createDataFrame([], decoded.schema).write.mode("ignore").parquet(f"{path}/batch_id=-1")
    _wait([_start(decoded, lambda batch, number: batch.write.mode("overwrite").parquet(f"{path}/batch_id={number}"),
                  f"{out_dir}/_checkpoints/decoded_transactions", trigger)])
    return path


class _StoredTable:
    """The folder of one live table.

    Time is cut into stretches as long as a window, so a window reaches over two of them at most.
    """

    def __init__(self, path: str, table: WindowTable, lines: DataFrame):
        self.path, self.table, self.size = path, table, seconds(table.length)
        spark = lines.sparkSession
        empty = self._parts(spark.createDataFrame([], lines.schema))
        rows = self._rows(empty)
        self.parts_schema, self.rows_schema = empty.schema, rows.schema
        rows.write.mode("ignore").parquet(f"{path}/rows/batch=-1")
        spark.createDataFrame([], INDEX).write.mode("ignore").parquet(self._index(-1))

    def _index(self, batch: int) -> str:
        """Two index folders take turns, so that the last one stays until the next is complete."""
        return f"{self.path}/index/turn={batch % 2}"

    def _stretch(self, time: str) -> Column:
        return F.floor(F.unix_timestamp(time) / self.size).alias("stretch")

    def _parts(self, lines: DataFrame) -> DataFrame:
        return self.table.parts(lines).withColumn("stretch", self._stretch("pane"))

    def _rows(self, parts: DataFrame) -> DataFrame:
        return self.table.total(parts.drop("stretch")).withColumn("stretch", self._stretch("WindowStart"))

    def update(self, lines: DataFrame, batch: int) -> None:
        """Take in new lines."""
        spark = lines.sparkSession
        index = spark.read.schema(INDEX).parquet(self._index(batch - 1)).collect()
        place = {r.stretch: r.parts for r in index if r.parts is not None}
        new = {r.stretch for r in lines.select(self._stretch("EventTime")).distinct().collect()}
        parts, touched = self._parts(lines), {s: place[s] for s in new if s in place}
        if touched:
            before = _read(spark, f"{self.path}/parts", self.parts_schema, touched)
            parts = self.table.merge(parts.unionByName(before).drop("stretch")).withColumn("stretch", self._stretch("pane"))
        parts.write.mode("overwrite").parquet(f"{self.path}/parts/batch={batch}")
        place |= dict.fromkeys(new, batch)
        starts = new | ({s - 1 for s in new} if self.table.slide else set())
        reach = starts | {s + 1 for s in starts}
        parts = _read(spark, f"{self.path}/parts", self.parts_schema, {s: place[s] for s in reach if s in place})
        changed = spark.createDataFrame([(s,) for s in starts], "stretch long")
        (self._rows(parts).join(F.broadcast(changed), "stretch", "left_semi")
         .write.mode("overwrite").parquet(f"{self.path}/rows/batch={batch}"))
        rows = {r.stretch: r.rows for r in index} | dict.fromkeys(starts, batch)
        spark.createDataFrame([(s, place.get(s), rows.get(s), batch) for s in rows], INDEX).coalesce(1).write.mode(
            "overwrite").parquet(self._index(batch))


def _read(spark: SparkSession, folder: str, schema, newest: Mapping[int, int]) -> DataFrame:
    """The stored rows of some stretches, each from the micro-batch that wrote it last."""
    if not newest:
        return spark.createDataFrame([], schema)
    wanted = F.broadcast(spark.createDataFrame(list(newest.items()), "stretch long, batch long"))
    folders = [f"{folder}/batch={batch}" for batch in sorted(set(newest.values()))]
    stored = spark.read.schema(f"{_ddl(schema)}, batch long").option("basePath", folder).parquet(*folders)
    return stored.join(wanted, ["stretch", "batch"], "left_semi").select(schema.fieldNames())


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def keep_tables(records: DataFrame, out_dir: str, tables: Mapping[str, WindowTable],
                trigger: str = "availableNow") -> dict[str, str]:
    """Keep window tables up to date; returns their folders by name."""
    spark = records.sparkSession
    extra = [message_id()] if any(table.once for table in tables.values()) else []
    lines = M.stream_lines(decode_transactions(records, extra))
    feed = f"{out_dir}/lines"
    path = spark._jvm.org.apache.hadoop.fs.Path(feed)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    stored = {name: _StoredTable(f"{out_dir}/{name}", table, lines) for name, table in tables.items()}
    queries = [lines.writeStream.format("parquet").option("path", feed).trigger(**_trigger(trigger))
               .option("checkpointLocation", f"{out_dir}/_checkpoints/lines").start()]
    if trigger == "availableNow":
        _wait(queries)
    queries += [_start(spark.readStream.schema(lines.schema).parquet(feed), table.update,
                       f"{out_dir}/_checkpoints/{name}", trigger) for name, table in stored.items()]
    _wait(queries)
    return {name: table.path for name, table in stored.items()}


def run_live_job(records: DataFrame, out_dir: str, threshold: float = 2.5, trigger: str = "availableNow",
                 alert_time=None) -> dict[str, str]:
    """Keep live revenue, live products and inventory alerts."""
    return keep_tables(records, out_dir, {
        "live_revenue": M.LIVE_REVENUE,
        "live_products": M.LIVE_PRODUCTS,
        "inventory_alerts": A.live_inventory_alerts(threshold, alert_time),
    }, trigger)


def run_all_metrics(records: DataFrame, out_dir: str, trigger: str = "availableNow") -> dict[str, str]:
    """Keep the five metric tables."""
    return keep_tables(records, out_dir, M.ALL_METRICS, trigger)


def run_all_alerts(records: DataFrame, out_dir: str, thresholds=None, trigger: str = "availableNow",
                   alert_time=None) -> list[str]:
    """Keep the alerts of the four checks, each in its part of one alerts table."""
    return list(keep_tables(records, f"{out_dir}/alerts", A.all_alerts(thresholds, alert_time), trigger).values())


def run_single_sales(records: DataFrame, out_dir: str, trigger: str = "availableNow") -> str:
    """Keep country revenue with each sale counted once, however often its message was sent.

    Copies of a message have the same event time, so they meet in one stretch of time.
    """
    once = {"revenue_once": replace(M.REVENUE_METRICS, once="message_id")}
    return keep_tables(records, out_dir, once, trigger)["revenue_once"]


def read_decoded(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the decoded-transactions table."""
    return spark.read.parquet(path).drop("batch_id")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current content of a live table."""
    index = spark.read.schema(INDEX).parquet(f"{path}/index/turn=0", f"{path}/index/turn=1") \
        if _exists(spark, f"{path}/index/turn=0") else spark.createDataFrame([], INDEX)
    entries = index.collect()
    last = max((r.batch for r in entries), default=None)
    schema = spark.read.parquet(f"{path}/rows/batch=-1").schema
    return _read(spark, f"{path}/rows", schema, {r.stretch: r.rows for r in entries if r.batch == last}).drop("stretch")


def _exists(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def read_alerts(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """The alerts table from its parts."""
    return A.stacked_alerts({path: read_table(spark, path) for path in paths})
