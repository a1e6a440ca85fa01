"""Streaming jobs: bronze landing, silver append, threat events, replay dedup,
watermarked hourly counts and incremental maintenance of gold tables."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.parsing import event_time
from strata.operators.bronze import bronze_logs
from strata.operators.gold import EVENT_COLUMNS, GOLD_TABLES, ROLLUPS
from strata.operators.joins import DEFAULT_MAX_BROADCAST_BYTES, JoinPlan, broadcast_bytes
from strata.operators.rollups import from_states, merged, states
from strata.operators.silver import (filter_threat_events, reputation_dimension, silver_events,
                                     silver_lines, user_dimension)
from strata.schemas import EVENT_DATE, LOG_COLUMNS, OUTCOME, SILVER_COLUMNS, SILVER_SCHEMA, SOURCE_FILE
from strata.sinks import read_events, read_rejected, routed, table_exists

BATCH = "batch_id"


def _replace_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows under its batch id, replacing any earlier attempt."""
    keyed = df.withColumn(BATCH, F.lit(batch_id).cast("long"))
    (keyed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*(partition_by or []), BATCH).parquet(path))


def _run(query_builder, checkpoint: str, trigger: dict | None) -> None:
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def fixed_plan(dim: DataFrame) -> JoinPlan:
    """A broadcast plan when the dimension snapshot is small enough, otherwise a shuffle join.

    Frequent keys are not looked for, since that would parse each micro-batch's
    files once more; adaptive execution splits them.
    """
    return JoinPlan(broadcast=broadcast_bytes(dim) <= DEFAULT_MAX_BROADCAST_BYTES)


def _as_table(batch: DataFrame) -> None:
    """Let adaptive execution split large keys and days of a micro-batch; a stream's own session may have it off."""
    batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")


@dataclass
class Enricher:
    """Silver from one micro-batch of raw logs, with fixed dimension snapshots."""

    users: DataFrame
    reputation: DataFrame
    user_plan: JoinPlan | None = None
    ip_plan: JoinPlan | None = None

    @classmethod
    def for_snapshots(cls, users: DataFrame, reputation: DataFrame) -> "Enricher":
        return cls(users, reputation, fixed_plan(user_dimension(users)),
                   fixed_plan(reputation_dimension(reputation)))

    def __call__(self, logs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
        return silver_events(logs, self.users, self.reputation, carry=carry,
                             user_plan=self.user_plan, ip_plan=self.ip_plan)

    def lines(self, logs: DataFrame) -> DataFrame:
        """Events and rejected lines of a micro-batch, parsed once."""
        return silver_lines(logs, self.users, self.reputation, carry=(SOURCE_FILE,),
                            user_plan=self.user_plan, ip_plan=self.ip_plan)


# --- bronze ------------------------------------------------------------------

def run_bronze_stream(logs: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Land each new file into the bronze log table exactly once (file sink + checkpoint)."""
    _run(bronze_logs(logs).writeStream.format("parquet").option("path", sink), checkpoint, trigger)


def read_bronze_stream(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select(*LOG_COLUMNS)


# --- silver, rejects and threat events ------------------------------------------

def run_silver_stream(logs: DataFrame, enricher: Enricher, silver_path: str, checkpoint: str,
                      trigger: dict | None = None) -> None:
    """Append each micro-batch's events to silver (by event date) and its rejects next to them."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        _as_table(batch)
        _replace_batch(routed(enricher.lines(batch)), silver_path, batch_id, [OUTCOME, EVENT_DATE])
    _run(logs.writeStream.foreachBatch(handle), checkpoint, trigger)


def read_stream_silver(spark: SparkSession, path: str) -> DataFrame:
    return read_events(spark, path, SILVER_COLUMNS)


def read_stream_rejects(spark: SparkSession, path: str) -> DataFrame:
    return read_rejected(spark, path)


def run_threat_stream(logs: DataFrame, enricher: Enricher, sink: str, checkpoint: str,
                      trigger: dict | None = None) -> None:
    """Append the threat events of each micro-batch to the threat sink."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        _as_table(batch)
        _replace_batch(filter_threat_events(enricher(batch)), sink, batch_id)
    _run(logs.writeStream.foreachBatch(handle), checkpoint, trigger)


# --- replay dedup ------------------------------------------------------------------

AGAIN = "again"
_FIRST_ROWS_SCHEMA = T.StructType([*[T.StructField(c, T.StringType()) for c in [*LOG_COLUMNS, SOURCE_FILE]],
                                   T.StructField(AGAIN, T.BooleanType()), T.StructField(BATCH, T.LongType())])


def run_dedup_stream(logs: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Keep, per event id, its row from the earliest landing file (least row text on ties).

    The stored rows are the state that later batches and restarts are compared
    with: each batch reads the ids and landing files of earlier ones, and drops
    its lines whose id came with an earlier file.  A row whose id is stored
    already, but with a later file, is written apart, so readers look for the
    earliest row among such ids only.
    """
    spark, order = logs.sparkSession, F.struct(F.col(SOURCE_FILE), *[F.col(c) for c in LOG_COLUMNS])

    def handle(batch: DataFrame, batch_id: int) -> None:
        _as_table(batch)
        lines = batch.where(F.col("event_id").isNotNull() & (F.col("event_id") != "")).select("event_id", order.alias("_row"))
        if table_exists(spark, sink):
            earlier = _first_rows(spark, sink).where(F.col(BATCH) < batch_id)
            lines = lines.unionByName(earlier.select("event_id", F.col(SOURCE_FILE).alias("_seen")), allowMissingColumns=True)
        else:
            lines = lines.withColumn("_seen", F.lit(None).cast("string"))
        first = lines.groupBy("event_id").agg(F.min("_row").alias("_row"), F.min("_seen").alias("_seen"))
        new = first.where(F.col("_row").isNotNull() & F.coalesce(F.col(f"_row.{SOURCE_FILE}") <= F.col("_seen"), F.lit(True)))
        _replace_batch(new.select("_row.*", F.col("_seen").isNotNull().alias(AGAIN)), sink, batch_id, [AGAIN])
    _run(logs.writeStream.foreachBatch(handle), checkpoint, trigger)


def _first_rows(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(_FIRST_ROWS_SCHEMA).parquet(sink)


def read_dedup_stream(spark: SparkSession, sink: str) -> DataFrame:
    """The deduplicated log table: for each event id its row from the earliest landing file."""
    columns, rows, later = [*LOG_COLUMNS, SOURCE_FILE], _first_rows(spark, sink), f"{sink}/{AGAIN}=true"
    if not table_exists(spark, later):
        return rows.select(*columns)
    # Read from their own folder, these rows are known to be few if they are.
    several = spark.read.schema(_FIRST_ROWS_SCHEMA).parquet(later).select("event_id").distinct()
    order = F.struct(F.col(SOURCE_FILE), *[F.col(c) for c in LOG_COLUMNS])
    least = rows.join(several, "event_id", "left_semi").groupBy("event_id").agg(F.min(order).alias("_row"))
    return rows.join(several, "event_id", "left_anti").select(*columns).unionByName(least.select("_row.*"))


# --- watermarked hourly counts -----------------------------------------------------

# How far behind the latest event time seen in earlier files a row may be.
ALLOWED_LATENESS_SECONDS = 2 * 3600


def run_watermarked_hourly_stream(logs: DataFrame, sink: str, state: str, checkpoint: str,
                                  lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
                                  trigger: dict | None = None) -> None:
    """Hourly accepted and late row counts, files taken in name order.

    Each file's watermark is the latest event time of all earlier files minus
    the allowed lateness (no watermark for the first file).  Files are
    treated one by one even when a micro-batch holds several: a running
    maximum over the batch's per-file maxima (ordered by file name) extends
    the maximum carried from earlier batches, which is kept per batch id.
    """
    spark = logs.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        _as_table(batch)
        # Rows of a file that share a second are counted once, and the files are parsed a single time.
        timed = batch.select(SOURCE_FILE, event_time(F.col("event_ts")).alias("ts")).groupBy(SOURCE_FILE, "ts").agg(
            F.count("*").alias("n")).where(F.col("ts").isNotNull()).persist()
        try:
            write_counts(timed, batch_id)
        finally:
            timed.unpersist()

    def write_counts(timed: DataFrame, batch_id: int) -> None:
        earlier = _carried_max(spark, state, batch_id)
        per_file = timed.groupBy(SOURCE_FILE).agg(F.max("ts").alias("file_max"))
        ordered = Window.orderBy(SOURCE_FILE).rowsBetween(Window.unboundedPreceding, -1)
        marks = per_file.select(
            SOURCE_FILE, "file_max",
            F.greatest(F.max("file_max").over(ordered), F.lit(earlier).cast("timestamp")).alias("seen"))
        late = F.coalesce(F.col("ts") < F.col("seen") - F.expr(f"INTERVAL {lateness_seconds} SECONDS"), F.lit(False))
        counts = timed.join(F.broadcast(marks), SOURCE_FILE).groupBy(F.date_trunc("hour", "ts").alias("event_hour")).agg(
            F.sum(F.when(late, 0).otherwise(F.col("n"))).alias("accepted_rows"),
            F.sum(F.when(late, F.col("n")).otherwise(0)).alias("late_rows"))
        _replace_batch(counts, sink, batch_id)
        batch_max = marks.agg(F.max("file_max").alias("max_ts"))
        _replace_batch(batch_max, state, batch_id)
    _run(logs.writeStream.foreachBatch(handle), checkpoint, trigger)


def _carried_max(spark: SparkSession, state: str, batch_id: int):
    """Latest event time over all batches before `batch_id` (None before the first)."""
    if not table_exists(spark, state):
        return None
    row = spark.read.parquet(state).where(F.col(BATCH) < batch_id).agg(F.max("max_ts")).first()
    return row[0]


def read_watermarked_hourly(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).groupBy("event_hour").agg(
        F.sum("accepted_rows").cast("long").alias("accepted_rows"),
        F.sum("late_rows").cast("long").alias("late_rows"))


# --- incremental gold ---------------------------------------------------------------

# How each gold table and its state are partitioned, so a micro-batch reads and rewrites only
# what it touched: by the day of its key, or by a hash bucket of the user.
GOLD_PARTITIONING = {
    "security_daily_summary": "event_date",
    "user_security_alerts": "alert_date",
    "user_segment_analytics": "analysis_date",
    "geographic_activity": "activity_date",
    "executive_daily_kpis": "kpi_date",
    "user_value_estimation": "value_date",
    "top_malicious_ips": "event_hour",
    "endpoint_performance": "performance_hour",
    "system_health_hourly": "health_hour",
    "server_errors_analysis": "error_hour",
    "weekly_trends": "week_start",
    "user_journey_metrics": "user_id",
}
PART = "part_key"
USER_BUCKETS = 64
#: Tables whose state is another table's: weeks are merged from days.
STATE_OF = {"weekly_trends": "executive_daily_kpis"}
#: States of so many batches are merged into one, and so many of those again.
MERGED_BATCHES = 8


def _part(name: str) -> Column:
    key = GOLD_PARTITIONING[name]
    return F.pmod(F.xxhash64(key), F.lit(USER_BUCKETS)).cast("int") if key == "user_id" else F.to_date(key)


def covering_runs(batches: int) -> list[tuple[int, int]]:
    """Ranges of batches (first, last) that hold the states of the first `batches` ones, each as large as was merged."""
    out, start = [], 0
    while start < batches:
        width = 1
        while start % (width * MERGED_BATCHES) == 0 and start + width * MERGED_BATCHES <= batches:
            width *= MERGED_BATCHES
        out.append((start, start + width - 1))
        start += width
    return out


@dataclass
class GoldMaintainer:
    """Keeps gold tables equal to the batch queries over all events seen so far.

    A micro-batch's events are read once, to write their state: counters and
    different values per group (see `strata.operators.rollups`).  The rows of all
    periods and users that the batch touched, late ones included, are then made
    from states alone.  Events of earlier batches are never read again.

    Each batch's state has a folder of its own, so a batch that is repeated after
    a failure replaces what it wrote before.  Batches are numbered from 0 without
    gaps, as a stream numbers them.  After every eighth, the last eight states
    are merged into one, and likewise the merged ones, so the number of small
    files read grows with the logarithm of the number of batches.  States that
    were merged are left to the storage's retention rule.
    """

    root: str
    tables: list[str] = field(default_factory=lambda: list(GOLD_TABLES))
    #: Tables brought up to date at the same time; their jobs are too small to fill a cluster alone.
    parallel: int = 4
    _schemas: dict = field(default_factory=dict, repr=False)

    def table_path(self, name: str) -> str:
        return f"{self.root}/gold/{name}"

    def _run_path(self, name: str, first: int, last: int) -> str:
        return f"{self.root}/state/{name}/run={first}-{last}"

    def _write_state(self, name: str, state: DataFrame, first: int, last: int) -> None:
        (state.hint("rebalance", PART).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(PART).parquet(self._run_path(name, first, last)))

    def _read_state(self, spark: SparkSession, name: str, runs: list[tuple[int, int]]) -> DataFrame:
        if name not in self._schemas:
            rows = states(ROLLUPS[name](), spark.createDataFrame([], SILVER_SCHEMA)).withColumn(PART, _part(name))
            self._schemas[name] = rows.schema
        reader = spark.read.schema(self._schemas[name]).option("basePath", f"{self.root}/state/{name}")
        return reader.parquet(*[self._run_path(name, *run) for run in runs])

    def used(self, events: DataFrame) -> DataFrame:
        """The events that count in the maintained tables, with the columns those are made of."""
        columns = {column for name in self.tables for column in ("event_ts", *EVENT_COLUMNS[name])}
        conditions = [ROLLUPS[name]().events for name in self.tables]
        if all(condition is not None for condition in conditions):
            events = events.where(reduce(Column.__or__, [F.coalesce(condition, F.lit(False)) for condition in conditions]))
        return events.select(*[c for c in SILVER_COLUMNS if c in columns])

    def apply(self, spark: SparkSession, events: DataFrame, batch_id: int) -> None:
        """Take in the events of one micro-batch."""
        days = sorted({r["d"] for r in events.select(F.to_date("event_ts").alias("d")).distinct().collect()})
        with ThreadPoolExecutor(self.parallel) as pool:
            list(pool.map(lambda name: self._add_state(spark, name, events, batch_id), dict.fromkeys(STATE_OF.get(t, t) for t in self.tables)))
            if days:
                list(pool.map(lambda name: self._refresh(spark, name, days, batch_id), self.tables))

    def _add_state(self, spark: SparkSession, name: str, events: DataFrame, batch_id: int) -> None:
        self._write_state(name, states(ROLLUPS[name](), events).withColumn(PART, _part(name)), batch_id, batch_id)
        width = MERGED_BATCHES
        while (batch_id + 1) % width == 0:
            first = batch_id + 1 - width
            parts = [(start, start + width // MERGED_BATCHES - 1) for start in range(first, batch_id + 1, width // MERGED_BATCHES)]
            several = merged(ROLLUPS[name](), self._read_state(spark, name, parts))
            self._write_state(name, several.withColumn(PART, _part(name)), first, batch_id)
            width *= MERGED_BATCHES

    def _refresh(self, spark: SparkSession, name: str, days: list[dt.date], batch_id: int) -> None:
        """Replace the table's rows of the periods or user buckets that this batch touched."""
        source, part, table = STATE_OF.get(name, name), F.col(PART), ROLLUPS[name]()
        state = self._read_state(spark, source, covering_runs(batch_id + 1))
        if GOLD_PARTITIONING[name] == "user_id":
            batch = self._read_state(spark, source, [(batch_id, batch_id)])
            touched = part.isin([row[0] for row in batch.select(PART).distinct().collect()])
        elif name in STATE_OF:
            touched = F.trunc(part, "week").isin(sorted({_monday(d) for d in days}))
        else:
            touched = part.isin(days)
        result = from_states(table, merged(table, state.where(touched))).withColumn(PART, _part(name))
        (result.hint("rebalance", PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PART).parquet(self.table_path(name)))

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """The maintained table; empty (with its full schema) while no row exists."""
        columns = GOLD_TABLES[name](spark.createDataFrame([], SILVER_SCHEMA))
        if not table_exists(spark, self.table_path(name)):
            return columns
        schema = columns.withColumn(PART, _part(name)).schema
        return spark.read.schema(schema).parquet(self.table_path(name)).select(*columns.columns)


def _monday(day):
    """The Monday on or before a date."""
    return day - dt.timedelta(days=day.weekday())


def run_gold_stream(logs: DataFrame, enricher: Enricher, maintainer: GoldMaintainer, checkpoint: str,
                    trigger: dict | None = None) -> None:
    """Maintain the gold tables from the log stream (late rows update their periods)."""
    spark = logs.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        _as_table(batch)
        events = maintainer.used(enricher(batch)).persist()
        try:
            maintainer.apply(spark, events, batch_id)
        finally:
            events.unpersist()
    _run(logs.writeStream.foreachBatch(handle), checkpoint, trigger)
