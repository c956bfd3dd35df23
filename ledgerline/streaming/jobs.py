"""The raw-line streams: landing, validation, bronze enrichment, latest state, gold tables, monthly totals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.dates import month_start, parse_sale_date
from ledgerline.functions.validation import reject_reason
from ledgerline.operators.current_gold import gold_lines, refresh_gold
from ledgerline.operators.layers import ROW_KEY, enrich, with_stored_row_key
from ledgerline.operators.merge import upsert_latest
from ledgerline.plans.raw import write_batch, write_validated
from ledgerline.schemas import RAW_COLUMNS, RAW_SCHEMA
from ledgerline.sources.paths import path_exists

# Partition column of the landing table: the UTC month a line arrived.
ARRIVAL_MONTH = "arrival_month"


def raw_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw landing files under ``source`` as a stream, under the declared raw schema."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source).select(*RAW_COLUMNS)


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")


def _finish(query: StreamingQuery, once: bool) -> StreamingQuery:
    if once:
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    return query


# Landing --------------------------------------------------------------------

def arrival_month() -> Column:
    """First day of the UTC month of ``ingested_at``, whatever the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("ingested_at") / 86_400_000_000).cast("int"))
    return F.trunc(day, "month")


def land_batch(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Append the batch's lines that are not already landed, each distinct line once.

    ``distinct`` is a partial aggregate, so copies collapse map-side before
    any shuffle, however many copies of one line arrive.  Exact copies
    share ``ingested_at``, so lines already landed are looked for only in
    the landing partitions of the batch's arrival months and, within them,
    only in files whose ``ingested_at`` range meets the batch's (the range
    filter is pushed to the Parquet scan).  Replaying a batch finds its own
    earlier output and appends nothing again.
    """
    span = (batch.select("ingested_at", arrival_month().alias(ARRIVAL_MONTH))
            .agg(F.min("ingested_at").alias("lo"), F.max("ingested_at").alias("hi"),
                 F.collect_set(ARRIVAL_MONTH).alias("months")).first())
    if not span["months"]:
        return
    fresh = batch.select(*RAW_COLUMNS).distinct().withColumn(ARRIVAL_MONTH, arrival_month())
    if path_exists(spark, target):
        landed = (spark.read.parquet(target)
                  .where(F.col(ARRIVAL_MONTH).isin(span["months"])
                         & F.col("ingested_at").between(span["lo"], span["hi"]))
                  .select(*[F.col(c).alias(f"_l_{c}") for c in RAW_COLUMNS]))
        same = reduce(lambda a, b: a & b,
                      [F.col(c).eqNullSafe(F.col(f"_l_{c}")) for c in RAW_COLUMNS])
        fresh = fresh.join(landed, same, "left_anti")
    fresh.write.mode("append").partitionBy(ARRIVAL_MONTH).parquet(target)


def land_raw(spark: SparkSession, source: str, target: str, checkpoint: str,
             files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Append distinct raw lines to the landing table at ``target`` as they arrive.

    Progress (which files were taken in which batch) lives in
    ``checkpoint``; a batch that is replayed after a stop appends nothing
    twice, so restarts neither lose nor repeat lines.
    """
    writer = (raw_stream(spark, source, files_per_batch).writeStream
              .foreachBatch(lambda batch, batch_id: land_batch(spark, batch, target))
              .option("checkpointLocation", checkpoint))
    return _finish(_trigger(writer, once).start(), once)


def read_landing(spark: SparkSession, target: str) -> DataFrame:
    """The landing table's lines, without its partition column."""
    return spark.read.parquet(target).select(*RAW_COLUMNS)


# Validation -----------------------------------------------------------------

def validate_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                    files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Passing lines to ``<target>/clean``, failing ones with their reason to ``<target>/quarantine``."""
    checked = raw_stream(spark, source, files_per_batch).withColumn("reject_reason", reject_reason())

    def write(batch: DataFrame, batch_id: int) -> None:
        write_validated(batch, target, batch_id)

    writer = checked.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _finish(_trigger(writer, once).start(), once)


# Bronze enrichment ------------------------------------------------------------

ENRICHED_COLUMNS = ["Transaction_ID", "ingested_at", "sale_date", "Ship_Date", "Delivery_Date",
                    "Product_ID"]


def enrich_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                  files_per_batch: int | None = None, once: bool = True,
                  seed: int = 1) -> StreamingQuery:
    """Append each arriving line with its sale date, fulfilment dates and product id.

    The draws hash the line's place in its landing file, so copies of a line
    draw one by one, and a replayed batch writes the same values; the file sink
    commits each batch once.
    """
    lines = with_stored_row_key(raw_stream(spark, source, files_per_batch))
    enriched = enrich(lines.withColumn("sale_date", parse_sale_date("Date")), seed,
                      date_col="sale_date").drop(ROW_KEY)
    writer = (enriched.select(*ENRICHED_COLUMNS).writeStream.format("parquet")
              .outputMode("append").option("path", target)
              .option("checkpointLocation", checkpoint))
    return _finish(_trigger(writer, once).start(), once)


# Latest state -------------------------------------------------------------------

def latest_state_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                        files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Upsert each batch into the current-state table keyed by ``Transaction_ID``.

    The upsert keeps the latest arrival per key and is idempotent, so a
    replayed batch changes nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(spark, target, batch, "Transaction_ID", "ingested_at")

    writer = (raw_stream(spark, source, files_per_batch).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _finish(_trigger(writer, once).start(), once)


# Gold tables ----------------------------------------------------------------------

def gold_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Keep the gold order, customer and product tables under ``<target>/gold`` current.

    Read them with :func:`ledgerline.operators.current_gold.read_current_gold`.
    Lines that fail validation go to ``<target>/quarantine`` with their reason
    and change nothing else.  Both writes may be repeated, so a batch that is
    replayed after a stop leaves the same tables.
    """
    checked = raw_stream(spark, source, files_per_batch).withColumn("reject_reason", reject_reason())
    passed = F.col("reject_reason").isNull()

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(~passed), f"{target}/quarantine", batch_id)
        refresh_gold(spark, f"{target}/gold", gold_lines(batch.where(passed)))

    writer = checked.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _finish(_trigger(writer, once).start(), once)


# Monthly totals -----------------------------------------------------------------

MONTHLY_COLUMNS = ["month", "lines", "quantity", "amount"]


def monthly_sales_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                         files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Running totals per sale month; late lines update the month they belong to.

    The aggregate's state is one row per sale month, a size set by the
    calendar.  Update mode emits only the months a batch changed, and each
    of those month folders is replaced (a replayed batch writes the same
    totals again).
    """
    totals = (raw_stream(spark, source, files_per_batch)
              .withColumn("month", month_start(parse_sale_date("Date")))
              .where(F.col("month").isNotNull())
              .groupBy("month")
              .agg(F.count(F.lit(1)).cast("bigint").alias("lines"),
                   F.sum("Total_Purchases").alias("quantity"),
                   F.sum("Total_Amount").alias("amount")))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select(*MONTHLY_COLUMNS).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(target))

    writer = (totals.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _finish(_trigger(writer, once).start(), once)


def read_monthly_totals(spark: SparkSession, target: str) -> DataFrame:
    """The monthly totals table: ``month, lines, quantity, amount``."""
    return (spark.read.schema("lines bigint, quantity double, amount double, month date")
            .parquet(target).select(*MONTHLY_COLUMNS))
