"""Incrementally maintained feeds with Structured Streaming.

Each feed is a streaming aggregation whose state lives in the query's
checkpoint, so a stopped query resumes where it left off: files already
committed are not read again and no row is counted twice.  No watermark is
used, because late rows must still update old groups (an order modified
months after it was placed still counts in its order month).

Exact distinct counts are not available as a streaming aggregate, so each
distinct count is a ``dropDuplicates`` on (group, value) in its own branch;
the branches are unioned and summed per group.  The dedup state is keyed by
(group, value), so it spreads over the cluster even when one group is hot.

Sinks (``foreachBatch``):

* ``complete`` -- the whole aggregate is rewritten each batch; used when the
  number of groups is bounded (months x territories, days x countries).
* ``update``   -- only the groups changed in the batch are written, into a
  partition named by the batch id (merge-on-read); the current value of a
  group is its row from the latest batch.  Used for per-customer state whose
  size grows with the data: a batch costs its changes, not the whole table.

Both sinks are idempotent per batch (a replayed batch overwrites the same
files), so a batch re-run after a failure writes the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyho.functions.columns import elapsed_days, month_end
from tallyho.functions.joins import bounded_broadcast
from tallyho.operators.rfm import WINDOW_END, WINDOW_START, counted_lines

TERRITORY_BROADCAST_ROWS = 10_000


def _tagged(df: DataFrame, keys: list[str], kind: str, value=None, amount=None,
            dedup: bool = False) -> DataFrame:
    out = df.select(*keys, F.lit(kind).alias("kind"),
                    (value if value is not None else F.lit(None)).cast("string").alias("v"),
                    (amount if amount is not None else F.lit(None)).cast("decimal(38,4)").alias("amount"))
    if dedup:
        out = out.where(F.col("v").isNotNull()).dropDuplicates(keys + ["kind", "v"])
    return out


def _count_kind(kind: str) -> F.Column:
    return F.count(F.when(F.col("kind") == kind, 1))


def monthly_sales_updates(orders: DataFrame, territories: DataFrame) -> DataFrame:
    """Streaming monthly territory sales: orders, distinct customers, distinct
    salespeople and exact revenue per (order_month, country_code, region).

    ``order_id`` is unique in the order table, so orders are counted per row.
    """
    terr = bounded_broadcast(territories.select("territory_id", "country_code",
                                                F.col("name").alias("region")),
                             TERRITORY_BROADCAST_ROWS)
    rows = (orders.select(month_end("order_ts").alias("order_month"), "territory_id", "order_id",
                          "customer_id", "sales_person_id", "total_due")
            .join(terr, "territory_id", "inner"))
    keys = ["order_month", "country_code", "region"]
    branches = (_tagged(rows, keys, "order", amount=F.col("total_due"))
                .unionByName(_tagged(rows, keys, "customer", value=F.col("customer_id"), dedup=True))
                .unionByName(_tagged(rows, keys, "sales_person", value=F.col("sales_person_id"),
                                     dedup=True)))
    return branches.groupBy(*keys).agg(
        _count_kind("order").alias("number_orders"),
        _count_kind("customer").alias("number_customers"),
        _count_kind("sales_person").alias("number_sales_persons"),
        F.sum("amount").alias("total_exact"))


def monthly_sales_view(table: DataFrame) -> DataFrame:
    """The monthly_sales columns from the maintained table."""
    return table.select("order_month", "country_code", "region",
                        F.col("number_orders").cast("bigint"), F.col("number_customers").cast("bigint"),
                        F.col("number_sales_persons").cast("bigint"),
                        F.round("total_exact", 0).cast("bigint").alias("total_with_tax"))


def rfm_state_updates(lines: DataFrame, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Streaming per-(customer_id, country) state: latest purchase, distinct
    invoices and spend over counted lines (repeated lines count each time)."""
    rows = counted_lines(lines, start, end)
    keys = ["customer_id", "country"]
    timed = rows.select(*keys, "invoice_no", "invoice_ts",
                        (F.col("quantity") * F.col("unit_price")).alias("line_amount"))
    spend = timed.select(*keys, F.lit("line").alias("kind"), F.lit(None).cast("string").alias("v"),
                         F.col("line_amount").cast("decimal(38,4)").alias("amount"), "invoice_ts")
    invoices = (timed.select(*keys, F.lit("invoice").alias("kind"), F.col("invoice_no").alias("v"),
                             F.lit(None).cast("decimal(38,4)").alias("amount"),
                             F.lit(None).cast("timestamp_ntz").alias("invoice_ts"))
                .dropDuplicates(keys + ["kind", "v"]))
    return spend.unionByName(invoices).groupBy(*keys).agg(
        F.max("invoice_ts").alias("last_ts"),
        _count_kind("invoice").alias("frequency"),
        F.sum("amount").alias("monetary"))


def rfm_metrics_view(table: DataFrame, end=WINDOW_END) -> DataFrame:
    """rfm_metrics from the maintained state: groups with positive spend."""
    return table.where(F.col("monetary") > 0).select(
        "customer_id", "country",
        elapsed_days(F.col("last_ts"), F.lit(end).cast("timestamp_ntz")).cast("bigint").alias("recency"),
        F.col("frequency").cast("bigint"), F.col("monetary").cast("decimal(38,4)"))


def daily_sales_updates(lines: DataFrame) -> DataFrame:
    """Streaming daily invoices (distinct), lines and revenue per (invoice_date, country),
    cancellations and negative prices included."""
    keys = ["invoice_date", "country"]
    rows = lines.select(F.to_date("invoice_ts").alias("invoice_date"), "country", "invoice_no",
                        (F.col("quantity") * F.col("unit_price")).alias("line_amount"))
    branches = (_tagged(rows, keys, "line", amount=F.col("line_amount"))
                .unionByName(_tagged(rows, keys, "invoice", value=F.col("invoice_no"), dedup=True)))
    return branches.groupBy(*keys).agg(
        _count_kind("invoice").alias("invoices"),
        _count_kind("line").alias("lines"),
        F.sum("amount").cast("decimal(38,4)").alias("revenue"))


def start_feed(updates: DataFrame, table: str, checkpoint: str, mode: str = "complete",
               available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Start maintaining ``table`` from a streaming aggregation.

    ``mode="complete"`` rewrites the table each batch; ``mode="update"``
    writes each batch's changed groups to its own partition (read the current
    state with :func:`read_feed` and the group keys).  With ``available_now``
    the query processes what is available and stops; otherwise it keeps running.
    """
    if mode not in ("complete", "update"):
        raise ValueError(f"mode must be 'complete' or 'update', not {mode!r}")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if mode == "complete":
            batch.write.mode("overwrite").parquet(table)
        else:
            batch.write.mode("overwrite").parquet(f"{table}/_batch={batch_id}")

    writer = (updates.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def run_feed(updates: DataFrame, table: str, checkpoint: str, mode: str = "complete") -> None:
    """Process everything available now into ``table`` and return when done."""
    start_feed(updates, table, checkpoint, mode, available_now=True).awaitTermination()


def read_feed(spark: SparkSession, table: str, columns: list[str] | None = None,
              keys: list[str] | None = None) -> DataFrame:
    """The current content of a maintained table.

    For an update-mode table pass its ``keys``: each group's row from the
    latest batch is taken (one aggregation, combined map-side, so a group
    updated in many batches is reduced before the shuffle).
    """
    df = spark.read.parquet(table)
    if keys:
        values = [c for c in df.columns if c not in keys and c != "_batch"]
        latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("_row"))
        df = latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
    return df.select(*(columns or [c for c in df.columns if c != "_batch"]))
