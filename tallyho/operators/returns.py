"""Matching returned invoice lines with the purchases they undo.

A return is matched with the latest earlier purchase of the same customer and
product that holds at least as many units.  Lines are sorted by customer,
product and time and swept once.  The sweep remembers only purchases that a
later, larger one hasn't made useless, so it holds few rows however long a
customer's history is.

The sort deals lines by ranges of (customer, product, time), so one busy pair
spreads over many tasks.  What a task still remembers of such a pair at its end
is handed to the pair's later tasks, for returns that found nothing in their own.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.functions.columns import elapsed_days
from tallyho.functions.joins import bounded_broadcast
from tallyho.session import shared_dir

PAIR = ["customer_id", "stock_code"]
_ORDER = [*PAIR, "invoice_ts", "is_return", "invoice_no"]
#: A customer's product, the task that swept it, and a line with the purchase found for it.
_SWEPT = ("customer_id long, stock_code string, part int, is_return boolean, invoice_ts timestamp_ntz, "
          "invoice_no string, units long, country string, unit_price decimal(19,4), "
          "purchase_ts timestamp_ntz, purchase_invoice_no string")
RETURN_COLUMNS = ["invoice_no", "stock_code", "customer_id", "country", "invoice_ts", "units", "refund",
                  "purchase_invoice_no", "purchase_ts", "days_to_return"]


def returned_lines(lines: DataFrame) -> DataFrame:
    """Cancellation lines (invoice numbers starting with 'C') that take units back."""
    return lines.where(F.col("invoice_no").startswith("C") & (F.col("quantity") < 0))


def purchased_lines(lines: DataFrame) -> DataFrame:
    return lines.where(~F.col("invoice_no").startswith("C") & (F.col("quantity") > 0))


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Returns with the purchase found for each, then the purchases remembered of the last pair.

    Lines must be sorted by pair and time, purchases before returns of the same
    time.  ``sizes`` holds negated units of the remembered purchases: oldest and
    largest first, so the last one that is large enough is the latest.
    """
    pair, sizes, purchases, schema = None, [], [], None
    for batch in batches:
        schema = batch.schema
        keys = zip(*(batch.column(c).to_pylist() for c in PAIR))
        rows = zip(keys, *(batch.column(c).to_pylist() for c in ("is_return", "units", "invoice_ts", "invoice_no", "part")))
        found, times, numbers = [], [], []
        for place, (key, is_return, units, at, number, part) in enumerate(rows):
            if key != pair:
                pair, sizes, purchases = key, [], []
            if is_return:
                last = bisect_right(sizes, -units) - 1
                found.append(place)
                times.append(purchases[last][0] if last >= 0 else None)
                numbers.append(purchases[last][1] if last >= 0 else None)
            else:
                while sizes and -sizes[-1] <= units:
                    sizes.pop()
                    purchases.pop()
                sizes.append(-units)
                purchases.append((at, number, part))
        out = batch.take(pa.array(found, pa.int64()))
        out = out.set_column(schema.get_field_index("purchase_ts"), "purchase_ts", pa.array(times, pa.timestamp("us")))
        yield out.set_column(schema.get_field_index("purchase_invoice_no"), "purchase_invoice_no", pa.array(numbers, pa.string()))
    if purchases:
        left = [dict(zip(PAIR, pair), part=part, is_return=False, units=-size, invoice_ts=at, invoice_no=number)
                for size, (at, number, part) in zip(sizes, purchases)]
        yield pa.RecordBatch.from_pylist(left, schema=schema)


def match_returns(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per returned line with the customer's latest purchase that it can undo.

    That purchase has the same customer and stock code, at least the returned
    units and a time not after the return's; of several at that time the larger
    invoice number wins.  One purchase may serve several returns.  Without a
    purchase, and for unknown customers, the purchase columns are NULL.
    ``tasks`` defaults to the session's shuffle partitions.
    """
    shared_dir(lines.sparkSession)  # gives a local session its checkpoint folder
    returns = returned_lines(lines)
    known = returns.where(F.col("customer_id").isNotNull())
    # Purchases of products that the customer never returned leave before the sort.
    purchases = purchased_lines(lines).join(bounded_broadcast(known.select(*PAIR).distinct(), 1_000_000), PAIR, "left_semi")
    columns = ["customer_id", "stock_code", "invoice_ts", "invoice_no", "country", "unit_price"]
    both = known.select(*columns, F.lit(True).alias("is_return"), (-F.col("quantity").cast("long")).alias("units")).unionByName(
        purchases.select(*columns, F.lit(False).alias("is_return"), F.col("quantity").cast("long").alias("units")))
    ranged = both.repartitionByRange(*_ORDER) if tasks is None else both.repartitionByRange(tasks, *_ORDER)
    ranged = ranged.sortWithinPartitions(*_ORDER).withColumns({
        "part": F.spark_partition_id(), "purchase_ts": F.lit(None).cast("timestamp_ntz"),
        "purchase_invoice_no": F.lit(None).cast("string")})
    fields = [f.split()[0] for f in _SWEPT.split(", ")]
    # Range borders come from a sample, so the rows are swept and kept once.
    swept = ranged.select(*fields).mapInArrow(_sweep, _SWEPT).checkpoint()

    found = swept.where("is_return")
    remembered = swept.where("not is_return").select(
        *PAIR, F.col("part").alias("from_part"), "invoice_ts", "invoice_no", "units")
    # A task remembers one pair at its end: the one that the next task may go on with.
    going_on = remembered.groupBy(*PAIR).agg(F.min("from_part").alias("first_part"))
    open_returns = found.join(F.broadcast(going_on), PAIR, "left").withColumn(
        "open", F.col("purchase_ts").isNull() & F.coalesce(F.col("part") > F.col("first_part"), F.lit(False))).drop("first_part")
    again = open_returns.where("open").drop("open")
    wanted = again.groupBy(*PAIR, "part").agg(F.min("units").alias("least"))
    handed = wanted.join(remembered, PAIR).where("from_part < part and units >= least").select(
        *PAIR, "part", F.lit(False).alias("is_return"), "invoice_ts", "invoice_no", "units")
    second = again.unionByName(handed, allowMissingColumns=True).repartition(*PAIR, "part").sortWithinPartitions(
        *PAIR, "part", "invoice_ts", "is_return", "invoice_no")
    # Pairs stay apart by task, since each has its own share of remembered purchases.
    matched_later = (second.withColumn("stock_code", F.struct("stock_code", "part"))
                     .select(*fields).mapInArrow(_sweep, _SWEPT.replace(
                         "stock_code string", "stock_code struct<stock_code: string, part: int>"))
                     .where("is_return").withColumn("stock_code", F.col("stock_code.stock_code")))
    unknown = returns.where(F.col("customer_id").isNull()).withColumn("units", -F.col("quantity").cast("long"))
    result = open_returns.where("not open").drop("open").unionByName(matched_later).unionByName(
        unknown.select(*columns, "units"), allowMissingColumns=True)
    return result.select(
        *RETURN_COLUMNS[:6], (F.col("units") * F.col("unit_price")).cast("decimal(30,4)").alias("refund"),
        "purchase_invoice_no", "purchase_ts", elapsed_days("purchase_ts", "invoice_ts").alias("days_to_return"))
