"""Sales dashboard feeds and headline figures.

The order-line fact repeats the header totals on every line (that is what the
dashboard imports).  The KPI operators never sum that fact directly: lines are
first reduced to one row per order (a partial aggregation that shrinks the
shuffle to about one row per order), joined one-to-one to the header, and
only then summed, so header totals count once per order.  The per-product
reports compute money from integer unit sums per distinct price, so exact
decimal multiplication runs on a few rows per product instead of every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.functions.columns import month_end, round_half_up
from tallyho.functions.joins import bounded_broadcast

LINE_COLUMNS = ["order_id", "sub_total", "total_due", "order_qty", "unit_price", "product_id",
                "standard_cost", "list_price"]
KPI_COLUMNS = ["orders", "lines", "units", "revenue", "cost", "profit", "margin", "sub_total",
               "total_due"]

# The product table is a fixed catalogue (hundreds of rows).  Broadcasting it
# also keeps a very popular product from skewing a shuffle join.
PRODUCT_BROADCAST_ROWS = 1_000_000
TERRITORY_BROADCAST_ROWS = 10_000


def _products(products: DataFrame, *cols: str) -> DataFrame:
    return bounded_broadcast(products.select("product_id", *cols), PRODUCT_BROADCAST_ROWS)


def sales_product_lines(orders: DataFrame, details: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order line whose order and product exist, with header totals and product prices."""
    lines = details.select("order_id", "order_qty", "unit_price", "product_id")
    header = orders.select("order_id", "sub_total", "total_due")
    return (lines.join(_products(products, "standard_cost", "list_price"), "product_id", "inner")
            .join(header, "order_id", "inner")
            .select(*LINE_COLUMNS))


def sales_territories(territories: DataFrame) -> DataFrame:
    """Territory dimension for filtering sales by country."""
    return territories.select("territory_id", "name", "country_code")


def _line_money(details: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with products, and exact line revenue and cost."""
    return (details.select("order_id", "order_qty", "unit_price", "product_id")
            .join(_products(products, "standard_cost"), "product_id", "inner")
            .select("order_id", "order_qty",
                    (F.col("order_qty") * F.col("unit_price")).alias("line_revenue"),
                    (F.col("order_qty") * F.col("standard_cost")).alias("line_cost")))


def order_line_totals(details: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, units, revenue and cost per order (lines without a known product excluded)."""
    return _line_money(details, products).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("order_qty").alias("n_units"),
        F.sum("line_revenue").alias("revenue"),
        F.sum("line_cost").alias("cost"))


def sales_kpis(orders: DataFrame, details: DataFrame, products: DataFrame,
               by: list | None = None, territories: DataFrame | None = None) -> DataFrame:
    """Orders, lines, units, revenue, cost, profit, margin and once-per-order header totals.

    ``by`` may name ``"order_month"`` and/or ``"country_code"`` (the latter
    needs ``territories``).  With no ``by`` the result is one row.
    """
    by = list(by or [])
    per_order = order_line_totals(details, products)
    header_cols = [F.col("order_id"), F.col("sub_total"), F.col("total_due")]
    if "order_month" in by:
        header_cols.append(month_end("order_ts").alias("order_month"))
    if "country_code" in by:
        header_cols.append(F.col("territory_id"))
    header = orders.select(*header_cols)
    if "country_code" in by:
        if territories is None:
            raise ValueError("country_code grouping needs the territory table")
        terr = bounded_broadcast(territories.select("territory_id", "country_code"),
                                 TERRITORY_BROADCAST_ROWS)
        header = header.join(terr, "territory_id", "inner").drop("territory_id")
    joined = per_order.join(header, "order_id", "inner")
    aggs = [
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.sum("n_units").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
        F.sum("cost").cast("decimal(38,4)").alias("cost"),
        F.sum("sub_total").cast("decimal(38,4)").alias("sub_total"),
        F.sum("total_due").cast("decimal(38,4)").alias("total_due"),
    ]
    grouped = joined.groupBy(*by).agg(*aggs) if by else joined.agg(*aggs)
    profit = (F.col("revenue") - F.col("cost")).cast("decimal(38,4)")
    return grouped.select(
        *by, "orders", "lines", "units", "revenue", "cost", profit.alias("profit"),
        F.try_divide((F.col("revenue") - F.col("cost")).cast("double"),
                     F.col("revenue").cast("double")).alias("margin"),
        "sub_total", "total_due")


def _priced_quantities(orders: DataFrame, details: DataFrame, products: DataFrame) -> DataFrame:
    """Units per (order_month, product, unit price, discount) with the product's
    category and cost: the grain at which money is computed.

    Money is exact decimal arithmetic, which Spark runs on arbitrary-precision
    numbers once precision passes 18 digits -- expensive per line.  Lines are
    therefore first reduced with integer sums to one row per distinct price
    and discount of a product in a month (a handful per product), and the
    multiplications happen only on those rows.  Exact, and the shuffle carries
    only pre-aggregated rows.
    """
    header = orders.select("order_id", month_end("order_ts").alias("order_month"))
    by_price = (details.select("order_id", "product_id", "order_qty", "unit_price", "unit_price_discount")
                .join(header, "order_id", "inner")
                .groupBy("order_month", "product_id", "unit_price", "unit_price_discount")
                .agg(F.sum("order_qty").alias("units")))
    # 19 + 5 + 12 digits and two for carries: the product keeps all eight decimals within 38 digits.
    units = F.col("units").cast("decimal(12,0)")
    keep = (F.lit(1) - F.col("unit_price_discount")).cast("decimal(5,4)")
    return by_price.join(_products(products, "category", "standard_cost"), "product_id", "inner").select(
        "order_month", "product_id", "category", "units",
        (F.col("unit_price") * keep * units).alias("net"),
        (units * F.col("standard_cost")).alias("line_cost"))


def _money_totals(priced: DataFrame, keys: list[str]) -> DataFrame:
    return priced.groupBy(*keys).agg(
        F.sum("units").cast("bigint").alias("units"),
        round_half_up(F.sum("net"), 2).cast("decimal(38,2)").alias("net_revenue"),
        round_half_up(F.sum("line_cost"), 2).cast("decimal(38,2)").alias("cost"))


def product_sales_monthly(orders: DataFrame, details: DataFrame, products: DataFrame) -> DataFrame:
    """Units, distinct orders, net revenue, cost and profit per product and month.

    Money comes from :func:`_priced_quantities` (exact, computed per distinct
    price).  Distinct orders are counted from a narrow (month, product, order)
    projection of the lines with known products, then joined on the small
    (month, product) key.
    """
    money = _money_totals(_priced_quantities(orders, details, products),
                          ["order_month", "product_id", "category"])
    header = orders.select("order_id", month_end("order_ts").alias("order_month"))
    known = _products(products)
    order_counts = (details.select("order_id", "product_id").join(known, "product_id", "left_semi")
                    .join(header, "order_id", "inner")
                    .select("order_month", "product_id", "order_id").distinct()
                    .groupBy("order_month", "product_id").agg(F.count(F.lit(1)).alias("orders")))
    joined = money.join(order_counts, ["order_month", "product_id"], "inner")
    return joined.select("order_month", "product_id", "category", "orders", "units",
                         "net_revenue", "cost",
                         (F.col("net_revenue") - F.col("cost")).cast("decimal(38,2)").alias("profit"))


def category_margin_monthly(orders: DataFrame, details: DataFrame, products: DataFrame) -> DataFrame:
    """Units, net revenue, cost, profit and margin per product category and month.

    Money is computed per distinct price (:func:`_priced_quantities`), exact.
    """
    grouped = _money_totals(_priced_quantities(orders, details, products), ["order_month", "category"])
    profit = (F.col("net_revenue") - F.col("cost")).cast("decimal(38,2)")
    return grouped.select("order_month", "category", "units", "net_revenue", "cost",
                          profit.alias("profit"),
                          F.try_divide(profit.cast("double"), F.col("net_revenue").cast("double"))
                          .alias("margin"))
