"""Products bought together: pair counts within orders.

Orders are reduced to their distinct products once.  Each product of an order
is then paired with those behind it, and pairs are counted before they are
shuffled, so the shuffle grows with the catalogue and not with the orders.  An
order with very many products is cut into slices that go to different tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyho.functions.joins import bounded_broadcast

#: Products of one order that one task pairs with the rest of the order.
SLICE = 256
#: Product pairs that are broadcast at most (about 100 MB); more are joined with a shuffle.
BROADCAST_PAIRS = 2_000_000


def order_products(details: DataFrame) -> DataFrame:
    """(order_id, products): each order's distinct products in ascending order."""
    return details.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))


def _pairs(baskets: DataFrame, first: str, last) -> DataFrame:
    """(product_a, product_b) for the products at places ``first`` to ``last`` (0-based) and all behind them."""
    place = baskets.select("products", F.explode(F.sequence(F.col(first), last)).alias("at"))
    behind = F.expr("slice(products, at + 2, size(products))")
    return place.select(F.get("products", F.col("at")).alias("product_a"), F.explode(behind).alias("product_b"))


def pair_counts(baskets: DataFrame, slice_size: int = SLICE) -> DataFrame:
    """Orders that contain both products of each pair, ``product_a < product_b``."""
    last = F.size("products") - 1
    usual = baskets.where((F.size("products") > 1) & (F.size("products") <= slice_size)).withColumn("start", F.lit(0))
    large = baskets.where(F.size("products") > slice_size).withColumn(
        "start", F.explode(F.sequence(F.lit(0), last, F.lit(slice_size)))).repartition("order_id", "start")
    pairs = _pairs(usual, "start", last).unionAll(
        _pairs(large, "start", F.least(F.col("start") + slice_size - 1, last)))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))


def product_affinity(details: DataFrame) -> DataFrame:
    """How often two products share an order, and how much more often than by chance (``lift``)."""
    baskets = order_products(details)
    alone = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    # One row: the number of orders.
    orders = F.broadcast(details.agg(F.count_distinct("order_id").alias("orders")))
    a = bounded_broadcast(alone.select(F.col("product").alias("product_a"), F.col("n").alias("orders_a")))
    b = bounded_broadcast(alone.select(F.col("product").alias("product_b"), F.col("n").alias("orders_b")))
    together = F.col("orders_together").cast("double")
    return pair_counts(baskets).join(a, "product_a").join(b, "product_b").crossJoin(orders).select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (together / F.col("orders_a")).alias("confidence_ab"), (together / F.col("orders_b")).alias("confidence_ba"),
        (together * F.col("orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


def _shares(baskets: DataFrame) -> DataFrame:
    """(held, product_id, share): of the orders with ``held``, how many have the product too, in millionths.

    Every product also comes with itself.
    """
    pairs = pair_counts(baskets)
    both = pairs.select(F.col("product_a").alias("held"), F.col("product_b").alias("product_id"), "orders_together").unionAll(
        pairs.select("product_b", "product_a", "orders_together"))
    alone = baskets.select(F.explode("products").alias("held")).groupBy("held").agg(F.count(F.lit(1)).alias("orders"))
    # Whole numbers round exact halves up, whatever the quotient's binary form.
    share = F.expr("(2000000 * orders_together + orders) div (2 * orders)")
    return both.join(bounded_broadcast(alone), "held").select("held", "product_id", share.alias("share")).unionAll(
        alone.select("held", "held", F.lit(1_000_000).cast("long")))


def customer_offers(orders: DataFrame, details: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products on sale that go best with what each customer has and that they don't have.

    A product's score adds up, over the customer's products, the share of orders
    with that product which also contain the offered one.  A customer's products
    are put in one partition first; they are never more than the catalogue, and
    all later steps stay in that partition.
    """
    newest = F.broadcast(orders.agg(F.to_date(F.max("order_ts")).alias("today")))
    on_sale = products.crossJoin(newest).where("sell_end_date is null or sell_end_date > today").select("product_id")
    shares = _shares(order_products(details)).join(
        bounded_broadcast(on_sale.withColumn("on_sale", F.lit(True))), "product_id", "left").where("on_sale and share > 0")
    # A stated number keeps the partitions apart: these narrow rows grow many times in the join.
    parts = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    has = orders.select("order_id", "customer_id").join(details.select("order_id", "product_id"), "order_id").select(
        "customer_id", F.col("product_id").alias("held")).distinct().repartition(parts, "customer_id")
    scores = has.join(bounded_broadcast(shares.checkpoint(), BROADCAST_PAIRS), "held").groupBy("customer_id", "product_id").agg(
        F.sum("share").alias("millionths"), F.bool_or(F.col("held") == F.col("product_id")).alias("has_it"))
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("millionths"), "product_id"))
    score = (F.col("millionths").cast("decimal(20,0)") * F.lit("0.000001").cast("decimal(6,6)")).cast("decimal(20,6)")
    return scores.where("not has_it").withColumn("offer_rank", place).where(F.col("offer_rank") <= k).select(
        "customer_id", "offer_rank", "product_id", score.alias("score"))
