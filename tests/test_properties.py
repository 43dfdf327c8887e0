"""Properties: results survive repartitioning, splits partition the cohort,
confusion cells add up, calendar recency differs from elapsed recency only
by the time of day."""

from pyspark.sql import functions as F

from tallyho.operators import cohort, evaluation, rfm, sales
from tallyho.plans import customer_reports

from frames import normalise


def test_results_survive_repartitioning(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/invoice_line.parquet")
    a = normalise(rfm.rfm_metrics(lines).collect())
    b = normalise(rfm.rfm_metrics(lines.repartition(13, "stock_code")).collect())
    assert a == b
    orders = spark.read.parquet(f"{sf001}/order_header.parquet")
    terr = spark.read.parquet(f"{sf001}/territory.parquet")
    assert normalise(sales.monthly_sales(orders, terr).collect()) == normalise(
        sales.monthly_sales(orders.repartition(7), terr).collect())


def test_split_partitions_the_cohort(spark, sf001):
    patients = cohort.complete_cases(spark.read.parquet(f"{sf001}/patient.parquet"))
    split = cohort.train_test_split(patients)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert set(counts) == {"train", "test"} and sum(counts.values()) == patients.count()


def test_confusion_cells_add_up(spark, sf001):
    scored = evaluation.stand_in_scores(spark.read.parquet(f"{sf001}/patient.parquet"))
    cells = evaluation.confusion_matrix(scored).collect()
    assert len(cells) == 4 and sum(r["n"] for r in cells) == scored.count()


def test_calendar_recency_is_elapsed_or_one_more(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/invoice_line.parquet")
    e = rfm.rfm_metrics(lines).select("customer_id", "country", F.col("recency").alias("e"))
    c = rfm.rfm_metrics(lines, recency="calendar").select("customer_id", "country",
                                                          F.col("recency").alias("c"))
    diffs = {r["d"] for r in e.join(c, ["customer_id", "country"]).select(
        (F.col("c") - F.col("e")).alias("d")).collect()}
    assert diffs <= {0, 1}


def test_overview_limit_keeps_largest_spenders(spark, sf001):
    top = customer_reports.customer_overview(spark, sf001, limit=5).collect()
    everyone = customer_reports.customer_overview(spark, sf001).collect()
    assert len(top) == 5
    assert min(r["total_amount"] for r in top) >= sorted(
        (r["total_amount"] for r in everyone), reverse=True)[4]


def test_cluster_settings_scale_with_input():
    from tallyho.session import cluster_settings
    small = cluster_settings(10 * 1024 ** 2, total_cores=8)
    big = cluster_settings(100 * 1024 ** 4, total_cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "24"
    assert int(big["spark.sql.shuffle.partitions"]) == 524288
