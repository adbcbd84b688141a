"""Corridor jobs: which category x customer-state lanes cost the most to serve.

All read the stored fact table; ranking and cutoff jobs read the stored
corridor summary so every consumer sees the same doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from costlane.operators import corridors as C, cost_history, rank_confidence
from costlane.operators.frames import side_by_side
from costlane.plans.context import Sources
from costlane.plans.fact_sql import PROCESSED_ORDERS_SQL

REPORT_CSV = {"escape": '"', "nullValue": "\\N", "ignoreLeadingWhiteSpace": False,
              "ignoreTrailingWhiteSpace": False}
REPORT_SCHEMA = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("product_category_name", T.StringType()),
    T.StructField("customer_state", T.StringType()),
    T.StructField("total_orders", T.LongType()),
    T.StructField("avg_cost_to_serve", T.DoubleType()),
    T.StructField("avg_cost_pct", T.DoubleType()),
    T.StructField("problem_rate", T.DoubleType()),
])


def corridor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items, mean cost, mean cost share and problem rate per corridor (>= 5 items)."""
    return Sources(spark, data_dir).corridors().select(*C.CORRIDOR_COLUMNS)


def write_corridor_report(ranked: DataFrame, path: str) -> DataFrame:
    """Write the ranked report as one headered CSV in rank order to a new folder
    and read it back with the declared schema. The report has one row per corridor,
    a number bounded by the category and state lists, so one file is written. Text
    comes back as it was, with its spaces, quotes and line breaks; NULL and empty
    text stay apart."""
    (ranked.coalesce(1).sortWithinPartitions("rank").write.mode("errorifexists")
     .options(header=True, **REPORT_CSV).csv(path))
    return (ranked.sparkSession.read.schema(REPORT_SCHEMA)
            .options(header=True, multiLine=True, **REPORT_CSV).csv(path))


def corridor_cost_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each corridor turned costly or cheap: its periods of steady cost share."""
    return cost_history.cost_shifts(Sources(spark, data_dir).fact())


def corridor_rank_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How sure each corridor's rank is, from a bootstrap over orders."""
    src = Sources(spark, data_dir)
    return rank_confidence.rank_confidence(src.fact(), src.corridors())


def corridor_cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and extreme cost shares of each corridor, by month and to date. The monthly
    summaries are stored."""
    src = Sources(spark, data_dir)
    return cost_history.cost_percentiles(src.workspace.read_or_build(
        "corridor_month_sketches", lambda: cost_history.month_sketches(src.fact())))


def corridor_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every corridor by mean cost share (building and storing the fact
    table first if this input has none), write the ranked CSV report and
    print the ten costliest."""
    src = Sources(spark, data_dir)
    corridors = src.corridors()
    src.workspace.publish(C.rank_corridors(corridors), "corridor_report")
    report = src.workspace.read("corridor_report")
    run, path = src.workspace.new_run("corridor_report_csv")
    write_corridor_report(report, path)
    src.workspace.mark_published("corridor_report_csv", run, "csv")
    for row in report.where(F.col("rank") <= 10).orderBy("rank").collect():
        print(row["rank"], row["product_category_name"], row["customer_state"],
              row["total_orders"], row["avg_cost_pct"], row["problem_rate"])
    return report


def top_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten corridors that cost the most to serve relative to price."""
    return C.top_corridors(Sources(spark, data_dir).corridors(), 10)


def corridor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten costliest corridors with percent and currency text."""
    return C.corridor_report(top_corridors(spark, data_dir))


def state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer state: unweighted mean corridor share and total items."""
    return C.state_summary(Sources(spark, data_dir).corridors())


def state_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer states ranked by mean corridor share, costliest first."""
    return C.state_ranking(state_summary(spark, data_dir))


def worst_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corridors at or above the 90th percentile of mean cost share."""
    return C.worst_corridors(Sources(spark, data_dir).corridors())


def worst_corridor_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact items that fall in a worst corridor."""
    src = Sources(spark, data_dir)
    items = C.worst_corridor_items(src.fact(), src.worst_corridors())
    return items.select("order_id", "order_item_id", "product_category_name", "customer_state",
                        "price", "freight_value", "is_problem_order")


def corridor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of corridors, of worst corridors, and the cutoff."""
    corridors = Sources(spark, data_dir).corridors()
    return C.corridor_counts(corridors, C.worst_corridors(corridors))


def overview_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corridor and worst-corridor counts, the costliest corridor, fact size."""
    src = Sources(spark, data_dir)
    corridors = src.corridors()
    counts = C.corridor_counts(corridors, C.worst_corridors(corridors))
    n_items = src.fact().agg(F.count(F.lit(1)).cast("bigint").alias("n_items"))
    top = C.top_corridors(corridors, 1).select(
        F.col("product_category_name").alias("top_category"),
        F.col("customer_state").alias("top_state"),
        F.col("avg_cost_pct").alias("top_cost_pct"),
        F.col("problem_rate").alias("top_problem_rate"),
        F.lit(1).alias("_one"))
    row = side_by_side(counts, n_items).withColumn("_one", F.lit(1))
    return row.join(top, "_one", "left").select(
        F.col("n_corridors"), F.col("n_worst").alias("n_worst_corridors"),
        "top_category", "top_state", "top_cost_pct", "top_problem_rate", "n_items")


# Statements of the same results in DuckDB SQL, for tests. ---------------
CORRIDOR_SUMMARY_SQL = f"""
SELECT product_category_name, customer_state, count(*)::BIGINT AS total_orders,
       avg(cost_to_serve) AS avg_cost_to_serve,
       avg(cost_pct_of_order) AS avg_cost_pct,
       avg(is_problem_order) AS problem_rate
FROM ({PROCESSED_ORDERS_SQL}) fact
WHERE product_category_name IS NOT NULL AND customer_state IS NOT NULL
GROUP BY product_category_name, customer_state
HAVING count(*) >= 5
"""

CORRIDOR_SUMMARY_REPORT_SQL = f"""
SELECT (row_number() OVER (ORDER BY avg_cost_pct DESC NULLS LAST, product_category_name,
                            customer_state))::INTEGER AS rank, *
FROM ({CORRIDOR_SUMMARY_SQL}) c
"""

TOP_CORRIDORS_SQL = f"SELECT * FROM ({CORRIDOR_SUMMARY_REPORT_SQL}) r WHERE rank <= 10"

CORRIDOR_REPORT_SQL = f"""
SELECT rank, product_category_name AS category, customer_state, total_orders AS orders,
       'BRL ' || printf('%.2f', avg_cost_to_serve) AS avg_cost,
       printf('%.2f', avg_cost_pct * 100) || '%' AS cost_pct,
       printf('%.2f', problem_rate * 100) || '%' AS problem_rate
FROM ({TOP_CORRIDORS_SQL}) t
"""

STATE_SUMMARY_SQL = f"""
SELECT customer_state, avg(avg_cost_pct) AS avg_cost_pct, sum(total_orders)::BIGINT AS total_orders
FROM ({CORRIDOR_SUMMARY_SQL}) c GROUP BY customer_state
"""

STATE_RANKING_SQL = f"""
SELECT (row_number() OVER (ORDER BY avg_cost_pct DESC NULLS LAST, customer_state))::INTEGER AS rank,
       customer_state, avg_cost_pct, total_orders
FROM ({STATE_SUMMARY_SQL}) s
"""

WORST_CORRIDORS_SQL = f"""
WITH c AS ({CORRIDOR_SUMMARY_SQL}),
q AS (SELECT quantile_cont(avg_cost_pct, 0.9) AS cutoff FROM c WHERE avg_cost_pct IS NOT NULL)
SELECT c.*, q.cutoff FROM c, q WHERE c.avg_cost_pct >= q.cutoff
"""

WORST_CORRIDOR_ITEMS_SQL = f"""
WITH w AS ({WORST_CORRIDORS_SQL})
SELECT order_id, order_item_id, product_category_name, customer_state, price, freight_value,
       is_problem_order
FROM ({PROCESSED_ORDERS_SQL}) f
WHERE (product_category_name, customer_state) IN (SELECT (product_category_name, customer_state) FROM w)
"""

CORRIDOR_COUNTS_SQL = f"""
WITH c AS ({CORRIDOR_SUMMARY_SQL}),
q AS (SELECT quantile_cont(avg_cost_pct, 0.9) AS cutoff FROM c WHERE avg_cost_pct IS NOT NULL)
SELECT (SELECT count(*) FROM c)::BIGINT AS n_corridors,
       (SELECT count(*) FROM c, q WHERE c.avg_cost_pct >= q.cutoff)::BIGINT AS n_worst,
       (SELECT cutoff FROM q) AS cutoff
"""

OVERVIEW_HEADLINES_SQL = f"""
WITH cc AS ({CORRIDOR_COUNTS_SQL}), r AS ({CORRIDOR_SUMMARY_REPORT_SQL})
SELECT cc.n_corridors, cc.n_worst AS n_worst_corridors,
       r.product_category_name AS top_category, r.customer_state AS top_state,
       r.avg_cost_pct AS top_cost_pct, r.problem_rate AS top_problem_rate,
       (SELECT count(*) FROM ({PROCESSED_ORDERS_SQL}) f)::BIGINT AS n_items
FROM cc LEFT JOIN r ON r.rank = 1
"""
