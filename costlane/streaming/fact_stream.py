"""Keep the item-level fact table and the corridor summary current while
orders, items and payments arrive as streams.

Two streaming queries, both built from Spark's own stateful operators:

* A streaming aggregation keeps one row of state for each order: the order and
  its items, each with the time of the micro-batch it came in. Items that land
  before their order wait there. An item is complete in the batch in which the
  later of the two first came, so a repeated row changes nothing. Each
  micro-batch's newly complete items go through the same
  master-table and fact operators as the batch job, against the static
  dimensions, and are appended to the fact table under the batch id; the
  corridor sums advance by exactly those items.
* Payments are reduced per order by a streaming aggregation to the largest
  single payment (ties to the lowest payment number); every change of an
  order's primary payment is appended under the batch id.

The current fact joins each item with its order's latest primary payment
when read, so a later, larger payment replaces the one of rows already
written. Every micro-batch's output is committed as a new attempt under its
batch id, so a batch replayed after a restart (offsets and operator state
come from the checkpoint) supersedes its earlier attempt and leaves the same
result.
"""

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from costlane.operators.cost import processed_orders
from costlane.operators.master import master_table
from costlane.plans.fact_sql import PROCESSED_ORDERS_SQL
from costlane.schemas import CORRIDOR_KEYS, FACT_COLUMNS, RAW_SCHEMAS
from costlane.session import configure
from costlane.sources.raw import read_raw
from costlane.streaming.common import STATE_CONF, raw_stream, read_batch, read_batches, stream_workspace, write_batch

STATIC = ("customers", "sellers", "products", "geolocation")
# What the fact table needs of orders and items.
ORDER_COLUMNS = ("customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date",
                 "order_estimated_delivery_date")
ITEM_COLUMNS = ("order_item_id", "product_id", "seller_id", "price", "freight_value")
OUTPUT_COLUMNS = ("order_id", "order_item_id", "distance_km", "is_problem_order", "cost_to_serve",
                  "cost_pct_of_order", "payment_type", "payment_installments")
SUM_COLUMNS = ("n", "n_cost", "s_cost", "n_pct", "s_pct", "s_problem")


def _known_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each order that a batch changes, as it first came, with all its items so far and the
    time of the batch. A batch that is run again has the same time."""
    now = F.current_timestamp()
    arrived = orders.select("order_id", F.struct(now.alias("arrived"), *ORDER_COLUMNS).alias("order")).unionByName(
        items.select("order_id", F.struct(now.alias("arrived"), *ITEM_COLUMNS).alias("item")), allowMissingColumns=True)
    return (arrived.groupBy("order_id").agg(F.min("order").alias("order"), F.collect_set("item").alias("items"))
            .withColumn("now", now))


def _newly_complete(known: DataFrame) -> DataFrame:
    """The items, as they first came, that this batch completes, with their orders."""
    lines = (known.where(F.col("order").isNotNull()).select("order_id", "order", "now", F.explode("items").alias("item"))
             .groupBy("order_id", "item.order_item_id")
             .agg(F.min("item").alias("item"), F.first("order").alias("order"), F.first("now").alias("now")))
    return (lines.where(F.greatest("order.arrived", "item.arrived") == F.col("now"))
            .select("order_id", *[f"order.{c}" for c in ORDER_COLUMNS], *[f"item.{c}" for c in ITEM_COLUMNS]))


def _latest(changes: DataFrame, key: str = "order_id") -> DataFrame:
    """Per key, the row of its latest batch."""
    last = F.max("batch").over(Window.partitionBy(key))
    return changes.withColumn("_last", last).where(F.col("batch") == F.col("_last")).drop("_last")


def _corridor_sums(fact: DataFrame) -> DataFrame:
    keys = list(CORRIDOR_KEYS)
    return (fact.where(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull())
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count("cost_to_serve").alias("n_cost"),
                 F.coalesce(F.sum("cost_to_serve"), F.lit(0.0)).alias("s_cost"),
                 F.count("cost_pct_of_order").alias("n_pct"),
                 F.coalesce(F.sum("cost_pct_of_order"), F.lit(0.0)).alias("s_pct"),
                 F.sum("is_problem_order").alias("s_problem")))


class FactStream:
    """Paths and micro-batch logic of the streaming fact job for one landing
    folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.root = stream_workspace(spark, data_dir).table_dir("fact_stream")

    def path(self, part: str) -> str:
        return f"{self.root}/{part}"

    # Items with their orders ------------------------------------------
    def process_items(self, batch: DataFrame, batch_id: int) -> None:
        """Fact rows of the items that became complete in this batch."""
        spark = self.spark
        batch = _newly_complete(batch).persist()
        try:
            orders = batch.select("order_id", *ORDER_COLUMNS)
            items = batch.select("order_id", *ITEM_COLUMNS)
            no_payments = spark.createDataFrame([], RAW_SCHEMAS["order_payments"])
            dims = {n: read_raw(spark, self.data_dir, n) for n in STATIC}
            master = master_table(orders, items, no_payments, dims["customers"], dims["sellers"],
                                  dims["products"], dims["geolocation"])
            rows = processed_orders(master).persist()
            write_batch(rows, self.path("fact_items"), batch_id)
            delta = _corridor_sums(rows)
            previous = self._state_before(batch_id)
            if previous is not None:
                delta = delta.unionByName(previous)
            state = delta.groupBy(*CORRIDOR_KEYS).agg(*[F.sum(c).alias(c) for c in SUM_COLUMNS])
            write_batch(state, self.path("corridor_state"), batch_id)
            rows.unpersist()
        finally:
            batch.unpersist()

    def _state_before(self, batch_id: int) -> DataFrame | None:
        """Corridor sums up to the batch before; every batch writes them."""
        return read_batch(self.spark, self.path("corridor_state"), batch_id - 1) if batch_id else None

    # Primary payments ----------------------------------------------------
    def process_payments(self, batch: DataFrame, batch_id: int) -> None:
        """Orders whose primary payment changed in this batch."""
        write_batch(batch, self.path("primary_payments"), batch_id)

    def run(self, max_files_per_trigger: int | None = None) -> None:
        """Process every file present now, resuming from the checkpoints."""
        configure(self.spark)
        spark = self.spark
        for key, value in STATE_CONF.items():
            spark.conf.set(key, value)
        orders = raw_stream(spark, self.data_dir, "shop_orders", max_files_per_trigger) \
            .where(F.col("order_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
        items = raw_stream(spark, self.data_dir, "order_items", max_files_per_trigger) \
            .where(F.col("order_id").isNotNull())
        q_items = (_known_orders(orders, items).writeStream.outputMode("update").foreachBatch(self.process_items)
                   .option("checkpointLocation", self.path("_checkpoint_items"))
                   .trigger(availableNow=True).start())
        q_items.awaitTermination()

        payments = raw_stream(spark, self.data_dir, "order_payments", max_files_per_trigger) \
            .where(F.col("order_id").isNotNull())
        best = F.max(F.struct(F.col("payment_value").alias("v"),
                              (-F.col("payment_sequential")).alias("neg_seq"),
                              F.col("payment_type").alias("t"),
                              F.col("payment_installments").alias("i")))
        primary = (payments.groupBy("order_id").agg(best.alias("p"))
                   .select("order_id", F.col("p.t").alias("payment_type"),
                           F.col("p.i").alias("payment_installments")))
        q_pay = (primary.writeStream.outputMode("update").foreachBatch(self.process_payments)
                 .option("checkpointLocation", self.path("_checkpoint_payments"))
                 .trigger(availableNow=True).start())
        q_pay.awaitTermination()

    def current_fact(self) -> DataFrame:
        """Fact rows with their order's latest primary payment."""
        items = read_batches(self.spark, self.path("fact_items"))
        if items is None:
            empty = {n: self.spark.createDataFrame([], s) for n, s in RAW_SCHEMAS.items()}
            m = master_table(empty["shop_orders"], empty["order_items"], empty["order_payments"],
                             empty["customers"], empty["sellers"], empty["products"], empty["geolocation"])
            return processed_orders(m)
        pays = read_batches(self.spark, self.path("primary_payments"))
        fact = items.drop("batch", "payment_type", "payment_installments")
        if pays is None:
            fact = fact.withColumn("payment_type", F.lit(None).cast("string")) \
                       .withColumn("payment_installments", F.lit(None).cast("int"))
        else:
            fact = fact.join(_latest(pays).drop("batch"), "order_id", "left")
        return fact.select(*FACT_COLUMNS)

    def corridor_summary(self, min_items: int = 5) -> DataFrame:
        state = read_batches(self.spark, self.path("corridor_state"))
        keys = list(CORRIDOR_KEYS)
        if state is None:
            return self.spark.createDataFrame([], "product_category_name string, customer_state string, "
                                                  "total_orders bigint, avg_cost_to_serve double, "
                                                  "avg_cost_pct double, problem_rate double")
        last = state.agg(F.max("batch").alias("b")).first().b
        cur = state.where(F.col("batch") == last)
        return cur.where(F.col("n") >= min_items).select(
            *keys, F.col("n").cast("bigint").alias("total_orders"),
            F.try_divide(F.col("s_cost"), F.col("n_cost")).alias("avg_cost_to_serve"),
            F.try_divide(F.col("s_pct"), F.col("n_pct")).alias("avg_cost_pct"),
            F.try_divide(F.col("s_problem").cast("double"), F.col("n")).alias("problem_rate"))


def streaming_processed_orders(spark: SparkSession, data_dir: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the streaming fact job over the files present and return the
    current fact rows (key, distance, problem flag, cost, payment)."""
    job = FactStream(spark, data_dir)
    job.run(max_files_per_trigger)
    return job.current_fact().select(*OUTPUT_COLUMNS)


# The final state equals the batch fact table, stated in DuckDB SQL for tests.
STREAMING_PROCESSED_ORDERS_SQL = f"SELECT {', '.join(OUTPUT_COLUMNS)} FROM ({PROCESSED_ORDERS_SQL}) f"
