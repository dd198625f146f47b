"""Each seller's record at the moment an order line was bought: features for predicting late deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commerce_lake.functions.time import day_diff
from commerce_lake.operators.delivery import DELIVERED_STATUSES, DELIVERY_EXTRACT_SQL, delivery_status
from commerce_lake.operators.joins import JOIN_ORDER_ITEMS_SQL
from commerce_lake.operators.treatment import CLEAN_REVIEWS_SQL
from commerce_lake.session import checkpointed


def totals_before(rows: DataFrame, events: DataFrame, group: str, at: str, values: Sequence[str],
                  num_partitions: int | None = None) -> DataFrame:
    """`rows` with the sum of each of `values` over the events of their group with an earlier time.

    Events at the same time don't count; without an earlier event the sums are 0. Both
    sides need the columns `group` and `at`, neither of them NULL; `rows` must not have
    the columns `values`.

    Rows and events are ordered together by group and time and cut into ranges, so a
    very large group is spread over many tasks. Each range sums up by itself; what its
    first group holds in earlier ranges is added from a table of at most one row per range.
    """
    n = num_partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    zeros = {value: F.lit(0).cast(events.schema[value].dataType) for value in values}
    asked = rows.withColumns(zeros | {"_is_event": F.lit(False)})
    told = events.select(group, at, *values).withColumn("_is_event", F.lit(True))
    # False sorts before true: a row comes before the events of its own time.
    order = [F.col(group), F.col(at), F.col("_is_event")]
    ranged = checkpointed(asked.unionByName(told, allowMissingColumns=True).repartitionByRange(n, *order)
                          .withColumn("_part", F.spark_partition_id()))
    so_far = Window.partitionBy("_part", group).orderBy(at, "_is_event").rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumns({value: F.sum(value).over(so_far) for value in values}).where(~F.col("_is_event"))

    sums = ranged.groupBy("_part", group).agg(*[F.sum(value).alias(value) for value in values])
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # Only the first group of a range can have begun in an earlier one.
    carried = (sums.withColumn("_begun", F.count("_part").over(earlier) > 0)
               .withColumns({f"_{value}": F.sum(value).over(earlier) for value in values})
               .where("_begun").select("_part", group, *[f"_{value}" for value in values]))
    found = local.join(F.broadcast(carried), ["_part", group], "left")
    return found.select(*rows.columns, *[(F.col(value) + F.coalesce(f"_{value}", zeros[value])).alias(value)
                                         for value in values])


def seller_record_at_purchase(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per order line: its seller's deliveries, late ones, reviews and mean score from before the purchase.

    `items` holds the lines with the times and the status of their orders. Only what is
    dated earlier than the purchase counts, so a model trained on these figures never
    looks ahead. A review counts once for a seller, however many of its lines the order has.
    """
    items = checkpointed(items.select("order_id", "line_no", "seller_id", "order_status", "purchased_at", "carrier_at",
                                      "delivered_at", "estimated_at"))
    judged = items.withColumn("delay_days", day_diff(F.col("estimated_at"), F.col("delivered_at")))
    status = judged.select("seller_id", F.col("delivered_at").alias("purchased_at"), delivery_status(judged).alias("status"))
    none = F.lit(0).cast("bigint")
    deliveries = (status.where(F.col("status").isin(*DELIVERED_STATUSES))
                  .select("seller_id", "purchased_at", F.lit(1).cast("bigint").alias("n_delivered"),
                          (F.col("status") == "late").cast("bigint").alias("n_late"),
                          none.alias("n_reviews"), none.alias("scores")))
    scored = reviews.where(F.col("score").isNotNull()).select("order_id", F.col("created_at").alias("purchased_at"), "score")
    reviewed = (scored.join(items.select("order_id", "seller_id").distinct(), "order_id")
                .select("seller_id", "purchased_at", none.alias("n_delivered"), none.alias("n_late"),
                        F.lit(1).cast("bigint").alias("n_reviews"), F.col("score").cast("bigint").alias("scores")))
    sums = ["n_delivered", "n_late", "n_reviews", "scores"]
    # One event per seller and time.
    events = (deliveries.union(reviewed).where(F.col("purchased_at").isNotNull())
              .groupBy("seller_id", "purchased_at").agg(*[F.sum(name).alias(name) for name in sums]))
    bought = items.where(F.col("purchased_at").isNotNull()).select("order_id", "line_no", "seller_id", "purchased_at")
    return (totals_before(bought, events, "seller_id", "purchased_at", sums)
            .withColumn("avg_score", F.try_divide(F.col("scores").cast("double"), F.col("n_reviews"))).drop("scores"))


# Reference SQL (DuckDB) over the raw tables.
SELLER_RECORD_AT_PURCHASE_SQL = f"""WITH w AS MATERIALIZED ({JOIN_ORDER_ITEMS_SQL}),
d AS MATERIALIZED (SELECT seller_id, delivered_at, delivery_status FROM ({DELIVERY_EXTRACT_SQL}) e
  WHERE delivery_status IN ('on_time', 'late')),
r AS MATERIALIZED (SELECT s.seller_id, c.created_at, c.score FROM ({CLEAN_REVIEWS_SQL}) c
  JOIN (SELECT DISTINCT order_id, seller_id FROM w) s ON c.order_id = s.order_id WHERE c.score IS NOT NULL),
t AS (SELECT DISTINCT seller_id, purchased_at FROM w WHERE purchased_at IS NOT NULL),
td AS (SELECT t.seller_id, t.purchased_at, count(*) AS n_delivered, count_if(delivery_status = 'late') AS n_late
  FROM t JOIN d ON d.seller_id = t.seller_id AND d.delivered_at < t.purchased_at GROUP BY ALL),
tr AS (SELECT t.seller_id, t.purchased_at, count(*) AS n_reviews, avg(score) AS avg_score
  FROM t JOIN r ON r.seller_id = t.seller_id AND r.created_at < t.purchased_at GROUP BY ALL)
SELECT w.order_id, w.line_no, w.seller_id, w.purchased_at, coalesce(n_delivered, 0) AS n_delivered,
  coalesce(n_late, 0) AS n_late, coalesce(n_reviews, 0) AS n_reviews, avg_score
FROM w LEFT JOIN td ON td.seller_id = w.seller_id AND td.purchased_at = w.purchased_at
LEFT JOIN tr ON tr.seller_id = w.seller_id AND tr.purchased_at = w.purchased_at
WHERE w.purchased_at IS NOT NULL"""
