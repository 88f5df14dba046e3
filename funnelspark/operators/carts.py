"""Items left in shoppers' carts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def open_cart_items(events: DataFrame) -> DataFrame:
    """Items put in the cart and neither removed nor bought at or after the last time.

    One aggregation per shopper and product holds all that is needed, so copies
    and hot shoppers are reduced within each task first.
    """
    kind, at = F.col("event_type"), F.col("event_time")
    cart, closing = kind == "cart", kind.isin("purchase", "remove_from_cart")
    wanted = events.filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & at.isNotNull()
                           & kind.isin("cart", "purchase", "remove_from_cart"))
    items = wanted.groupBy("user_id", "product_id").agg(
        F.max(F.when(cart, at)).alias("carted_at"), F.max(F.when(closing, at)).alias("closed_at"),
        F.max(F.when(cart, F.struct(at, "price"))).alias("last_cart"),
        F.count_distinct(F.when(cart, at)).alias("times_carted"))
    still_open = F.col("carted_at").isNotNull() & F.coalesce(F.col("closed_at") < F.col("carted_at"), F.lit(True))
    return items.filter(still_open).select("user_id", "product_id", "carted_at", F.col("last_cart.price").alias("price"),
                                           "times_carted")


OPEN_CART_ITEMS_SQL = """
WITH c AS (SELECT user_id, product_id, MAX(event_time) AS carted_at, COUNT(DISTINCT event_time)::BIGINT AS times_carted
  FROM store_events WHERE event_type = 'cart' AND user_id IS NOT NULL AND product_id IS NOT NULL
    AND event_time IS NOT NULL GROUP BY 1, 2)
SELECT user_id, product_id, carted_at,
  (SELECT MAX(price) FROM store_events e WHERE e.event_type = 'cart' AND e.user_id = c.user_id
     AND e.product_id = c.product_id AND e.event_time = c.carted_at) AS price, times_carted
FROM c WHERE NOT EXISTS (SELECT 1 FROM store_events e WHERE e.event_type IN ('purchase', 'remove_from_cart')
  AND e.user_id = c.user_id AND e.product_id = c.product_id AND e.event_time >= c.carted_at)"""
