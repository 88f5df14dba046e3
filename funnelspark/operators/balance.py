"""Whether both arms of a test draw on the same kind of shoppers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark.functions.arms import user_variant
from funnelspark.functions.running import running_sums
from funnelspark.operators.segments import with_device

PRODUCT_MIX, PRICE, DEVICE = "product_mix", "price", "device"


def covariate_balance(events: DataFrame, rules: DataFrame) -> DataFrame:
    """How far the arms' product mix, price level and device types lie apart, from 0 (alike) to 1 (nothing shared).

    A user counts once per distinct value, whatever number of events it has. For
    categories and devices the distance is half the sum of the differences between
    the arms' shares (total variation), for prices the largest difference between
    their shares of pairs up to any price (Kolmogorov and Smirnov). An arm without
    any value makes it NULL.

    One scan gives every user's distinct values. All that follows works on counts per value.
    """
    none = F.lit(None)
    values = F.array(*(
        F.struct(F.lit(attribute).alias("attribute"), value.cast("string").alias("value"), price.cast("double").alias("price"))
        for attribute, value, price in ((PRODUCT_MIX, F.col("category_code"), none), (PRICE, none, F.col("price")),
                                        (DEVICE, F.col("user_agent"), none))))
    of_users = events.where("user_id is not null")
    held = of_users.select("user_id", F.inline(values)).where("attribute = 'device' or value is not null or price is not null").distinct()
    agents = held.where(F.col("attribute") == DEVICE).select(F.col("value").alias("user_agent")).distinct()
    labels = with_device(agents, rules)
    # Several agents can have one label, so a user's labels are made distinct again.
    devices = (held.where(F.col("attribute") == DEVICE).join(labels, F.col("value").eqNullSafe(F.col("user_agent")))
               .select("user_id", "attribute", F.col("device").alias("value"), "price").where("value is not null").distinct())
    pairs = held.where(F.col("attribute") != DEVICE).unionByName(devices)

    arm = user_variant("user_id")
    counted = pairs.groupBy("attribute", "value", "price").agg(
        F.count_if(arm == "A").alias("n_A"), F.count_if(arm == "B").alias("n_B"))
    totals = counted.groupBy("attribute").agg(F.sum("n_A").alias("pairs_A"), F.sum("n_B").alias("pairs_B"))
    share = {a: F.try_divide(F.col(f"n_{a}"), F.col(f"pairs_{a}")) for a in "AB"}

    reached = running_sums(counted.where(F.col("attribute") == PRICE).select("attribute", "price", "n_A", "n_B"), "price",
                           ["n_A", "n_B"], by=["attribute"])
    apart = F.abs(share["A"] - share["B"])
    totals_once = F.broadcast(totals)  # three rows
    distances = (counted.where(F.col("attribute") != PRICE).join(totals_once, "attribute").groupBy("attribute")
                 .agg((F.sum(apart) / 2).alias("distance"))
                 .unionByName(reached.join(totals_once, "attribute").groupBy("attribute").agg(F.max(apart).alias("distance"))))
    attributes = events.sparkSession.createDataFrame([(PRODUCT_MIX,), (PRICE,), (DEVICE,)], "attribute string")
    return (attributes.join(totals, "attribute", "left").join(distances, "attribute", "left")
            .select("attribute", *(F.coalesce(f"pairs_{a}", F.lit(0)).cast("long").alias(f"pairs_{a}") for a in "AB"), "distance"))


COVARIATE_BALANCE_SQL = """
WITH l AS (SELECT user_agent, COALESCE((SELECT r.label FROM device_rules r
    WHERE contains(lower(user_agent), lower(r.pattern)) ORDER BY r.rule_no LIMIT 1), 'desktop') AS label
  FROM (SELECT DISTINCT user_agent FROM store_events) a),
p AS (SELECT DISTINCT 'product_mix' AS attribute, user_id, category_code AS v, NULL::DOUBLE AS price FROM store_events
      WHERE category_code IS NOT NULL
  UNION ALL SELECT DISTINCT 'price', user_id, NULL, price FROM store_events WHERE price IS NOT NULL
  UNION ALL SELECT DISTINCT 'device', user_id, label, NULL FROM store_events e JOIN l ON e.user_agent IS NOT DISTINCT FROM l.user_agent),
c AS (SELECT attribute, v, price, COUNT(*) FILTER (user_id % 2 = 0) AS a, COUNT(*) FILTER (user_id % 2 <> 0) AS b
      FROM p WHERE user_id IS NOT NULL GROUP BY ALL),
s AS (SELECT *, a / SUM(a) OVER (PARTITION BY attribute) AS sa, b / SUM(b) OVER (PARTITION BY attribute) AS sb FROM c),
k AS (SELECT *, abs(SUM(sa) OVER (PARTITION BY attribute ORDER BY price) - SUM(sb) OVER (PARTITION BY attribute ORDER BY price)) AS gap FROM s)
SELECT attribute, SUM(a)::BIGINT AS pairs_A, SUM(b)::BIGINT AS pairs_B,
  CASE WHEN SUM(a) > 0 AND SUM(b) > 0 THEN CASE WHEN attribute = 'price' THEN MAX(gap) ELSE SUM(abs(sa - sb)) / 2 END END AS distance
FROM k GROUP BY attribute"""
