"""Products that a customer has not bought yet and is likely to want."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.lines import known_customers
from orderlake.operators.ranking import ordered_positions
from orderlake.session import checkpointed

REACH = 5  # best-sellers weighed for each product recommended
SENT = 200_000  # best-sellers that are sent to every task at most


def purchases(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """customer_id, product_id, order_id and day of every line of a dated order
    by a known customer, whatever its status or quantity."""
    o = known_customers(orders, include_unknown=False).where("order_date is not null")
    lines = items.select("order_id", "product_id").join(o.select("order_id", "customer_id", F.to_date("order_date").alias("day")), "order_id")
    return lines.join(products.select("product_id"), "product_id", "left_semi")


def best_sellers(bought: DataFrame) -> DataFrame:
    """Every product with its place (from 1) by distinct orders, ties by id."""
    orders = bought.groupBy("product_id").agg(F.count_distinct("order_id").alias("orders"))
    return ordered_positions(orders, [F.col("orders").desc(), F.col("product_id").asc()]).select(
        "product_id", "orders", F.col("_pos").cast("int").alias("place"), F.col("_n").alias("places")
    )


def unseen(baskets: DataFrame, sellers: DataFrame, n: int) -> DataFrame:
    """customer and missing: the places of at least ``n`` best-sellers that each
    customer has not bought, or of all there are.

    A customer with b products misses at least n of the first n + b, so the lists
    grow with customers and purchases, not with their product.
    """
    own = baskets.groupBy("customer").agg(F.collect_set("place").alias("own")).crossJoin(F.broadcast(sellers.agg(F.max("places").alias("places"))))
    first = F.sequence(F.lit(1), F.least(F.size("own") + n, "places").cast("int"))
    return own.select("customer", F.array_except(first, "own").alias("missing"))


def product_recommendations(
    orders: DataFrame, items: DataFrame, products: DataFrame, cutoff: str = "2025-07-01", n: int = 10, taste: float = 4.0, hidden: int = 8
) -> DataFrame:
    """``n`` products for each customer who bought before ``cutoff``, best first.

    Alternating least squares learns ``hidden`` tastes from who bought what. They
    reorder the best-sellers that the customer lacks: a product's number of
    orders counts, and ``taste`` says how much the customer's liking adds.
    """
    bought = checkpointed(purchases(orders, items, products).where(F.col("day") < F.to_date(F.lit(cutoff))))
    sellers = checkpointed(best_sellers(bought))
    customers = ordered_positions(bought.select("customer_id").distinct(), [F.col("customer_id").asc()])
    customers = checkpointed(customers.select("customer_id", F.col("_pos").cast("int").alias("customer")))
    baskets = bought.groupBy("customer_id", "product_id").agg(F.count_distinct("order_id").alias("times"))
    baskets = checkpointed(baskets.join(customers, "customer_id").join(sellers, "product_id").select("customer", "place", F.log1p("times").cast("float").alias("times")))
    lists = unseen(baskets, sellers, REACH * n)
    largest = baskets.groupBy("customer").count().agg(F.max("count")).first()[0]
    if taste and largest:
        model = ALS(rank=hidden, maxIter=5, regParam=0.1, alpha=2.0, implicitPrefs=True, userCol="customer", itemCol="place", ratingCol="times", seed=7).fit(baskets)
        # Lists are unrolled where their customer is, and only the places that they can
        # reach come to them, so the long table of customers and places is never dealt out.
        reach = largest + REACH * n
        known = model.itemFactors.toDF("place", "v").join(sellers.select("place", "orders"), "place").where(F.col("place") <= reach)
        lists = lists.join(model.userFactors.toDF("customer", "u"), "customer")
        wide = lists.select("customer", "u", F.explode("missing").alias("place")).join(F.broadcast(known) if reach <= SENT else known, "place")
        liking = F.aggregate(F.zip_with("u", "v", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
        score = taste * liking + F.log("orders")
    else:
        wide = lists.select("customer", F.explode("missing").alias("place"))
        score = -F.col("place")
    wide = wide.withColumn("score", score)
    best = Window.partitionBy("customer").orderBy(F.col("score").desc(), "place")
    top = wide.select("customer", "place", "score").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return top.join(customers, "customer").join(sellers, "place").select("customer_id", "rank", "product_id")


def hit_share(recommended: DataFrame, bought: DataFrame, cutoff: str) -> DataFrame:
    """One row: the share of customers who buy a recommended product on or after ``cutoff``."""
    later = bought.where(F.col("day") >= F.to_date(F.lit(cutoff))).select("customer_id", "product_id").distinct().withColumn("hit", F.lit(1))
    each = recommended.join(later, ["customer_id", "product_id"], "left").groupBy("customer_id").agg(F.max("hit").alias("hit"))
    return each.agg((F.count("hit") / F.count(F.lit(1))).alias("hit_share"))
