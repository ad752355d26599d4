"""Learned and iterative customer models on Spark MLlib, and a per-category
revenue forecast.

Features are built with DataFrame aggregations (one row per customer); the
models train on the cluster with MLlib, so nothing is collected to the
driver.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import line_revenue_expr, round_money
from orderlake.operators.lines import month_text, order_lines
from orderlake.schema import UNKNOWN_CUSTOMER
from orderlake.session import checkpointed

CHURN_FEATURES = [
    "log_recency", "log_frequency", "log_tenure", "log_monetary", "log_recent_90",
    "log_recent_180", "mean_gap", "return_share", "cancel_share", "log_days_registered",
    "is_premium", "is_vip",
]


def _holdout(customer_id) -> F.Column:
    """A stable pseudo-random 20% of customers, by hash of the id."""
    return F.pmod(F.xxhash64(customer_id, F.lit("holdout")), F.lit(5)) == 0


def churn_features(orders: DataFrame, items: DataFrame, customers: DataFrame, cutoff: str = "2025-07-01") -> DataFrame:
    """One row per eligible customer (ordered before ``cutoff``, sentinel
    excluded) with features from data dated before ``cutoff`` and the label:
    1 if no order is dated from ``cutoff`` to 180 days after it."""
    cut = F.to_date(F.lit(cutoff))
    o = orders.where(F.col("order_date").isNotNull() & ~F.col("customer_id").eqNullSafe(F.lit(UNKNOWN_CUSTOMER))).select(
        "order_id", "customer_id", "status", F.to_date("order_date").alias("day")
    )
    before = o.where(F.col("day") < cut)
    after = (
        o.where((F.col("day") >= cut) & (F.col("day") <= F.date_add(cut, 180)))
        .select("customer_id").distinct().withColumn("_active", F.lit(1))
    )
    per_order = items.groupBy("order_id").agg(
        F.sum(line_revenue_expr()).cast("double").alias("rev"),
        F.count_if(F.col("quantity") < 0).alias("return_lines"),
        F.count(F.lit(1)).alias("lines"),
    )
    history = before.join(per_order, "order_id", "left").groupBy("customer_id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("rev"), F.lit(0.0)).alias("monetary"),
        F.count_if(F.col("day") >= F.date_sub(cut, 90)).alias("recent_90"),
        F.count_if(F.col("day") >= F.date_sub(cut, 180)).alias("recent_180"),
        F.coalesce(F.sum("return_lines"), F.lit(0)).alias("return_lines"),
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        F.count_if(F.col("status").eqNullSafe(F.lit("CANCELLED"))).alias("cancelled"),
    )
    profile = customers.where(
        F.col("registration_date").isNull() | (F.col("registration_date") < cut)
    ).groupBy("customer_id").agg(
        F.min("registration_date").alias("registered"), F.max("customer_type").alias("customer_type")
    )
    df = history.join(profile, "customer_id", "left").join(after, "customer_id", "left")
    recency = F.datediff(cut, F.col("last_day"))
    tenure = F.datediff(cut, F.col("first_day"))
    return df.select(
        "customer_id",
        F.log1p(recency.cast("double")).alias("log_recency"),
        F.log1p(F.col("frequency").cast("double")).alias("log_frequency"),
        F.log1p(tenure.cast("double")).alias("log_tenure"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("log_monetary"),
        F.log1p(F.col("recent_90").cast("double")).alias("log_recent_90"),
        F.log1p(F.col("recent_180").cast("double")).alias("log_recent_180"),
        F.when(F.col("frequency") > 1, F.datediff("last_day", "first_day") / (F.col("frequency") - 1)).otherwise(F.lit(0.0)).cast("double").alias("mean_gap"),
        F.when(F.col("lines") > 0, F.col("return_lines") / F.col("lines")).otherwise(F.lit(0.0)).cast("double").alias("return_share"),
        (F.col("cancelled") / F.col("frequency")).cast("double").alias("cancel_share"),
        F.log1p(F.greatest(F.coalesce(F.datediff(cut, F.col("registered")), F.lit(0)), F.lit(0)).cast("double")).alias("log_days_registered"),
        (F.col("customer_type") == "PREMIUM").cast("double").alias("is_premium"),
        (F.col("customer_type") == "VIP").cast("double").alias("is_vip"),
        F.when(F.col("_active").isNull(), F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"),
        _holdout(F.col("customer_id")).alias("held_out"),
    ).na.fill(0.0, subset=["is_premium", "is_vip"])


def churn_model(features: DataFrame):
    """Standardised logistic regression trained on the customers not held
    out."""
    assembler = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, lr]).fit(features.where(~F.col("held_out")))


def churn_risk_scores(orders: DataFrame, items: DataFrame, customers: DataFrame, cutoff: str = "2025-07-01") -> DataFrame:
    """Probability that each eligible customer places no order in the half
    year after ``cutoff``."""
    features = checkpointed(churn_features(orders, items, customers, cutoff))
    scored = churn_model(features).transform(features)
    return scored.select("customer_id", vector_to_array("probability")[1].alias("churn_score"))


def landed_in_time(orders: DataFrame) -> DataFrame:
    """Orders without those dated after the moment they landed: their date is a
    typing error, and one of them would move the end of the data."""
    return orders.where(F.col("order_date") <= F.col("received_at"))


def rfm_table(orders: DataFrame, items: DataFrame, as_of: str | None = None) -> DataFrame:
    """Recency (days before ``as_of``, default the day the last order landed),
    frequency (orders) and monetary value (net revenue) per known customer with
    lines. Orders dated after they landed are left out."""
    orders = landed_in_time(orders)
    lines = order_lines(orders, items).where(F.col("order_day").isNotNull() & (F.col("customer_id") != UNKNOWN_CUSTOMER))
    per_customer = lines.groupBy("customer_id").agg(
        F.max("order_day").alias("last_day"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("rev").alias("monetary"),
    )
    if as_of:
        anchored = per_customer.withColumn("_anchor", F.to_date(F.lit(as_of)))
    else:
        latest = orders.agg(F.to_date(F.max("received_at")).alias("_anchor"))
        anchored = per_customer.crossJoin(F.broadcast(latest))
    return anchored.select(
        "customer_id",
        F.datediff(F.col("_anchor"), F.col("last_day")).alias("recency_days"),
        F.col("frequency").cast("bigint"),
        "monetary",
    )


SEGMENT_LABELS = ("Champions", "Loyal", "Promising", "At Risk", "Dormant", "Lost")


def customer_rfm_segments(orders: DataFrame, items: DataFrame, k: int = 4, as_of: str | None = None, seed: int = 42) -> DataFrame:
    """k-means segments on standardised log recency, frequency and monetary
    value, iterated until the centres settle (an error if they do not); segment 1
    has the highest mean monetary value. There are as many labels as the largest
    ``k``."""
    if not 2 <= k <= len(SEGMENT_LABELS):
        raise ValueError(f"k must lie between 2 and {len(SEGMENT_LABELS)}")
    rfm = rfm_table(orders, items, as_of)
    feats = checkpointed(rfm).select(
        "*",
        F.log1p(F.greatest(F.col("recency_days"), F.lit(0)).cast("double")).alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("_m"),
    )
    assembler = VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, maxIter=500, tol=1e-6, featuresCol="features", predictionCol="_cluster")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(feats)
    if model.stages[-1].summary.numIter >= kmeans.getMaxIter():
        raise RuntimeError(f"the centres did not settle in {kmeans.getMaxIter()} rounds")
    clustered = model.transform(feats)
    order = clustered.groupBy("_cluster").agg(F.avg(F.col("monetary").cast("double")).alias("_value"))
    ranked = order.select(
        "_cluster",
        F.row_number().over(Window.orderBy(F.desc("_value"))).alias("segment"),
    )
    labels = F.array(*[F.lit(x) for x in SEGMENT_LABELS])
    return clustered.join(F.broadcast(ranked), "_cluster").select(
        "customer_id",
        "recency_days",
        "frequency",
        round_money(F.col("monetary")).alias("monetary"),
        F.col("segment").cast("int"),
        F.element_at(labels, F.col("segment").cast("int")).alias("segment_label"),
    )


def monthly_category_revenue(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    per = (
        order_lines(orders, items, exclude_cancelled=True)
        .where(F.col("order_date").isNotNull())
        .groupBy(month_text("order_date").alias("month"), "product_id")
        .agg(F.sum("rev").alias("rev"))
    )
    return (
        per.join(products.select("product_id", "category"), "product_id")
        .groupBy("category", "month")
        .agg(F.sum("rev").cast("double").alias("revenue"))
    )


def _forecaster(horizon: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        last_month = pdf["last_month"].iloc[0]
        end = dt.date.fromisoformat(last_month + "-01")
        pdf = pdf[pdf["month"] <= last_month].sort_values("month")
        category = pdf["category"].iloc[0] if len(pdf) else None
        if pdf.empty:
            return pd.DataFrame(columns=["category", "month", "forecast_revenue", "history_months"])
        months = pd.PeriodIndex(pdf["month"], freq="M")
        t = (months.year * 12 + months.month).to_numpy(dtype=float)
        y = pdf["revenue"].fillna(0.0).to_numpy(dtype=float)
        moy = months.month.to_numpy()
        t0 = t.min()
        cols = [np.ones_like(t), t - t0] + [(moy == m).astype(float) for m in range(2, 13)]
        x = np.column_stack(cols)
        coef, *_ = np.linalg.lstsq(x, y, rcond=None)
        out = []
        for h in range(1, horizon + 1):
            year, month = divmod(end.year * 12 + end.month - 1 + h, 12)
            month += 1
            tt = year * 12 + month
            row = [1.0, tt - t0] + [1.0 if month == m else 0.0 for m in range(2, 13)]
            out.append((category, f"{year:04d}-{month:02d}", float(np.dot(coef, row)), len(pdf)))
        return pd.DataFrame(out, columns=["category", "month", "forecast_revenue", "history_months"])

    return fit


def revenue_forecast(orders: DataFrame, items: DataFrame, products: DataFrame, horizon: int = 6, last_month: str | None = None) -> DataFrame:
    """Net revenue forecast per category for the ``horizon`` months after
    ``last_month`` (default: the last full month before the last order landed;
    orders dated after they landed are left out, so they do not end the
    history). Each category fits trend plus month-of-year seasonality by
    least squares on its own monthly series, in one grouped pandas task per
    category (a series has one row per month)."""
    orders = landed_in_time(orders)
    monthly = monthly_category_revenue(orders, items, products)
    if last_month is None:
        landed = F.add_months(F.trunc(F.max("received_at"), "month"), -1)
        bound = orders.agg(F.date_format(landed, "yyyy-MM").alias("last_month"))
    else:
        bound = monthly.sparkSession.createDataFrame([(last_month,)], "last_month string")
    schema = "category string, month string, forecast_revenue double, history_months int"
    return (
        monthly.crossJoin(F.broadcast(bound))
        .groupBy("category")
        .applyInPandas(_forecaster(horizon), schema)
    )
