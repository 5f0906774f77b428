"""Order cancellation risk learned from the order history.

Label: an order that ended CANCELLED or RETURNED is 1, any other known
status 0, unknown status unlabelled.  Features use only what is known when
the order is created: quantities and amounts (with null indicators),
currency, payment method, calendar position, and the seller's and listing's
cancellation history from *earlier months* (cumulative counts over monthly
aggregates, so no per-order window runs over a hot seller).  A logistic
regression (``pyspark.ml``) trains on orders created before a cut-off date
and scores every order from the cut-off on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.functions.dates import ts_literal
from bazaar.operators.filters import distinct_orders
from bazaar.sources.storage import stored
from bazaar.sources.tables import Tables

CUTOFF = dt.datetime(2021, 7, 1)
NUMERIC = ["quantity", "unit_price", "discount", "taxes", "shipping_cost"]
#: All that labels and features are made from.
USED = ["order_id", "seller_id", "item_id", "status", "created_at", "payment_method", "currency", *NUMERIC]


def labelled_orders(purchases: DataFrame) -> DataFrame:
    orders = distinct_orders(purchases)
    label = (
        F.when(F.col("status").isin("CANCELLED", "RETURNED"), 1.0).when(F.col("status").isNotNull(), 0.0)
    )
    return orders.withColumns({"label": label, "period": F.date_trunc("month", "created_at")})


def _history(orders: DataFrame, key: str, prefix: str) -> DataFrame:
    """Per (key, month): orders and bad outcomes in all earlier months."""
    monthly = orders.groupBy(key, "period").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("label", F.lit(0.0))).alias("bad")
    )
    w = Window.partitionBy(key).orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    prior = monthly.select(
        key,
        "period",
        F.coalesce(F.sum("n").over(w), F.lit(0)).cast("double").alias(f"{prefix}_orders"),
        F.coalesce(F.sum("bad").over(w), F.lit(0.0)).alias(f"{prefix}_bad"),
    )
    return prior.withColumn(
        f"{prefix}_rate", (F.col(f"{prefix}_bad") + F.lit(1.0)) / (F.col(f"{prefix}_orders") + F.lit(5.0))
    )


def order_features(purchases: DataFrame) -> DataFrame:
    """One row per order with its label and creation-time features.

    The distinct orders are stored once for both histories, and again with
    their histories, because training reads them many times.
    """
    orders = stored(labelled_orders(purchases.select(*USED)).drop("status"), "order_features")
    # History is computed only from labels of months before the order's month.
    orders = orders.join(_history(orders, "seller_id", "seller"), ["seller_id", "period"], "left")
    orders = orders.join(_history(orders, "item_id", "item"), ["item_id", "period"], "left")
    orders = stored(orders.drop("seller_id", "item_id", "period", "seller_bad", "item_bad"), "order_features")
    cols = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMERIC}
    cols.update({f"{c}_missing": F.col(c).isNull().cast("double") for c in NUMERIC})
    cols.update(
        {
            "payment_method": F.coalesce("payment_method", F.lit("NULL")),
            "currency": F.coalesce("currency", F.lit("NULL")),
            "month_of_year": F.month("created_at").cast("double"),
            "day_of_week": F.dayofweek("created_at").cast("double"),
            "hour": F.hour("created_at").cast("double"),
            "log_total": F.log1p(F.abs(F.coalesce(F.col("quantity") * F.col("unit_price"), F.lit(0)).cast("double"))),
        }
    )
    for prefix in ("seller", "item"):
        for part in ("orders", "rate"):
            name = f"{prefix}_{part}"
            cols[name] = F.coalesce(F.col(name), F.lit(0.0 if part == "orders" else 0.2))
    return orders.withColumns(cols)


def cancellation_model() -> Pipeline:
    dense = (
        NUMERIC
        + [f"{c}_missing" for c in NUMERIC]
        + ["month_of_year", "day_of_week", "hour", "log_total", "seller_orders", "seller_rate", "item_orders", "item_rate"]
    )
    return Pipeline(
        stages=[
            StringIndexer(inputCols=["payment_method", "currency"], outputCols=["pm_idx", "cur_idx"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["pm_idx", "cur_idx"], outputCols=["pm_vec", "cur_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=dense, outputCol="dense"),
            StandardScaler(inputCol="dense", outputCol="dense_scaled"),
            VectorAssembler(inputCols=["dense_scaled", "pm_vec", "cur_vec"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
        ]
    )


def predict_order_cancellation(purchases: DataFrame, cutoff: dt.datetime | str = CUTOFF) -> DataFrame:
    """(order_id, probability) for every order created from ``cutoff`` on."""
    features = order_features(purchases)
    train = features.filter((F.col("created_at") < ts_literal(cutoff)) & F.col("label").isNotNull())
    model = cancellation_model().fit(train)
    scored = model.transform(features.filter(F.col("created_at") >= ts_literal(cutoff)))
    return scored.select("order_id", vector_to_array("probability")[1].alias("probability"))


def run_predict_order_cancellation(spark: SparkSession, root: str) -> DataFrame:
    return predict_order_cancellation(Tables(spark, root).purchases)
