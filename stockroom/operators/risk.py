"""Late-delivery risk of purchase orders, learned with Spark MLlib.

A PO is labelled once both its expected and actual delivery days are known;
it is late when delivered after the expected day. A logistic regression is
trained on labelled POs ordered before a cutoff and scores every PO ordered
on or after it.

Features use only what is known when the order is placed: the PO's own
dates and quantity, its material, and the supplier it was placed with. The
supplier's past late rate is computed from the training POs alone (smoothed
towards the overall rate), so no label of a scored PO leaks into training.
Actual delivery, quantity received and status are never used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.rules import date_lit
from stockroom.session import scratch_root

FEATURES = (
    "rating",
    "stated_lead_days",
    "supplier_active",
    "planned_lead_days",
    "lead_slack_days",
    "log_qty",
    "log_unit_cost",
    "other_supplier",
    "supplier_late_rate",
)
# Weight, in POs, of the overall late rate when smoothing a supplier's rate.
PRIOR_WEIGHT = 20.0


def _label() -> F.Column:
    return (F.col("actual_delivery") > F.col("expected_date")).cast("double")


def _is_labelled() -> F.Column:
    return F.col("expected_date").isNotNull() & F.col("actual_delivery").isNotNull()


def _po_features(pos: DataFrame, materials: DataFrame, suppliers: DataFrame) -> DataFrame:
    directory = suppliers.select(
        "supplier_id",
        "rating",
        F.col("avg_lead_days").cast("double").alias("stated_lead_days"),
        F.col("is_active").cast("double").alias("supplier_active"),
    )
    material = materials.select(
        "material_id", "unit_cost", F.col("supplier_id").alias("_material_supplier")
    )
    planned = F.datediff(F.col("expected_date"), F.col("order_date")).cast("double")
    return (
        pos.join(directory, "supplier_id", "left")
        .join(material, "material_id", "left")
        .select(
            "po_id",
            "supplier_id",
            "order_date",
            "expected_date",
            "actual_delivery",
            "rating",
            "stated_lead_days",
            "supplier_active",
            planned.alias("planned_lead_days"),
            (planned - F.col("stated_lead_days")).alias("lead_slack_days"),
            F.log1p(F.greatest(F.col("qty_ordered"), F.lit(0.0))).alias("log_qty"),
            F.log1p(F.greatest(F.col("unit_cost"), F.lit(0.0))).alias("log_unit_cost"),
            (
                F.col("supplier_id").isNotNull()
                & F.col("_material_supplier").isNotNull()
                & (F.col("supplier_id") != F.col("_material_supplier"))
            )
            .cast("double")
            .alias("other_supplier"),
        )
    )


def po_delay_risk(
    pos: DataFrame,
    materials: DataFrame,
    suppliers: DataFrame,
    cutoff: dt.date | str,
) -> DataFrame:
    """``po_id`` and ``late_probability`` for every PO ordered on or after ``cutoff``."""
    day = date_lit(cutoff)
    # The joined feature table feeds the imputer, the late rates, the model fit
    # and the scoring; it is checkpointed so the joins run once.
    scratch_root(pos.sparkSession)
    features = _po_features(pos, materials, suppliers).checkpoint(eager=True)
    train = features.where((F.col("order_date") < day) & _is_labelled()).withColumn(
        "label", _label()
    )
    overall = train.agg(F.avg("label")).scalar()
    supplier_rates = train.groupBy("supplier_id").agg(
        F.sum("label").alias("_late"), F.count(F.lit(1)).alias("_n")
    )

    def with_rate(df: DataFrame) -> DataFrame:
        smoothed = (F.col("_late") + overall * PRIOR_WEIGHT) / (F.col("_n") + PRIOR_WEIGHT)
        return (
            df.join(supplier_rates, "supplier_id", "left")
            .withColumn("supplier_late_rate", F.coalesce(smoothed, overall))
            .drop("_late", "_n")
        )

    imputed = [f"{c}_filled" for c in FEATURES]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=list(FEATURES), outputCols=imputed, strategy="mean"),
            VectorAssembler(inputCols=imputed, outputCol="features"),
            LogisticRegression(maxIter=100, regParam=0.001, elasticNetParam=0.0),
        ]
    )
    model = pipeline.fit(with_rate(train))
    scored = model.transform(with_rate(features.where(F.col("order_date") >= day)))
    return scored.select(
        "po_id", vector_to_array("probability")[1].alias("late_probability")
    )
