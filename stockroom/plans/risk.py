"""Delivery-risk job over the PO, material and supplier tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators import risk
from stockroom.plans.common import Inventory

# First order day scored by default; earlier labelled orders train the model.
DEFAULT_CUTOFF = dt.date(2026, 1, 1)


def po_delay_risk_model(
    spark: SparkSession, location: str, cutoff: dt.date | str = DEFAULT_CUTOFF
) -> DataFrame:
    """Probability of late delivery for every PO ordered on or after ``cutoff``."""
    inv = Inventory(spark, location)
    return risk.po_delay_risk(inv.pos, inv.materials, inv.suppliers, cutoff)
