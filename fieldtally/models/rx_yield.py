"""Predict prescriptions per booking to identify underperforming bookings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    coalesce,
    col,
    count_distinct,
    expm1,
    expr,
    greatest,
    lit,
    when,
    xxhash64,
)

from fieldtally.models.training import fit_and_save, with_features
from fieldtally.operators.activity import summarize_rx, valid_tests_by_day
from fieldtally.operators.joins import skew_safe_join
from fieldtally.schemas import BOOKING
from fieldtally.workspace import materialize

# Smoothing strength: at this many bookings, a historical mean and its prior have equal weight.
_PRIOR_BOOKINGS = 3
# Cold-start prediction, used when there is no training data.
_PRIOR_RX_PER_TEST = 1.0
# A booking's sample weight is halved when its log yield is this far from the median.
_HALF_WEIGHT_DISTANCE = 1.5

_FEATURES = (
    "log1p(tests)",
    "log1p(datediff(last_day, first_day))",
    "tenant_yield",
    "employee_yield",
    "doctor_yield",
)


def booking_outcomes(tests: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per booking that has valid tests and a parseable Rx count.

    ``doctor`` and ``employee`` are the hashed IDs of one of the booking's doctors and employees.
    """
    bookings = (
        valid_tests_by_day(tests.filter("o_id IS NOT NULL"))
        .groupBy(*BOOKING)
        .agg(
            F.min("camp_day").alias("first_day"),
            F.max("camp_day").alias("last_day"),
            count_distinct("test_id").alias("tests"),
            F.min(xxhash64("doctor_id")).alias("doctor"),
            F.min(xxhash64("emp_id")).alias("employee"),
        )
    )
    outcomes = summarize_rx(entries).selectExpr(*BOOKING, "total_rx AS actual_rx")
    return bookings.join(outcomes.filter("actual_rx IS NOT NULL"), list(BOOKING))


def predict_yield(
    tests: DataFrame, entries: DataFrame, cutoff_date: date, model_path: str
) -> DataFrame:
    """Score bookings that began on or after ``cutoff_date`` using a model trained on earlier ones.

    The model is a linear regression in log space. Outliers are not clipped or dropped; instead,
    bookings are down-weighted by their distance from the median yield, as with a Cauchy loss. This
    keeps a few extreme or mistyped counts from distorting the model or the historical yield features.
    """
    bookings = materialize(
        booking_outcomes(tests, entries).withColumn(
            "is_past", col("first_day") < cutoff_date
        )
    )
    output_cols = [*BOOKING, "first_day", "tests", "actual_rx"]
    if bookings.filter("is_past").isEmpty():
        return bookings.select(
            *output_cols, (col("tests") * _PRIOR_RX_PER_TEST).alias("predicted_rx")
        )

    labeled = bookings.withColumn(
        "label", expr("IF(is_past, log1p(greatest(actual_rx, 0)), 0)")
    )
    labeled = labeled.withColumn("own_yield", expr("label - log1p(tests)"))
    median_yield = (
        labeled.filter("is_past")
        .agg(F.round(approx_percentile("own_yield", 0.5), 1))
        .first()[0]
    )
    distance = (col("own_yield") - median_yield) / _HALF_WEIGHT_DISTANCE
    labeled = labeled.withColumn(
        "weight", when(col("is_past"), 1 / (1 + distance**2)).otherwise(0.0)
    )
    history = labeled.filter("is_past")
    for output_col, keys, prior in (
        ("tenant_yield", ["tenant_id"], f"double({median_yield})"),
        ("employee_yield", ["tenant_id", "employee"], "tenant_yield"),
        ("doctor_yield", ["tenant_id", "doctor"], "tenant_yield"),
    ):
        labeled = _with_historical_yield(labeled, history, keys, output_col, prior)
    examples = with_features(materialize(labeled), _FEATURES)

    # Disable standardization so a feature that varies only through leave-one-out encoding cannot leak the label.
    estimator = LinearRegression(
        regParam=0.01, standardization=False, weightCol="weight"
    )
    model = fit_and_save(estimator, examples.filter("is_past"), model_path)
    predicted = greatest(expm1("prediction"), lit(0.0)).alias("predicted_rx")
    return model.transform(examples.filter("NOT is_past")).select(
        *output_cols, predicted
    )


def _with_historical_yield(
    bookings: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    output_col: str,
    prior: str,
) -> DataFrame:
    """Add the smoothed historical mean yield per key, computed leave-one-out to avoid target leakage."""
    key_totals = history.groupBy(*keys).agg(
        expr("sum(weight * own_yield) AS key_yield"),
        F.sum("weight").alias("key_weight"),
    )
    smoothed_mean = expr(
        f"(key_yield - weight * own_yield + {_PRIOR_BOOKINGS} * {prior})"
        f" / (key_weight - weight + {_PRIOR_BOOKINGS})"
    )
    joined = skew_safe_join(bookings, key_totals, keys)
    return joined.withColumn(output_col, coalesce(smoothed_mean, expr(prior))).drop(
        "key_yield", "key_weight"
    )
