"""Predict at mid-month which reps will miss their monthly quota."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, explode, expr, lag, lit, when

from fieldtally.functions.dates import report_month
from fieldtally.functions.roles import has_role
from fieldtally.models.training import fit_and_save, with_features
from fieldtally.operators.activity import distinct_camps
from fieldtally.period import Period
from fieldtally.schemas import EMPLOYEE
from fieldtally.workspace import materialize

MID_MONTH = 15

_FEATURES = (
    "camps_so_far",
    "log1p(coalesce(usual_camps, 0))",
    "log1p(coalesce(last_months_camps, 0))",
    "int(usual_camps IS NULL)",
    "IF(usual_camps IS NULL, camps_so_far, 0)",
)


def build_rep_month_features(
    nodes: DataFrame, tests: DataFrame, period: Period, quota: int
) -> DataFrame:
    """Return one row per rep and month with the mid-month features and the ``missed`` quota label."""
    monthly_camps = (
        distinct_camps(tests, period)
        .groupBy(*EMPLOYEE, report_month("camp_day"))
        .agg(
            count("*").alias("camps"),
            expr(f"count_if(day(camp_day) <= {MID_MONTH}) AS camps_so_far"),
        )
    )
    month_spine = nodes.filter(has_role("mr")).select(
        *EMPLOYEE, explode(period.months()).alias("report_month")
    )
    rep_window = Window.partitionBy(*EMPLOYEE).orderBy("report_month")
    prior_months_window = rep_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        month_spine.join(monthly_camps, [*EMPLOYEE, "report_month"], "left")
        .fillna(0)
        .withColumns(
            {
                "usual_camps": avg("camps").over(prior_months_window),
                "last_months_camps": lag("camps").over(rep_window),
                "missed": col("camps") < quota,
            }
        )
    )


def predict_misses(
    nodes: DataFrame, tests: DataFrame, period: Period, quota: int, model_path: str
) -> DataFrame:
    """Score every rep for the period's last month using a model trained on the preceding months."""
    rep_months = materialize(build_rep_month_features(nodes, tests, period, quota))
    output_cols = [*EMPLOYEE, "camps_so_far", "missed"]
    if rep_months.isEmpty():
        return rep_months.select(*output_cols, lit(0.0).alias("miss_probability"))

    examples = with_features(rep_months, _FEATURES).withColumn(
        "label", expr("double(missed)")
    )
    is_past = col("report_month") < period.last_day.replace(day=1)
    estimator = LogisticRegression(
        family="binomial", regParam=0.001, maxIter=25, tol=1e-4
    )
    model = fit_and_save(estimator, examples.filter(is_past), model_path)

    is_below_quota = col("camps_so_far") < quota
    probability = when(
        is_below_quota, vector_to_array(col("probability"))[1]
    ).otherwise(0.0)
    scored = model.transform(examples.filter(~is_past))
    return scored.select(*output_cols, probability.alias("miss_probability"))
