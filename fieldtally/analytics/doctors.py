"""Doctor entity resolution and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, count, explode, expr, first

from fieldtally.functions.dates import report_month
from fieldtally.functions.text import normalize_doctor_name
from fieldtally.operators.activity import valid_tests
from fieldtally.operators.graphs import find_connected_components
from fieldtally.operators.joins import skew_safe_join
from fieldtally.schemas import CONTACT, DOCTOR, EMPLOYEE
from fieldtally.workspace import materialize_as_table


def compute_retention_cohorts(tests: DataFrame) -> DataFrame:
    """Compute monthly doctor retention, with cohorts defined by the month of each doctor's first camp."""
    # collect_list is bounded to one entry per doctor and calendar month, regardless of test volume.
    doctors = (
        valid_tests(tests.filter("doctor_id IS NOT NULL"))
        .select(*DOCTOR, report_month())
        .distinct()
        .groupBy(*DOCTOR)
        .agg(
            F.min("report_month").alias("cohort_month"),
            collect_list("report_month").alias("months"),
        )
    )
    active_counts = (
        doctors.select("tenant_id", "cohort_month", explode("months").alias("month"))
        .groupBy(
            "tenant_id",
            "cohort_month",
            expr("int(months_between(month, cohort_month))").alias("months_since"),
        )
        .agg(count("*").alias("active_doctors"))
    )
    cohort_window = Window.partitionBy("tenant_id", "cohort_month").orderBy(
        "months_since"
    )
    return active_counts.withColumn(
        "cohort_size", first("active_doctors").over(cohort_window)
    ).withColumn("retention", expr("active_doctors / cohort_size"))


def resolve_doctor_identities(tests: DataFrame) -> DataFrame:
    """Cluster doctor ids that refer to the same person, returning each with its cluster's minimum id and size.

    Ids are linked when the same employee recorded them under the same normalized name. Each id gets an
    edge to its group's minimum id, which connects the group without generating all pairs.
    """
    contacts = materialize_as_table(
        tests.filter("doctor_id IS NOT NULL")
        .select(*CONTACT)
        .distinct()
        .withColumn("doctor_name", normalize_doctor_name("doctor_name"))
    )
    match_keys = [*EMPLOYEE, "doctor_name"]
    aliases = contacts.filter("emp_id IS NOT NULL AND doctor_name != ''")
    duplicate_groups = (
        aliases.groupBy(*match_keys)
        .agg(F.min("doctor_id").alias("low"), F.max("doctor_id").alias("highest"))
        .filter("low != highest")
    )
    edges = skew_safe_join(aliases, duplicate_groups, match_keys, "inner").filter(
        "doctor_id != low"
    )
    components = find_connected_components(
        edges.withColumnRenamed("doctor_id", "high")
    ).toDF(*DOCTOR, "cluster_id")

    cluster_sizes = components.groupBy("tenant_id", "cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    members = (
        contacts.select(*DOCTOR)
        .distinct()
        .join(components, list(DOCTOR), "left")
        .withColumn("cluster_id", coalesce("cluster_id", "doctor_id"))
    )
    return skew_safe_join(members, cluster_sizes, ["tenant_id", "cluster_id"]).fillna(
        {"cluster_size": 1}
    )
