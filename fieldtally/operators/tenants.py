"""Clean the manually maintained tenant config and filter other datasets by tenant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from fieldtally.functions.roles import policy_setting
from fieldtally.functions.text import null_if_blank, unquote
from fieldtally.operators.joins import skew_safe_join


def applied_policy() -> Column:
    """Return the effective policy name for a tenant config row."""
    return policy_setting(lambda policy: policy.name)


def clean_tenant_config(tenant_config: DataFrame) -> DataFrame:
    """Unquote the roster path, convert a blank product key to null and resolve the policy."""
    return tenant_config.withColumns(
        {
            "roster_path": unquote("roster_path"),
            "product_key": null_if_blank("product_key"),
            "policy": applied_policy(),
        }
    )


def tenant_settings(tenants: DataFrame, registry: DataFrame) -> DataFrame:
    """Enrich the cleaned config with each tenant's quota and activity database registration status."""
    registered = registry.select(
        "tenant_id", lit(True).alias("is_registered")
    ).distinct()
    with_quota = tenants.withColumn(
        "quota", policy_setting(lambda policy: policy.quota).cast("bigint")
    )
    return with_quota.join(registered, "tenant_id", "left").fillna(
        {"is_registered": False}
    )


def registered_tenants(tenants: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the registered tenants, whose activity is counted.

    The semi join prevents duplicate registry entries from causing fan-out.
    """
    return skew_safe_join(tenants, registry, ["tenant_id"], "left_semi")


def scope_to_tenants(
    rows: DataFrame, tenants: DataFrame, *settings: Column | str
) -> DataFrame:
    """Filter rows to the given tenants and add the requested tenant settings as columns.

    Spark needs a plain equi-join to prune the other tenants' partitions. For it to also split a
    skewed tenant, any join that produced ``tenants`` should be a `skew_safe_join`.
    """
    return rows.join(tenants.select("tenant_id", *settings), "tenant_id")
