"""Roster documents: JSON objects in an object store that map employee IDs to attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    count_if,
    endswith,
    explode,
    isnotnull,
    lit,
    posexplode_outer,
    when,
)

from fieldtally.functions.json_text import (
    apply,
    find_first_member,
    parse_nested_json_objects,
    deduplicate_members_keep_last,
    members_to_json,
)
from fieldtally.functions.regions import join_regions
from fieldtally.operators.grouping import GroupOperations, apply_per_tenant
from fieldtally.operators.joins import skew_safe_join, union_by_name
from fieldtally.operators.roster import clean_roster, is_training
from fieldtally.schemas import EMPLOYEE, EMPLOYEE_ATTRIBUTES
from fieldtally.sources.json_pieces import split_json_objects
from fieldtally.sources.object_store import ObjectStore
from fieldtally.workspace import materialize

DOCUMENT_SUFFIX = ".json"
# Larger documents are split into fragments of about this size and parsed in parallel.
CHUNK_BYTES = 2 << 20
# Matches exactly one row per fragment in the output of `parse_documents`.
IS_CHUNK_START = "position IS NULL OR position = 0"

# Maps each employee table column to its JSON attribute name.
ATTRIBUTE_NAMES = {**{name: name for name in EMPLOYEE_ATTRIBUTES}, "hq": "mr_region"}
_REGION_LIST = "region_list"

OK = "ok"
MISSING = "missing"
UNREADABLE = "unreadable"


def is_document(suffix: str = DOCUMENT_SUFFIX) -> Column:
    return endswith("object_path", lit(suffix))


def list_documents(store: ObjectStore, suffix: str = DOCUMENT_SUFFIX) -> DataFrame:
    """Return the path and size of every object with the suffix, regardless of content."""
    return store.listing.filter(is_document(suffix)).select("object_path", "size_bytes")


def match_tenant_documents(tenants_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Match each tenant to the object at its roster path, or to all documents under a path ending in ``/``.

    Each document is exploded into its own path and all parent prefixes, which turns the prefix match
    into an equi-join.
    """
    parent_prefixes = F.expr(
        "transform(split(object_path, '/'), (part, depth) -> "
        "IF(depth > 0, substring_index(object_path, '/', depth) || '/', NULL))"
    )
    exact_path = F.expr("array(IF(endswith(object_path, '/'), NULL, object_path))")
    join_keys = when(is_document(), concat(exact_path, parent_prefixes)).otherwise(
        exact_path
    )
    candidates_df = listing_df.select(
        "*", explode(array_compact(join_keys)).alias("roster_path")
    )
    matched_df = candidates_df.join(
        tenants_df.select("tenant_id", "policy", "roster_path"), "roster_path"
    )
    return matched_df.select("tenant_id", "policy", *listing_df.columns)


def explode_documents(documents_df: DataFrame, keep_repeats: bool = False) -> DataFrame:
    """Explode each ``body`` into one row per entry, with ``position``, ``emp_id`` and ``attributes``.

    A document is readable if it is a JSON object of objects. Unreadable or empty documents produce
    a single row with a null ``emp_id``, and ``body`` is retained only for unreadable ones. Entries are
    deduplicated by ID within each document, keeping the last, unless ``keep_repeats`` is set. The
    transformation is stateless, so it also supports streaming DataFrames.
    """
    entries = (
        parse_nested_json_objects("body")
        if keep_repeats
        else deduplicate_members_keep_last(parse_nested_json_objects("body"))
    )
    parsed_df = documents_df.withColumn("entries", entries).withColumns(
        {
            "is_readable": isnotnull("entries"),
            "body": F.expr("IF(entries IS NULL, body, NULL)"),
        }
    )
    document_cols = [*documents_df.columns, "is_readable"]
    return parsed_df.select(
        *document_cols, posexplode_outer("entries").alias("position", "entry")
    ).select(
        *document_cols,
        "position",
        col("entry.name").alias("emp_id"),
        deduplicate_members_keep_last(col("entry.members")).alias("attributes"),
    )


def with_employee_columns(entries: DataFrame) -> DataFrame:
    """Extract the attributes used by the reports into columns. Missing attributes are null."""
    mapped_df = entries.selectExpr(
        "*", "map_from_arrays(attributes.name, attributes.value) AS known"
    )
    column_exprs = (
        f"known['{attribute}'] AS {column}"
        for column, attribute in ATTRIBUTE_NAMES.items()
    )
    return mapped_df.selectExpr("*", *column_exprs).drop("known")


def parse_documents(
    store: ObjectStore, documents_df: DataFrame, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the given objects, apply `explode_documents` and `with_employee_columns`, and materialize the result.

    Large documents are first split into fragments. An entry's ``position`` is relative to the fragment at
    offset ``start``, and a document is readable if all its fragments are.
    """
    is_large = F.expr(f"(size_bytes > {piece_bytes:d}) IS TRUE")
    unsplit_exprs = ("0L AS start", "true AS is_whole")
    if store.listing.filter(is_large).isEmpty():
        fragments_df = store.with_bodies(documents_df).selectExpr("*", *unsplit_exprs)
    else:
        fragments_df = union_by_name(
            store.with_bodies(documents_df.filter(~is_large)).selectExpr(
                "*", *unsplit_exprs
            ),
            split_json_objects(store, documents_df.filter(is_large), piece_bytes),
        )
    entries_df = explode_documents(fragments_df.drop("size_bytes"), keep_repeats=True)
    flagged_df = entries_df.withColumn(
        "is_readable", F.expr("is_readable AND (is_whole OR position IS NOT NULL)")
    )
    return materialize(with_employee_columns(flagged_df.drop("body", "is_whole")))


class RosterDocuments:
    """Parses the configured tenants' documents once and exposes the tables derived from them."""

    def __init__(
        self, tenants_df: DataFrame, store: ObjectStore, piece_bytes: int = CHUNK_BYTES
    ):
        self._tenants = tenants_df
        self._store = store
        self._entries = parse_documents(
            store, match_tenant_documents(tenants_df, store.listing), piece_bytes
        )

    def status(self) -> DataFrame:
        """Return each tenant with its ``documents`` count and roster ``status``."""
        document_stats_df = (
            self._entries.filter(IS_CHUNK_START)
            .groupBy("tenant_id")
            .agg(
                F.expr("count_if(start = 0) AS documents"),
                bool_and("is_readable").alias("all_readable"),
            )
        )
        status = F.expr(
            f"CASE WHEN all_readable THEN '{OK}' WHEN NOT all_readable THEN '{UNREADABLE}' "
            f"ELSE '{MISSING}' END"
        )
        return (
            skew_safe_join(self._tenants, document_stats_df, ["tenant_id"])
            .withColumns({"status": status, "documents": coalesce("documents", lit(0))})
            .drop("all_readable")
        )

    def readable_tenants(self) -> DataFrame:
        """Return the tenants with a readable roster, including those whose roster is empty."""
        return self.status().filter(col("status") == OK)

    def unreadable(self) -> DataFrame:
        """Return the unreadable documents, which exclude their tenants from reporting."""
        unreadable_df = (
            self._entries.filter("NOT is_readable")
            .select("tenant_id", "object_path")
            .distinct()
        )
        objects_df = self._store.with_bodies(
            self._store.listing.join(unreadable_df, "object_path")
        )
        return objects_df.select("tenant_id", "object_path", "body")

    def employees(self) -> DataFrame:
        """Return the cleaned employee table for tenants whose documents are all readable."""
        return _build_employee_table(
            apply_per_tenant(self._entries, _get_latest_entries)
        )

    def ordered_employees(self) -> DataFrame:
        """Return `employees` with a ``roster_order`` column that ranks IDs by first occurrence."""

        def add_roster_order(entries: DataFrame, groups: GroupOperations) -> DataFrame:
            return groups.number(
                entries, ["tenant_id"], ["first_place"], "roster_order"
            )

        return _build_employee_table(
            apply_per_tenant(self._entries, _get_latest_entries, add_roster_order),
            "roster_order",
        )

    def validation(self) -> DataFrame:
        """Return `status` with counts of duplicate, training and incomplete entries for readable rosters."""
        is_incomplete = F.expr(
            " OR ".join(f"{name} IS NULL" for name in EMPLOYEE_ATTRIBUTES)
        )
        count_exprs = {
            "entries": count("*"),
            "repeated_ids": F.expr("count_if(appearances > 1)"),
            "training_entries": count_if(is_training()),
            "incomplete_entries": count_if(is_incomplete),
        }
        counts_df = (
            apply_per_tenant(self._entries, _get_latest_entries)
            .groupBy("tenant_id")
            .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        )
        counts_if_ok = (
            f"IF(status = '{OK}', coalesce({name}, 0), NULL) AS {name}"
            for name in count_exprs
        )
        return (
            self.status()
            .join(counts_df, "tenant_id", "left")
            .selectExpr("tenant_id", "status", "documents", *counts_if_ok)
        )

    def attribute_profile(self) -> DataFrame:
        """Count the employees that have each attribute, by tenant and JSON type."""
        employees_df = apply_per_tenant(self._entries, _get_latest_entries).filter(
            ~is_training()
        )
        headcount_df = employees_df.groupBy("tenant_id").agg(count("*").alias("staff"))
        attribute_counts_df = (
            employees_df.selectExpr(
                "tenant_id", "inline(attributes) AS (attribute, json_type, value)"
            )
            .groupBy("tenant_id", "attribute", "json_type")
            .agg(count("*").alias("employees"))
        )
        joined_df = skew_safe_join(attribute_counts_df, headcount_df, ["tenant_id"])
        return joined_df.withColumn("share", F.expr("employees / staff")).drop("staff")


def _get_latest_entries(entries: DataFrame, groups: GroupOperations) -> DataFrame:
    """Return each employee's last entry by path and position, for tenants whose documents are all readable."""
    flagged_df = groups.aggregate(
        entries, ["tenant_id"], all_readable="bool_and(is_readable)"
    )
    sort_key = "struct(object_path, start, position)"
    occurrences_df = groups.aggregate(
        flagged_df.filter("all_readable AND emp_id IS NOT NULL"),
        EMPLOYEE,
        first_place=f"min({sort_key})",
        last_place=f"max({sort_key})",
        appearances="count(*)",
    )
    return occurrences_df.filter(f"{sort_key} = last_place")


def _build_employee_table(entries: DataFrame, *leading_cols: str) -> DataFrame:
    regions = find_first_member(col("attributes"), f"'{_REGION_LIST}'")
    joined_regions = when(
        F.expr("regions.kind = 'array'"), join_regions("regions.value")
    )
    known_attributes = (*ATTRIBUTE_NAMES.values(), _REGION_LIST)
    extra_json = members_to_json(
        F.expr(f"filter(attributes, one -> one.name NOT IN {known_attributes})")
    )
    return (
        clean_roster(entries)
        .withColumn("regions", regions)
        .select(
            *EMPLOYEE,
            *leading_cols,
            *EMPLOYEE_ATTRIBUTES,
            coalesce(joined_regions, "regions.value").alias("region_list"),
            apply(extra_json, "text -> IF(text = '{}', NULL, text)").alias("extra"),
            "policy",
        )
    )
