"""Input table schemas and key column definitions."""

from __future__ import annotations

from collections.abc import Mapping

# Maps column names to Spark SQL types, in column order.
Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())


def text_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


def count_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "bigint")


EMPLOYEE = ("tenant_id", "emp_id")
DOCTOR = ("tenant_id", "doctor_id")
BOOKING = ("tenant_id", "o_id")
TEST = ("tenant_id", "test_id")
# Key for an employee-doctor pair. Each spelling of the doctor's name is a separate contact.
CONTACT = (*EMPLOYEE, "doctor_id", "doctor_name")
# Key for a contact within a single booking.
VISIT = (*CONTACT, "o_id")
CAMP = (*EMPLOYEE, "doctor_id", "o_id", "camp_day")

ZONE = ("tenant_id", "sm_name")
REGION = (*ZONE, "rbm_name")
TEAM = (*REGION, "abm_name")

PATH = ("abm_name", "rbm_name", "sm_name")
PLACE = ("state", "city", "hq")
EMPLOYEE_ATTRIBUTES = ("mr_name", "mr_designation", *PATH, *PLACE)

TENANT_CONFIG = text_columns(
    "tenant_id", "tenant_name", "roster_path", "product_key", "policy"
)
REGISTRY = text_columns("tenant_id")
ROSTER_FILES = {**text_columns("object_path", "body"), "updated_ts": "timestamp_ntz"}
ROSTER = text_columns(*EMPLOYEE, *EMPLOYEE_ATTRIBUTES, "region_list", "extra")
USER_TESTS = {
    **text_columns(*VISIT, "test_id"),
    "camp_ts": "timestamp_ntz",
    "status_code": "int",
    "is_deleted": "int",
    "synced_ts": "timestamp_ntz",
}
RX = {
    **text_columns(*BOOKING),
    "camp_ts": "timestamp_ntz",
    "prescriptions": "string",
    "is_deleted": "int",
    "synced_ts": "timestamp_ntz",
}

INPUT_TABLES: Mapping[str, Schema] = {
    "tenant_config": TENANT_CONFIG,
    "registry": REGISTRY,
    "roster_files": ROSTER_FILES,
    "roster_uploads": ROSTER_FILES,
    "roster": ROSTER,
    "user_tests": USER_TESTS,
    "rx": RX,
}

# These columns are read as null when missing from a source.
OPTIONAL_COLUMNS = frozenset(
    {
        "tenant_name",
        "product_key",
        "policy",
        "region_list",
        "extra",
        "synced_ts",
        "updated_ts",
    }
)
