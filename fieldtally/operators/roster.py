"""Clean and compare employee rosters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    equal_null,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from fieldtally.schemas import EMPLOYEE, EMPLOYEE_ATTRIBUTES, PATH

# Employee name that identifies a demo account (exact match).
TRAINING_NAME = "Training"


def is_training(name_col: Column | str = "mr_name") -> Column:
    return equal_null(name_col, lit(TRAINING_NAME))


def clean_roster(roster: DataFrame) -> DataFrame:
    """Drop demo accounts and replace null manager names with empty strings."""
    empty_string = lit("")
    return roster.filter(~is_training()).withColumns(
        {name: coalesce(name, empty_string) for name in PATH}
    )


def join_rosters(
    old_roster: DataFrame, new_roster: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Full outer join two rosters into ``old`` and ``new`` structs per employee, null if absent."""
    before = old_roster.select(*EMPLOYEE, struct(*columns).alias("old"))
    after = new_roster.select(*EMPLOYEE, struct(*columns).alias("new"))
    return before.join(after, list(EMPLOYEE), "full")


def diff_rosters(old_roster: DataFrame, new_roster: DataFrame) -> DataFrame:
    """Return one row per added employee, removed employee and changed attribute of a retained one."""

    def build_change(
        change_kind: str, old_value: str = "NULL", new_value: str = "NULL"
    ) -> Column:
        return expr(
            f"struct('{change_kind}' AS change_kind, "
            f"string({old_value}) AS old_value, string({new_value}) AS new_value)"
        )

    attribute_changes = array(
        [
            build_change(name, f"old.{name}", f"new.{name}")
            for name in EMPLOYEE_ATTRIBUTES
        ]
    )
    changes = (
        when(isnull("old"), array(build_change("joined")))
        .when(isnull("new"), array(build_change("left")))
        .otherwise(
            F.filter(
                attribute_changes,
                lambda change: ~change["old_value"].eqNullSafe(change["new_value"]),
            )
        )
    )
    return join_rosters(old_roster, new_roster, EMPLOYEE_ATTRIBUTES).select(
        *EMPLOYEE, inline(changes)
    )
