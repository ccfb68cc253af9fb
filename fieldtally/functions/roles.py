"""Expressions for employee roles and per-tenant policy settings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import equal_null, expr

from fieldtally.policy import DEFAULT_POLICY, POLICIES, Policy

# In ascending rank: field rep, area manager, regional manager, top manager.
ROLES = ("mr", "abm", "rbm", "sm")
MANAGER_ROLES = ROLES[1:]

# SQL for the rank of a row's role: 1 for a rep up to 4 for a top manager.
ROLE_RANK = f"find_in_set(designation, '{','.join(ROLES)}')"


def title_matches_role(title_col: str, role: Column) -> Column:
    """Check whether a job title equals the role, ignoring case. Padded and null titles do not match."""
    return equal_null(expr(_lowercase_title(title_col)), role)


def title_to_role(title_col: str) -> Column:
    """Map a job title to a role, defaulting to rep if it does not match a manager role."""
    return expr(
        f"IF({_lowercase_title(title_col)} IN {MANAGER_ROLES}, {_lowercase_title(title_col)}, 'mr')"
    )


def has_role(*roles: str) -> Column:
    return expr(f"designation IN ({', '.join(map(repr, roles))})")


def policy_setting(get_setting: Callable[[Policy], str | int]) -> Column:
    """Look up a setting by the row's ``policy``, falling back to the default policy for unknown names."""
    cases = " ".join(
        f"WHEN {name!r} THEN {get_setting(policy)!r}"
        for name, policy in POLICIES.items()
    )
    return expr(f"CASE policy {cases} ELSE {get_setting(DEFAULT_POLICY)!r} END")


def _lowercase_title(title_col: str) -> str:
    # Lowercase only the letters used in the four roles to avoid full Unicode case mapping.
    return f"translate({title_col}, 'ABMRS', 'abmrs')"
