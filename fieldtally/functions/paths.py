"""SQL fragments for the manager names in a reporting path."""

from __future__ import annotations

from fieldtally.functions.roles import MANAGER_ROLES

# A vacant position is named after the manager it reports to: "Vacant (<name>)".
VACANCY_PREFIX = "Vacant ("


def vacancy_label(parent_name: str) -> str:
    return f"concat('{VACANCY_PREFIX}', {parent_name}, ')')"


def is_vacancy(name: str) -> str:
    return f"startswith({name}, '{VACANCY_PREFIX}')"


def name_at_level(level_col: str = "designation") -> str:
    """Return SQL that selects the manager name for the level in ``level_col``; null at the rep level."""
    cases = " ".join(f"WHEN '{role}' THEN {role}_name" for role in MANAGER_ROLES)
    return f"CASE {level_col} {cases} END"
