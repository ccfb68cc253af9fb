"""Split a waterfall into one labelled section per regional manager."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, coalesce, col, expr, inline, when

from fieldtally.functions.labels import (
    MAX_LABEL_LENGTH,
    RESERVED_LABELS,
    make_labels_unique,
    label_collision_key,
    add_label_suffix,
    sanitize_label,
)
from fieldtally.functions.text import strip
from fieldtally.operators.grouping import GroupOperations, apply_per_tenant
from fieldtally.operators.joins import skew_safe_join, union_by_name
from fieldtally.workspace import materialize

_SECTION = ("tenant_id", "rbm_name")
_FAMILY = ("tenant_id", "family")
_LABEL_COLUMNS = ("section_no", "rbm_name", "section_label")
# The fold is quadratic, but up to this group size it is faster than starting a Python worker.
_LARGEST_FOLDED_FAMILY = 200


def list_sections(waterfall: DataFrame) -> DataFrame:
    """Return one numbered, labelled section per region name that has rows below the top level.

    Sections are numbered by first appearance. In that order, each is assigned the first unused
    variant of its sanitized label.
    """
    names = (
        waterfall.groupBy(*_SECTION)
        .agg(
            expr("min(row_order) AS first_row"),
            expr("bool_or(designation != 'sm') AS has_rows"),
        )
        .where("has_rows")
    )
    proposals = materialize(
        apply_per_tenant(names, _propose_labels, _flag_label_collisions)
    )
    collisions = proposals.where("family_clashes")
    is_large_group = col("family_size") > _LARGEST_FOLDED_FAMILY
    labelled_dfs = [
        proposals.where("NOT family_clashes"),
        _resolve_collisions_by_fold(collisions.where(~is_large_group)),
    ]
    if not collisions.where(is_large_group).isEmpty():
        labelled_dfs.append(
            materialize(
                _resolve_collisions_in_one_pass(collisions.where(is_large_group))
            )
        )
    return union_by_name(
        *(df.select("tenant_id", *_LABEL_COLUMNS) for df in labelled_dfs)
    )


def split_into_sections(waterfall: DataFrame, sections: DataFrame) -> DataFrame:
    """Return waterfall rows below the top level with their ``section_no`` and ``section_label``."""
    return skew_safe_join(waterfall.where("designation != 'sm'"), sections, _SECTION)


def _propose_labels(names: DataFrame, groups: GroupOperations) -> DataFrame:
    """Propose the nth variant for a label's nth occurrence, and n spaces for the nth blank name.

    This resolves any number of exact duplicates without processing them sequentially.
    """
    numbered = groups.number(names, ["tenant_id"], ["first_row"], "section_no")
    base_labels = numbered.withColumn(
        "wanted", when(strip("rbm_name") != "", sanitize_label("rbm_name"))
    )
    occurrences = groups.number(
        base_labels, ["tenant_id", "wanted"], ["section_no"], "copy_no"
    )

    blank_label = expr("repeat(' ', copy_no)")
    suffixed_label = add_label_suffix(
        col("wanted"), expr(f"copy_no - int(wanted NOT IN {RESERVED_LABELS})")
    )
    proposals = occurrences.withColumns(
        {
            "wanted": coalesce("wanted", blank_label),
            "section_label": coalesce(suffixed_label, blank_label),
        }
    )
    return proposals.withColumn("family", label_collision_key("wanted"))


def _flag_label_collisions(proposals: DataFrame, groups: GroupOperations) -> DataFrame:
    """Flag collision groups (``family``) where different base labels produced the same label.

    This is rare: it requires a name that already looks suffixed, or two names that differ only in
    the truncated part.
    """
    with_counts = groups.aggregate(
        proposals, [*_FAMILY, "section_label"], takers="count(*)"
    )
    return groups.aggregate(
        with_counts,
        _FAMILY,
        family_clashes="bool_or(takers > 1)",
        family_size="count(*)",
    )


def _resolve_collisions_by_fold(collisions: DataFrame) -> DataFrame:
    collision_groups = collisions.groupBy(*_FAMILY).agg(
        expr(
            "sort_array(collect_list(struct(section_no, rbm_name, wanted))) AS members"
        )
    )
    labels = make_labels_unique(col("members.wanted"))
    members = arrays_zip("members.section_no", "members.rbm_name", labels)
    return collision_groups.select("tenant_id", inline(members).alias(*_LABEL_COLUMNS))


def _resolve_collisions_in_one_pass(collisions: DataFrame) -> DataFrame:
    """Label each collision group in order within one task, as each label depends on earlier ones.

    Base labels that truncate to the same prefix share a counter, so no variant is tried twice.
    """

    def assign_labels(batches):
        current_key, used_labels, counters = None, set(), {}

        def allocate_label(base_label: str) -> str:
            label, n_digits = base_label, 1
            while label in used_labels:
                prefix = base_label[: MAX_LABEL_LENGTH - 1 - n_digits]
                suffix = counters.get((prefix, n_digits), 10 ** (n_digits - 1))
                if suffix < 10**n_digits:
                    label, counters[prefix, n_digits] = f"{prefix}_{suffix}", suffix + 1
                else:
                    n_digits += 1
            used_labels.add(label)
            return label

        for batch in batches:
            labels = []
            for *group_key, base_label in zip(
                batch.tenant_id, batch.family, batch.wanted
            ):
                if group_key != current_key:
                    current_key, used_labels, counters = (
                        group_key,
                        set(RESERVED_LABELS),
                        {},
                    )
                labels.append(allocate_label(base_label))
            yield batch.assign(section_label=labels)

    members = collisions.select(*_FAMILY, "wanted", *_LABEL_COLUMNS)
    sorted_members = members.repartition(*_FAMILY).sortWithinPartitions(
        *_FAMILY, "section_no"
    )
    return sorted_members.mapInPandas(assign_labels, members.schema)
