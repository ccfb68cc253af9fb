"""Expressions for building section labels that are valid worksheet names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_contains,
    array_except,
    coalesce,
    concat,
    get,
    left,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    substring,
    transform,
    translate,
    when,
)

from fieldtally.functions.text import strip

MAX_LABEL_LENGTH = 31

# Titles of a report's fixed tables, which cannot be used as section labels.
RESERVED_LABELS = (
    "Sheet1",
    "Waterfall Summary",
    "RBM Summary",
    "Non MR Tests",
    "Non ABM Tests",
)

# Characters not allowed in sheet names, and their replacements. "?" and "*" have none and are dropped.
_FORBIDDEN_CHARS = "/\\:[]?*"
_REPLACEMENT_CHARS = "---()"

# Length of the prefix that a suffix never overwrites: a suffix is at most "_" plus ten digits.
_STABLE_PREFIX_LENGTH = MAX_LABEL_LENGTH - 11


def sanitize_label(name: Column | str) -> Column:
    """Strip and truncate the name, then replace or drop forbidden characters."""
    return translate(
        substring(strip(name), 1, MAX_LABEL_LENGTH),
        _FORBIDDEN_CHARS,
        _REPLACEMENT_CHARS,
    )


def add_label_suffix(label: Column, number: Column) -> Column:
    """Append ``_<number>``, truncating the label to fit. Return it unchanged if ``number`` is 0."""
    suffix = concat(lit("_"), number.cast("string"))
    suffixed = concat(left(label, MAX_LABEL_LENGTH - length(suffix)), suffix)
    return when(number == 0, label).otherwise(suffixed)


def label_collision_key(label: Column | str) -> Column:
    """Return a key shared by a label and its suffixed variants. Labels with different keys never collide."""
    return regexp_replace(
        substring(label, 1, _STABLE_PREFIX_LENGTH), r"(_[0-9]*)+\z", ""
    )


def make_labels_unique(labels: Column) -> Column:
    """Make an array of labels unique by adding the first available suffix to reserved or duplicate ones."""

    def append_unique_label(used: Column, label: Column) -> Column:
        numbers = sequence(lit(0), size(used) + 1)
        candidates = transform(numbers, lambda number: add_label_suffix(label, number))
        replacement = when(
            array_contains(used, label), get(array_except(candidates, used), 0)
        )
        return array_append(used, coalesce(replacement, label))

    reserved = lit(list(RESERVED_LABELS)).cast("array<string>")
    used = aggregate(labels, reserved, append_unique_label)
    return F.slice(used, len(RESERVED_LABELS) + 1, size(labels))
