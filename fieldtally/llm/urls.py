"""Column expressions for parsing URLs. A null URL, or one without ``://``, yields empty strings."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, translate

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Extract the host, from after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing only A-Z."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, from after the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def top_folder(url: Column) -> Column:
    """Return the first path segment if a slash follows it, otherwise an empty string."""
    return regexp_extract(url_path(url), r"^/([^/]*)/", 1)


def _extract_url_part(url: Column, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, group_index), lit(""))
