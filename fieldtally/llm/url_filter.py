"""Block URLs using manual rules and path templates learned from labelled pages.

Each host's paths form a trie. Numbers and ids in a segment are replaced with wildcards, giving a
normalized path (``shape``). Sibling branches are then merged top-down, along with their subtrees,
unless their label rates differ significantly. Each remaining leaf is a template, which is blocked
if nearly all of its pages are bad. Only SQL functions are used.

The trie is path-compressed: a node spans all levels down to the next fork. Training and classification
therefore take one pass per fork on a path, regardless of path depth.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    get,
    lit,
    regexp_replace,
    struct,
    try_divide,
    when,
)

from fieldtally.llm.urls import url_host, url_path
from fieldtally.operators.joins import skew_safe_join, union_by_name
from fieldtally.workspace import materialize_as_table

ALLOW, BLOCK = "allow", "block"

_ID_PATTERN = r"(?<![0-9A-Za-z-])[0-9A-Fa-f-]{16,}+(?![0-9A-Za-z])"
_COUNT_COLUMNS = ("pages", "labelled", "bad")
_PURITY_BANDS = 5
_LEAF_KEYS = ["host", "template"]
_NODE_KEYS = ["host", "node"]
_LEVEL_KEYS = [*_NODE_KEYS, "level"]
# Initial traversal state for a shape, starting at the root.
_ROOT_NODE_EXPRS = (
    "split(shape, '/') AS segments",
    "0L AS node",
    "0 AS depth",
    "'' AS template",
)


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class TemplateTree:
    """Path template tries for all hosts.

    Attributes:
        generations: The nodes and the named branches at their forks, in breadth-first order. Each node
            has ``steps`` (a literal segment, or null for a wildcard) and its ``fork`` level, if any.
        leaves: The ``purity`` of each ``host`` and ``template``.
    """

    generations: Sequence[tuple[DataFrame, DataFrame]]
    leaves: DataFrame

    def templates_of(self, shapes_df: DataFrame) -> DataFrame:
        """Return the ``template`` and ``purity`` for each ``host`` and ``shape`` that reaches a leaf."""
        frontier_df = shapes_df.selectExpr("*", *_ROOT_NODE_EXPRS)
        terminal_dfs = []
        for generation in self.generations:
            terminal_df, frontier_df = _walk(frontier_df, *generation)
            terminal_dfs.append(terminal_df)
        return skew_safe_join(
            union_by_name(*terminal_dfs).select("shape", *_LEAF_KEYS),
            self.leaves,
            _LEAF_KEYS,
            "inner",
        )


@dataclass(frozen=True)
class UrlFilter:
    """Classifies a URL by the longest match in ``rules``, falling back to its learned template.

    A branch is split from its siblings if it has at least ``min_pages`` pages and its bad-label rate
    differs from theirs by at least ``min_z`` standard errors. A template's purity is its bad-label rate
    with ``smoothing`` pseudo-counts at the host's rate. It is blocked at ``min_purity`` or above.
    """

    rules: Sequence[Rule] = ()
    min_purity: float = 0.8
    smoothing: float = 4.0
    min_pages: int = 5
    min_z: float = 3.0

    def judge(self, pages_df: DataFrame, tree: TemplateTree) -> DataFrame:
        """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for each ``url``.

        ``tree`` is built by `learn` from these or other pages. At each fork a URL follows the branch
        matching its segment, or else the wildcard; if it reaches no leaf it is allowed by default. Null or
        malformed URLs are classified with an empty host and path, and long URLs are not truncated.
        Duplicate rows are preserved. Ties in rule length go to the longer host, then to a block rule.
        An empty input returns no rows. Existing columns with the added names are overwritten.
        """
        url = pages_df["url"]
        templates_df = tree.templates_of(
            pages_df.select(*_extract_host_and_shape(url)).distinct()
        )
        parsed_df = pages_df.select(
            struct("*").alias("page"),
            *_extract_host_and_shape(url),
            url_path(url).alias("path"),
        ).withColumn("rule", self._deciding_rule())
        template_verdict = when(col("purity") >= self.min_purity, BLOCK).otherwise(
            ALLOW
        )
        added_columns = {
            "host": col("host"),
            "path": col("path"),
            "rule": col("rule.name"),
            "verdict": coalesce("rule.verdict", template_verdict),
            "template": col("template"),
            "purity": col("purity"),
        }
        return skew_safe_join(parsed_df, templates_df, ["host", "shape"]).select(
            *(
                col("page")[name].alias(name)
                for name in pages_df.columns
                if name.lower() not in added_columns
            ),
            *(column.alias(name) for name, column in added_columns.items()),
        )

    def learn(self, pages_df: DataFrame) -> TemplateTree:
        """Build a path template trie for each host in ``pages_df``.

        ``pages_df`` needs a ``url`` and a boolean ``bad``, which is null for unlabelled pages. Counts are
        pre-aggregated by shape before any shuffle, and no step collects a whole host or branch in one task.
        """
        counts_df = pages_df.groupBy(*_extract_host_and_shape(pages_df["url"])).agg(
            count("*").alias("pages"),
            count("bad").alias("labelled"),
            count_if("bad").alias("bad"),
        )
        shapes_df = materialize_as_table(counts_df)
        frontier_df = shapes_df.selectExpr("*", *_ROOT_NODE_EXPRS)
        generations = []
        terminal_dfs = []
        while not generations or not frontier_df.isEmpty():
            generations.append(self._grow(frontier_df))
            terminal_df, frontier_df = _walk(frontier_df, *generations[-1])
            terminal_dfs.append(terminal_df)

        corpus_rate = shapes_df.selectExpr(
            "try_divide(sum(bad), sum(labelled))"
        ).first()[0]
        host_rate = self._smoothed(lit(corpus_rate or 0.0))
        priors_df = _sum_counts(shapes_df, ["host"]).select(
            "host", host_rate.alias("prior")
        )
        leaves_df = skew_safe_join(
            _sum_counts(union_by_name(*terminal_dfs), _LEAF_KEYS), priors_df, ["host"]
        ).select(*_LEAF_KEYS, self._smoothed(col("prior")).alias("purity"))
        return TemplateTree(generations, materialize_as_table(leaves_df))

    def _grow(self, shapes_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Build the nodes these shapes have reached, and the named branches at their forks.

        At each level, segments with no significant rate difference merge into a wildcard. The rest are
        grouped with siblings in the same rate band and named after the segment that sorts first. A node's
        fork is the first level that still has more than one branch after merging.
        """
        explode_expr = (
            "posexplode(slice(segments, depth + 1, size(segments))) AS (step, segment)"
        )
        steps_df = shapes_df.selectExpr(
            *_NODE_KEYS, *_COUNT_COLUMNS, "depth", explode_expr
        )
        levels_df = steps_df.withColumn("level", expr("depth + step"))
        branches_df = materialize_as_table(
            _sum_counts(levels_df, [*_LEVEL_KEYS, "segment"])
        )
        with_totals_df = skew_safe_join(
            branches_df,
            _sum_counts(branches_df, _LEVEL_KEYS, prefix="all_"),
            _LEVEL_KEYS,
        )
        # Squared two-proportion z statistic comparing the branch with its siblings.
        z_squared_expr = """try_divide(
            all_labelled * pow(bad * all_labelled - all_bad * labelled, 2),
            labelled * (all_labelled - labelled) * all_bad * (all_labelled - all_bad))"""
        band_expr = f"least(floor({_PURITY_BANDS} * try_divide(bad, labelled)), {_PURITY_BANDS - 1})"
        has_min_pages = f"pages >= {self.min_pages:d}"
        banded_df = with_totals_df.selectExpr(
            *_LEVEL_KEYS,
            "segment",
            f"IF({has_min_pages} AND {z_squared_expr} >= {self.min_z**2}, {band_expr}, -1) AS band",
            f"IF({has_min_pages} AND pages = all_pages, segment, NULL) AS literal",
        )
        level_summary_df = banded_df.groupBy(*_LEVEL_KEYS).agg(
            expr(
                "struct(level, min(band) != max(band) AS forks, max(literal) AS literal) AS outline"
            )
        )
        node_summary_df = level_summary_df.groupBy(*_NODE_KEYS).agg(
            expr("min(IF(outline.forks, level, NULL)) AS fork"),
            collect_list("outline").alias("levels"),
        )
        steps_expr = "sort_array(filter(levels, one -> (one.level < fork) IS NOT FALSE)).literal AS steps"
        nodes_df = materialize_as_table(
            node_summary_df.selectExpr(*_NODE_KEYS, "fork", steps_expr)
        )
        fork_levels_df = nodes_df.selectExpr(*_NODE_KEYS, "fork AS level")
        significant_df = skew_safe_join(
            banded_df.filter("band >= 0"), fork_levels_df, _LEVEL_KEYS, "left_semi"
        )
        names_df = significant_df.groupBy(*_NODE_KEYS, "band").agg(
            expr(
                "IF(count(*) = 1, min(segment), '{' || min(segment) || ',...}') AS branch"
            )
        )
        forks_df = skew_safe_join(
            significant_df, names_df, [*_NODE_KEYS, "band"]
        ).select(*_NODE_KEYS, "segment", "band", "branch")
        return nodes_df, materialize_as_table(forks_df)

    def _smoothed(self, prior: Column) -> Column:
        return try_divide(
            col("bad") + self.smoothing * prior, col("labelled") + self.smoothing
        )

    def _deciding_rule(self) -> Column:
        def get_precedence(rule: Rule) -> tuple:
            return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK

        dotted_host = concat(lit("."), "host")
        rule_matches = (
            when(
                dotted_host.endswith(f".{rule.host}")
                & col("path").startswith(rule.path),
                struct(
                    lit(rule.host + rule.path).alias("name"),
                    lit(rule.verdict).alias("verdict"),
                ),
            )
            for rule in sorted(self.rules, key=get_precedence, reverse=True)
        )
        return coalesce(
            *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
        )


def _walk(
    shapes_df: DataFrame, nodes_df: DataFrame, forks_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Advance shapes by one node, returning those that end there and those that continue past its fork.

    Shapes missing a segment that the node requires are dropped.
    """
    node_segments_expr = (
        "slice(segments, depth + 1, coalesce(fork, size(segments)) - depth)"
    )
    matched_df = (
        skew_safe_join(shapes_df, nodes_df, _NODE_KEYS)
        .withColumn("own", expr(node_segments_expr))
        .withColumn("steps", expr("coalesce(slice(steps, 1, size(own)), array())"))
        .filter(
            "size(steps) = size(own) AND zip_with(steps, own, (step, one) -> coalesce(step, one)) = own"
        )
        .withColumn("segment", get("segments", "fork"))
    )
    node_path_expr = (
        "array_join(transform(steps, step -> '/' || coalesce(step, '*')), '')"
    )
    state_updates = {
        "template": expr(
            f"template || {node_path_expr} || IF(segment IS NULL, '', '/' || coalesce(branch, '*'))"
        ),
        "node": expr("xxhash64(node, coalesce(band, -1))"),
        "depth": expr("IF(segment IS NULL, NULL, fork + 1)"),
    }
    advanced_df = skew_safe_join(
        matched_df, forks_df, [*_NODE_KEYS, "segment"]
    ).withColumns(state_updates)
    result_df = materialize_as_table(advanced_df.select(*shapes_df.columns))
    return result_df.filter("depth IS NULL"), result_df.filter("depth IS NOT NULL")


def _extract_host_and_shape(url: Column) -> list[Column]:
    """Return the ``host`` and ``shape``, the normalized path with wildcards for ids and numbers."""
    segments = btrim(regexp_replace(url_path(url), "//+", "/"), lit("/"))
    shape = regexp_replace(
        regexp_replace(segments, _ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    return [url_host(url).alias("host"), shape.alias("shape")]


def _sum_counts(df: DataFrame, keys: Sequence[str], prefix: str = "") -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).cast("double").alias(prefix + name) for name in _COUNT_COLUMNS)
    )
