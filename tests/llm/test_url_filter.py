"""Tests for URL rule matching and template learning on sites with known bad paths. All sites are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from fieldtally.llm.corpus import URL_FILTER
from fieldtally.llm.url_filter import ALLOW, BLOCK, Rule, UrlFilter
from tests.llm.support import table, with_clashing_columns
from tests.support import values

PAGE_SCHEMA = "url string, bad boolean"


def make_pages(pattern: str, count: int, bad_per_ten: int) -> list[tuple]:
    """Build labeled pages by filling the URL pattern with a number and an alphabetic name."""
    names = (
        "".join(chr(ord("k") + int(digit)) for digit in str(n)) for n in range(count)
    )
    return [
        (f"http://{pattern.format(n=n, name=name)}", n % 10 < bad_per_ten)
        for n, name in enumerate(names)
    ]


@pytest.fixture(scope="module")
def templates(spark):
    pages = [
        *make_pages("shop.test/news/{n}.html", 200, 0),
        *make_pages("shop.test/blog/{n}.html", 100, 1),
        *make_pages("shop.test/casino/{n}", 60, 10),
        *make_pages("shop.test/pills/{n}", 40, 9),
        *make_pages("forum.test/user/{name}/posts", 80, 0),
        *make_pages("forum.test/user/{name}/offers", 80, 10),
        *make_pages("even.test/a/{n}", 50, 3),
        *make_pages("even.test/b/{n}", 50, 4),
        *make_pages("farm.test/{name}", 60, 10),
        *make_pages("sparse.test/page/{n}", 2, 10),
        *make_pages("files.test/0123abcd-0000-4000-8000-{n:012x}/", 20, 0),
        *make_pages("deep.test/a/b/c/d/e/f/g/h/{name}/posts", 30, 0),
        *make_pages("deep.test/a/b/c/d/e/f/g/h/{name}/offers", 30, 10),
    ]
    return UrlFilter().learn(table(spark, PAGE_SCHEMA, pages))


def test_blocks_bad_templates_and_merges_similar_branches(spark, templates):
    expected = {
        "shop.test/news/9999.html": ("/{blog,...}/{n}.html", ALLOW),
        "shop.test/pills/9999?x=1": ("/{casino,...}/{n}", BLOCK),
        "shop.test/never/seen": (None, ALLOW),
        "forum.test/user/k/posts": ("/user/*/posts", ALLOW),
        "forum.test/user/k/offers": ("/user/*/offers", BLOCK),
        "even.test//a/7/": ("/*/{n}", ALLOW),
        "farm.test/k": ("/*", BLOCK),
        "farm.test/zebra": ("/*", BLOCK),
        "farm.test/zebra/foal": (None, ALLOW),
        "forum.test/user/newcomer/offers": ("/user/*/offers", BLOCK),
        "forum.test/staff/k/offers": (None, ALLOW),
        "deep.test/a/b/c/d/e/f/g/h/newcomer/offers": (
            "/a/b/c/d/e/f/g/h/*/offers",
            BLOCK,
        ),
        "deep.test/a/b/c/d/e/f/g/h/k/posts": ("/a/b/c/d/e/f/g/h/*/posts", ALLOW),
        "elsewhere.test/k": (None, ALLOW),
        "sparse.test/page/1": ("/*/*", ALLOW),
        "files.test/ffffabcd-0000-4000-8000-0123456789ab": ("/{id}", ALLOW),
    }
    verdicts_df = UrlFilter().judge(
        table(spark, PAGE_SCHEMA, [(f"https://{url}",) for url in expected]), templates
    )
    assert {
        row.url.removeprefix("https://"): (row.template, row.verdict)
        for row in verdicts_df.collect()
    } == expected


def reference_templates(
    pages: list[tuple], depth: int = 1, template: str = ""
) -> dict[tuple, str]:
    """Recursively map each path of one host to its template. Pages are ``(segments, label)`` pairs."""
    template_by_path = {path: template for path, _ in pages if len(path) == depth}
    descendants = [page for page in pages if len(page[0]) > depth]
    segments_by_band = defaultdict(list)
    for segment in sorted({path[depth] for path, _ in descendants}):
        raw_labels = [bad for path, bad in descendants if path[depth] == segment]
        labels = [bad for bad in raw_labels if bad is not None]
        sibling_labels = [
            bad
            for path, bad in descendants
            if path[depth] != segment and bad is not None
        ]
        band = None
        if (
            len(raw_labels) >= 5
            and labels
            and sibling_labels
            and 0
            < (
                pooled_rate := sum(labels + sibling_labels)
                / len(labels + sibling_labels)
            )
            < 1
        ):
            std_error = (
                pooled_rate
                * (1 - pooled_rate)
                * (1 / len(labels) + 1 / len(sibling_labels))
            ) ** 0.5
            if (
                abs(
                    sum(labels) / len(labels)
                    - sum(sibling_labels) / len(sibling_labels)
                )
                >= 3 * std_error - 1e-12
            ):
                band = min(int(5 * (sum(labels) / len(labels))), 4)
        segments_by_band[band].append(segment)
    for band, (first, *others) in segments_by_band.items():
        if len(segments_by_band) == 1:
            pattern = first if not others and len(descendants) >= 5 else "*"
        else:
            pattern = "*" if band is None else f"{{{first},...}}" if others else first
        branch_pages = [
            page for page in descendants if page[0][depth] in (first, *others)
        ]
        template_by_path |= reference_templates(
            branch_pages, depth + 1, f"{template}/{pattern}"
        )
    return template_by_path


def test_templates_and_verdicts_match_reference_on_random_sites(spark):
    rng, pages = random.Random(1), []
    for _ in range(3000):
        path = (rng.choice("xxxyyz"), *rng.choices("aaabbcde", k=rng.randint(1, 3)))
        bad_rate = random.Random(path[0] + path[1] + path[-1]).choice(
            [0, 0.1, 0.5, 1, 1]
        )
        pages.append((path, rng.random() < bad_rate if rng.random() < 0.8 else None))

    def compute_smoothed_rate(predicate, prior: float, weight: int = 4) -> float:
        labels = [bad for path, bad in pages if bad is not None and predicate(path)]
        return (sum(labels) + weight * prior) / (len(labels) + weight)

    expected = {}
    for host in "xyz":
        templates = reference_templates([page for page in pages if page[0][0] == host])
        prior = compute_smoothed_rate(
            lambda path: path[0] == host, compute_smoothed_rate(bool, 0, weight=0)
        )
        for path, template in templates.items():
            purity = compute_smoothed_rate(
                lambda other_path: templates.get(other_path) == template, prior
            )
            verdict = BLOCK if purity >= 0.8 else ALLOW
            expected[f"http://{'/'.join(path)}"] = (
                template,
                pytest.approx(purity),
                verdict,
            )

    pages_df = table(
        spark, PAGE_SCHEMA, [(f"http://{'/'.join(path)}", bad) for path, bad in pages]
    )
    tree = UrlFilter().learn(pages_df)
    actual = UrlFilter().judge(pages_df, tree).collect()
    assert {
        row.url: (row.template, row.purity, row.verdict) for row in actual
    } == expected
    assert len(tree.generations) > 3 and {row.verdict for row in actual} == {
        ALLOW,
        BLOCK,
    }


def test_longest_matching_rule_takes_precedence(spark, templates):
    expected = {
        "https://WWW.Example.ORG/es/1?a#b": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", ALLOW),
        "http://example.org?to=http://a.com/de/": ("example.org", "", None, ALLOW),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, ALLOW),
        "x://Ä.COM/de/a\nb#/fr/": ("Ä.com", "/de/a\nb", "com/de/", BLOCK),
        "://com/fr/": ("com", "/fr/", "com/fr/", ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    verdicts_df = URL_FILTER.judge(
        table(spark, PAGE_SCHEMA, [(url,) for url in expected]), templates
    )
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict)
        for row in verdicts_df.collect()
    } == expected


def test_rules_override_templates_and_block_wins_ties(spark, templates):
    rules = [
        Rule(ALLOW, "farm.test"),
        Rule(ALLOW, "even.test", "/a"),
        Rule(BLOCK, "even.test", "/a"),
    ]
    pages_df = table(
        spark, PAGE_SCHEMA, [("http://even.test/a/1",), ("http://farm.test/k",)]
    )
    assert values(UrlFilter(rules).judge(pages_df, templates), "host", "verdict") == [
        ("even.test", BLOCK),
        ("farm.test", ALLOW),
    ]


def test_edge_case_rows_get_verdicts_and_preserve_extra_columns(spark):
    deep_url = "http://deep.test" + "/down" * 20_000
    rows = [(None, None), ("", None), *[(deep_url, None)] * 5]
    pages_df = with_clashing_columns(
        table(spark, PAGE_SCHEMA, rows), "shape", "page", "HOST", "verdict"
    )
    verdicts_df = UrlFilter().judge(pages_df, UrlFilter().learn(pages_df))
    assert values(verdicts_df, "host", "template", "verdict", "shape", "`a.b`") == [
        *[("", "/*", ALLOW, "mine", "mine")] * 2,
        *[("deep.test", "/down" * 20_000, ALLOW, "mine", "mine")] * 5,
    ]


def test_empty_input_returns_no_rows(spark):
    pages_df = table(spark, PAGE_SCHEMA, [])
    assert URL_FILTER.judge(pages_df, URL_FILTER.learn(pages_df)).collect() == []
