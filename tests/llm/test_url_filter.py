"""Tests for URL filtering. All URLs are synthetic."""

import random

import pyarrow.parquet as pq

from tests.llm.samples import records, table, with_conflicting_columns
from txnflow.llm import queries
from txnflow.llm.url_filter import filter_urls, extract_page_links, parse_rules

PAGES_SCHEMA = "page_id long, url string, html string"
REDIRECTS_SCHEMA = "url string, target string"


def reference_verdict(url: str | None) -> dict:
    host_and_path = (url or "").partition("://")[2].split("#")[0].split("?")[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (len(rule), rule, action)
        for action, rule in queries.URL_RULES
        if f".{host}".endswith(f".{rule[: rule.index('/')]}")
        and path.startswith(rule[rule.index("/") :])
    ]
    _, rule, verdict = max(matching_rules, default=(0, None, "allow"))
    return {"host": host, "path": path, "rule": rule, "verdict": verdict}


def test_longest_matching_rule_takes_precedence(spark):
    urls = [
        *[
            None,
            "",
            "example.org/es/",
            "://",
            "http://example.org",
            "http://example.org?/es/",
        ],
        *[
            "HTTP://A.EXAMPLE.ORG/es/x#y",
            "http://example.org/ES/",
            "http://notexample.org/es/",
        ],
        *[
            "http://example.org/en/12",
            "http://example.org/en/2",
            "x://É.com/de/?u=http://a.org/",
        ],
        *[
            "http://a.com:8080/de/",
            "http://com/fr/\n",
            "http://" + "a." * 20_000 + "com/de/",
        ],
    ]
    rows = [(i, url, None) for i, url in enumerate(urls)] + [(None, urls[6], "")] * 2
    pages = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, rows), "host", "rule", "node"
    )
    results = records(
        filter_urls(pages, parse_rules(spark, queries.URL_RULES)), "page_id"
    )
    for result, (_, url, _) in zip(results, rows, strict=True):
        assert result.items() >= reference_verdict(url).items()


def test_extracts_links_from_tags_ignoring_comments_and_scripts(spark):
    targets_by_html = {
        '<LINK href="../c?x=1&amp;y=2" REL="alternate Canonical">': [
            "http://s.test/c?x=1&y=2"
        ],
        "<base href='//cdn.test/d/'><link rel=canonical href=e>": [
            "http://cdn.test/d/e"
        ],
        """<meta content="0; URL='/new'" http-equiv="Refresh">""": [
            "http://s.test/new"
        ],
        '<meta http-equiv="refresh" content="30"><link rel="icon" href="canonical">': [],
        "<!-- <link rel=canonical href=/x> --><script>'<link rel=canonical href=/y>'</script>": [],
        '<link rel="canonical" href="http://[broken">' + "<!--" * 100_000: [],
    }
    rows = [(i, f"http://s.test/a/{i}", html) for i, html in enumerate(targets_by_html)]
    links = records(extract_page_links(table(spark, PAGES_SCHEMA, rows)), "url")
    assert [link["target"] for link in links] == sum(targets_by_html.values(), [])


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    def make_canonical_tag(target: str) -> str:
        return f'<link rel="canonical" href="{target}">'

    pages = [
        (0, "http://mirror.test/a", make_canonical_tag("https://bad.test/a")),
        (1, "http://short.test/1", None),
        (2, "http://good.test/a", make_canonical_tag("http://mirror.test/a/")),
        (3, "https://www.mirror.test:443/a?utm_source=x#top", None),
        (4, "http://mirror.test/a?page=2", make_canonical_tag("http://good.test/b")),
    ]
    rules = [("block", "bad.test/"), ("allow", "good.test/"), ("block", "good.test/")]
    redirects = table(
        spark, REDIRECTS_SCHEMA, [(pages[1][1], pages[0][1]), (pages[4][1], None)]
    )
    verdicts_df = filter_urls(
        table(spark, PAGES_SCHEMA, pages), parse_rules(spark, rules), redirects
    )
    blocked = ("block", "bad.test/a")
    allowed = ("allow", None)
    assert [
        (r["verdict"], r["blocked_as"]) for r in records(verdicts_df, "page_id")
    ] == [*(blocked, blocked, allowed, blocked, allowed)]


def test_block_propagation_matches_graph_search_on_chains_cycles_and_hub(
    splitting_spark,
):
    rng = random.Random(0)
    urls = [f"http://{'bad' if i % 150 == 0 else 'site'}.test/{i}" for i in range(600)]
    edges = (
        [(i, i + 1) for i in range(100)]
        + [(100, 0)]
        + [(i, 150) for i in range(151, 290)]
    )
    edges += [(rng.randrange(290, 600), rng.randrange(290, 600)) for _ in range(170)]
    blocked, previous_size = set(range(0, 600, 150)), 0
    while len(blocked) > previous_size:
        previous_size = len(blocked)
        blocked |= {node for edge in edges if blocked & set(edge) for node in edge}
    verdicts_df = filter_urls(
        table(
            splitting_spark, PAGES_SCHEMA, [(i, url, "") for i, url in enumerate(urls)]
        ),
        parse_rules(splitting_spark, [("block", "bad.test")]),
        table(
            splitting_spark, REDIRECTS_SCHEMA, [(urls[a], urls[b]) for a, b in edges]
        ),
    )
    assert {
        r["page_id"] for r in records(verdicts_df, "page_id") if r["verdict"] == "block"
    } == blocked


def test_handles_empty_pages_and_rules(spark):
    assert (
        filter_urls(table(spark, PAGES_SCHEMA, []), parse_rules(spark, [])).count() == 0
    )


def test_sample_verdicts_match_reference(spark, sample_dir):
    pages = pq.read_table(f"{sample_dir}/pages.parquet").sort_by("page_id").to_pylist()
    results = records(queries.url_verdicts(spark, sample_dir), "page_id")
    for result, page in zip(results, pages, strict=True):
        assert result.items() >= reference_verdict(page["url"]).items()
