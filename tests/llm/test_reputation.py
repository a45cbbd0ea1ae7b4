"""Tests for URL parsing, rule matching and reputation scoring on synthetic hosts with known bad rates."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from langcensus.llm import jobs
from langcensus.llm.reputation import (
    Rule,
    beta_lower_bound,
    filter_urls,
    read_public_suffixes,
)
from tests.llm.corpus import table
from tests.support import (
    assert_rows_equal,
    collect_dicts,
    get_physical_plan,
    read_records,
)

OUTCOME_SCHEMA = "url string, bad boolean"

URL_VERDICT_CASES = [
    (
        "https://WWW.Example.ORG/es/a?b#c",
        "www.example.org",
        "/es/a",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://example.org/EN/12", "example.org", "/EN/12", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://example.org?x=/es/", "example.org", "", None, "allow"),
    ("http://com/de/", "com", "/de/", "com/de/", "block"),
    (
        "x://É.com/fr/a://b.com/de/\n",
        "É.com",
        "/fr/a://b.com/de/\n",
        "com/fr/",
        "allow",
    ),
    ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
    (
        f"http://{'a.' * 50_000}com/de/",
        f"{'a.' * 50_000}com",
        "/de/",
        "com/de/",
        "block",
    ),
    ("a.com/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_longest_matching_rule_applies_and_malformed_urls_are_kept(spark):
    pages_df = table(spark, [case[:1] for case in URL_VERDICT_CASES * 2], "url string")
    pages_df = pages_df.withColumns(
        {name: lit("mine") for name in ("host", "verdict", "bad_rate", "domain")}
    )
    result_df = filter_urls(pages_df, table(spark, [], OUTCOME_SCHEMA), jobs.URL_RULES)
    expected = [(*case, "mine") for case in URL_VERDICT_CASES * 2]
    assert_rows_equal(
        result_df.select("url", "host", "path", "rule", "verdict", "domain"), expected
    )
    assert "Python" not in get_physical_plan(result_df)


def test_hosts_with_few_labels_shrink_towards_domain_prior(spark, at_any_size):
    def make_outcomes(host, num_bad, num_good):
        return [
            (f"http://{host}/{page}", page < num_bad)
            for page in range(num_bad + num_good)
        ]

    outcomes = [
        row
        for n in range(8)
        for row in make_outcomes(f"h{n}.spam.co.uk", 18 + n % 3, 2)
    ]
    outcomes += [
        row
        for n in range(40)
        for row in make_outcomes(f"h{n}.fine{n % 8}.co.uk", n % 4, 18)
    ]
    outcomes += (
        make_outcomes("hacked.fine0.co.uk", 190, 10)
        + make_outcomes("unlucky.fine1.co.uk", 1, 0) * 50
    )
    outcomes += make_outcomes("new.spam.co.uk", 1, 0)
    outcomes += [(None, True), ("no scheme", True), ("http://new.fine2.co.uk/", None)]
    expected = {
        "http://h0.spam.co.uk/": "block",
        "http://user@NEW.spam.co.uk.:8080/": "block",
        "http://unseen.spam.co.uk/pardoned": "allow",
        "http://h1.spam.co.uk/pardoned": "allow",
        "http://hacked.fine0.co.uk/": "block",
        "http://new.fine0.co.uk/": "allow",
        "http://unlucky.fine1.co.uk/": "allow",
        "http://unknown.co.uk/": "allow",
        "http://10.0.0.1/": "allow",
        None: "allow",
    }
    pages_df = table(spark, zip(expected), "url string")
    rules = [Rule("allow", "spam.co.uk", "/pardoned")]
    scored_rows = collect_dicts(
        filter_urls(pages_df, table(spark, outcomes, OUTCOME_SCHEMA), rules)
    )
    assert {row["url"]: row["verdict"] for row in scored_rows} == expected
    assert all(0 <= row["bad_rate_bound"] < row["bad_rate"] < 1 for row in scored_rows)
    rates = {row["host"]: row["bad_rate"] for row in scored_rows}
    assert rates["unseen.spam.co.uk"] > 0.8 and rates["new.fine0.co.uk"] < 0.4


def get_unseen_host_rates(spark, host_suffixes, **options):
    """Map each suffix to the bad rates of two unseen hosts: one on the known-bad "spam" site, one on another site."""
    # The hosts and their outcomes are synthetic.
    outcomes = [
        (f"http://old.spam.{suffix}/{page}", True)
        for suffix in host_suffixes
        for page in range(20)
    ]
    outcomes += [
        (f"http://old.fine.{suffix}/{page}", False)
        for suffix in host_suffixes
        for page in range(20)
    ]
    urls = [
        f"http://new.{site}.{suffix}/"
        for suffix in host_suffixes
        for site in ("spam", "other")
    ]
    scored_df = filter_urls(
        table(spark, zip(urls), "url string"),
        table(spark, outcomes, OUTCOME_SCHEMA),
        **options,
    )
    rates = {row["host"]: row["bad_rate"] for row in collect_dicts(scored_df)}
    return {
        suffix: (rates[f"new.spam.{suffix}"], rates[f"new.other.{suffix}"])
        for suffix in host_suffixes
    }


def test_sites_under_public_suffix_are_separate_domains(spark):
    public_suffixes = [
        "co.il",
        "com.sg",
        "gov.au",
        "github.io",
        "any.ck",
        "s3.amazonaws.com",
        "zz",
    ]
    public_suffixes += ["公司.cn", "xn--55qx5d.cn"]
    registered_domains = ["example.com", "www.ck", "city.kobe.jp", "amazonaws.com"]
    rates = get_unseen_host_rates(spark, public_suffixes + registered_domains)
    assert [
        suffix
        for suffix, (spam_rate, other_rate) in rates.items()
        if spam_rate > other_rate
    ] == public_suffixes


def test_accepts_custom_public_suffix_list(spark, tmp_path):
    path = tmp_path / "suffixes.dat"
    path.write_text("// made up for the test\n\nexample.com and a remark\n")
    rates = get_unseen_host_rates(
        spark, ["example.com", "co.il"], suffixes=read_public_suffixes(str(path))
    )
    assert [
        suffix
        for suffix, (spam_rate, other_rate) in rates.items()
        if spam_rate > other_rate
    ] == ["example.com"]


def test_beta_lower_bound_approximates_sampled_quantile(spark):
    shapes = [
        (2.0, 2.0),
        (9.0, 3.0),
        (5.0, 40.0),
        (300.0, 100.0),
        (2.2, 0.35),
        (0.2, 3.0),
        (0.01, 0.01),
    ]
    shapes = table(spark, shapes, "a double, b double")
    for a, b, bound in shapes.select(
        "a", "b", beta_lower_bound(col("a"), col("b"), 0.95)
    ).collect():
        assert bound == pytest.approx(
            np.quantile(np.random.default_rng(0).beta(a, b, 200_000), 0.05), abs=0.025
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        filter_urls(
            table(spark, [], "url string"),
            table(spark, [("http://a.b/", True)], OUTCOME_SCHEMA),
        ).count()
        == 0
    )


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    rows_by_page_id = {
        row["page_id"]: row for row in collect_dicts(jobs.judge_urls(spark, sample_dir))
    }
    for page in read_records(sample_dir, "pages"):
        row = rows_by_page_id.pop(page["page_id"])
        assert (
            page["url"].partition("://")[2].partition("?")[0].partition("#")[0]
            == row["host"] + row["path"]
        )
        matching_rules = [
            (len(host + path), host + path, verdict)
            for verdict, host, path in jobs.URL_RULES
            if f".{row['host']}".endswith(f".{host}") and row["path"].startswith(path)
        ]
        assert (row["rule"], row["verdict"]) == max(
            matching_rules, default=(0, None, "allow")
        )[1:]
        assert 0.05 < row["bad_rate"] < 0.6
    assert not rows_by_page_id
