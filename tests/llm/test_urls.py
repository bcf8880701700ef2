import numpy as np
import pytest

from riskloom.llm.urls import ALLOW, BLOCK, Rule, compute_host_reputation, classify_urls
from riskloom.session import create_small_df
from tests.llm.corpora import with_extra_columns


def make_crawl_df(spark, counts):
    """Build a pages DataFrame from per-host (bad, good) counts, adding one unlabelled page per host."""
    rows = [
        (f"https://{host}/page", is_bad)
        for host, (bad_count, good_count) in counts.items()
        for is_bad in [None, *[True] * bad_count, *[False] * good_count]
    ]
    return create_small_df(spark, rows, "url string, is_bad boolean")


@pytest.fixture(scope="module")
def reputation(spark):
    counts = {
        f"h{host}.site{site}.co.uk": (2, 38) for site in range(12) for host in range(3)
    }
    counts |= {f"h{host}.farm.co.uk": (38, 2) for host in range(4)}
    counts |= {
        "new.farm.co.uk": (0, 0),
        "user@new.farm.co.uk:8080": (0, 0),
        "unlucky.site1.co.uk": (1, 0),
    }
    counts |= {
        "hijacked.site2.co.uk": (190, 10),
        "unknown.test": (0, 0),
        "192.0.2.7": (0, 1),
    }
    pages_df = make_crawl_df(spark, counts)
    return compute_host_reputation(pages_df, pages_df)


def test_hosts_with_few_labels_shrink_towards_domain_rate(spark, reputation):
    hosts = {row.host: row for row in reputation.collect()}
    pages_df = create_small_df(
        spark, [(f"http://{host}/",) for host in hosts], "url string"
    )
    blocked_hosts = {
        row.host
        for row in classify_urls(pages_df, reputation).collect()
        if row.verdict == BLOCK
    }
    assert blocked_hosts == {host for host in hosts if "farm" in host} | {
        "hijacked.site2.co.uk"
    }
    assert (
        hosts["user@new.farm.co.uk:8080"].domain == "farm.co.uk"
        and hosts["192.0.2.7"].domain == "192.0.2.7"
    )
    assert all(0 <= row.lower_bound <= row.bad_rate < 1 for row in hosts.values())


def test_shrinkage_beats_raw_rates_and_lower_bound_has_nominal_coverage(
    spark, as_if_large
):
    rng = np.random.default_rng(0)
    true_rates = rng.beta(4, 8, 1_000)
    totals = rng.integers(1, 25, 1_000)
    num_bad = rng.binomial(totals, true_rates)
    pages_df = make_crawl_df(
        spark,
        {
            f"h{n:04}.site.test": (num_bad[n], totals[n] - num_bad[n])
            for n in range(1_000)
        },
    )
    estimates = compute_host_reputation(pages_df, pages_df).orderBy("host").toPandas()
    assert np.allclose(estimates.bad_rate, (4 + num_bad) / (12 + totals), atol=0.04)
    assert np.mean((estimates.bad_rate - true_rates) ** 2) < 0.5 * np.mean(
        (num_bad / totals - true_rates) ** 2
    )
    assert np.mean(true_rates > estimates.lower_bound) == pytest.approx(0.95, abs=0.02)


def test_longest_matching_rule_overrides_shorter_rules_and_reputation(
    spark, reputation
):
    rules = [
        Rule(BLOCK, "test"),
        Rule(ALLOW, "site.test", "/en/"),
        Rule(ALLOW, "h0.farm.co.uk"),
    ]
    expected = {
        "HTTP://WWW.Site.Test/en/a?x=/#y": (
            "www.site.test",
            "/en/a",
            "site.test/en/",
            ALLOW,
        ),
        "http://site.test/EN/": ("site.test", "/EN/", "test/", BLOCK),
        "http://othersite.test/en/": ("othersite.test", "/en/", "test/", BLOCK),
        "http://site.test?to=http://a.test/": ("site.test", "", None, ALLOW),
        "http://É.contest/a\nb": ("É.contest", "/a\nb", None, ALLOW),
        "http://h0.farm.co.uk/": ("h0.farm.co.uk", "/", "h0.farm.co.uk/", ALLOW),
        "http://h1.farm.co.uk/"
        + "x" * 100_000: ("h1.farm.co.uk", "/" + "x" * 100_000, None, BLOCK),
        **dict.fromkeys([None, "", "site.test/en/", "://"], ("", "", None, ALLOW)),
    }
    pages_df = with_extra_columns(
        create_small_df(spark, [(url,) for url in expected] * 2, "url string"),
        "host",
        "page",
    )
    rows = classify_urls(pages_df, reputation, rules).collect()
    assert len(rows) == 2 * len(expected) and {row.page for row in rows} == {"page"}
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected


@pytest.mark.parametrize("counts", [{}, {"a.test": (0, 0)}])
def test_all_urls_are_allowed_without_labels(spark, counts):
    df = make_crawl_df(spark, counts)
    assert [
        row.verdict
        for row in classify_urls(df, compute_host_reputation(df, df)).collect()
    ] == [ALLOW] * len(counts)
