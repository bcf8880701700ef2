"""Filtering pages by URL: explicit rules first, and else the reputation of the host. Built-in functions only.

Reputation is empirical Bayes. A site's share of bad pages has a beta prior around the estimate for its parent: the
whole crawl for a public suffix, the suffix for a registered domain, the domain for a host. How strong the prior of
a level is follows from how much its sites differ beyond binomial noise. A host with few labelled pages thus takes
after its domain, and one with many stands for itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    count,
    count_if,
    greatest,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    try_divide,
    when,
)
from pyspark.sql.functions import col

from riskloom.llm.relations import named
from riskloom.operators.skew import lookup_join
from riskloom.sources.scratch import ScratchTables, materialize

ALLOW, BLOCK = "allow", "block"
# Widely used public suffixes of two labels. Any last label is a suffix too.
PUBLIC_SUFFIXES = (
    *(
        "ac.uk",
        "co.uk",
        "gov.uk",
        "org.uk",
        "com.au",
        "net.au",
        "org.au",
        "co.nz",
        "co.za",
        "co.in",
        "co.jp",
    ),
    *(
        "co.kr",
        "com.ar",
        "com.br",
        "com.cn",
        "com.mx",
        "com.tr",
        "com.tw",
        "blogspot.com",
        "github.io",
    ),
)
# A prior counts as at least and at most so many labelled pages.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1_000.0


@dataclass(frozen=True)
class Rule:
    """A verdict for a host and all its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}")


def url_host(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z in lower case; else empty."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a host."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def compute_host_reputation(
    pages: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
    url_column: str = "url",
) -> DataFrame:
    """Per ``host`` of either table: ``labelled`` and ``bad`` pages, the posterior ``bad_rate`` and its ``lower_bound``.

    ``outcomes`` has a URL and ``is_bad``; each row is one observation, and a null outcome is none. The true rate
    lies above the bound with the given ``confidence``. Without any outcomes, every host has the uniform prior.
    """
    if not 0.5 < confidence < 1:
        raise ValueError("The confidence must lie between 0.5 and 1")
    observed = outcomes.select(
        url_host(named(url_column)).alias("host"), col("is_bad").cast("boolean")
    )
    seen = observed.unionByName(
        pages.select(url_host(named(url_column)).alias("host")),
        allowMissingColumns=True,
    )
    counts = seen.groupBy("host").agg(
        count("is_bad").alias("labelled"), count_if("is_bad").alias("bad")
    )
    with ScratchTables(pages.sparkSession) as scratch:
        hosts = scratch.table(
            counts.withColumns(_extract_domain_and_suffix(col("host"), suffixes))
        )
        overall = (coalesce(F.sum("bad"), lit(0)) + 1) / (
            coalesce(F.sum("labelled"), lit(0)) + 2
        )
        sites = _totals(hosts, "suffix").withColumn(
            "prior", lit(hosts.agg(overall).first()[0])
        )
        for level, below in (("suffix", "domain"), ("domain", "host")):
            parents = scratch.table(
                _with_beta_posterior(sites).select(
                    level, col("bad_rate").alias("prior")
                )
            )
            sites = lookup_join(_totals(hosts, level, below), parents, [level])
        bound = _beta_lower_bound(col("alpha"), col("beta"), confidence).alias(
            "lower_bound"
        )
        return materialize(
            _with_beta_posterior(sites).select(
                "host", "domain", "labelled", "bad", "bad_rate", bound
            )
        )


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
    url_column: str = "url",
) -> DataFrame:
    """Every row of ``pages`` with ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``lower_bound`` set.

    The longest fitting rule decides; among equally long ones the longer host, and then a block. Without one, a page
    is blocked if the lower bound of its host exceeds ``max_bad_rate``. A host without reputation is allowed. A URL
    that is null or lacks ``://`` has an empty host and path. Columns of those six names are replaced.
    """
    url = named(url_column)
    parsed = pages.select(
        struct("*").alias("page"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )
    known = reputation.select("host", "bad_rate", "lower_bound")
    rated = lookup_join(
        parsed, known, ["host"], "left", extra_bytes=octet_length("host")
    )
    ruled = rated.withColumn("fitting", _longest_matching_rule(rules))
    by_reputation = when(col("lower_bound") > max_bad_rate, BLOCK).otherwise(ALLOW)
    added = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("fitting.name"),
        "verdict": coalesce("fitting.verdict", by_reputation),
        "bad_rate": col("bad_rate"),
        "lower_bound": col("lower_bound"),
    }
    kept = {
        name: col("page")[name] for name in pages.columns if name.lower() not in added
    }
    return ruled.select([column.alias(name) for name, column in (kept | added).items()])


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    def if_fitting(rule: Rule) -> Column:
        fits = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            fits,
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    ordered = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    return coalesce(
        *map(if_fitting, ordered),
        lit(None).cast("struct<name: string, verdict: string>"),
    )


def _extract_domain_and_suffix(
    host: Column, suffixes: Sequence[str]
) -> dict[str, Column]:
    """A host's registered ``domain`` and public ``suffix``. An IP address is its own domain, under an empty suffix."""
    name = regexp_replace(host, r"^.*@|\.?(:\d*)?$", "")
    depth = lit(1)
    for labels in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        listed = [suffix for suffix in suffixes if suffix.count(".") + 1 == labels]
        depth = when(
            substring_index(name, ".", -labels).isin(listed), labels
        ).otherwise(depth)
    is_address = name.rlike(r"^([\d.]+|\[.*)$")
    return {
        "domain": when(is_address, name).otherwise(
            call_function("substring_index", name, lit("."), -depth - 1)
        ),
        "suffix": when(is_address, "").otherwise(
            call_function("substring_index", name, lit("."), -depth)
        ),
    }


def _totals(hosts: DataFrame, *keys: str) -> DataFrame:
    return hosts.groupBy(*keys).agg(
        F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")
    )


def _with_beta_posterior(sites: DataFrame) -> DataFrame:
    """Add the beta posterior of each site of one level, under a prior strength fitted by the method of moments.

    Under a beta-binomial with mean p and correlation r, (bad - n p)^2 is expected to be n p (1 - p) (1 + (n - 1) r).
    The excess over binomial noise, summed over all sites, gives r, and the strength of the prior is 1 / r - 1.
    """
    n = col("labelled")
    bad = col("bad")
    prior = col("prior")
    excess = F.sum((bad - n * prior) ** 2 / n - prior * (1 - prior))
    correlation = (
        sites.filter(n > 1)
        .agg(try_divide(excess, F.sum((n - 1) * prior * (1 - prior))))
        .first()[0]
    )
    if correlation is None:
        strength = WEAKEST_PRIOR
    else:
        strength = max(
            WEAKEST_PRIOR, 1 / max(correlation, 1 / (STRONGEST_PRIOR + 1)) - 1
        )
    shapes = sites.withColumns(
        {"alpha": strength * prior + bad, "beta": strength * (1 - prior) + (n - bad)}
    )
    return shapes.withColumn("bad_rate", col("alpha") / (strength + n))


def _beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """A low quantile by Paulson's approximation: a beta is X / (X + Y) of gammas, whose cube roots are near normal.

    That fails for shapes near 0. A small ``beta`` is raised, which lowers the bound; a small ``alpha`` gives 0.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = greatest(beta, lit(0.2))
    spread_x = 1 / (9 * greatest(alpha, lit(1 / 9)))
    spread_y = 1 / (9 * beta)
    mean_x, mean_y = 1 - spread_x, 1 - spread_y
    margin = greatest(mean_x**2 - z * z * spread_x, lit(0))
    ratio = margin / (
        mean_x * mean_y + z * sqrt(spread_x * mean_y**2 + spread_y * margin)
    )
    return 1 - beta / (alpha * ratio**3 + beta)
