"""Filter URLs by rules and empirical Bayes host reputation, using only built-in DataFrame functions.

The model is hierarchical: a host's bad-page rate is drawn from a beta distribution centred on its registered
domain's rate, the domain's on its public suffix's, and the suffix's on the global rate. The dispersion at each
level is estimated from labelled pages. Hosts with few labels are therefore shrunk towards their parent's rate,
while hosts with many stay close to their observed rate. A host is blocked on reputation only if the lower
bound of its posterior exceeds the threshold.
"""

from collections import defaultdict
from collections.abc import Sequence
from importlib.resources import files
from pathlib import Path
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sqrt,
    substring_index,
    translate,
    when,
)

from langcensus.operators.joins import lookup_join
from langcensus.operators.lineage import Measured, checkpoint, checkpoint_and_measure
from langcensus.sources.tables import create_local_dataframe

LEVELS = ("site", "domain", "suffix", "web")

# Intraclass correlation of outcomes: the default when there are too few labels to estimate it, and its plausible range.
DEFAULT_CORRELATION = 0.1
LEAST_CORRELATION = 0.001
MOST_CORRELATION = 0.5


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty if missing."""
    host = coalesce(regexp_extract(url, "://([^/?#]*)", 1), lit(""))
    return translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column | str) -> Column:
    """Extract the path between the host and ``?`` or ``#``; empty if missing."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def read_public_suffixes(path: str | None = None) -> list[str]:
    """Read rules from a local file in publicsuffix.org format, defaulting to the bundled list."""
    source = Path(path) if path else files(__package__) / "public_suffix_list.dat"
    lines = map(str.split, source.read_text(encoding="utf-8").splitlines())
    return [tokens[0] for tokens in lines if tokens and not tokens[0].startswith("//")]


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] | None = None,
) -> DataFrame:
    """Classify each ``url`` as allowed or blocked, learning from ``outcomes`` (a ``url`` and a ``bad`` label).

    Adds ``host``, ``path``, the host's posterior ``bad_rate`` and its lower bound ``bad_rate_bound`` at the given
    confidence, the longest matching ``rule``, and the ``verdict``. A matching rule sets the verdict, with ``block``
    taking precedence on ties. Otherwise the verdict is ``block`` if the bound exceeds ``max_bad_rate``, else ``allow``.
    ``suffixes`` are public suffix rules, such as ``co.uk``, ``*.ck`` or ``!www.ck``, and default to the full list.

    A null URL or one without ``://`` has an empty host, which is excluded from fitting and scored as an unseen host.
    Null outcomes are ignored, and multiple outcomes for a URL are averaged into one observation. All input rows are
    preserved, as are columns that do not share a name with an output column. Without outcomes, only rules block.
    """
    parsed_df = pages.drop("bad_rate", "bad_rate_bound").withColumns(
        {"host": url_host("url"), "path": url_path("url")}
    )
    reputations_df = host_reputations(
        parsed_df.select("host").distinct(), outcomes, confidence, suffixes
    )
    host, path = col("host"), col("path")
    rules_by_priority = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule.verdict), reverse=True
    )
    rule_conditions = [
        (
            rule,
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
        )
        for rule in rules_by_priority
    ]
    reputation_verdict = when(col("bad_rate_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    rule_names = (
        when(condition, rule.host + rule.path) for rule, condition in rule_conditions
    )
    rule_verdicts = (
        when(condition, rule.verdict) for rule, condition in rule_conditions
    )
    return lookup_join(parsed_df, reputations_df, "host").withColumns(
        {
            "rule": coalesce(*rule_names, lit(None).cast("string")),
            "verdict": coalesce(*rule_verdicts, reputation_verdict),
        }
    )


def host_reputations(
    hosts: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] | None = None,
) -> DataFrame:
    """Return the posterior mean ``bad_rate`` and lower bound ``bad_rate_bound`` for each ``host``, labelled or not."""
    url_outcomes_df = (
        outcomes.where("bad IS NOT NULL")
        .groupBy("url")
        .agg(avg(col("bad").cast("double")).alias("bad"))
    )
    suffix_table = _build_suffix_table(
        hosts.sparkSession, read_public_suffixes() if suffixes is None else suffixes
    )
    children_df = _with_levels(
        url_outcomes_df.withColumn("host", url_host("url")), suffix_table
    ).where("site != ''")
    children_df = children_df.withColumn("pages", lit(1.0))

    # Bottom-up pass: pages within a group are correlated, so each group contributes only its effective sample size.
    # This prevents one very large host from dominating its domain.
    level_stats: list[tuple[str, Measured, float]] = []
    for level_idx, level in enumerate(LEVELS[:-1]):
        groups = checkpoint_and_measure(
            children_df.groupBy(*LEVELS[level_idx:]).agg(*_outcome_aggregates())
        )
        correlation = _estimate_intraclass_correlation(
            groups.rows, parent=LEVELS[level_idx + 1]
        )
        level_stats.append(
            (
                level,
                groups._replace(rows=groups.rows.select(level, "pages", "bad")),
                correlation,
            )
        )
        children_df = groups.rows.withColumns(
            {
                name: col(name) * _inverse_design_effect(correlation)
                for name in ("pages", "bad")
            }
        )

    # Top-down pass: each group's prior is its parent's posterior, excluding the group's own contribution.
    global_totals = children_df.agg(*_outcome_aggregates()).first()
    alpha, strength, pages, bad = map(col, ("alpha", "strength", "pages", "bad"))
    posterior_df = _with_levels(hosts.select("host"), suffix_table)
    posterior_df = posterior_df.withColumns(
        {
            "alpha": lit(1 + (global_totals["bad"] or 0.0)),
            "strength": lit(2 + (global_totals["pages"] or 0.0)),
        }
    )
    for level, groups, correlation in reversed(level_stats):
        posterior_df = lookup_join(posterior_df, groups, level, "left").fillna(
            0.0, ["pages", "bad"]
        )
        leave_one_out_strength = strength - pages * _inverse_design_effect(correlation)
        prior_mean = (
            alpha - bad * _inverse_design_effect(correlation)
        ) / leave_one_out_strength
        prior_strength = (
            1 / (correlation + (1 - correlation) / (leave_one_out_strength + 1)) - 1
        )
        posterior_df = posterior_df.withColumns(
            {
                "alpha": prior_strength * prior_mean + bad,
                "strength": prior_strength + pages,
            }
        )
        posterior_df = posterior_df.drop("pages", "bad")
    bound = beta_lower_bound(alpha, strength - alpha, confidence)
    return posterior_df.select(
        "host", (alpha / strength).alias("bad_rate"), bound.alias("bad_rate_bound")
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate the one-sided lower bound of a beta distribution at ``confidence``, which must be at least 0.5.

    The odds of a beta variable are a ratio of two gamma variables, whose cube roots are nearly normal (Paulson, 1942).
    """
    z = NormalDist().inv_cdf(confidence)
    alpha_var, beta_var = (
        1 / (9 * greatest(shape, lit(1e-9))) for shape in (alpha, beta)
    )
    alpha_mean = 1 - alpha_var
    beta_mean = 1 - beta_var
    denominator = alpha_mean**2 - z**2 * alpha_var
    inverse_root = (
        alpha_mean * beta_mean
        + z * sqrt(alpha_var * beta_mean**2 + beta_var * denominator)
    ) / denominator
    bound = alpha / (alpha + beta * greatest(inverse_root, lit(0.0)) ** 3)
    return when((alpha_mean > 0) & (denominator > 0), bound).otherwise(0.0)


def _outcome_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("pages", "bad")]


def _inverse_design_effect(correlation: float) -> Column:
    return 1 / (1 + (col("pages") - 1) * correlation)


def _estimate_intraclass_correlation(groups: DataFrame, parent: str) -> float:
    """Estimate overdispersion among groups with the same parent, using the moment estimator of Kleinman (1973).

    Groups are weighted by effective sample size so that the largest does not dominate the estimate.
    """
    weighted_df = groups.withColumns(
        {
            "w": col("pages") * _inverse_design_effect(DEFAULT_CORRELATION),
            "rate": expr("bad / pages"),
        }
    )
    parent_stats_df = weighted_df.groupBy(parent).agg(
        expr("sum(w * rate) / sum(w) AS mean"),
        expr("sum(w * rate * rate) - pow(sum(w * rate), 2) / sum(w) AS scatter"),
        expr("sum(w / pages) - sum(w * w / pages) / sum(w) AS if_independent"),
        expr("sum(w) - sum(w * w) / sum(w) AS if_unanimous"),
    )
    excess_variance, max_excess_variance = parent_stats_df.selectExpr(
        "sum(scatter - mean * (1 - mean) * if_independent)",
        "sum(mean * (1 - mean) * (if_unanimous - if_independent))",
    ).first()
    if (max_excess_variance or 0) < 1:
        return DEFAULT_CORRELATION
    return min(
        max(excess_variance / max_excess_variance, LEAST_CORRELATION), MOST_CORRELATION
    )


class _SuffixTable(NamedTuple):
    rows: DataFrame
    most_labels: int


def _build_suffix_table(spark: SparkSession, suffixes: Sequence[str]) -> _SuffixTable:
    """Build a lookup table of suffix names, in both Unicode and Punycode, with a flag for each rule type."""
    rule_prefixes = defaultdict(set)
    for rule in map(str.lower, suffixes):
        name = rule.removeprefix("*.").removeprefix("!")
        labels = (
            label if label.isascii() else "xn--" + label.encode("punycode").decode()
            for label in name.split(".")
        )
        for variant in (name, ".".join(labels)):
            rule_prefixes[variant].add(rule.removesuffix(name))
    rows = [
        (name, "" in prefixes, "*." in prefixes, "!" in prefixes)
        for name, prefixes in rule_prefixes.items()
    ]
    suffix_df = create_local_dataframe(
        spark,
        rows,
        "ending string, is_suffix boolean, is_wildcard boolean, is_exception boolean",
    )
    return _SuffixTable(
        checkpoint(suffix_df),
        max((name.count(".") + 1 for name in rule_prefixes), default=0),
    )


def _with_levels(hosts: DataFrame, suffixes: _SuffixTable) -> DataFrame:
    """Add a column for each of the ``LEVELS``.

    The site is the host without user info, port or trailing dot. An IP address is its own domain.
    An exception rule determines the suffix if one matches; otherwise the longest matching rule does.
    The last label always counts as a suffix.
    """
    site = col("site")
    is_ip_address = site.rlike(r"^(\[.*\]|[0-9.]+)$")
    sites_df = hosts.withColumn(
        "site", regexp_replace(substring_index("host", "@", -1), r"\.?(:[0-9]*)?$", "")
    )
    sites_df = sites_df.withColumns(
        {"longest": lit(1), "excepted": lit(None).cast("int")}
    )
    for num_labels in range(1, suffixes.most_labels + 1):
        candidate_suffix = when(
            regexp_count(site, lit(r"\.")) + 1 >= num_labels,
            substring_index(site, ".", -num_labels),
        )
        sites_df = sites_df.withColumn("ending", candidate_suffix).join(
            broadcast(suffixes.rows), "ending", "left"
        )
        longest_match = (
            when(col("is_wildcard"), num_labels + 1)
            .when(col("is_suffix"), num_labels)
            .otherwise(col("longest"))
        )
        exception_match = when(col("is_exception"), num_labels - 1).otherwise(
            col("excepted")
        )
        sites_df = sites_df.withColumns(
            {"longest": longest_match, "excepted": exception_match}
        ).drop(*suffixes.rows.columns)
    return sites_df.withColumn(
        "suffix_labels", coalesce("excepted", "longest")
    ).withColumns(
        {
            "domain": when(is_ip_address, site).otherwise(
                expr("substring_index(site, '.', -suffix_labels - 1)")
            ),
            "suffix": when(is_ip_address, "(address)").otherwise(
                expr("substring_index(site, '.', -suffix_labels)")
            ),
            "web": lit(""),
        }
    )
