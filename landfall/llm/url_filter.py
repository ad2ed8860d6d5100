"""Allow or block URLs using explicit rules, falling back to host reputation.

Reputation is a hierarchical beta-binomial model. The prior on a host's bad-page rate is centered on
its registered domain's rate, the domain's on its suffix's, and the suffix's on the global rate.
Prior strengths are estimated by the method of moments. A host is blocked only if its posterior
lower bound exceeds the threshold, so three bad pages are not enough to block a host, while a new
host inherits its domain's poor reputation. Only built-in Spark functions are used.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from math import isclose
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.joins import lookup
from landfall.runtime.sizes import measured_checkpoint
from landfall.runtime.workspace import checkpoint

# Common second-level labels under country-code TLDs, as in example.co.uk.
SECOND_LEVEL_DOMAINS = ("ac", "co", "com", "edu", "gov", "net", "org")

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_IP_ADDRESS_PATTERN = r"^(\[.*\]|[0-9.]*)$"
_HOST_PATH_COLUMNS = ("host", "path")
_HIERARCHY_LEVELS = ("host", "domain", "suffix", "everything")

# Prior strength as a pseudo-count of pages. The default applies when it cannot be estimated.
_MIN_STRENGTH = 2.0
_MAX_STRENGTH = 1000.0
_DEFAULT_STRENGTH = 20.0


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {self.verdict!r}")

    def name(self) -> str:
        """The host and the path, as in ``example.net/en/``."""
        return self.host + self.path


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` to ``/``, ``?`` or ``#``, lowercasing ASCII only."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 2)


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] | DataFrame = (),
    *,
    max_bad_share: float = 0.4,
    confidence: float = 0.95,
    second_levels: Sequence[str] = SECOND_LEVEL_DOMAINS,
) -> DataFrame:
    """Classify each ``url`` in ``pages``, adding or replacing the ``judgement`` struct column.

    ``outcomes`` has a ``url`` and an ``is_bad`` label, which is null for unlabelled pages.
    The struct holds the URL's ``host`` and ``path``, the longest matching ``rule`` or null, the
    host's ``bad_share`` and its lower bound ``least_bad_share``, and the ``verdict``. A matching
    rule sets the verdict. Otherwise it is ``block`` if the lower bound exceeds ``max_bad_share``
    and ``allow`` if not.

    A list of rules compiles to a single expression and scales to a few hundred rules; the first
    listed wins a tie on length. For a blocklist of any size, pass a DataFrame with the fields of
    :class:`UrlRule`. In that case ``block`` wins ties, a null path matches every path, and rows
    without a host or a valid verdict are ignored.

    A URL that is null or lacks ``://`` has an empty host and path. Duplicate pages get the same
    result, and duplicate outcomes are all counted. With no outcomes, only rules can block a URL.
    """
    unlabelled = pages.select("url", F.lit(None).cast("boolean").alias("is_bad"))
    reputations = compute_host_reputations(
        outcomes.select("url", "is_bad").union(unlabelled), confidence, second_levels
    )
    parsed = pages.select(
        F.struct("*").alias("page"),
        url_host("url").alias("host"),
        url_path("url").alias("path"),
    )
    host_scores = reputations.select("host", "bad_share", "least_bad_share")
    scored = lookup(parsed, host_scores, ["host"], spread_by=["page.url"])
    if isinstance(rules, DataFrame):
        matches = _join_longest_rules(parsed.select(*_HOST_PATH_COLUMNS), rules)
        with_rule = lookup(
            scored,
            matches,
            _HOST_PATH_COLUMNS,
            spread_by=[F.col("page").cast("string")],
        )
    else:
        with_rule = scored.withColumn(
            "rule", _match_longest_rule(F.col("host"), F.col("path"), rules)
        )

    reputation_verdict = F.when(
        F.col("least_bad_share") > max_bad_share, "block"
    ).otherwise("allow")
    judgement = F.struct(
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", reputation_verdict).alias("verdict"),
        "bad_share",
        "least_bad_share",
    )
    classified_page = F.col("page").withField("judgement", judgement)
    return with_rule.select(classified_page.alias("page")).select("page.*")


def compute_host_reputations(
    outcomes: DataFrame,
    confidence: float = 0.95,
    second_levels: Sequence[str] = SECOND_LEVEL_DOMAINS,
) -> DataFrame:
    """Return one reputation row per ``host`` in ``outcomes``, including hosts with no labels.

    Each row has the labelled page count ``n``, the bad page count ``n_bad``, the posterior mean
    ``bad_share``, and its lower bound ``least_bad_share`` at the given confidence level.
    """
    host_counts = outcomes.groupBy(url_host("url").alias("host")).agg(
        F.count("is_bad").cast("double").alias("n"),
        F.count_if("is_bad").cast("double").alias("n_bad"),
    )
    posterior = _with_posteriors(
        host_counts.withColumns(_host_ancestors(F.col("host"), second_levels)),
        _HIERARCHY_LEVELS,
    )

    # The log-odds of a beta-distributed variable are approximately normal.
    alpha, beta = F.col("alpha"), F.col("beta")
    margin = NormalDist().inv_cdf(confidence) * F.sqrt(1 / alpha + 1 / beta)
    return posterior.select(
        *_HIERARCHY_LEVELS[:-1],
        F.col("n").cast("long"),
        F.col("n_bad").cast("long"),
        (alpha / (alpha + beta)).alias("bad_share"),
        (alpha / (alpha + beta * F.exp(margin))).alias("least_bad_share"),
    )


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name()).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name()))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _join_longest_rules(host_paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` for each distinct host and path that has a match.

    Joins on host suffixes first, then on path prefixes of the lengths used by that suffix's rules.
    This avoids a many-to-many join between a host's pages and its rules.
    """
    deduped_rules = measured_checkpoint(
        rules.where("verdict IN ('allow', 'block') AND host != ''")
        .selectExpr("host AS suffix", "coalesce(path, '') AS prefix", "verdict")
        .groupBy("suffix", "prefix")
        .agg(F.max("verdict").alias("verdict")),
        total_of="size(split(suffix, '[.]'))",
    )
    prefix_lengths = deduped_rules.rows.groupBy("suffix").agg(
        F.expr("collect_set(length(prefix)) AS lengths")
    )
    depths = f"sequence(1, {deduped_rules.most or 1})"
    suffixes = F.expr(
        f"array_distinct(transform({depths}, n -> substring_index(host, '.', -n)))"
    )
    prefixes = F.expr("array_distinct(transform(lengths, n -> left(path, n)))")

    host_suffixes = host_paths.distinct().withColumn("suffix", F.explode(suffixes))
    host_matches = lookup(
        host_suffixes,
        prefix_lengths,
        ["suffix"],
        spread_by=_HOST_PATH_COLUMNS,
        how="inner",
    )
    path_prefixes = host_matches.select(
        *_HOST_PATH_COLUMNS, "suffix", F.explode(prefixes).alias("prefix")
    )
    matches = lookup(
        path_prefixes,
        deduped_rules,
        ["suffix", "prefix"],
        spread_by=_HOST_PATH_COLUMNS,
        how="inner",
    )
    name = F.concat("suffix", "prefix").alias("name")
    longest_rule = F.max(F.struct(F.length(name), "verdict", name))
    return matches.groupBy(*_HOST_PATH_COLUMNS).agg(longest_rule.alias("rule"))


def _host_ancestors(host: Column, second_levels: Sequence[str]) -> dict[str, Column]:
    """Return a host's ancestor columns. An IP address is its own domain, with an empty suffix."""
    hostname = F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?$", "")
    last_two_labels = F.substring_index(hostname, ".", -2)
    is_cctld = last_two_labels.rlike(r"\.[a-z]{2}$")
    has_two_label_suffix = is_cctld & F.substring_index(last_two_labels, ".", 1).isin(
        list(second_levels)
    )
    domain = F.when(
        has_two_label_suffix, F.substring_index(hostname, ".", -3)
    ).otherwise(last_two_labels)
    suffix = F.when(has_two_label_suffix, last_two_labels).otherwise(
        F.substring_index(hostname, ".", -1)
    )
    return {
        "domain": F.when(hostname.rlike(_IP_ADDRESS_PATTERN), hostname).otherwise(
            domain
        ),
        "suffix": F.when(hostname.rlike(_IP_ADDRESS_PATTERN), "").otherwise(suffix),
        "everything": F.lit(""),
    }


def _with_posteriors(counts: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add the posterior parameters ``alpha`` and ``beta`` to counts grouped by ``levels[0]``."""
    n, n_bad = F.col("n"), F.col("n_bad")
    if len(levels) == 1:
        return counts.withColumns({"alpha": n_bad + 0.5, "beta": n - n_bad + 0.5})

    counts, parent_col = checkpoint(counts), levels[1]
    strength = _estimate_prior_strength(counts, parent_col)
    # Pages within a group are correlated, so cap the effective sample size it adds to its parent.
    weight = (strength + 1) / (strength + n)
    parent_counts = counts.groupBy(*levels[1:]).agg(
        F.sum(weight * n).alias("n"), F.sum(weight * n_bad).alias("n_bad")
    )
    parent_posteriors = _with_posteriors(parent_counts, levels[1:]).select(
        parent_col, "alpha", "beta"
    )

    # Use a leave-one-out prior to avoid double-counting the group's own pages.
    prior_mean = (F.col("alpha") - weight * n_bad) / (
        F.col("alpha") + F.col("beta") - weight * n
    )
    return lookup(
        counts, parent_posteriors, [parent_col], spread_by=[levels[0]]
    ).withColumns(
        {
            "alpha": n_bad + strength * prior_mean,
            "beta": n - n_bad + strength * (1 - prior_mean),
        }
    )


def _estimate_prior_strength(counts: DataFrame, parent_col: str) -> float:
    """Estimate the prior strength from overdispersion among sibling groups (Kleinman, 1973).

    A group's weight ``w`` saturates with its size, so no single large group dominates the prior.
    """
    parent_stats = (
        counts.where("n > 0")
        .selectExpr(
            parent_col, "n", "n_bad / n AS share", f"n / (n + {_DEFAULT_STRENGTH}) AS w"
        )
        .groupBy(parent_col)
        .agg(
            F.expr("sum(w) AS total"),
            F.expr("sum(w * share) AS bad"),
            F.expr(
                "sum(w * share * share) - pow(sum(w * share), 2) / sum(w) AS scatter"
            ),
            F.expr("sum(w / n) - sum(w * w / n) / sum(w) AS by_chance"),
            F.expr("sum(w) - sum(w * w) / sum(w) AS at_most"),
        )
    )
    sums = parent_stats.select(
        *(F.sum(name) for name in parent_stats.columns[1:])
    ).first()
    total_weight, bad_weight, sum_squares, binomial_dispersion, max_dispersion = (
        value or 0 for value in sums
    )
    if (
        isclose(max_dispersion, binomial_dispersion, abs_tol=1e-6)
        or not 0 < bad_weight < total_weight
    ):
        return _DEFAULT_STRENGTH
    variance = bad_weight / total_weight * (1 - bad_weight / total_weight)
    correlation = (sum_squares / variance - binomial_dispersion) / (
        max_dispersion - binomial_dispersion
    )
    return max(_MIN_STRENGTH, 1 / max(correlation, 1 / (_MAX_STRENGTH + 1)) - 1)
