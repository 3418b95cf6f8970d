"""URL filter: written rules first, then the reputation of the host.

*Rules.* A rule names a host with its subdomains and the beginning of a path, as in
``example.net/en/``. The longest rule that fits a URL decides; of rules as long, the one with the longer host.

*Reputation.* Where no rule fits, the host's labelled pages decide. Few pages prove little, so a host's
share of bad pages is drawn towards that of its registered domain, which is drawn towards that of its
suffix, and that towards the share of all pages (beta-binomial priors). How strongly each level is
drawn comes from the labelled pages themselves: the less its shares differ beyond chance, the more. A host is
blocked if even the lower bound of its share, at ``CONFIDENCE``, lies above ``LIMIT``.

*Size.* Pages are counted per host before anything is joined, so a host with very many pages is one row.
The verdicts are joined to the pages as Spark's size checks and skew handling decide.

Defined results: a NULL URL, or one without ``://``, has an empty host and path; that host has a reputation
like any other. Repeated rows are judged each; without labelled pages nothing is blocked but by rule. The
columns ``host``, ``path``, ``rule``, ``verdict`` and ``bad_bound`` are replaced if they exist.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from matchmart.sources.stage import stage

LIMIT, CONFIDENCE = 0.5, 0.95
# Under two-letter country codes, names are often registered below one of these.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")
# Least and largest correlation between pages of one host, domain or suffix.
CORRELATION = (0.001, 0.5)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_part(url: str, group: int) -> Column:
    """The host as it is written (1) or the path (2) of a URL; empty if there is none."""
    return F.coalesce(F.regexp_extract(F.col(url), "(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def with_levels(hosts: DataFrame) -> DataFrame:
    """Adds the ``suffix`` and the registered ``domain`` of each ``host``, user names and ports aside."""
    country = f"\\.(?:{'|'.join(SECOND_LEVEL)})\\.[a-z]{{2}}"
    suffix = f"(?:{country}|\\.[^.]+)$"
    site = F.regexp_replace(F.regexp_replace("host", "^.*@|:[0-9]*$", ""), "\\.$", "")
    address = site.rlike("^[0-9.]+$|[\\[\\]]")
    found = F.regexp_extract(site, f"([^.]+)({suffix})", 0)
    return hosts.withColumns({
        "domain": F.when(address | (found == ""), site).otherwise(found),
        "suffix": F.when(address, site).otherwise(F.regexp_extract(F.concat(F.lit("."), site), suffix, 0))})


def fitting_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits columns ``host`` and ``path``, or NULL. ``rules`` are written by people."""
    choice = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r.index("/"), r)):
        host, slash, path = rule.partition("/")
        fits = F.concat(F.lit("."), "host").endswith("." + host) & F.col("path").startswith(slash + path)
        choice = F.when(fits, rule).otherwise(choice)
    return choice


def beta_quantile(level: float, good: np.ndarray, bad: np.ndarray, points: int = 1025) -> np.ndarray:
    """The value below which a share lies with probability ``level``, given its beta distribution.

    ``bad`` and ``good`` are the distribution's two counts. It is summed up over the logarithm of the odds.
    """
    spread = 12 * np.sqrt(1 / good + 1 / bad) + 20 / np.minimum(good, bad)
    odds = np.log(bad / good)[:, None] + np.linspace(-1, 1, points) * spread[:, None]
    density = -bad[:, None] * np.logaddexp(0, -odds) - good[:, None] * np.logaddexp(0, odds)
    weight = np.exp(density - density.max(axis=1, keepdims=True))
    below = np.cumsum(weight, axis=1) - weight / 2
    found = [np.interp(level * total, row, o) for total, row, o in zip(weight.sum(axis=1), below, odds)]
    return 1 / (1 + np.exp(-np.array(found)))


@F.pandas_udf(DoubleType())
def lower_bound(prior: pd.Series, strength: pd.Series, pages: pd.Series, bad: pd.Series) -> pd.Series:
    if prior.empty:
        return pd.Series(dtype="float64")
    first = (prior * strength + bad).to_numpy(dtype=float)
    return pd.Series(beta_quantile(1 - CONFIDENCE, (strength + pages).to_numpy(dtype=float) - first, first))


def drawn_to(counts: DataFrame, above: DataFrame, level: str, parent: str) -> tuple[DataFrame, float]:
    """Shares of one level, each drawn towards its parent's, and the strength of that.

    The strength is the number of pages that the parent's share counts for. It follows from how much
    the counts differ from the parent's share, beyond what chance would do.
    """
    rows = counts.groupBy(level, parent).agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad")).join(above, parent)
    chance = "prior * (1 - prior)"
    ratio = rows.selectExpr(f"try_divide(sum(pow(bad - pages * prior, 2) - pages * {chance}),"
                            f" sum(pages * (pages - 1) * {chance}))").first()[0]
    low, high = CORRELATION
    strength = 1 / min(max(low if ratio is None else ratio, low), high) - 1
    share = (F.col("prior") * strength + F.col("bad")) / (strength + F.col("pages"))
    return rows.select(level, share.alias("prior")), strength


def reputation(hosts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``host`` and ``bad_bound``, the lower bound of its share of bad pages, for all ``hosts``.

    ``outcomes`` has a row per host: ``host``, ``pages`` (labelled ones) and ``bad`` (those among them).
    """
    counts = with_levels(outcomes)
    total = counts.agg(F.sum("pages"), F.sum("bad")).first()
    overall = ((total[1] or 0) + 0.5) / ((total[0] or 0) + 1)
    everything = counts.withColumn("all", F.lit(0))
    top = hosts.sparkSession.range(1).select(F.lit(0).alias("all"), F.lit(overall).alias("prior"))
    suffixes, _ = drawn_to(everything, top, "suffix", "all")
    domains, _ = drawn_to(counts, suffixes, "domain", "suffix")
    _, strength = drawn_to(counts, domains, "host", "domain")
    rows = (with_levels(hosts).join(outcomes, "host", "left")
            .join(domains.withColumnRenamed("prior", "domain_share"), "domain", "left")
            .join(suffixes.withColumnRenamed("prior", "suffix_share"), "suffix", "left"))
    prior = F.coalesce("domain_share", "suffix_share", F.lit(overall))
    counted = [F.coalesce(c, F.lit(0)) for c in ("pages", "bad")]
    return rows.select("host", lower_bound(prior, F.lit(strength), *counted).alias("bad_bound"))


def judge(pages: DataFrame, rules: dict[str, str], outcomes: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that fits, the ``verdict`` and ``bad_bound``.

    ``rules`` maps each rule to ``allow`` or ``block``. ``outcomes`` are labelled pages: their ``url`` and
    whether they are ``bad``.
    """
    def hosted(df: DataFrame, column: str) -> DataFrame:
        return df.withColumn("host", F.translate(url_part(column, 1), UPPER, LOWER))

    split = hosted(pages.withColumn("path", url_part(url, 2)), url).withColumn("rule", fitting_rule(rules))
    labelled = hosted(outcomes.where("bad IS NOT NULL"), "url").groupBy("host").agg(
        F.count("*").alias("pages"), F.count_if("bad").alias("bad"))
    bounds = reputation(hosted(pages, url).select("host").distinct(), stage(labelled, "labelled_hosts"))
    ruled = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))[F.col("rule")] if rules else F.lit(None)
    known = split.drop("bad_bound").join(bounds, "host", "left")
    verdict = F.coalesce(ruled, F.when(F.col("bad_bound") > LIMIT, "block").otherwise("allow"))
    return known.withColumn("verdict", verdict)
