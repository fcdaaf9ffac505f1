"""Verdicts on page addresses: by rule where one fits, else by the reputation of the host.

A host's share of bad pages is uncertain when few of its pages have a known outcome. Each host is
therefore shrunk towards its registered domain, each domain towards its suffix, and each suffix towards
all pages. The strength of each pull is estimated from how far the members of that level scatter
(beta-binomial model, empirical Bayes). A host is blocked only when even the lower bound of
its posterior share is high.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BAD_SHARE = 0.5
DEVIATIONS = 1.645  # lower end of a one-sided interval of about 95 %
LEVELS = ("suffix", "domain", "host")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both are empty where it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


# Labels under which countries register domains, then any last label.
SUFFIX = r"(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]*"


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, or nulls. A rule is a host and the start of a path, such as ``net/es/``.

    It holds for its host and all subdomains.
    """
    def fits(rule: str) -> Column:
        rule_host, slash, rule_path = rule.partition("/")
        return ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rule_path)

    ordered = sorted(rules, key=lambda rule: (len(rule), rule))
    text = F.lit(None).cast("string")
    return tuple(reduce(lambda rest, rule: F.when(fits(rule), F.lit(value(rule))).otherwise(rest), ordered, text)
                 for value in (str, rules.get))


def domain_levels(host: Column) -> tuple[Column, Column]:
    """Suffix and registered domain: a suffix is the last label, or two where a country has registrations below a general one (co.uk)."""
    suffix = F.regexp_extract(host, rf"(?:^|\.)({SUFFIX})$", 1)
    registered = F.regexp_extract(host, rf"([^.]*\.(?:{SUFFIX}))$", 1)
    return suffix, F.when(registered == "", host).otherwise(registered)


def host_reputation(pages: DataFrame) -> DataFrame:
    """(host, bad_share, bad_share_low) from (host, bad) rows; bad is null for pages without a known outcome.

    A host without known outcomes has the share of its domain, and so on upwards; without any known outcome it is 0.5.
    """
    suffix, domain = domain_levels(F.col("host"))
    hosts = (pages.groupBy("host").agg(F.count("bad").alias("n"), F.count_if("bad").alias("x"))
             .withColumns({"suffix": suffix, "domain": domain}).checkpoint())
    totals = hosts.agg(F.sum("n"), F.sum("x")).first()
    overall = ((totals[1] or 0) + 1) / ((totals[0] or 0) + 2)
    level = hosts.withColumn("mean", F.lit(overall))
    for k, name in enumerate(LEVELS):
        keys = list(LEVELS[: k + 1])
        groups = level.groupBy(*keys).agg(F.sum("n").alias("group_n"), F.sum("x").alias("group_x"), F.first("mean").alias("prior"))
        n, x, prior = F.col("group_n"), F.col("group_x"), F.col("prior")
        spread = prior * (1 - prior)
        scatter = groups.agg(F.sum((x - n * prior) ** 2 - n * spread), F.sum(n * (n - 1) * spread)).first()
        correlation = min(0.99, max(0.001, scatter[0] / scatter[1])) if scatter[1] else 0.5
        strength = 1 / correlation - 1
        posterior = groups.select(*keys, ((x + strength * prior) / (n + strength)).alias("mean"), (n + strength).alias("weight"))
        level = level.drop("mean", "weight").join(posterior, keys)
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return level.select("host", F.col("mean").alias("bad_share"), F.greatest(F.lit(0.0), F.col("mean") - DEVIATIONS * deviation).alias("bad_share_low"))


def judge_urls(pages: DataFrame, rules: dict[str, str], bad: Column, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict, bad_share, bad_share_low) of every page.

    bad tells a page's known outcome (null: unknown). Without a rule, a page is blocked when the lower bound of its
    host's share of bad pages is above MAX_BAD_SHARE, and allowed otherwise. Pages without a host are judged as one
    host. Repeated rows and null ids stay.
    """
    host, path = url_parts(F.col(url_column))
    parts = pages.select(F.col(id_column).alias("page_id"), host.alias("host"), path.alias("path"), bad.alias("bad"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("bad_share_low") > MAX_BAD_SHARE, "block").otherwise("allow")
    return (parts.select("page_id", "host", "path").join(host_reputation(parts.select("host", "bad")), "host")
            .select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_host).alias("verdict"), "bad_share", "bad_share_low"))
