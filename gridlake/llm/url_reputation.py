"""URL filtering by host reputation, with rules that take precedence.

Reputation is empirical Bayes: a host's labelled pages are shrunk towards its
registered domain, the domain towards its suffix, the suffix towards all
pages.  On each level the good pages of a group are beta-binomial around the
parent's mean; how much the groups differ is estimated from all of them, and
says how many pages the parent's mean is worth.  A URL is blocked if even the
upper bound of its host's share of good pages is below ``LEAST_GOOD``.

A NULL URL and one without ``://`` have an empty host and path; such pages
form a host like any other.  Repeated pages are judged row by row.  A page
labelled more than once is good if all its labels are.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.llm.tables import saved

LEAST_GOOD = 0.5
DEVIATIONS = 2.0
# Under a country's suffix, domains are also registered under these kinds of names, as in example.co.uk.
_KINDS = "ac|co|com|edu|gob|gouv|gov|go|id|info|ltd|me|mil|ne|net|nhs|nom|or|org|plc|sch"
DOUBLE_SUFFIX = rf"^({_KINDS})\.[a-z]{{2}}$"

_AFTER_SCHEME = "CASE WHEN instr(url, '://') > 0 THEN substring(url, instr(url, '://') + 3) ELSE '' END"
_ASCII_LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts() -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of the column ``url``."""
    rest = F.coalesce(F.expr(_AFTER_SCHEME), F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), *_ASCII_LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, else NULL.  A rule is a host and the start
    of a path; it fits the host and its subdomains."""
    found = [F.lit(None).cast("string")]
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found.insert(0, F.when(fits, rule))
    return F.coalesce(*found)


def registered_domain(host: Column, suffixes: Collection[str] = ()) -> tuple[Column, Column]:
    """Registered domain and suffix of a host.  A suffix has two labels if it
    is a kind of name under a country, or one of ``suffixes``."""
    last = F.substring_index(host, ".", -2)
    double = last.rlike(DOUBLE_SUFFIX) | last.isin(*suffixes)
    return F.when(double, F.substring_index(host, ".", -3)).otherwise(last), F.when(double, last).otherwise(F.substring_index(host, ".", -1))


def _weight(groups: DataFrame) -> float:
    """Pages that the parent's mean is worth: from the correlation of pages of
    one group that explains how far group totals stray from ``prior``."""
    spread = F.pow(F.col("good") - F.col("pages") * F.col("prior"), F.lit(2)) / (F.col("prior") * (1 - F.col("prior")))
    r = groups.agg(F.sum(spread - F.col("pages")).alias("more"), F.sum(F.col("pages") * (F.col("pages") - 1)).alias("pairs")).first()
    correlation = min(max((r["more"] or 0.0) / r["pairs"], 0.001), 0.5) if r["pairs"] else 0.1
    return 1 / correlation - 1


def host_reputation(hosts: DataFrame, suffixes: Collection[str] = ()) -> DataFrame:
    """host, share_good and its upper bound from ``hosts`` (host, pages, good):
    the labelled pages of every host, 0 where there are none."""
    domain, suffix = registered_domain(F.col("host"), suffixes)
    hosts = saved(hosts.select("host", "pages", "good", domain.alias("domain"), suffix.alias("suffix")), "hosts")
    whole = hosts.agg(F.sum("pages").alias("pages"), F.sum("good").alias("good")).first()
    # one page of either kind keeps the overall mean away from 0 and 1
    parent, mean = None, ((whole["good"] or 0) + 1.0) / ((whole["pages"] or 0) + 2.0)
    for level in ("suffix", "domain", "host"):
        above = {"suffix": None, "domain": "suffix", "host": "domain"}[level]
        keys = [level, above] if above else [level]
        groups = hosts.groupBy(*keys).agg(F.sum("pages").alias("pages"), F.sum("good").alias("good"))
        groups = groups.withColumn("prior", F.lit(mean)) if parent is None else groups.join(parent, above)
        groups = saved(groups, f"{level}-groups")
        weight = _weight(groups)
        share = (F.col("good") + weight * F.col("prior")) / (F.col("pages") + weight)
        parent = groups.select(level, share.alias("prior"))
    deviation = F.sqrt(share * (1 - share) / (F.col("pages") + weight + 1))
    return groups.select("host", share.alias("share_good"), F.least(share + DEVIATIONS * deviation, F.lit(1.0)).alias("bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], suffixes: Collection[str] = ()) -> DataFrame:
    """page_id, host, path, rule, verdict, share_good and bound for every row of
    ``pages`` (page_id, url).

    ``outcomes`` (page_id, good) are labelled pages; ``rules`` maps rules to
    ``allow`` or ``block`` and overrides reputation; ``suffixes`` are further
    suffixes of two labels, such as those of hosting services."""
    host, path = url_parts()
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    labelled = outcomes.where("good IS NOT NULL").groupBy("page_id").agg(F.min(F.col("good").cast("int")).alias("good"))
    hosts = parts.select("page_id", "host").join(labelled, "page_id", "left") \
        .groupBy("host").agg(F.count("good").alias("pages"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
    # the rebalance step lets a join partition with a very frequent host be split
    judged = parts.join(host_reputation(hosts, suffixes).hint("rebalance"), "host")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule")) if rules \
        else F.lit(None).cast("string")
    by_host = F.when(F.col("bound") < LEAST_GOOD, "block").otherwise("allow")
    return judged.withColumn("rule", rule).select(
        "page_id", "host", "path", "rule", F.coalesce(by_rule, by_host).alias("verdict"), "share_good", "bound")
