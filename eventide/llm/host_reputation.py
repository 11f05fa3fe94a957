"""URL filters: explicit rules first, then the reputation of the host.

Labelled outcomes of pages are counted per host, registered domain and public
suffix.  Each level is shrunk towards the one above by a beta-binomial prior
whose strength is estimated from how much the groups of that level differ, so a
host with few labelled pages is judged by its domain, and one with many by
itself.  A page is blocked if even the upper bound of its host's share of good
pages is below the share over all hosts, or below a limit of the caller's.  Everything is DataFrame operations; only five numbers per
level reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import cut_lineage

#: Public suffixes of two labels: a kind of registrant under a country code.  Any other suffix is the last label.
_PAIR = r"(?:^|\.)((?:ac|co|com|edu|go|gov|mil|ne|net|or|org)\.[a-z]{2})$"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

Rule = tuple[str, str, str]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z as a-z, and path; both empty for null and for URLs without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule ``(host, path, verdict)`` that fits a URL, as a struct of ``rule`` and ``verdict``; else null.

    A rule fits its host and all its subdomains if the path starts with its path.
    """
    found = [
        F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
        for h, p, v in sorted(rules, key=lambda r: -len(r[0] + r[1]))
    ]
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,verdict:string>")


def _strength(groups: DataFrame) -> float:
    """Weight of a level's prior, in labelled pages, from the spread between groups with ``n`` pages, ``k`` of them good."""
    s = groups.where("n > 0").agg(
        F.count("*").alias("groups"),
        F.sum("n").alias("n"),
        F.sum("k").alias("k"),
        F.sum(F.col("n") * F.col("n")).alias("squares"),
        F.sum(F.col("k") * F.col("k") / F.col("n")).alias("fit"),
    ).first()
    if s["groups"] < 2 or s["n"] <= s["groups"]:
        return 10.0
    rate = s["k"] / s["n"]
    between = (s["fit"] - s["n"] * rate**2) / (s["groups"] - 1)
    within = (s["k"] - s["fit"]) / (s["n"] - s["groups"])
    size = (s["n"] - s["squares"] / s["n"]) / (s["groups"] - 1)
    share = (between - within) / (between + (size - 1) * within) if between > within else 0.0
    return float(min(max((1 - share) / share if share > 0 else 1000.0, 1.0), 1000.0))


def domain_and_suffix(host: Column) -> tuple[Column, Column]:
    """Registered domain and public suffix of a host, without its port; an IPv4 address is its own domain and suffix."""
    name = F.regexp_replace(host, ":[0-9]*$", "")
    pair, address = F.regexp_extract(name, _PAIR, 1), name.rlike(r"^[0-9.]+$")
    suffix = F.when(address, name).when(pair != "", pair).otherwise(F.substring_index(name, ".", -1))
    domain = F.when(address, name).when(pair != "", F.substring_index(name, ".", -3)).otherwise(F.substring_index(name, ".", -2))
    return domain, suffix


def rate_hosts(pages: DataFrame, deviations: float = 2.0) -> DataFrame:
    """The posterior share of good pages per host, from columns ``host`` and ``good`` (1, 0 or null if unlabelled).

    Returns ``host``, ``labelled``, ``good_share``, ``upper``, its bound so many
    ``deviations`` above, and ``overall``, the share over all hosts.
    """
    hosts = pages.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("k"))
    domain, suffix = domain_and_suffix(F.col("host"))
    hosts = cut_lineage(hosts.select("host", domain.alias("domain"), suffix.alias("suffix"), "n", "k"))
    total = lambda frame, *keys: frame.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    domains = total(hosts, "domain", "suffix")
    suffixes = total(domains, "suffix")
    everything = hosts.agg(F.sum("n").alias("n"), F.sum("k").alias("k")).first()
    overall = ((everything["k"] or 0) + 1) / ((everything["n"] or 0) + 2)
    shrunk = lambda strength, prior: (F.lit(strength) * prior + F.col("k")) / (F.lit(strength) + F.col("n"))
    suffixes = suffixes.select("suffix", shrunk(_strength(suffixes), F.lit(overall)).alias("of_suffix"))
    domains = domains.join(suffixes, "suffix").select("domain", shrunk(_strength(domains), F.col("of_suffix")).alias("of_domain"))
    strength = _strength(hosts)
    mean, weight = shrunk(strength, F.col("of_domain")), F.lit(strength) + F.col("n") + 1
    upper = mean + deviations * F.sqrt(mean * (1 - mean) / weight)
    rated = hosts.join(domains, "domain")
    return rated.select("host", F.col("n").alias("labelled"), mean.alias("good_share"), upper.alias("upper"), F.lit(overall).alias("overall"))


def judge_urls(pages: DataFrame, good: Column, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url", least_good: float | None = None) -> DataFrame:
    """Allow or block every page by rule, else by its host's reputation.

    ``good`` is a page's labelled outcome: 1, 0, or null if unknown.  Returns
    ``id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict``,
    ``good_share`` and ``upper``.  A host is blocked if ``upper``, the upper bound
    of its share of good pages, is under ``least_good``, by default the share of
    good pages over all hosts.

    Null and malformed URLs share the empty host, which is judged like any other.
    Without any label, nothing is blocked but by rule.  Repeated rows count as
    often as they come.
    """
    host, path = split_url(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), good.cast("int").alias("good"))
    hosts = rate_hosts(parts)
    judged = parts.join(hosts, "host").withColumn("match", match_rule(F.col("host"), F.col("path"), rules))
    verdict = F.when(F.col("upper") < (F.col("overall") if least_good is None else F.lit(least_good)), "block").otherwise("allow")
    return judged.select(
        "id", "host", "path", F.col("match.rule").alias("rule"), F.coalesce("match.verdict", verdict).alias("verdict"), "good_share", "upper"
    )
