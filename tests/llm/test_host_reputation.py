"""URL rules and host reputations over invented pages."""

import pytest
from pyspark.sql import functions as F

from eventide.llm.host_reputation import judge_urls, rate_hosts

RULES = (("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/x/y", "allow"))
SCHEMA = "page_id long, url string, good int, host string, rule int"


def test_rules_and_url_parts(spark):
    urls = {
        "https://A.Org/x/1?q=/x/y": ("a.org", "/x/1", "a.org/x", "block"),
        "https://www.a.org/x/y#z": ("www.a.org", "/x/y", "a.org/x/y", "allow"),
        "https://ba.org/x": ("ba.org", "/x", "org/", "allow"),
        "https://a.org?x": ("a.org", "", None, "allow"),
        "ftp://É.com:80/A://b": ("É.com:80", "/A://b", None, "allow"),
        "no scheme/x": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, u, None, "clash", 1) for i, u in enumerate(urls)]
    found = judge_urls(spark.createDataFrame(rows, SCHEMA), F.col("good"), RULES).orderBy("id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == list(urls.values())


def test_hosts_are_judged_by_their_pages_or_their_domain(spark):
    rows = []
    add = lambda host, good, count: rows.extend((len(rows) + i, f"http://{host}/p", good, "x", 0) for i in range(count))
    for i in range(20):
        add(f"w{i}.fine.net", 1, 30)
        add(f"w{i}.fine.net", 0, 3)
    for i in range(10):
        add(f"w{i}.spam.net", 0, 30)
    add("new.spam.net", None, 5)
    add("new.fine.net", None, 5)
    add("new.fine.net", 0, 1)
    found = judge_urls(spark.createDataFrame(rows, SCHEMA), F.col("good"), ())
    verdicts = {r.host: r.verdict for r in found.select("host", "verdict").distinct().collect()}
    assert all(v == ("block" if h.endswith("spam.net") else "allow") for h, v in verdicts.items()) and len(verdicts) == 32


def _strength(groups):
    """Weight of a prior by the analysis of variance between groups of (pages, good pages)."""
    groups = [(n, k) for n, k in groups if n]
    pages, good, count = sum(n for n, _ in groups), sum(k for _, k in groups), len(groups)
    between = sum(n * (k / n - good / pages) ** 2 for n, k in groups) / (count - 1)
    within = sum(k * (1 - k / n) for n, k in groups) / (pages - count)
    size = (pages - sum(n * n for n, _ in groups) / pages) / (count - 1)
    share = max(between - within, 0) / (between + (size - 1) * within)
    return min(max((1 - share) / share if share else 1000, 1), 1000)


def test_posterior_equals_a_plain_computation(spark):
    # host: domain, suffix, labelled pages, good pages
    hosts = {
        "a.one.co.uk": ("one.co.uk", "co.uk", 40, 38), "b.one.co.uk:8080": ("one.co.uk", "co.uk", 10, 9), "two.co.uk": ("two.co.uk", "co.uk", 30, 3),
        "x.three.net": ("three.net", "net", 50, 45), "new.three.net": ("three.net", "net", 0, 0), "four.net:80": ("four.net", "net", 12, 2),
        "10.0.0.1": ("10.0.0.1", "10.0.0.1", 5, 5), "": ("", "", 3, 1),
    }
    rows = [(host, int(i < k) if n else None) for host, (_, _, n, k) in hosts.items() for i in range(max(n, 1))]
    found = {r.host: r for r in rate_hosts(spark.createDataFrame(rows, "host string, good int")).collect()}

    def total(level):
        sums = {}
        for group in hosts.values():
            n, k = sums.get(group[level], (0, 0))
            sums[group[level]] = n + group[2], k + group[3]
        return sums, _strength(sums.values())

    pages, good = sum(h[2] for h in hosts.values()), sum(h[3] for h in hosts.values())
    (domains, of_domain), (suffixes, of_suffix) = total(0), total(1)
    of_host = _strength([h[2:] for h in hosts.values()])
    assert found.keys() == hosts.keys()
    for host, (domain, suffix, n, k) in hosts.items():
        mean = (good + 1) / (pages + 2)
        assert found[host].overall == pytest.approx(mean)
        for strength, (m, j) in ((of_suffix, suffixes[suffix]), (of_domain, domains[domain]), (of_host, (n, k))):
            mean = (strength * mean + j) / (strength + m)
        assert found[host].good_share == pytest.approx(mean)
        assert found[host].upper == pytest.approx(mean + 2 * (mean * (1 - mean) / (of_host + n + 1)) ** 0.5)


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], SCHEMA), F.col("good"), RULES).collect() == []
