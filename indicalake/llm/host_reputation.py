"""URL filter: host reputation learnt from few labelled pages.

Each host's rate of bad pages is shrunk towards its registered domain's, that
towards its public suffix's and that towards the overall rate.  The strength
of every prior is estimated from the data, so levels that differ little borrow
more.  A host is blocked only if even the lower posterior bound of its bad rate is
above the limit.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AUTHORITY_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"

# Common public suffixes of two labels; every other suffix is the last label.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.br", "org.br", "gov.br", "com.au", "co.jp", "co.nz")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, AUTHORITY_AND_PATH, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, AUTHORITY_AND_PATH, 2), F.lit(""))


def public_suffix(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*TWO_LABEL_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))


def registered_domain(host: Column) -> Column:
    return F.when(F.substring_index(host, ".", -2).isin(*TWO_LABEL_SUFFIXES),
                  F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path`` to verdict) that fits, or null.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):  # the last one tried, the longest, stands outermost
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def shrink(groups: DataFrame, level: str) -> DataFrame:
    """Add the beta posterior of ``level`` to ``groups`` with ``n``, ``bad`` and ``prior`` (the mean above).

    The prior's strength follows from how much more the groups' counts scatter
    than binomial counts would.
    """
    noise = F.col("prior") * (1 - F.col("prior"))
    row = groups.agg(F.sum(F.pow(F.col("bad") - F.col("n") * F.col("prior"), 2)).alias("scatter"),
                     F.sum(F.col("n") * noise).alias("binomial"),
                     F.sum(F.col("n") * (F.col("n") - 1) * noise).alias("pairs")).first()
    excess = (row.scatter - row.binomial) / row.pairs if row.pairs else 0.0
    strength = 1 / min(max(excess, 1e-4), 0.5) - 1
    weight = F.col("n") + strength
    mean = (F.col("bad") + strength * F.col("prior")) / weight
    return (groups.withColumn(f"{level}_mean", mean)
            .withColumn(f"{level}_sd", F.sqrt(mean * (1 - mean) / (weight + 1))))


def host_reputation(outcomes: DataFrame, hosts: DataFrame) -> DataFrame:
    """``host, n_labelled, bad_rate, bad_rate_sd`` for every distinct host of ``hosts``.

    ``outcomes`` has ``host`` and ``bad`` (0 or 1; rows with a null are ignored).  A host
    without labels gets its domain's estimate with the spread that an unseen
    host of it has.  Without any labels, the rate is 0.5 for all.
    """
    seen = (hosts.select("host").distinct()
            .join(outcomes.filter("bad IS NOT NULL").groupBy("host")
                  .agg(F.count("*").alias("n"), F.sum("bad").alias("bad")), "host", "left")
            .fillna(0, ["n", "bad"])
            .withColumn("domain", registered_domain(F.col("host"))).withColumn("suffix", public_suffix(F.col("host"))))
    total = seen.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    overall = (total.bad + 0.5) / (total.n + 1) if total.n else 0.5
    sums = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    suffixes = shrink(seen.groupBy("suffix").agg(*sums).withColumn("prior", F.lit(overall)), "suffix")
    domains = shrink(seen.groupBy("domain", "suffix").agg(*sums)
                     .join(suffixes.select("suffix", F.col("suffix_mean").alias("prior")), "suffix"), "domain")
    found = shrink(seen.join(domains.select("domain", F.col("domain_mean").alias("prior")), "domain"), "host")
    return found.select("host", F.col("n").alias("n_labelled"), F.col("host_mean").alias("bad_rate"),
                        F.col("host_sd").alias("bad_rate_sd"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], id_col: str = "page_id",
               url_col: str = "url", max_bad_rate: float = 0.5, deviations: float = 1.645) -> DataFrame:
    """``id_col, host, path, rule, verdict`` and the host's reputation for every page.

    A fitting rule decides; otherwise the host is blocked if its bad rate is above
    ``max_bad_rate`` by ``deviations`` posterior standard deviations.  Null urls
    and urls without ``://`` have an empty host, which is judged like any other.
    """
    urls = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    verdict = F.create_map(*[F.lit(x) for item in rules.items() for x in item]) if rules else F.lit(None)
    lowest = F.col("bad_rate") - deviations * F.col("bad_rate_sd")
    return (urls.join(host_reputation(outcomes, urls), "host", "left")
            .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
            .withColumn("verdict", F.coalesce(verdict[F.col("rule")] if rules else F.lit(None),
                                              F.when(lowest > max_bad_rate, "block").otherwise("allow")))
            .select(id_col, "host", "path", "rule", "verdict", "n_labelled", "bad_rate", "bad_rate_sd"))
