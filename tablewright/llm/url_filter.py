"""URL filter by rules and by the reputation of hosts.

Labelled pages tell how often a host's pages are bad. Hosts with few labels
say little by themselves, so each host's share of bad pages is drawn towards
that of its registered domain, the domain's towards its suffix's and the
suffix's towards all pages', through beta priors. How strongly, the data say: the
more hosts of one domain differ, the weaker the prior (method of moments). A host
is blocked if its share of bad pages lies above a limit even at the lower bound
of its posterior. Explicit rules come before reputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.names import col
from tablewright.plans.tables import load, saved

#: Suffixes of two labels under which domains are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "net.au", "co.jp", "co.nz", "com.br", "co.in", "co.za")
STRENGTHS = (1.0, 1000.0)

#: Verdicts for parts of the web, as (verdict, host, path prefix).
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, A-Z as a-z; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to `?` or `#`; empty without a host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule for a host, or a parent of it, and a path, as (rule, verdict); else null."""
    chosen = None
    for verdict, name, prefix in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r)):
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(prefix))
        rule = F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict"))
        chosen = F.when(fits, rule) if chosen is None else chosen.when(fits, rule)
    return F.lit(None).cast("struct<rule:string,verdict:string>") if chosen is None else chosen


def _domain(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*LONG_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(two)


def _strength(groups: DataFrame) -> Row:
    """Pages that a prior is worth: the fewer, the more the groups' shares differ beyond chance."""
    n, bad = F.sum("n"), F.sum("bad")
    mean = bad / n
    between = F.sum(F.col("bad") * F.col("bad") / F.col("n")) / n - mean * mean
    chance = mean * (1 - mean) * F.count("*") / n
    wide = F.greatest(between - chance, F.lit(1e-9))
    strength = F.least(F.greatest((mean * (1 - mean) - between) / wide, F.lit(STRENGTHS[0])), F.lit(STRENGTHS[1]))
    return groups.agg(F.coalesce(strength, F.lit(STRENGTHS[0])).alias("strength"), F.coalesce(mean, F.lit(0.0)).alias("mean")).first()


def host_reputation(pages: DataFrame, host: str = "host", bad: str = "bad", deviations: float = 1.645) -> DataFrame:
    """Posterior share of bad pages per host.

    `pages` has one row per page with its host and outcome (true, false, or
    null for pages without a label). Returns `host`, `bad_share` (posterior
    mean) and `lower` (the mean less `deviations` posterior standard
    deviations), also for hosts without labels.
    """
    outcome = col(bad).cast("int")
    hosts = pages.groupBy(col(host).alias("host")).agg(
        F.count(outcome).alias("n"), F.coalesce(F.sum(outcome), F.lit(0)).alias("bad")
    )
    name = F.coalesce("host", F.lit(""))
    hosts = saved(hosts.withColumn("domain", _domain(name)).withColumn("suffix", F.substring_index(_domain(name), ".", -1)), "hosts")
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    of_suffix, of_domain, of_host = (_strength(x.where("n > 0")) for x in (suffixes, domains, hosts))

    def drawn(mean: Column, strength: float) -> Column:
        return (F.col("bad") + mean * strength) / (F.col("n") + strength)

    suffixes = suffixes.select("suffix", drawn(F.lit(of_suffix["mean"]), of_suffix["strength"]).alias("suffix_share"))
    domains = domains.join(suffixes, "suffix").select(
        "domain", drawn(F.col("suffix_share"), of_domain["strength"]).alias("domain_share")
    )
    share = drawn(F.col("domain_share"), of_host["strength"])
    spread = F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (F.col("n") + of_host["strength"] + 1))
    return (
        hosts.join(domains, "domain")
        .withColumn("bad_share", share)
        .select("host", "bad_share", F.greatest(F.col("bad_share") - deviations * spread, F.lit(0.0)).alias("lower"))
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str, str]] = (),
    most_bad: float = 0.4,
    id_col: str = "page_id",
    url_col: str = "url",
    bad: str | Column = "bad",
) -> DataFrame:
    """Allow or block every page by its longest matching rule, else by its host.

    `bad` says of labelled pages whether they turned out bad, null elsewhere.
    A host is blocked if `lower` of its reputation exceeds `most_bad`. URLs that
    are missing or have no `://` share the empty host. Returns the id column,
    `host`, `path`, `rule`, `verdict` and `bad_share`, one row per row of `pages`.
    """
    judged = pages.select(
        col(id_col).alias("id"),
        url_host(col(url_col)).alias("host"),
        url_path(col(url_col)).alias("path"),
        (col(bad) if isinstance(bad, str) else bad).alias("bad"),
    )
    judged = saved(judged, "page-urls")
    hosts = host_reputation(judged).withColumnRenamed("host", "h")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return judged.join(hosts, F.col("host") == F.col("h")).withColumn("r", rule).select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("r.rule").alias("rule"),
        F.coalesce("r.verdict", F.when(F.col("lower") > most_bad, "block").otherwise("allow")).alias("verdict"),
        "bad_share",
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on all `pages`. A page whose URL names a labelled document is bad
    if that document is toxic or of low quality."""
    pages = load(spark, tables_dir, "pages").select("page_id", "url")
    labels = load(spark, tables_dir, "labels").groupBy(F.col("doc_id").alias("document")).agg(
        F.max((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad")
    )
    named = F.regexp_extract(url_path(F.col("url")), r"/(\d{1,18})(?:\D|$)", 1)
    pages = pages.withColumn("document", named.try_cast("bigint"))
    return filter_urls(pages.join(labels, "document", "left"), RULES)
