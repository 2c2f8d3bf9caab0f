"""Allow and block rules for URLs, matched by one sorted sweep over hosts.

A host's labels in reverse order (``net.example.blog.``) put a domain right before its
subdomains, so a rule's host is an interval of the sorted hosts, and intervals are nested
or apart.  A sweep in that order therefore needs one open rule for each number of
labels: the last that began.  Hosts are made distinct first, so the number of pages a
host has does not matter, and the sweep is cut into ranges that pass their open rules on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import read_table
from keyflow.operators.ordered import add_range_bucket
from keyflow.session import job_dir

# (host, path, verdict): the rules that judge the pages table.
PAGE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """The host with A-Z lower-cased; empty for null and for text without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """The path up to ``?`` or ``#``; empty for null and for text without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """The labels in reverse order, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def rules_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A rules DataFrame (host, path, verdict) from a list in code."""
    rows = [F.struct(*[F.lit(v).alias(k) for k, v in zip(("host", "path", "verdict"), r)]) for r in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _open_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, rule_key) for every distinct host and every rule host that it equals or lies below."""
    starts = rules.select("rule_key").distinct()
    labels = F.size(F.split("rule_key", r"\."))
    depths = [r[0] for r in starts.select(labels).distinct().collect()] or [1]  # a host has at most 127 labels
    events = (starts.select(F.col("rule_key").alias("key"), F.lit("").alias("host"), "rule_key")
              .union(hosts.select(host_key(F.col("host")), "host", F.lit(None).cast("string"))))
    # A rule sorts before the hosts with its own key: it has no host name.
    ranges = add_range_bucket(events, ["key", "host"], job_dir(hosts.sparkSession, "url-rules"))
    begun = [F.max(F.when(labels == d, F.col("rule_key"))) for d in depths]
    sweep = Window.partitionBy("_bucket").orderBy("key", "host").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    ends = ranges.groupBy("_bucket").agg(*[b.alias(f"end_{d}") for b, d in zip(begun, depths)])  # a row per range
    passed_on = ends.select("_bucket", *[F.max(f"end_{d}").over(earlier).alias(f"end_{d}") for d in depths])
    here = ranges.select("_bucket", "key", "host", "rule_key", *[b.over(sweep).alias(f"at_{d}") for b, d in zip(begun, depths)])
    stack = F.array(*[F.coalesce(f"at_{d}", f"end_{d}") for d in depths])
    return (here.filter("rule_key is null").join(passed_on, "_bucket")
            .select("host", "key", F.explode(stack).alias("rule_key"))
            .filter(F.startswith("key", "rule_key")).select("host", "rule_key"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row per page: page_id, host, path, the rule that decided (or null) and the verdict.

    ``rules`` has host, path and verdict.  A rule fits its host and all subdomains when the
    URL's path starts with the rule's path.  The rule with the most characters in host and
    path wins; between equal ones ``block`` does.  A page that no rule fits gets ``default``,
    as does one with a null URL or one without ``://``.  Null fields make a rule void.
    Repeated pages are judged alike; other columns are ignored.
    """
    rules = (rules.select("host", "path", "verdict").dropna().distinct()
             .select(host_key(F.translate("host", _UPPER, _UPPER.lower())).alias("rule_key"), "path",
                     F.struct((F.length("host") + F.length("path")).alias("size"),
                              "verdict", F.concat("host", "path").alias("rule")).alias("rule")))
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    fitting = (_open_rules(urls.select("host").distinct(), rules).join(rules, "rule_key")
               .groupBy("host").agg(F.collect_list(F.struct("path", "rule")).alias("rules")))
    best = F.array_max(F.transform(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])), lambda r: r["rule"]))
    return (urls.join(fitting, "host", "left").select("page_id", "host", "path", best.alias("best"))
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts of :data:`PAGE_RULES` over ``pages``."""
    return judge_urls(read_table(spark, data_dir, "pages"), rules_table(spark, PAGE_RULES))
