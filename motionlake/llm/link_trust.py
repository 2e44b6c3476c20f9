"""URL rules, extended to further hosts along the links between them.

Trust spreads forward from hosts that rules allow: whom they link to is
trusted too. Distrust spreads backward from hosts that rules block: who links
to them is distrusted. Both are personalised PageRank over the host graph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionlake.llm.scratch import written

# (verdict, host, path): a rule holds for its host and all subdomains, for paths that start with its own.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
DAMPING = 0.85
# Scores are final when a step adds less than this to each of them.
TOLERANCE = 1e-6
# A host is blocked when its distrust exceeds its trust and this share of one seed's start value.
LEAST_DISTRUST = 0.1

_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, url.substr(F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matched_rule(host: Column, path: Column, rules: tuple = RULES) -> tuple[Column, Column]:
    """The longest rule that holds (as ``host/path``) and its verdict; null if none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for kind, rule_host, rule_path in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        holds = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name, verdict = F.when(holds, rule_host + rule_path).otherwise(name), F.when(holds, kind).otherwise(verdict)
    return name, verdict


def _spread(edges: DataFrame, seeds: DataFrame, tolerance: float, damping: float) -> DataFrame:
    """Personalised PageRank from ``seeds`` (host, start) along ``edges`` (source, target, share).

    Each step passes on what the one before it added, until that is below ``tolerance`` for every host.
    """
    start = F.col("start") * (1 - damping)
    scores = seeds.select("host", start.alias("score"), start.alias("added"))
    while True:
        moved = F.col("share") * F.col("added") * damping
        passed = edges.join(scores.where("added > 0"), F.col("source") == F.col("host")).select(F.col("target").alias("host"), moved.alias("score"), moved.alias("added"))
        known = scores.select("host", "score", F.lit(0.0).alias("added"))
        scores = written(passed.unionByName(known).groupBy("host").agg(F.sum("score").alias("score"), F.sum("added").alias("added")), "host-scores")
        if (scores.agg(F.max("added")).first()[0] or 0.0) < tolerance:
            return scores.select("host", "score")


def judge_urls(pages: DataFrame, rules: tuple = RULES, tolerance: float = TOLERANCE, damping: float = DAMPING, least: float = LEAST_DISTRUST) -> DataFrame:
    """Judge every page by the longest rule for its URL, else by its host's links.

    ``pages`` needs a unique ``page_id``, a ``url`` and its ``html``. Returns
    page_id, host, path, rule, verdict, and the host's trust and distrust. A
    host's start values are the shares of its pages that rules allow or block.
    Pages without a rule are blocked if their host's distrust is over ``least``
    and over its trust; all others are allowed. Null URLs, and URLs without
    ``://``, have an empty host and path and are allowed.
    """
    base = pages.select("page_id", F.coalesce("url", F.lit("")).alias("_url"), "html")
    host, path = host_and_path(F.col("_url"))
    placed = base.select("page_id", "html", host.alias("host"), path.alias("path"))
    rule, verdict = matched_rule(F.col("host"), F.col("path"), rules)
    judged = placed.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("rule_verdict"))

    links = placed.select("host", F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)))).alias("_url"))
    # A link that starts with // takes its page's scheme.
    links = links.select("host", F.regexp_replace("_url", "^//", "http://").alias("_url"))
    links = links.select(F.col("host").alias("source"), host_and_path(F.col("_url"))[0].alias("target"))
    links = written(links.where("source <> target AND source <> '' AND target <> ''").groupBy("source", "target").agg(F.count("*").alias("n")), "host-links")
    out_links = links.groupBy("source").agg(F.sum("n").alias("total"))
    in_links = links.groupBy("target").agg(F.sum("n").alias("total"))
    forward = links.join(out_links, "source").select("source", "target", (F.col("n") / F.col("total")).alias("share"))
    backward = links.join(in_links, "target").select(F.col("target").alias("source"), F.col("source").alias("target"), (F.col("n") / F.col("total")).alias("share"))

    shares = [F.avg(F.when(F.col("rule_verdict") == kind, 1.0).otherwise(0.0)).alias(kind) for kind in ("allow", "block")]
    hosts = written(judged.where("host <> ''").groupBy("host").agg(*shares), "host-seeds")
    trust, distrust = (
        _spread(written(edges, "host-edges"), hosts.where(F.col(kind) > 0).select("host", F.col(kind).alias("start")), tolerance, damping)
        for edges, kind in ((forward, "allow"), (backward, "block"))
    )
    scores = hosts.select("host").join(trust.withColumnRenamed("score", "trust"), "host", "left").join(
        distrust.withColumnRenamed("score", "distrust"), "host", "left"
    )
    scores = written(scores.select("host", *(F.coalesce(name, F.lit(0.0)).alias(name) for name in ("trust", "distrust"))), "host-trust")
    by_links = F.when((F.col("distrust") > least) & (F.col("distrust") > F.col("trust")), "block").otherwise("allow")
    return judged.join(scores, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("rule_verdict", by_links).alias("verdict"), "trust", "distrust"
    )
