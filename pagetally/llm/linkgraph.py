"""Judging web addresses by rules and, where no rule fits, by their host's links.

Trust starts at hosts with allowed pages and flows along links (personalised
PageRank). Distrust starts at hosts with blocked pages and flows against the
links: who links to blocked hosts is suspect. A host with more distrust than
trust is blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetally.llm.tables import kept

#: A short list written by people: verdict by host and path prefix.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
DAMPING = 0.85
#: Scores of a kind add up to 1 at most. They are settled once a step moves less than this in all.
TOLERANCE = 0.01


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """After the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the url's or a parent of it and whose path starts the url's path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, rule).otherwise(found)
    return found


def html_links(pages: DataFrame) -> DataFrame:
    """Absolute links in the html of ``pages``: from_url, to_url."""
    links = F.regexp_extract_all("html", F.lit(r"(?i)href\s*=\s*[\"']?(https?://[^\"'\s>]+)"), F.lit(1))
    return pages.select(F.col("url").alias("from_url"), F.explode(links).alias("to_url"))


def spread(seeds: DataFrame, links: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank for several kinds at once: kind, host, score.

    ``seeds`` has kind, host and a weight; ``links`` kind, source, target and n.
    Steps are repeated until they reach no new host and move less than
    ``tolerance``, so every host that links lead to has a score.
    """
    links = kept(links.join(links.groupBy("kind", "source").agg(F.sum("n").alias("all")), ["kind", "source"]).select("kind", F.col("source").alias("host"), "target", (F.col("n") / F.col("all")).alias("share")), "host-links")
    totals = seeds.groupBy("kind").agg(F.sum("weight").alias("all"))
    seeds = kept(seeds.join(F.broadcast(totals), "kind").select("kind", "host", (F.col("weight") / F.col("all")).alias("score")), "seeds")
    given = seeds.select("kind", "host", ((1 - DAMPING) * F.col("score")).alias("score"), F.lit(None).cast("double").alias("before"))
    scores = seeds
    while True:
        passed = scores.join(links, ["kind", "host"]).select("kind", F.col("target").alias("host"), (DAMPING * F.col("score") * F.col("share")).alias("score"), F.lit(None).cast("double").alias("before"))
        before = scores.select("kind", "host", F.lit(0.0).alias("score"), F.col("score").alias("before"))
        scores = kept(passed.union(given).union(before).groupBy("kind", "host").agg(F.sum("score").alias("score"), F.sum("before").alias("before")), "scores")
        new, moved = scores.agg(F.count_if(F.col("before").isNull()), F.sum(F.abs(F.col("score") - F.coalesce("before", F.lit(0.0))))).first()
        scores = scores.drop("before")
        if not new and (moved or 0) < tolerance:
            return scores


def judged(pages: DataFrame, links: DataFrame, rules: dict[str, str] = RULES, threshold: float = 0.5) -> DataFrame:
    """One row per row of ``pages``: page_id, host, path, rule, verdict, distrust.

    ``links`` has from_url and to_url. ``verdict`` is the rule's where one fits;
    else ``block`` if distrust makes up more than ``threshold`` of the host's
    trust and distrust, and ``allow`` otherwise, also for hosts that no link
    reaches and for addresses without a host. Links within a host, or from or to
    no host, do not count. Other columns are ignored.
    """
    rows = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rows = rows.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    ruled = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        ruled = F.when(F.col("rule") == rule, verdict).otherwise(ruled)
    rows = kept(rows.withColumn("ruled", ruled), "addresses")

    hosts = links.select(host_of(F.col("from_url")).alias("source"), host_of(F.col("to_url")).alias("target")).where("source <> target and source <> '' and target <> ''")
    hosts = kept(hosts.groupBy("source", "target").agg(F.count("*").alias("n")), "host-links")
    both = hosts.withColumn("kind", F.lit("allow")).select("kind", "source", "target", "n").union(hosts.select(F.lit("block"), "target", "source", "n"))
    seeds = rows.where("ruled is not null").groupBy(F.col("ruled").alias("kind"), "host").agg(F.count("*").alias("weight"))
    score = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0))
    known = spread(seeds, both).groupBy("host").agg((score("block") / (score("allow") + score("block"))).alias("distrust"))
    verdict = F.coalesce("ruled", F.when(F.col("distrust") > threshold, "block").otherwise("allow"))
    return rows.join(known, "host", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"), "distrust")
