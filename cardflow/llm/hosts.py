"""Allow or block pages by URL rules, and by what the link graph says about hosts without a rule.

Trust starts at hosts that rules allow and follows links: who is linked from trusted hosts earns
trust. Distrust starts at hosts that rules block and follows links backwards: who links to blocked
hosts earns distrust. Both are personalised PageRanks over the edges between hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.operators.lineage import cut

DAMPING = 0.85
SETTLED = 1e-4  # share of all rank that may still be on its way when the search stops
PASSES_PER_CUT = 5
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Host of a URL, A-Z in lower case; empty without one."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, written ``host/path``, that fits the host or a domain above it; else null."""
    fitting = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, _, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{rest}")
        fitting.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links (host, to) between different hosts, from the pages' absolute references."""
    targets = F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(r"(?i)href\s*=\s*[\"']?(https?://[^/?#\"'\s>]+)"), F.lit(1))
    links = pages.select("host", F.explode_outer(F.array_distinct(targets)).alias("url")).where("url is not null")
    return links.select("host", host_of(F.col("url")).alias("to")).where("host <> '' and to <> '' and host <> to").distinct()


def _propagated(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Personalised PageRank: (kind, host, rank), for each kind of seed over its own links (kind, host, to).

    Each pass sends on only the rank that arrived in the pass before, until all but ``SETTLED`` of it is placed.
    """
    degree = links.groupBy("kind", "host").agg(F.count("*").alias("degree"))
    edges = cut(links.join(degree, ["kind", "host"]))
    start = cut(seeds.join(seeds.groupBy("kind").agg(F.sum("weight").alias("total")), "kind")
                .select("kind", "host", (F.col("weight") / F.col("total")).alias("rank")))
    ranks = start.select("kind", "host", (F.col("rank") * (1 - DAMPING)).alias("rank")).withColumn("fresh", F.col("rank"))
    while True:
        for _ in range(PASSES_PER_CUT):
            passed = (edges.join(ranks.where("fresh > 0"), ["kind", "host"])
                      .select("kind", F.col("to").alias("host"), (F.col("fresh") * DAMPING / F.col("degree")).alias("rank")))
            ranks = (ranks.withColumn("fresh", F.lit(0.0)).union(passed.withColumn("fresh", F.col("rank")))
                     .groupBy("kind", "host").agg(F.sum("rank").alias("rank"), F.sum("fresh").alias("fresh")))
        ranks = cut(ranks)
        moving = ranks.groupBy("kind").agg(F.sum("fresh").alias("fresh")).agg(F.max("fresh")).first()[0] or 0.0
        if moving * DAMPING / (1 - DAMPING) < SETTLED:
            return ranks.drop("fresh")


def judged_pages(pages: DataFrame, rules: dict[str, str], threshold: float = 1.0) -> DataFrame:
    """Per page: page_id, host, path, rule, verdict, trust and distrust.

    ``rules`` maps ``host/path`` to allow or block. A page without a rule is blocked when its
    host's distrust exceeds ``threshold`` times its trust, so a host that no seed reaches is
    allowed. Pages without a host have neither rule nor rank. Repeated rows stay.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    judged = (pages.select("page_id", "html", host.alias("host"), path.alias("path"))
              .withColumn("rule", rule_for(F.col("host"), F.col("path"), rules)))
    by_rule = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.create_map().cast("map<string,string>")
    ruled = judged.withColumn("ruled", F.when(F.col("rule").isNotNull(), F.element_at(by_rule, F.col("rule"))))
    seeds = (ruled.where("ruled is not null")
             .groupBy(F.when(F.col("ruled") == "allow", "trust").otherwise("distrust").alias("kind"), "host")
             .agg(F.count("*").cast("double").alias("weight")))
    links = cut(host_links(judged))
    both = (links.select(F.lit("trust").alias("kind"), "host", "to")
            .union(links.select(F.lit("distrust"), F.col("to"), F.col("host"))))
    ranks = (_propagated(seeds, both).groupBy("host")
             .agg(F.sum(F.when(F.col("kind") == "trust", F.col("rank")).otherwise(0.0)).alias("trust"),
                  F.sum(F.when(F.col("kind") == "distrust", F.col("rank")).otherwise(0.0)).alias("distrust")))
    rated = ruled.drop("html").join(ranks, "host", "left").na.fill(0.0, ["trust", "distrust"])
    own = F.when(F.col("distrust") > F.col("trust") * threshold, "block").otherwise("allow")
    return rated.select("page_id", "host", "path", "rule", F.coalesce("ruled", own).alias("verdict"), "trust", "distrust")
