"""URL filtering by rules and by trust that spreads over the link graph.

Rules name hosts (with all their subdomains) and path prefixes to allow or block; the longest that fits decides. Pages without a
rule are judged by their host. Hosts with allowed pages are seeds of trust, which a personalised PageRank
passes along links. A host's trust is the share of its plain PageRank that comes from these seeds, between 0 and 1. Distrust passes against the links: it is the chance that PageRank's random reader, starting at a host, meets a
blocked page. It depends on where a host links to, not on how many others link there too. A host is blocked if its
distrust exceeds its trust by a limit. Both are worked out until they settle, however long the chains of links are.

The graph has an edge for every pair of hosts that a page links, and one each way between a host and its parent domain, unless that is a
top-level domain or stands above several sites.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

# So many turns run as one plan before the scores are written.
TURNS_PER_TABLE = 3
# Scores have settled if none changes by more in these turns; what is left to come is then at most twice as much.
SETTLED = 0.02
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)(?:href|src)\s*=\s*["']?\s*(https?://[^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without it."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The (rule, verdict) of the longest rule (host, path, verdict) that fits, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | F.endswith(host, F.lit("." + rule_host))) & F.startswith(path, F.lit(rule_path))
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"),
                                      F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Links between different hosts: (src, dst, pages, allowed, blocked), the last three counting the linked addresses, and those
    that rules allow and block."""
    links = (pages.select(F.col("host").alias("src"), F.explode(F.array_distinct(
        F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(LINK), F.lit(1)))).alias("url"))
        .select("src", host_of(F.col("url")).alias("dst"), path_of(F.col("url")).alias("path")).filter("src != dst AND dst != ''")
        .withColumn("verdict", longest_rule(F.col("dst"), F.col("path"), rules)["verdict"]))
    return links.groupBy("src", "dst").agg(F.count("*").alias("pages"), F.count_if(F.col("verdict") == "allow").alias("allowed"),
                                           F.count_if(F.col("verdict") == "block").alias("blocked"))


def host_edges(links: DataFrame, hosts: DataFrame) -> DataFrame:
    """Distinct edges (src, dst): the links, and those between ``hosts`` and their parent domains."""
    parent = F.regexp_replace("host", r"^[^.]*\.", "")
    family = (hosts.select(F.col("host").alias("src"), parent.alias("dst"))
              .filter(F.size(F.split("dst", r"\.")) > 2))
    both = links.select("src", "dst").union(family).union(family.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.filter("src != dst AND src != '' AND dst != ''").distinct()


def settled(scores: DataFrame, turn: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``scores`` (host, score and others) after as many turns as it takes until no score changes any more."""
    while True:
        new = scores
        for _ in range(TURNS_PER_TABLE):
            new = turn(new)
        new = stored(new, "scores")
        before = scores.select("host", F.col("score").alias("_before"))
        change = new.join(before, "host").agg(F.max(F.abs(F.col("score") - F.col("_before")))).first()[0]
        if change is None or change <= SETTLED:
            return new
        scores = new


def trust_share(seeds: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """(host, score): the share of each host's PageRank that comes from trusted seeds.

    Two PageRanks run side by side, one from ``seed`` and one from all hosts alike. Each turn a host keeps its seed and passes
    ``damping`` of its rank on, in equal parts; a host without links keeps it.
    """
    seeds = stored(seeds, "seeds")
    alone = seeds.join(edges, seeds["host"] == edges["src"], "left_anti").select(
        F.col("host").alias("src"), F.col("host").alias("dst"))
    edges = edges.union(alone)
    out = edges.groupBy("src").agg(F.count("*").alias("links"))
    edges = stored(edges.join(out, "src"), "edges")

    def turn(scores: DataFrame) -> DataFrame:
        passed = (edges.join(scores, edges["src"] == scores["host"]).groupBy("dst")
                  .agg(*[F.sum(F.col(rank) / F.col("links")).alias(f"_{rank}") for rank in ("trusted", "plain")]))
        kept = lambda seed, rank: (1 - damping) * seed + damping * F.coalesce(rank, F.lit(0.0))
        return (seeds.join(passed, seeds["host"] == passed["dst"], "left")
                .select("host", kept(F.col("seed"), "_trusted").alias("trusted"), kept(F.lit(1.0), "_plain").alias("plain"))
                .withColumn("score", F.col("trusted") / F.col("plain")))

    start = seeds.select("host", F.col("seed").alias("trusted"), F.lit(1.0).alias("plain"), F.col("seed").alias("score"))
    return settled(start, turn).select("host", "score")


def chance_to_meet(seeds: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """(host, score): the chance that a random reader who starts at the host meets what ``seed`` is the share of.

    The reader opens a page of the host and, if that is none, follows one of the host's links with probability ``damping``.
    """
    seeds, edges = stored(seeds, "seeds"), stored(edges, "edges")

    def turn(scores: DataFrame) -> DataFrame:
        ahead = (edges.join(scores, edges["dst"] == scores["host"])
                 .groupBy("src").agg(F.avg("score").alias("ahead")))
        return (seeds.join(ahead, seeds["host"] == ahead["src"], "left").select("host", (
            F.col("seed") + (1 - F.col("seed")) * damping * F.coalesce("ahead", F.lit(0.0))).alias("score")))

    return settled(seeds.select("host", F.col("seed").alias("score")), turn)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], damping: float = 0.85,
               limit: float = 0.5) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, host, path, rule and verdict (``allow`` or ``block``).

    A url that is null or has no ``://`` has an empty host and path, and is allowed unless a rule fits. A host is blocked if its
    distrust exceeds its trust by over ``limit``. A host's seeds are the shares of its pages that rules allow and block, as
    a site with many good pages and a few bad ones is no bad site; for hosts without pages here, the linked addresses count instead.
    Repeated rows are judged alike.
    """
    rows = (pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
            .withColumn("_found", longest_rule(F.col("host"), F.col("path"), rules)))
    crawled = stored(rows.groupBy("host").agg(
        F.count_if(F.col("_found.verdict") == "allow").alias("allowed"),
        F.count_if(F.col("_found.verdict") == "block").alias("blocked"), F.count("*").alias("pages")), "hosts")
    links = stored(host_links(rows, rules), "links")
    edges = stored(host_edges(links, crawled), "host-edges")
    linked = (links.groupBy(F.col("dst").alias("host"))
              .agg(*[F.sum(c).alias(c) for c in ("allowed", "blocked", "pages")]).join(crawled, "host", "left_anti"))
    known = stored(crawled.unionByName(linked), "known-hosts")
    beyond = (edges.select(F.explode(F.array("src", "dst")).alias("host")).distinct()
              .join(known, "host", "left_anti"))
    hosts = stored(known.unionByName(beyond, allowMissingColumns=True).fillna(0), "all-hosts")
    share = lambda n: F.when(F.col("pages") > 0, F.col(n) / F.col("pages")).otherwise(0.0)
    trust = trust_share(hosts.select("host", share("allowed").alias("seed")), edges, damping)
    distrust = chance_to_meet(hosts.select("host", share("blocked").alias("seed")), edges, damping)
    judged = stored(
        trust.select("host", F.col("score").alias("trust"))
        .join(distrust.select("host", F.col("score").alias("distrust")), "host")
        .withColumn("_host_verdict", F.when(F.col("distrust") - F.col("trust") > limit, "block").otherwise("allow"))
        .filter("host != ''"), "host-verdicts")
    return (rows.drop("html").join(judged, "host", "left")
            .select("page_id", "host", "path", F.col("_found.rule").alias("rule"),
                    F.coalesce("_found.verdict", "_host_verdict", F.lit("allow")).alias("verdict"), "trust", "distrust"))
