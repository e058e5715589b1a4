"""URL filter: rules first, then trust and distrust that spread over links.

Pages that a rule fits get its verdict. They are also evidence on their hosts.
Trust starts at hosts with allowed pages and flows along links, shared out over
the hosts that one links to. Distrust starts at hosts with blocked pages and
flows against the links: a host takes on the distrust of those it links to, by
the share of its pages that do. Both are personalised PageRanks over host edges.
Pages without a rule go by their host, which is blocked where distrust passes a
threshold and trust.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.sinks.scratch import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"(?i)\shref\s*+=\s*+[\"']?+(?:https?:)?//([^/?#\"'<>\s]++)"
DAMPING = 0.85
#: Steps between looks at whether the ranks still change.
STEPS = 4
#: Up to so many blocked hosts are sent to every task.
BROADCAST_HOSTS = 100_000

#: (host, path, verdict)
Rule = tuple[str, str, str]


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z lower-cased;
    empty for null or where there is no ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct ``rule, verdict``; else null. A
    rule fits its host and all subdomains of it, where the path starts with
    the rule's path."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), len(r[0]))):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def linked_hosts(html: Column, host: Column) -> Column:
    """The other hosts that a page links to. Relative links stay on its own."""
    found = F.transform(F.regexp_extract_all(html, F.lit(LINK), F.lit(1)), lambda h: F.translate(h, UPPER, LOWER))
    return F.array_remove(F.array_distinct(found), host)


def link_edges(pages: DataFrame) -> DataFrame:
    """Links between hosts as ``src, dst, weight, undecided`` from ``host,
    linked, verdict`` of pages: how many pages of ``src`` link to ``dst``, and
    how many of these have no verdict. A page that links to several hosts is
    shared out evenly."""
    share = 1 / F.size("linked")
    return (pages.where((F.col("host") != "") & (F.size("linked") > 0))
            .select(F.col("host").alias("src"), F.explode("linked").alias("dst"), share.alias("weight"),
                    F.when(F.col("verdict").isNull(), share).otherwise(0.0).alias("undecided"))
            .groupBy("src", "dst").agg(F.sum("weight").alias("weight"), F.sum("undecided").alias("undecided")))


def owner_edges(hosts: DataFrame) -> DataFrame:
    """Edges like those of links within one owner's hosts: a subdomain and the
    nearest domain above it that has pages are joined both ways with the weight
    of one page."""
    labels = F.split("host", r"\.")
    above = hosts.select("host", F.posexplode(F.transform(
        F.sequence(F.lit(2), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")))
        .alias("steps", "parent")).where(F.size(labels) > 1)
    owners = (above.join(hosts.select(F.col("host").alias("parent")), "parent")
              .groupBy("host").agg(F.min_by("parent", "steps").alias("parent")))
    return owners.select(F.explode(F.array(
        F.struct(F.col("host").alias("src"), F.col("parent").alias("dst")),
        F.struct(F.col("parent").alias("src"), F.col("host").alias("dst")))).alias("e")).select(
            "e.*", F.lit(1.0).alias("weight"), F.lit(1.0).alias("undecided"))


def spread(seeds: DataFrame, ways: DataFrame, damping: float = DAMPING, tolerance: float = 0.001) -> DataFrame:
    """Personalised PageRank of several kinds at once.

    ``seeds``: ``kind, host, mass``; ``ways``: ``kind, src, dst, share``. The
    result has the columns of ``seeds``: each host has its own mass and
    ``damping`` times the shares it gets of others'. Steps go on until less than
    ``tolerance`` of all mass moves; mass that reaches a host without ways on
    ends there. From no host may shares of more than 1 go out, or else to none
    may shares of more than 1 come in.
    """
    shares = cut_lineage(ways.withColumn("share", damping * F.col("share")).select("kind", "src", "dst", "share"))
    base = cut_lineage(seeds)
    ranks = base
    while True:
        before = ranks
        for _ in range(STEPS):
            passed = (ranks.withColumnRenamed("host", "src").join(shares, ["kind", "src"])
                      .select("kind", F.col("dst").alias("host"), (F.col("mass") * F.col("share")).alias("mass")))
            ranks = base.unionByName(passed).groupBy("kind", "host").agg(F.sum("mass").alias("mass"))
        ranks = cut_lineage(ranks)
        change = (ranks.unionByName(before.withColumn("mass", -F.col("mass")))
                  .groupBy("kind", "host").agg(F.sum("mass").alias("d"))
                  .agg(F.sum(F.abs("d"))).first()[0] or 0.0)
        if change <= tolerance * (ranks.agg(F.sum("mass")).first()[0] or 0.0):
            return ranks


def filter_urls(pages: DataFrame, rules: Sequence[Rule], threshold: float = 0.5, id_col: str = "page_id",
                url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict``.

    The verdict is the rule's where one fits. Else it is ``block`` if the host's
    distrust is more than ``threshold`` and than its trust, and ``allow`` if not.
    A host's own part in both is the share of its pages that rules block or
    allow; to this comes what links bring. So a host is blocked if most of its
    pages link to blocked hosts, however many it has, but not for a few links.
    Null urls and urls without ``://`` have an empty host, on which nothing is
    known: allow.
    """
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    judged = cut_lineage(pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"),
                                      match_rule(host, path, rules).alias("found"), linked_hosts(F.col(html_col), host).alias("linked"))
                         .select("page_id", "host", "path", "found.*", "linked"))
    counts = cut_lineage(judged.where(F.col("host") != "").groupBy("host").agg(
        F.count("*").alias("pages"), *[F.count_if(F.col("verdict") == v).alias(k) for k, v in (("trust", "allow"), ("distrust", "block"))]))
    seeds = (counts.select("host", "pages", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "n"))
             .where("n > 0").select("kind", "host", (F.col("n") / F.col("pages")).alias("mass")))
    links = cut_lineage(link_edges(judged).unionByName(owner_edges(counts.select("host")))
                        .groupBy("src", "dst").agg(F.sum("weight").alias("weight"), F.sum("undecided").alias("undecided")))
    sent = links.groupBy("src").agg(F.sum("weight").alias("sent"), F.sum("undecided").alias("open"))
    # distrust is the chance to end at a blocked page, from any page of the host,
    # so pages that link nowhere or have a verdict count, but lead no further
    ways = (links.join(sent, "src").join(counts.select(F.col("host").alias("src"), "pages"), "src")
            .select(F.explode(F.array(
                F.struct(F.lit("trust").alias("kind"), "src", "dst", (F.col("weight") / F.col("sent")).alias("share")),
                F.struct(F.lit("distrust").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst"),
                         (F.col("undecided") / F.greatest("pages", "open")).alias("share")))).alias("way")).select("way.*"))
    rank = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("mass")).otherwise(0.0))
    blocked = cut_lineage(spread(seeds, ways).groupBy("host").agg(rank("trust").alias("trust"), rank("distrust").alias("distrust"))
                          .where((F.col("distrust") > threshold) & (F.col("distrust") > F.col("trust")))
                          .select("host", F.lit(True).alias("_blocked")))
    if blocked.count() <= BROADCAST_HOSTS:
        blocked = F.broadcast(blocked)
    return (judged.join(blocked, "host", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("verdict", F.when(F.col("_blocked"), "block").otherwise("allow")).alias("verdict")))
