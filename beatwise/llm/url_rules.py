"""Allow and block rules for web addresses, carried over to every alias of a page.

A page that no rule names can still be an alias of one that a rule does name:
it redirects there, or declares it as its canonical address. Connected
components over those links give each page the decisions of its aliases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from beatwise.operators.components import connected_components

#: (host, start of the path, verdict); a host stands for its subdomains too.
DEFAULT_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\??[^#]*)"


def url_parts(url: Column) -> dict[str, Column]:
    """Host (A-Z lower-cased), path and query of an address; all empty without `://` or for null."""
    url = F.coalesce(url, F.lit(""))
    return {
        "host": F.translate(F.regexp_extract(url, ADDRESS, 1), UPPER, LOWER),
        "path": F.regexp_extract(url, ADDRESS, 2),
        "query": F.regexp_extract(url, ADDRESS, 3),
    }


def linked_addresses(pages: DataFrame) -> DataFrame:
    """(url, target) for each page's canonical link and each redirect that its markup declares."""
    html = F.coalesce("html", F.lit(""))
    canonical = F.regexp_extract(html, r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>""", 0)
    refresh = F.regexp_extract(html, r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>""", 0)
    href = F.regexp_extract(canonical, r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    onward = F.regexp_extract(refresh, r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    found = pages.select("url", F.explode(F.array(href, onward)).alias("target")).filter("target <> '' and url is not null")
    target = F.replace("target", F.lit("&amp;"), F.lit("&"))
    scheme, host = F.regexp_extract("url", r"^[^:/?#]*:", 0), F.regexp_extract("url", r"^[^:/?#]*://[^/?#]*", 0)
    return found.select("url", F.when(target.startswith("//"), F.concat(scheme, target))
                        .when(target.startswith("/"), F.concat(host, target)).otherwise(target).alias("target"))


def matching_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule, rule_verdict) for the distinct addresses (host, path) that a rule fits.

    `rules` has host, prefix and verdict. The longest rule wins; of two equally
    long ones the one with the longer host, then allow before block. Each
    address is looked up under its own host and every parent domain, so the
    number of rules hardly matters.
    """
    by_host = rules.groupBy(F.col("host").alias("parent")).agg(F.collect_set(F.struct("prefix", "verdict")).alias("rules"))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = (
        addresses.select("host", "path").distinct()
        .select("host", "path", F.explode(parents).alias("parent")).join(by_host, "parent")
        .select("host", "path", "parent", F.explode(F.filter("rules", lambda r: F.col("path").startswith(r["prefix"]))).alias("r"))
    )
    rule = F.concat("parent", "r.prefix")
    best = F.struct(F.length(rule).alias("size"), F.length("parent").alias("host_size"),
                    (F.col("r.verdict") == "allow").alias("allow"), rule.alias("rule"), F.col("r.verdict").alias("verdict"))
    return (
        fitting.groupBy("host", "path").agg(F.max(best).alias("best"))
        .select("host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("rule_verdict"))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict.

    `links` (url, target) says which addresses are the same page; by default
    the pages' own canonical links and redirects. A page's own rule decides. A
    page without one follows its aliases: an allow rule on any of them counts
    before a block rule; without either it is allowed. Scheme and fragment do
    not tell addresses apart, the query does.

    A null address, or one without `://`, has an empty host and path, fits no
    rule and has no aliases. Repeated rows stay repeated.
    """
    links = linked_addresses(pages) if links is None else links.select("url", "target").dropna()
    judged = pages.select("page_id", *[c.alias(n) for n, c in url_parts(F.col("url")).items()])
    node = F.concat("host", "path", "query")
    ends = links.select(F.struct(*[c.alias(n) for n, c in url_parts(F.col("url")).items()]).alias("a"),
                        F.struct(*[c.alias(n) for n, c in url_parts(F.col("target")).items()]).alias("b"))
    ends = ends.filter("a.host <> '' and b.host <> ''")
    name = lambda side: F.concat(f"{side}.host", f"{side}.path", f"{side}.query")
    components = connected_components(ends.select(name("a").alias("src"), name("b").alias("dst")))

    aliases = ends.select("a.*").unionAll(ends.select("b.*")).distinct()
    decided = matching_rules(judged.select("host", "path").unionAll(aliases.select("host", "path")), rules)
    by_component = (
        aliases.join(decided, ["host", "path"]).select(node.alias("id"), "rule_verdict").join(components, "id")
        .groupBy("component").agg(F.min("rule_verdict").alias("alias_verdict"))
    )
    inherited = components.join(by_component, "component").select("id", "alias_verdict")
    return (
        judged.withColumn("id", node).join(decided, ["host", "path"], "left").join(inherited, "id", "left")
        .select("page_id", "host", "path", "rule", F.coalesce("rule_verdict", "alias_verdict", F.lit("allow")).alias("verdict"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the address of every crawled page under the default rules."""
    rules = spark.createDataFrame(DEFAULT_RULES, "host string, prefix string, verdict string")
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rules)
