"""URL rules, and block decisions that follow redirects and canonical links.

A rule names a host, with all its subdomains, and the beginning of a path; the
longest rule that fits decides.  Pages without a rule take the decision of the
addresses they are known to be equal to: these are joined by connected
components over redirects and canonical links, and an address that a rule
expressly allows outweighs blocked ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.operators.components import connected_components

#: (verdict, host, beginning of the path)
RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/"))


def lower_ascii(c: Column) -> Column:
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """The host after the first ``://`` with A-Z lowered, and the path up to ``?`` or ``#``."""
    url = F.col(url) if isinstance(url, str) else url
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    return lower_ascii(host), F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """(verdict, rule) of the longest rule that fits, else null.  A rule's length
    is that of its host and path written together."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, name, begin in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(begin)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(name + begin).alias("rule"))).otherwise(found)
    return found


def alias_edges(pages: DataFrame) -> DataFrame:
    """(a, b): each page's address and the one it redirects to or names as canonical.

    Read from refresh and canonical elements of the html.  The address without its
    fragment, in its secure form, is the same resource and so an alias too."""
    attribute = lambda tag, name: F.regexp_extract(tag, rf"""(?is)\b{name}\s*=\s*["']?([^"'\s>]+)""", 1)
    html = F.when(F.col("html").rlike(r"(?i)canonical|http-equiv"), F.col("html"))
    link = F.regexp_extract(html, r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>""", 0)
    jump = F.regexp_extract(html, r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>""", 0)
    target = F.regexp_extract(jump, r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    origin = F.regexp_extract("url", r"^([^:/?#]+://[^/?#]*)", 1)
    whole = lambda to: F.when(to == "", None).when(to.contains("://"), to) \
        .when(to.startswith("//"), F.concat(F.regexp_extract("url", r"^([^:/?#]+:)", 1), to)) \
        .when(to.startswith("/"), F.concat(origin, to))
    plain = F.regexp_replace(F.regexp_replace("url", r"#.*$", ""), r"^(?i)http://", "https://")
    return pages.where("url is not null").select("url", F.explode(F.array(plain, whole(attribute(link, "href")), whole(target))).alias("b")) \
        .where("b is not null").select(F.col("url").alias("a"), "b").distinct()


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) for each page.

    Without a fitting rule the verdict is that of the page's aliases: allow if one
    of them is allowed by a rule, block if one is blocked, and allow otherwise.
    A null url, or one without ``://``, has an empty host and path and is allowed."""
    host, path = host_and_path("url")
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    groups = connected_components(alias_edges(pages))
    known = groups.select("node", "component", *[c.alias(n) for c, n in zip(host_and_path("node"), ("host", "path"))])
    known = known.select("node", "component", fitting_rule(F.col("host"), F.col("path"), rules)["verdict"].alias("verdict"))
    shared = known.groupBy("component").agg(F.bool_or(F.col("verdict") == "allow").alias("allowed"), F.bool_or(F.col("verdict") == "block").alias("blocked"))
    # Most groups inherit nothing; only blocked ones without a permission travel to the pages.
    blocked = known.where("verdict is null").join(shared.where("blocked and not coalesce(allowed, false)"), "component").select(F.col("node").alias("url"), F.lit("block").alias("inherited"))
    return judged.join(blocked, "url", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce(F.col("found.verdict"), F.col("inherited"), F.lit("allow")).alias("verdict"))
