"""URL block and allow rules, carried over to the aliases of a page, with DataFrame operations only.

Two addresses are aliases when one redirects to the other or names it as its canonical address.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcast.llm.components import connected_components
from revcast.llm.storage import stored

CANONICAL = r"""(?is)<link\s[^>]*?rel\s*=\s*["']?canonical\b[^>]*>"""
REFRESH = r"""(?is)<meta\s[^>]*?http-equiv\s*=\s*["']?refresh\b[^>]*>"""
BASE = r"""(?is)<base\s[^>]*>"""
HREF = r"""(?is)\shref\s*=\s*["']?([^"'\s>]+)"""
REFRESH_URL = r"""(?is)url\s*=\s*["']?([^"'\s>]+)"""


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: str | Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A to Z in lower case; else empty."""
    return F.coalesce(_lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: str | Column) -> Column:
    """What stands between the host and the next ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as ``struct(rule, verdict)``, else null.

    A rule is a host and the start of a path, like ``example.com/de/``; it holds for the host and its subdomains.
    """
    fitting = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        fitting = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def address_of(url: str | Column) -> Column:
    """The address that a server tells apart: host, path and query, without the scheme, fragment or a last ``/``."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.when(F.instr(url, "://") > 0, F.concat(host_of(url), F.regexp_replace(path_of(url), "/$", ""), query))


def _without_dots(path: Column) -> Column:
    """A path that starts with ``/``, with the steps ``.`` and ``..`` taken."""
    steps = F.split(F.regexp_replace(F.substr(path, F.lit(2)), r"(^|/)(\.\.?)$", "$1$2/"), "/")
    taken = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: (
        F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).when(step == ".", done).otherwise(F.concat(done, F.array(step)))
    ))
    return F.concat(F.lit("/"), F.array_join(taken, "/"))


def absolute_url(target: Column, base: Column) -> Column:
    """The url that a link to ``target`` leads to from ``base``."""
    path, rest = F.regexp_extract(target, r"(?s)^[^?#]*", 0), F.regexp_extract(target, r"(?s)[?#].*$", 0)
    site = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.concat(F.lit("/"), F.regexp_extract(path_of(base), r"(?s)^/(.*/)?", 1))
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(F.regexp_extract(base, r"^[^:]*:", 0), target))
        .when((target == "") | target.startswith("#"), base)
        .when(path == "", F.concat(site, path_of(base), rest))
        .otherwise(F.concat(site, _without_dots(F.when(path.startswith("/"), path).otherwise(F.concat(folder, path))), rest))
    )


def alias_links(pages: DataFrame) -> DataFrame:
    """Canonical and redirect links of ``url, html`` as urls ``a, b``."""
    marked = pages.where(F.lower("html").contains("canonical") | F.lower("html").contains("refresh"))
    base = absolute_url(F.regexp_extract(F.regexp_extract("html", BASE, 0), HREF, 1), F.col("url"))
    targets = marked.select("url", base.alias("base"), F.explode(F.array(
        F.regexp_extract(F.regexp_extract("html", CANONICAL, 0), HREF, 1),
        F.regexp_extract(F.regexp_extract("html", REFRESH, 0), REFRESH_URL, 1),
    )).alias("target"))
    return targets.where("target <> ''").select(F.col("url").alias("a"), absolute_url(F.col("target"), F.col("base")).alias("b"))


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], redirects: DataFrame | None = None, default: str = "allow",
    id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
) -> DataFrame:
    """Judge every page's url: ``page_id, host, path, rule, verdict, component``.

    ``rules`` pairs a host with the start of a path and ``allow`` or ``block``; a page's own longest rule decides.
    A page without a rule takes the decision of its aliases: ``allow`` if a rule allows any of them, else ``block``
    if a rule blocks any, else ``default``.  Aliases are joined by canonical links and refresh redirects in the
    pages and by ``redirects`` (``a, b`` urls) from a crawl, over any number of steps; they need no page of their own.  A null url, or one without
    ``://``, has an empty host and path, no rule and no aliases.  Repeated rows are judged alike.
    """
    parsed = pages.select(
        F.col(id_col).alias("page_id"), host_of(url_col).alias("host"), path_of(url_col).alias("path"), address_of(url_col).alias("address"),
    )
    links = alias_links(pages.select(F.col(url_col).alias("url"), F.col(html_col).alias("html")))
    if redirects is not None:
        links = links.unionByName(redirects.select("a", absolute_url(F.col("b"), F.col("a")).alias("b")))
    links = stored(links, "aliases")
    own = matching_rule(F.col("host"), F.col("path"), rules)
    judged = stored(parsed.select("page_id", "host", "path", "address", own["rule"].alias("rule"), own["verdict"].alias("own")), "urls")
    ends = links.select(F.explode(F.array("a", "b")).alias("url"))
    ends = ends.select(address_of("url").alias("address"), matching_rule(host_of("url"), path_of("url"), rules)["verdict"].alias("own"))
    ruled = judged.select("address", "own").unionByName(ends).where("own is not null and address is not null").distinct()
    groups = connected_components(links.select(address_of("a").alias("a"), address_of("b").alias("b")))
    of_group = F.coalesce("component", "address").alias("component")
    judged = judged.join(groups, F.col("address") == F.col("node"), "left").withColumn("component", of_group)
    shared = ruled.join(groups, F.col("address") == F.col("node"), "left").groupBy(of_group).agg(F.min("own").alias("shared"))
    judged = judged.join(shared.withColumnRenamed("component", "of"), F.col("component") == F.col("of"), "left")
    verdict = F.coalesce("own", "shared", F.lit(default)).alias("verdict")
    return judged.select("page_id", "host", "path", "rule", verdict, "component")
