"""Allow or block web pages by address rules, and carry the decisions over to aliases of an address.

Pages whose addresses redirect to each other, or that name each other as canonical, form one
component.  A page that no rule fits follows the rules that fit other addresses of its component, in the crawl or not.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, functions as F

from goldleaf.llm.components import connected_components
from goldleaf.llm.storage import cut

#: Query parameters that only say where a visitor came from.
TRACKING = "(?:utm_[a-z]+|ref|gclid|fbclid)"

_PARTS = "(?s)^.*?://([^/?#]*)([^?#]*)([^#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def address_key(url: Column) -> Column:
    """A hash that stays the same when an address is written in another usual way.

    It ignores the scheme, a leading ``www.`` or ``m.``, a closing slash, ``.html``, the fragment and tracking parameters.
    """
    query = F.regexp_replace(F.coalesce(F.regexp_extract(url, _PARTS, 3), F.lit("")), f"(?<=[?&]){TRACKING}=[^&]*&?", "")
    key = F.xxhash64(F.regexp_replace(host_of(url), "^(?:www|m)\\.", ""),
                     F.regexp_replace(path_of(url), "(?:/|/?index\\.html?|\\.html?)$", ""),
                     F.regexp_replace(query, "[?&]+$", ""))
    return F.when(F.coalesce(F.contains(url, F.lit("://")), F.lit(False)), key)


def _plain_path(path: Column) -> Column:
    """A path without the steps ``.`` and ``..``."""
    def step(done: Column, name: Column) -> Column:
        up = F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
        return F.when(name == "..", up).when(name == ".", done).otherwise(F.concat(done, F.array(name)))
    return F.array_join(F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), step), "/")


def _links(pages: DataFrame) -> DataFrame:
    """The addresses (``target``) that pages (``url``) redirect to or call canonical."""
    tags = {"(?i)<link\\b[^>]*\\brel\\s*=\\s*[\"']?canonical\\b[^>]*>": "(?i)\\bhref\\s*=\\s*[\"']?([^\"'\\s>]+)",
            "(?i)<meta\\b[^>]*\\bhttp-equiv\\s*=\\s*[\"']?refresh\\b[^>]*>": "(?i)\\burl\\s*=\\s*[\"']?([^\"'\\s>;]+)"}
    targets = F.array(*[F.regexp_extract(F.regexp_extract("html", tag, 0), value, 1) for tag, value in tags.items()])
    link = F.replace(F.col("target"), F.lit("&amp;"), F.lit("&"))
    site, path = F.concat(F.lit("http://"), host_of(F.col("url"))), path_of(F.col("url"))
    file, rest = F.regexp_extract(link, "^[^?#]*", 0), F.regexp_extract(link, "(?s)^[^?#]*(.*)", 1)
    folder = F.concat(F.lit("/"), F.regexp_extract(path, "(?s)^/(.*/)?", 1))
    place = F.when(file == "", path).when(file.startswith("/"), file).otherwise(F.concat(folder, file))
    whole = (F.when(link.startswith("//"), F.concat(F.lit("http:"), link))
             .when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
             .when(F.contains("url", F.lit("://")), F.concat(site, _plain_path(place), rest)))
    return pages.select("url", F.explode(targets).alias("target")).where("target <> ''").select("url", whole.alias("target"))


def judged(pages: DataFrame, rules: Iterable[tuple[str, str, str]], redirects: DataFrame | None = None) -> DataFrame:
    """Decide for every page of ``pages`` (``page_id``, ``url``, ``html``) whether to allow it.

    ``rules`` are triples of ``allow`` or ``block``, a host and the beginning of a path.  A rule fits its host and
    all subdomains; of several the longest wins.  ``redirects`` may add known redirects (``url``, ``target``) to
    those in the pages.  Returns per row ``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.
    Without a rule of its own a page is allowed if a rule allows any address of its component, else
    blocked if one blocks any, else allowed.  A null address or one without ``://`` has no host and no aliases;
    a null html has no links.
    """
    spark = pages.sparkSession
    known = spark.createDataFrame(
        [(len(host + path), host + path, verdict, host, path) for verdict, host, path in rules],
        "length int, rule string, verdict string, rule_host string, rule_path string")
    links = _links(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    links = cut(links)
    # Rules also fit addresses that only links name.
    ends = links.select(F.explode(F.array("url", "target")).alias("url")).distinct()
    addresses = pages.select("page_id", "url", F.lit(True).alias("listed")).union(ends.select(F.lit(None), "url", F.lit(False)))
    seen = cut(addresses.select("page_id", "listed", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                                address_key(F.col("url")).alias("node")))
    labels = F.split("host", "\\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    by_host = (seen.select("host").distinct().withColumn("rule_host", F.explode(above)).join(known, "rule_host")
               .groupBy("host").agg(F.collect_set(F.struct("length", "rule", "verdict", "rule_path")).alias("rules")))
    fits = F.filter("rules", lambda rule: F.col("path").startswith(rule["rule_path"]))
    ruled = seen.join(by_host, "host", "left").withColumn("best", F.array_max(fits)).drop("rules")

    edges = links.select(address_key(F.col("url")).alias("a"), address_key(F.col("target")).alias("b"))
    ruled = (ruled.join(connected_components(edges), "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    decided = (ruled.where("best is not null and component is not null").groupBy("component")
               .agg(F.min("best.verdict").alias("inherited")))  # "allow" comes before "block"
    return ruled.where("listed").join(decided, "component", "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", "inherited", F.lit("allow")).alias("verdict"))
