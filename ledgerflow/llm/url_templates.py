"""URL filter: expert rules first, then a learned tree of path templates.

Each host has a tree of path segments.  Digits within a segment are written as
``#``.  Below one node, segments without labelled pages become ``?``; segments
whose labelled pages have much the same share of bad ones as the node become
``~``.  If a node has many segments, the others are grouped by that share in
tenths, ``*0`` to ``*10``; else they keep their names.  What remains is a
template such as ``example.net/~/#``.  A template is rejected when the smoothed
share of bad pages among its labelled ones is high.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import ascii_lower, lookup, stored


@dataclass(frozen=True)
class Rule:
    """``verdict`` for all pages of ``host`` and its subdomains whose path begins with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty for a null url or one without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(F.col(url), r"^(?s:.*?)://([^/?#]*)([^?#]*)", i), F.lit(""))
    return pages.select("*", ascii_lower(part(1)).alias("host"), part(2).alias("path"))


def rule_column(rules: tuple[Rule, ...], value) -> Column:
    """``value(rule)`` of the longest rule that fits; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.verdict)):
        found = F.when(rule.fits(F.col("host"), F.col("path")), F.lit(value(rule))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, key: str, url: str = "url", rules: tuple[Rule, ...] = RULES, depth: int = 3,
               most_children: int = 20, least_purity: float = 0.9) -> DataFrame:
    """``key``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` for every row of ``pages``.

    Pages that a rule judges are the labelled ones from which templates learn.
    ``depth`` segments are told apart, the rest of a path is ``**``.  A node
    with more than ``most_children`` different segments keeps none of their names.  A
    template is blocked when ``(bad + 1) / (labelled + 2)`` reaches
    ``least_purity``, so a template without labelled pages is allowed.

    Null and malformed urls have an empty host and path and share one template.
    Repeated rows are judged alike, each in a row of its own.  No rows in, no
    rows out.  Other columns are not read.
    """
    rows = with_host_and_path(pages.select(F.col(key), F.col(url).alias("url")), "url").select(
        key, "host", "path", rule_column(rules, lambda r: r.host + r.path).alias("rule"),
        rule_column(rules, lambda r: r.verdict).alias("ruled"))
    shaped = rows.withColumn("shape", F.concat("host", F.regexp_replace("path", "[0-9]+", "#")))
    shapes = stored(shaped.groupBy("shape").agg(
        F.count(F.lit(1)).alias("n"), F.count("ruled").alias("labelled"),
        F.count_if(F.col("ruled") == "block").alias("bad")), "url-shapes")
    tree = shapes.select("*", F.substring_index("shape", "/", 1).alias("template"),
                         F.split("shape", "/").alias("segments"))
    for level in range(1, depth + 1):
        tree = _grow(tree.withColumn("segment", F.get("segments", F.lit(level))), most_children)
    template = F.when(F.size("segments") > depth + 1, F.concat("template", F.lit("/**"))).otherwise(F.col("template"))
    tree = stored(tree.select("shape", "n", "labelled", "bad", template.alias("template")), "url-tree")
    purity = (F.sum("bad") + 1) / (F.sum("labelled") + 2)
    learned = tree.groupBy("template").agg(
        F.count(F.lit(1)).alias("shapes"),
        F.when(purity >= least_purity, "block").otherwise("allow").alias("learned"))
    judged = lookup(tree.select("shape", "n", "template"), learned, "template", "shapes")
    return lookup(shaped, stored(judged, "url-verdicts"), "shape", "n").select(
        key, "host", "path", "rule", F.coalesce("ruled", "learned").alias("verdict"), "template")


def _grow(tree: DataFrame, most_children: int) -> DataFrame:
    """Add one generalised segment to each template that has a segment at this level."""
    tree = stored(tree.withColumn("child", F.concat_ws("/", "template", "segment")), "url-level")
    children = stored(tree.where("segment is not null").groupBy("child").agg(
        F.first("template").alias("template"), F.first("segment").alias("segment"), F.count(F.lit(1)).alias("shapes"),
        F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")), "url-children")
    family = children.groupBy("template").agg(
        F.count(F.lit(1)).alias("children"), (F.sum("bad") / F.nullif(F.sum("labelled"), F.lit(0))).alias("usual"))
    own = F.col("bad") / F.nullif(F.col("labelled"), F.lit(0))
    error = F.sqrt(F.col("usual") * (1 - F.col("usual")) / F.nullif(F.col("labelled"), F.lit(0)))
    tenths = F.round(10 * own).cast("int").cast("string")
    token = (F.when(F.col("labelled") == 0, "?").when(F.abs(own - F.col("usual")) <= 2 * error, "~")
             .when(F.col("children") > most_children, F.concat(F.lit("*"), tenths)).otherwise(F.col("segment")))
    named = lookup(children, family.withColumn("weight", F.col("children")), "template", "weight").select(
        "child", "shapes", F.concat_ws("/", "template", token).alias("grown"))
    with_segment = lookup(tree.where("segment is not null"), stored(named, "url-names"), "child", "shapes")
    ended = tree.where("segment is null").withColumn("grown", F.col("template"))
    keep = ["shape", "n", "labelled", "bad", F.col("grown").alias("template"), "segments"]
    return with_segment.select(keep).unionByName(ended.select(keep))
