"""URL allow and block rules by host and path prefix, found with one sorted sweep."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabletext.llm.stored import ascii_lower, stored
from tabletext.sources.literals import literal_rows
from tabletext.sources.tables import table_path

# Host (with all its subdomains), start of the path, verdict.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
DEFAULT_VERDICT = "allow"

URL_VERDICTS_SQL = r"""
WITH rules(rhost, rpath, rverdict) AS (
  VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
         ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), p AS (
  SELECT page_id,
         translate(coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 1, 's'), ''),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 2, 's'), '') AS path
  FROM pages
), m AS (
  SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY length(rhost || rpath) DESC) AS r
  FROM p LEFT JOIN rules ON (host = rhost OR ends_with(host, '.' || rhost)) AND starts_with(path, rpath)
)
SELECT page_id, host, path, rhost || rpath AS rule, coalesce(rverdict, 'allow') AS verdict FROM m WHERE r = 1
"""

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def _key(labels: Column, path: Column) -> Column:
    """Reversed host, a byte that UTF-8 never holds, then the path: all that a
    rule covers on one host lies between its key and its key with 0xFF added."""
    return F.concat(F.encode(F.array_join(labels, "."), "UTF-8"), F.unhex(F.lit("FE")), F.encode(path, "UTF-8"))


def _rule_events(rules: DataFrame) -> DataFrame:
    """Where each rule opens and closes, with the rule on top of the stack from there on."""
    size = F.length(F.concat("host", "path"))
    rule = F.struct(size.alias("size"), F.length("host").alias("host_size"),
                    F.concat("host", "path").alias("rule"), "verdict")
    rules = (rules.select(ascii_lower(F.coalesce("host", F.lit(""))).alias("host"),
                          F.coalesce("path", F.lit("")).alias("path"), "verdict")
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
             .select("host", "path", rule.alias("top")))
    shorter = F.transform(F.sequence(F.lit(0), F.length("path") - 1), lambda i: F.substring("path", F.lit(1), i))
    inner = (rules.where(F.length("path") > 0)
             .select("host", F.col("path").alias("inner"), F.explode(shorter).alias("path")))
    outer = (inner.join(rules, ["host", "path"]).groupBy("host", F.col("inner").alias("path"))
             .agg(F.max("top").alias("enclosing")))
    key = _key(F.reverse(F.split("host", r"\.")), F.col("path"))
    opened = rules.select(key.alias("key"), F.struct(F.col("top").alias("rule")).alias("top"))
    closed = (rules.join(outer, ["host", "path"], "left")
              .select(F.concat(key, F.unhex(F.lit("FF"))).alias("key"),
                      F.struct(F.col("enclosing").alias("rule")).alias("top")))
    return opened.union(closed)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """The verdict of the longest rule that fits each url of ``pages`` (``page_id``, ``url``).

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    every subdomain when the url's path starts with the rule's. Of two
    verdicts for one host and path the greater text holds (block before
    allow). Both tables may be large: urls and rule borders are sorted
    together, cut into even ranges, and each range is swept once with the
    stack that the ranges before it left open.

    Returns ``page_id``, ``host`` (``A-Z`` lower-cased), ``path``, ``rule``
    (null when none fits) and ``verdict`` (then ``default``), one row per row
    of ``pages``. A null url, or one without ``://``, has an empty host and path.
    """
    pages = (pages.groupBy("page_id", "url").agg(F.count("*").alias("copies"))
             .select("page_id", "copies",
                     ascii_lower(F.coalesce(F.regexp_extract("url", _URL, 1), F.lit(""))).alias("host"),
                     F.coalesce(F.regexp_extract("url", _URL, 2), F.lit("")).alias("path"))
             .groupBy("page_id", "host", "path").agg(F.sum("copies").alias("copies")))
    # No rule reaches deeper than this many host labels, so no url needs more keys.
    deepest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    labels = F.reverse(F.split("host", r"\."))
    depths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(deepest)))
    urls = (pages.select("page_id", "host", "path", "copies", labels.alias("labels"), F.explode(depths).alias("depth"))
            .select(_key(F.slice("labels", F.lit(1), F.col("depth")), F.col("path")).alias("key"),
                    F.struct("page_id", "host", "path", "copies").alias("page")))
    rows = urls.unionByName(_rule_events(rules), allowMissingColumns=True)
    # Rule borders (no page) come first among equal keys.
    swept = stored(rows.repartitionByRange("key", "page").withColumn("part", F.spark_partition_id()), "url_sweep")
    left_open = (swept.where("top IS NOT NULL").groupBy("part").agg(F.max_by("top", "key").alias("top")))
    parts = swept.select("part").distinct().join(left_open, "part", "left")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("part", F.last("top", ignorenulls=True).over(before).alias("carried"))
    so_far = Window.partitionBy("part").orderBy("key", "page").rowsBetween(Window.unboundedPreceding, 0)
    found = (swept.withColumn("top", F.last("top", ignorenulls=True).over(so_far)).where("page IS NOT NULL")
             .join(carried, "part").select("page", F.coalesce("top", "carried").getField("rule").alias("rule")))
    best = found.groupBy("page").agg(F.max("rule").alias("best"))
    return (best.select("page", "best", F.explode(F.sequence(F.lit(1), F.col("page.copies"))))
            .select("page.page_id", "page.host", "page.path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def pages_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`judge_urls` of the ``pages`` table under :data:`RULES`."""
    rules = literal_rows(spark, RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(table_path(data_dir, "pages")), rules)
