"""URL filtering by pattern rules that are indexed by their rarest literal token.

A rule can only match an address that holds all of its literal tokens.  Each rule is filed under the one
that occurs in the fewest addresses; an address fetches the rules filed under its own tokens, and only
those run their regular expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepframe.llm.common import small_side

#: (verdict, host and path): fits the host, its subdomains and every path that starts with the path.
SITE_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
              ("allow", "com/fr/"), ("block", "com/de/"))
#: (verdict, pattern, literal tokens of the pattern): they decide where no site rule fits.
PATTERN_RULES = (("block", r"(^|[.-])cheap-pills\.", ("cheap", "pills")), ("block", r"(^|[.-])spam-farm\.", ("spam", "farm")),
                 ("block", r"(^|[./-])casino[./-]", ("casino",)))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BREAKS = "[^A-Za-z0-9]+"


def site_rule(verdict: str, site: str) -> tuple:
    """Rule row of a host and path.  The last token is left out: in an address it may go on."""
    host, path = site.split("/", 1)
    pattern = rf"^([^/]*\.)?{re.escape(host)}/{re.escape(path)}"
    return site, verdict, pattern, [t for t in re.split(BREAKS, site)[:-1] if t], len(site)


def judge_urls(pages: DataFrame, sites: Sequence[tuple] = SITE_RULES, patterns: Sequence[tuple] = PATTERN_RULES) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict.

    The longest fitting site rule decides and is named in ``rule``.  Without one, ``rule`` is null and the
    pattern rules decide: ``block`` if one of them matches a blocked address, else ``allow``.  Null urls and
    urls without ``://`` have an empty host and path.  Repeated rows stay; no rows give no rows.
    """
    spark = pages.sparkSession
    url = F.coalesce(F.col("url"), F.lit(""))
    parted = pages.select("page_id", F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), UPPER, LOWER).alias("host"),
                          F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1).alias("path"))
    rows = [site_rule(*s) for s in sites] + [(None, v, p, list(t), 0) for v, p, t in patterns]
    rules = spark.createDataFrame(list(enumerate(rows)), "id int, r struct<rule string, verdict string, pattern string, "
                                  "tokens array<string>, length int>").select("id", "r.*")
    addresses = parted.select("host", "path", F.explode(F.array_distinct(F.concat(
        F.split(F.concat("host", "path"), BREAKS), F.array(F.lit(""))))).alias("token"))
    # A rule without literal tokens is filed under the empty token, which every address has.
    filed = rules.select("id", F.explode(F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(F.array(F.lit("")))).alias("token"))
    used = small_side(filed.select("token").distinct(), len(rows))
    counts = addresses.join(used, "token", "left_semi").groupBy("token").count()
    rarest = Window.partitionBy("id").orderBy(F.coalesce("count", F.lit(0)), "token")
    index = (filed.join(counts, "token", "left").withColumn("place", F.row_number().over(rarest)).where("place = 1")
             .join(rules, "id").select("token", "rule", "verdict", "pattern", "length"))
    hits = (addresses.join(small_side(index, len(rows)), "token")
            .where(F.expr("concat(host, path) RLIKE pattern"))
            .groupBy("host", "path").agg(F.max(F.struct("length", F.expr("verdict = 'block'"), "rule", "verdict")).alias("best")))
    return (parted.join(hits, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce(F.col("best.verdict"), F.lit("allow")).alias("verdict")))
