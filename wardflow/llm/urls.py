"""Judge URLs by a list of pattern rules without trying every rule on every URL.

A rule is indexed under one whole token of its text, the one that the fewest URLs
hold. The tokens of a URL fetch the rules listed under them, and only those
candidates run as regular expressions. Everything is joins and column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wardflow.operators.staging import Stager

ALLOW, BLOCK = "allow", "block"

#: Pages that add nothing to a text corpus: shops' and members' areas, search
#: results, tracking, and the usual trades of link spam.
PATTERNS = (
    ("casino", BLOCK), ("pills", BLOCK), ("bets", BLOCK), ("poker", BLOCK), ("viagra", BLOCK), ("/login", BLOCK), ("/signup", BLOCK),
    ("/cart/", BLOCK), ("/checkout/", BLOCK), ("/wp-admin/", BLOCK), ("/search?", BLOCK), ("?sessionid=", BLOCK), ("doubleclick.", BLOCK),
)


def make_rules(spark: SparkSession, sites, patterns=PATTERNS) -> DataFrame:
    """Rules (text, site, verdict) from pairs of a text and a verdict; see :func:`judge_urls`."""
    rows = [(text, True, verdict) for text, verdict in sites] + [(text, False, verdict) for text, verdict in patterns]
    return spark.createDataFrame(rows, "text string, site boolean, verdict string")


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #; empty if there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _address(url: Column) -> Column:
    """Everything behind the first ://, the host in small letters."""
    return F.concat(url_host(url), F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*(.*)", 1))


def _expression(text: Column, site: Column) -> Column:
    """The regular expression of a rule: ``*`` stands for any characters, all else for itself."""
    literal = F.regexp_replace(F.regexp_replace(text, r"([^\p{L}\p{N}*])", r"\\$1"), r"\*", ".*")
    return F.concat(F.when(site, r"(?s)\A(?:[^/]*\.)?").otherwise("(?s)"), literal)


def _tokens(text: Column) -> Column:
    """Distinct runs of letters and digits, and the empty token that all texts share."""
    return F.array_distinct(F.concat(F.array(F.lit("")), F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), F.lit(0))))


def _index(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """token, expression, site, text and verdict: each rule once, under its rarest token."""
    # A token counts if the rule fixes both of its ends; a site rule also fixes where its host begins.
    fixed = F.concat(F.when(F.col("site"), "/").otherwise("*"), F.col("text"), F.lit("*"))
    whole = F.regexp_extract_all(fixed, F.lit(r"(?<=[^\p{L}\p{N}*])[\p{L}\p{N}]+(?=[^\p{L}\p{N}*])"), F.lit(0))
    tokens = rules.select("*", F.explode(F.when(F.size(whole) > 0, whole).otherwise(F.array(F.lit("")))).alias("token"))
    counts = (addresses.select(F.explode(_tokens(F.col("address"))).alias("token"))
              .groupBy("token").agg(F.count(F.lit(1)).alias("urls")))
    rarest = F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token")).alias("token")
    return (tokens.join(counts, "token", "left").groupBy("text", "site", "verdict").agg(rarest)
            .withColumn("expression", _expression(F.col("text"), F.col("site"))))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Host, path and verdict of each row of ``pages`` (page_id, url).

    ``rules`` has columns text, site and verdict. A site rule such as
    ``example.org/en/`` fits its host and all subdomains, for paths that begin
    as it says; other rules fit wherever their text occurs behind the ``://``,
    with ``*`` for any characters. Of all rules that fit, site rules come first,
    then the longest one decides (on ties the last in code-point order); a URL
    without one is allowed. A null URL, or one without ``://``, has an empty host
    and path and is allowed. Repeated rows are judged each, other columns are
    ignored, and an empty table gives an empty result. Returns page_id, host,
    path, rule (the site rule or null), verdict and pattern (the other rule or
    null).
    """
    url = F.col("url")
    rows = pages.select("page_id", "url")
    # An address shared by many pages is judged once.
    addresses = rows.where(url.contains("://")).select(url.alias("judged"), _address(url).alias("address"))
    # Once written, the index has a known size: Spark broadcasts a small one and shuffles to a large one.
    index = Stager(pages.sparkSession)(_index(rules, addresses), "url-rules")
    candidates = addresses.distinct().select("*", F.explode(_tokens(F.col("address"))).alias("token")).join(index, "token")
    best = F.max(F.struct("site", F.length("text").alias("size"), "text", "verdict")).alias("best")
    judged = candidates.where(F.expr("address RLIKE expression")).groupBy("judged").agg(best)
    # Pages without a URL find nothing; dealt by their id, they don't meet in one task.
    key = F.coalesce(url, F.xxhash64("page_id").cast("string"))
    known = rows.withColumn("judged", key).join(judged, "judged", "left")
    return known.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), F.when(F.col("best.site"), F.col("best.text")).alias("rule"),
                        F.coalesce("best.verdict", F.lit(ALLOW)).alias("verdict"), F.when(~F.col("best.site"), F.col("best.text")).alias("pattern"))
