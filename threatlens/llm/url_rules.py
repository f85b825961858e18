"""URL filtering by listed rules and by association rules mined from labelled URLs.

Everything here is built from DataFrame and SQL functions and Spark's own FP-growth.

A listed rule names a host and a path prefix. It fits the host and its subdomains; of
the rules that fit, the longest decides. URLs that no listed rule fits are judged by
mined rules: token combinations whose labelled URLs were mostly bad.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.llm.frames import without

BAD = "label:bad"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """`verdict` for the URLs of `host` and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, with A-Z in lower
    case; empty for null and for URLs without `://`."""
    return F.coalesce(F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to `?` or `#`; empty for null and without `://`."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def listed_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda rule: (len(rule.text), rule.text)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(url: Column) -> Column:
    """The distinct tokens of a URL: labels of its host, words of its path, names of its
    query's parameters. Numbers and single characters tell nothing and are left out."""
    def pieces(text: Column, split: str, kind: str) -> Column:
        return F.transform(F.filter(F.split(text, split), lambda t: t.rlike("^(?=.*[a-z]).{2,}$")),
                           lambda t: F.concat(F.lit(kind), t))

    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    names = F.regexp_replace(F.lower(query), "=[^&]*", "")
    return F.array_distinct(F.concat(pieces(host_of(url), r"\.", "host:"),
                                     pieces(F.lower(path_of(url)), "[^a-z0-9]+", "path:"),
                                     pieces(names, "&", "query:")))


def mine_rules(labelled: DataFrame, min_pages: int = 50, min_confidence: float = 0.5) -> DataFrame:
    """Rules (rule_id, tokens, confidence, support) that tell bad URLs, from rows (url, bad).

    At least `min_pages` bad rows hold a rule's tokens, however large the table, and
    `min_confidence` of all rows that hold them are bad. A rule is dropped if a part of it is at
    least as confident. Rows with a null in either column are left out; without any row there
    are no rules.
    """
    tokens = url_tokens(F.col("url"))
    baskets = (labelled.where("url is not null and bad is not null")
               .select(F.when(F.col("bad"), F.array_append(tokens, F.lit(BAD))).otherwise(tokens).alias("items")))
    support = min_pages / max(min_pages, baskets.count())
    model = FPGrowth(itemsCol="items", minSupport=support * (1 - 1e-9), minConfidence=min_confidence).fit(baskets)
    rules = (model.associationRules.where(F.element_at("consequent", 1) == BAD)
             .select(F.array_sort("antecedent").alias("tokens"), "confidence", "support"))
    parts = rules.select("tokens", "confidence", F.explode(_parts(F.col("tokens"))).alias("part"))
    known = rules.select(F.col("tokens").alias("part"), F.col("confidence").alias("part_confidence"))
    needless = parts.join(known, "part").where("part_confidence >= confidence").select("tokens").distinct()
    return (rules.join(needless, "tokens", "left_anti")
            .withColumn("rule_id", F.xxhash64("tokens")).select("rule_id", "tokens", "confidence", "support"))


def _parts(tokens: Column) -> Column:
    """The real, non-empty subsets of the tokens of a rule."""
    def chosen(mask: Column) -> Column:
        return F.filter(tokens, lambda token, at: F.floor(mask / F.pow(F.lit(2), at)) % 2 == 1)

    whole = F.pow(F.lit(2), F.size(tokens)).cast("long") - 1
    return F.transform(F.filter(F.sequence(F.lit(1).cast("long"), whole), lambda mask: mask < whole), chosen)


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct URLs (column `url`) that a mined rule fits, with the best confidence.

    The rules are an inverted index: each is filed under one of its tokens, the one that
    the fewest rules hold, so a URL meets only the rules that one of its tokens leads to.
    """
    postings = rules.select("tokens", "confidence", F.explode("tokens").alias("token"))
    spread = postings.groupBy("token").agg(F.count("*").alias("held"))
    index = (postings.join(spread, "token").groupBy("tokens", "confidence")
             .agg(F.min_by("token", F.struct("held", "token")).alias("token")))
    held = (urls.select("url").where("url is not null").distinct()
            .withColumn("held", url_tokens(F.col("url"))))
    return (held.withColumn("token", F.explode("held")).join(index, "token")
            .where(F.size(F.array_except("tokens", "held")) == 0)
            .groupBy("url").agg(F.max("confidence").alias("confidence")))


def judge_urls(pages: DataFrame, listed: list[UrlRule], mined: DataFrame) -> DataFrame:
    """`pages` with host, path, rule, verdict and confidence.

    `rule` is the text of the listed rule that decided, else null; the verdict is then
    `block` if a mined rule fits, else `allow`. A null URL, and one without `://`, has
    an empty host and path. Repeated rows are kept. Input columns with the names of
    result columns are replaced.
    """
    base = without(pages, ["host", "path", "rule", "verdict", "confidence"])
    parts = (base.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
             .withColumn("_listed", listed_rule(F.col("host"), F.col("path"), listed)))
    bad = match_rules(pages, mined).select(F.col("url").alias("_url"), "confidence")
    return (parts.join(bad, parts["url"] == bad["_url"], "left")
            .withColumn("rule", F.col("_listed.rule"))
            .withColumn("verdict", F.coalesce("_listed.verdict", F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")))
            .drop("_listed", "_url"))
