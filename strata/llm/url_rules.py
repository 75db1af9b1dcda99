"""URL filtering by given rules, and by association rules learned from their verdicts.

Given rules name a host (with all its subdomains) and the start of a path; the
longest that fits decides.  For URLs that none fits, frequent-pattern mining
looks for combinations of host and path tokens that almost always go with a
block among the URLs that the given rules decided.

Combinations need enough support and confidence, and are dropped if a smaller one says
the same.  They may hold any number of tokens, so all tokens of a URL are mined.  What keeps the search
short is that it only follows combinations that can still become such a rule, see
:func:`mine_block_rules`.  Each rule is filed under its rarest token, so a URL is only
compared with rules that share that token with it.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import stored, table
from strata.operators.joins import lookup_join

# Verdict, host and path start.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.9
MIN_URLS = 20
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z) and path; both empty without ``://``."""
    text = F.coalesce(url.cast("string"), F.lit(""))
    return F.translate(F.regexp_extract(text, _URL, 1), _UPPER, _UPPER.lower()), F.regexp_extract(text, _URL, 2)


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct host labels and path words; numbers count as one token."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    words = F.transform(F.split(F.regexp_replace(path, r"\d+", "0"), r"[/._-]+"), lambda x: F.concat(F.lit("path:"), x))
    return F.array_distinct(F.filter(F.concat(labels, words), lambda x: ~x.isin("host:", "path:")))


def given_verdict(host: Column, path: Column, rules=RULES) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits; NULL if none does."""
    fitting = [F.when(F.endswith(F.concat(F.lit("."), host), F.lit("." + rule_host)) & F.startswith(path, F.lit(start)),
                      F.struct(F.lit(rule_host + start).alias("rule"), F.lit(verdict).alias("verdict")))
               for verdict, rule_host, start in sorted(rules, key=lambda r: -len(r[1] + r[2]))]
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule: string, verdict: string>")


def frequent_tokens(judged: DataFrame, least: int) -> DataFrame:
    """Tokens in at least ``least`` URLs, and the ``item`` that stands for all tokens found in just the same URLs."""
    alike = Window.partitionBy("urls", "blocked", "rows")
    return (judged.select("row", "blocked", F.explode("tokens").alias("token")).groupBy("token")
            .agg(F.count("*").alias("urls"), F.sum("blocked").alias("blocked"), F.bit_xor(F.xxhash64("row")).alias("rows"))
            .where(F.col("urls") >= least)
            .select(F.col("token").alias("_token"), F.min("token").over(alike).alias("item"), "urls", "blocked"))


def with_items(urls: DataFrame, frequent: DataFrame) -> DataFrame:
    """``row`` and its ``items`` in order: ``item`` and the URL's own ``token``."""
    each = lookup_join(urls.select("row", F.explode("tokens").alias("token")), frequent.select("_token", "item"), "token", "_token", how="inner")
    return (each.groupBy("row", "item").agg(F.min("token").alias("token"))
            .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("item", "token"))).alias("items")))


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls`` (with ``items``) once for each rule they fit, found through the rules' anchors; ``learned`` holds the URL's own tokens."""
    own = F.transform("rule_items", lambda item: F.filter("items", lambda x: x["item"] == item)[0]["token"])
    return (lookup_join(urls.withColumn("item", F.explode("items.item")), rules, "item", "anchor", how="inner")
            .where(F.size(F.array_except("rule_items", "items.item")) == 0).withColumn("learned", F.array_sort(own)))


def one_longer(parts: DataFrame) -> DataFrame:
    """Each combination with each later item of the same URLs; ``rest`` holds the items after that."""
    return (parts.select("*", F.posexplode("rest").alias("at", "item"))
            .select(F.concat("rule_items", F.array("item")).alias("rule_items"),
                    F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"), "urls", "blocked"))


def excluding_more(counted: DataFrame, smaller: DataFrame) -> DataFrame:
    """Combinations all of whose parts, one item shorter, are in ``smaller`` and fit more allowed URLs than they do."""
    parts = F.transform("rule_items", lambda item: F.array_remove("rule_items", item))
    known = smaller.select(F.col("rule_items").alias("part"), (F.col("urls") - F.col("blocked")).alias("part_allowed"))
    return (counted.withColumn("part", F.explode(parts)).join(known, "part").where("part_allowed > urls - blocked")
            .groupBy("rule_items", "urls", "blocked").agg(F.count("*").alias("parts"))
            .where(F.col("parts") == F.size("rule_items")).drop("parts"))


def mine_block_rules(judged: DataFrame, frequent: DataFrame, least: int, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Smallest combinations that go with a block: ``rule_items``, ``confidence`` and ``anchor``, the item they are filed under.

    ``judged`` has ``row``, ``tokens`` and ``blocked`` (0 or 1).  Combinations grow by one item a
    round, each within the URLs that it fits.  Three kinds are not followed, as nothing that contains them can
    be a smallest rule: rules themselves, combinations with too few blocked URLs, and those with an item
    that excludes no allowed URL.  Without such an item a rule would be as good.  Unrelated words that
    many URLs mix freely can still form very many combinations; all are looked at.
    """
    is_rule = (F.col("urls") >= least) & (F.col("blocked") / F.col("urls") >= min_confidence)
    can_grow = ~is_rule & (F.col("blocked") / F.lit(least) >= min_confidence)
    totals = "sum(urls) as urls", "sum(blocked) as blocked"
    allowed = judged.where("blocked = 0").count()
    single = frequent.select(F.array("item").alias("rule_items"), "urls", "blocked").distinct()
    rules, growing = [single.where(is_rule)], single.where(can_grow & (F.col("urls") - F.col("blocked") < allowed))
    items = with_items(judged, frequent.where(can_grow & (F.col("urls") - F.col("blocked") < allowed)))
    # URLs with the same items count as one from here on.
    parts = (items.join(judged.select("row", "blocked"), "row").groupBy(F.col("items.item").alias("rest"))
             .agg(F.count("*").alias("urls"), F.sum("blocked").alias("blocked")))
    parts = stored(one_longer(parts.withColumn("rule_items", F.array().cast("array<string>"))), "url-items")
    while not growing.isEmpty():
        longer = one_longer(parts)
        counted = longer.groupBy("rule_items").agg(*map(F.expr, totals)).where(F.col("blocked") / F.lit(least) >= min_confidence)
        counted = stored(excluding_more(counted, growing), "url-combinations")
        rules.append(counted.where(is_rule))
        growing = counted.where(can_grow)
        followed = lookup_join(longer, growing.select(F.col("rule_items").alias("_followed")), "rule_items", "_followed", how="left_semi")
        parts = stored(followed.groupBy("rule_items", "rest").agg(*map(F.expr, totals)), "url-items")
    found = reduce(DataFrame.unionByName, rules).select("rule_items", (F.col("blocked") / F.col("urls")).alias("confidence"))
    # The rarest item keeps the lists of rules to look through short.
    return stored(found.withColumn("item", F.explode("rule_items")).join(frequent.select("item", "urls").distinct(), "item")
                  .groupBy("rule_items", "confidence").agg(F.min(F.struct("urls", "item"))["item"].alias("anchor")), "url-rules")


def judge_urls(pages: DataFrame, rules=RULES, id_column: str = "page_id", url_column: str = "url",
               min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE, min_urls: int = MIN_URLS) -> DataFrame:
    """Verdict for every row: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``learned``.

    ``rule`` is the given rule that decided, else NULL; ``learned`` is the token combination
    that blocked the URL, else NULL.  URLs that nothing blocks are allowed; a NULL URL
    has an empty host and path.  Repeated rows are judged each; other columns are ignored.
    """
    host, path = url_parts(F.col(url_column))
    urls = (pages.select(F.col(id_column).alias("page_id"), host.alias("host"), path.alias("path"))
            .select("*", url_tokens(F.col("host"), F.col("path")).alias("tokens"),
                    given_verdict(F.col("host"), F.col("path"), rules).alias("given"),
                    F.monotonically_increasing_id().alias("row"))
            .select("page_id", "host", "path", "tokens", "given.*", "row"))
    urls = stored(urls, "urls")
    judged = urls.where("verdict is not null").select("row", "tokens", (F.col("verdict") == "block").cast("int").alias("blocked"))
    least = max(min_urls, ceil(min_support * judged.count()))
    frequent = stored(frequent_tokens(judged, least), "url-tokens")
    mined = mine_block_rules(judged, frequent, least, min_confidence)
    blocked = (matching_rules(with_items(urls.where("verdict is null"), frequent), mined)
               .groupBy("row").agg(F.max(F.struct("confidence", "learned"))["learned"].alias("learned")))
    return (urls.join(blocked, "row", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("verdict", F.when(F.col("learned").isNotNull(), "block"), F.lit("allow")).alias("verdict"), "learned"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for the URL of every page."""
    return judge_urls(table(spark, folder, "pages"))
