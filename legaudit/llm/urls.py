"""Which urls to crawl: given rules for hosts and paths, and rules mined from labelled urls.

FP-growth finds combinations of url words that mostly occur in unwanted urls. Of these
rules only those with enough support and confidence stay, and of them only the shortest:
a rule says nothing new if a part of its words is a rule already. Rules are looked up in an
inverted index under their rarest word, so a url meets only rules that share such a word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legaudit.llm.line_dedup import ascii_lower

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UNWANTED = "= unwanted"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")))


def path_of(url: Column) -> Column:
    """The path up to a query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def words_of(url: Column) -> Column:
    """The distinct words of a url's host and path, marked by where they stand."""
    def marked(part: Column, mark: str) -> Column:
        words = F.filter(F.split(ascii_lower(part), r"[^\p{L}\p{N}-]+"), lambda w: w != "")
        return F.transform(words, lambda w: F.concat(F.lit(mark), w))
    return F.array_distinct(F.concat(marked(host_of(url), "host "), marked(path_of(url), "path ")))


def mine_rules(labelled: DataFrame, url_col: str = "url", unwanted_col: str = "unwanted",
               min_support: float = 0.002, min_confidence: float = 0.9) -> DataFrame:
    """``words``, ``rarest`` and ``confidence`` of the rules that tell unwanted urls.

    ``min_support`` is the least share of labelled urls that a rule's words occur in
    together with the label. Rows with a null url or label are not used.
    """
    rows = labelled.where(F.col(url_col).isNotNull() & F.col(unwanted_col).isNotNull())
    label = F.when(F.col(unwanted_col).cast("boolean"), F.array(F.lit(_UNWANTED))).otherwise(
        F.array().cast("array<string>"))
    baskets = rows.select(F.concat(words_of(F.col(url_col)), label).alias("items"))
    model = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    mined = (model.associationRules.where(F.col("consequent")[0] == _UNWANTED)
             .select(F.array_sort("antecedent").alias("words"), "confidence"))
    counts = (model.freqItemsets.where(F.size("items") == 1)
              .select(F.col("items")[0].alias("word"), "freq"))
    rarest = (mined.select("words", "confidence", F.explode("words").alias("word")).join(counts, "word")
              .groupBy("words", "confidence").agg(F.min(F.struct("freq", "word")).alias("least"))
              .select("words", "confidence", F.col("least.word").alias("rarest")))
    shorter = rarest.select(F.col("words").alias("part"), F.col("rarest").alias("word"))
    longer = (rarest.select("words", F.explode("words").alias("word")).join(shorter, "word")
              .where((F.size("part") < F.size("words")) & (F.size(F.array_except("part", "words")) == 0))
              .select("words").distinct())
    return rarest.join(longer, "words", "left_anti")


def _rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null if none fits."""
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        site, slash, start = text.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def judge(pages: DataFrame, mined: DataFrame, rules: Sequence[tuple[str, str]] = (),
          url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    ``rules`` pairs a host and path start, such as ``example.com/en/``, with a verdict. A
    rule holds for the host and its subdomains, and the longest that fits wins. Urls
    without one are blocked if they have all words of a rule in ``mined``. Null urls and
    texts that are no urls have an empty host and path and are allowed. Columns of
    ``pages`` by the names of the new ones are replaced.
    """
    words = pages.select(F.col(url_col).alias("_url")).where("_url is not null").distinct()
    words = words.select("_url", words_of(F.col("_url")).alias("_words"))
    met = (words.select("_url", "_words", F.explode("_words").alias("rarest"))
           .join(mined.select("rarest", "words"), "rarest")
           .where(F.size(F.array_except("words", "_words")) == 0).select("_url").distinct())
    out = pages.join(met.withColumn("_met", F.lit(True)), pages[url_col] == met["_url"], "left")
    host, path = host_of(pages[url_col]), path_of(pages[url_col])
    out = out.withColumns({"host": host, "path": path})
    rule, verdict = _rule(F.col("host"), F.col("path"), rules)
    by_words = F.when(F.col("_met"), "block").otherwise("allow")
    return out.withColumns({"rule": rule, "verdict": F.coalesce(verdict, by_words)}).drop("_url", "_met")
