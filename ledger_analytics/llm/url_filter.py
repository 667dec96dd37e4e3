"""Allow or block URLs by host and path rules and, where none fits, by a classifier.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledger_analytics.llm.common import lower_ascii

GRAM_LENGTHS = (3, 4, 5)
FEATURES = 1 << 15

# Invented hosts that stand for kinds of sites to block and to allow.
BLOCKED_HOSTS = """
casino-win casino-royal best-casino live-casino online-casino poker-bonus slots-jackpot free-slots free-bets sure-bets
bets-today sports-betting adult-x adult-video adult-cams xxx-tube sexy-cams porn-hub-free nude-pics cheap-pills
pills-online viagra-shop cialis-cheap diet-pills spam-farm link-farm seo-spam spam-blog content-farm ads-track
ad-server ads-click click-track tracker-ads track-pixel popup-ads free-iphone win-prize lottery-winner payday-loans
fast-loans crypto-doubler free-crypto warez-crack crack-keygen torrent-movies malware-drop phish-login fake-bank replica-watches
""".split()
ALLOWED_HOSTS = """
news gazette herald tribune library museum university college school science nature history physics weather health
hospital cooking recipes garden travel maps railway airport city council parliament court police sports football
chess music theatre cinema books poetry review journal archive encyclopedia dictionary forum community support docs
developer software kernel database python research institute foundation energy market finance economy farming forest
river mountain ocean island village house kitchen family children teacher student writer painter theory method
tonight another whether thinking standing reading interest western northern eastern therapy thread throne thunder
""".split()
EXAMPLE_PREFIXES = ("https://", "https://www.", "http://blog.", "https://m.")
EXAMPLE_ENDINGS = (".example.com/en/12", ".example.net/fr/845?page=2", ".example.org/de/77.html", ".example.com/es/301/",
                   ".example.net/en/5#top", ".example.org/")


def example_urls(spark: SparkSession) -> DataFrame:
    """(url, label): the example hosts with every prefix and ending; label 1 is to block."""
    def each(values):
        return F.explode(F.array(*map(F.lit, values)))

    hosts = spark.range(1).select(each(BLOCKED_HOSTS).alias("host"), F.lit(1.0).alias("label")).unionByName(
        spark.range(1).select(each(ALLOWED_HOSTS).alias("host"), F.lit(0.0).alias("label")))
    return hosts.select("*", each(EXAMPLE_PREFIXES).alias("prefix")).select("*", each(EXAMPLE_ENDINGS).alias("ending")) \
        .select(F.concat("prefix", "host", "ending").alias("url"), "label")


def host_of(url: Column) -> Column:
    """Between the first :// and the next /, ? or #, in lower case; empty without ://."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def grams(text: Column, mark: str) -> Column:
    """All character n-grams of a text with its ends marked."""
    marked = F.concat(F.lit(mark), text, F.lit(mark))

    def of_length(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(marked) - (n - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.substring(marked, i, F.lit(n)))

    return F.concat(*map(of_length, GRAM_LENGTHS))


def featured(urls: DataFrame) -> DataFrame:
    """``urls`` with the n-grams of its ``host`` and ``path`` columns."""
    return urls.withColumn("grams", F.concat(grams(F.col("host"), "^"), grams(F.col("path"), "|")))


def train_url_classifier(labelled: DataFrame, iterations: int = 50) -> PipelineModel:
    """Fit the classifier to (url, label) rows; label 1 is to block, null labels are ignored."""
    rows = featured(labelled.where("label is not null").select(
        F.col("label").cast("double").alias("label"), host_of(F.col("url")).alias("host"),
        path_of(F.col("url")).alias("path")))
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")
    model = LogisticRegression(maxIter=iterations, regParam=0.01, standardization=False).fit(hashing.transform(rows))
    return PipelineModel([hashing, model])


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null.

    A rule is a host and the start of a path, such as ``example.org/es/``, and
    covers subdomains of the host.
    """
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        rule_host, slash, rule_path = rule.partition("/")
        of_host = (host == rule_host) | host.endswith("." + rule_host)
        fits.append(F.when(of_host & path.startswith(slash + rule_path),
                           F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def filter_urls(pages: DataFrame, model: PipelineModel, rules: list[tuple[str, str]],
                id_col: str = "page_id", url_col: str = "url", threshold: float = 0.5) -> DataFrame:
    """(page_id, host, path, rule, verdict, block_probability) for every row of ``pages``.

    ``rules`` are (allow or block, host/path) pairs; where none fits, a URL is
    blocked when the classifier's probability reaches ``threshold``.  A null URL
    or one without :// has an empty host and path and is judged like others.
    """
    urls = pages.select(pages[id_col].alias("page_id"), host_of(pages[url_col]).alias("host"),
                        path_of(pages[url_col]).alias("path"))
    scored = model.transform(featured(urls)).withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    chance = vector_to_array("probability")[1]
    return scored.select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(chance >= threshold, "block").otherwise("allow")).alias("verdict"),
        chance.alias("block_probability"))
