"""URL filters: fixed rules first, then empirical-Bayes host reputation.

Labelled pages tell how often a host's pages are good. Most hosts have few
labelled pages, so each estimate is shrunk: a suffix towards the overall rate,
a registered domain towards its suffix, a host towards its domain, each by a
beta-binomial prior whose weight is estimated from how much the rates at that
level really differ. A host is blocked only when even the upper bound of its
posterior rate is too low.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Rule = tuple[str, str]  # (verdict, "host/path"): holds for the host and its subdomains

RULES: list[Rule] = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
MIN_GOOD_RATE = 0.5
BOUND_WIDTH = 1.645  # standard deviations: a one-sided 95 % bound
LEVELS = ["suffix", "domain", "host"]
SECOND_LEVELS = {  # under these countries sites are registered below a second label
    "ar": "com edu gob gov net org",
    "au": "asn com edu gov id net org",
    "br": "art blog com edu gov net org",
    "cn": "ac com edu gov net org",
    "hk": "com edu gov idv net org",
    "id": "ac co go net or sch web",
    "il": "ac co gov k12 muni net org",
    "in": "ac co edu firm gen gov ind net org res",
    "jp": "ac ad co ed go gr lg ne or",
    "kr": "ac co go ne or pe re",
    "mx": "com edu gob net org",
    "my": "com edu gov net org",
    "nz": "ac co geek gen govt iwi maori net org school",
    "sg": "com edu gov net org",
    "th": "ac co go in mi net or",
    "tr": "com edu gen gov k12 net org web",
    "tw": "com edu gov idv net org",
    "ua": "com edu gov in net org",
    "uk": "ac co gov ltd me net nhs org plc police sch",
    "za": "ac co gov law net org school web",
}
LONG_SUFFIXES = [f"{label}.{country}" for country, labels in SECOND_LEVELS.items() for label in labels.split()]


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both are empty for null and for text without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)\z", 1), F.lit(""))
    host = _lower_ascii(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1))
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule] = RULES) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, null where none does."""
    text = verdict = F
    for kind, rule in sorted(rules, key=lambda r: -len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        text, verdict = text.when(fits, F.lit(rule)), verdict.when(fits, F.lit(kind))
    return text, verdict


def with_levels(rows: DataFrame) -> DataFrame:
    """Add the ``suffix`` of ``host`` (its last label, or two as in ``co.uk``) and the ``domain`` registered under it."""
    last_two = F.substring_index("host", ".", -2)
    long = last_two.isin(LONG_SUFFIXES)
    return rows.withColumns(
        {
            "domain": F.when(long, F.substring_index("host", ".", -3)).otherwise(last_two),
            "suffix": F.when(long, last_two).otherwise(F.substring_index("host", ".", -1)),
        }
    )


def _prior_weight(children: DataFrame, mean: Column) -> float:
    """Pages that the prior counts as, by the method of moments.

    Compares the spread of the children's rates around their parents' means
    with the spread that chance alone gives. One row comes to the driver.
    """
    n, m = F.col("n"), F.col("m")
    row = (
        children.withColumn("m", mean)
        .agg(
            F.sum(n * (F.col("good") / n - m) ** 2).alias("spread"),
            F.sum(m * (1 - m)).alias("chance"),
            F.sum((n - 1) * m * (1 - m)).alias("room"),
        )
        .first()
    )
    if not row["room"]:
        return 10.0
    share = (row["spread"] - row["chance"]) / row["room"]  # correlation of pages with one parent
    return min(max(1 / share - 1, 1.0), 1000.0) if share > 0 else 1000.0


def reputations(outcomes: DataFrame) -> DataFrame:
    """Posterior of every labelled host, domain and suffix.

    ``outcomes`` has ``host`` and ``good`` (0/1), a row for each labelled page;
    null outcomes are ignored. Returns ``level``, ``name``, ``rate`` and
    ``weight`` (the pages it rests on, the prior's included), and a row of
    level ``all`` for everything else. Without outcomes that row says 0.5.
    """
    pages = with_levels(outcomes.where("good is not null")).groupBy(*LEVELS)
    hosts = pages.agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"))
    total = hosts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0))).first()
    overall = (total[1] + 1) / (total[0] + 2)
    result = outcomes.sparkSession.createDataFrame(
        [("all", "", float(overall), float(total[0] + 2))], "level string, name string, rate double, weight double"
    )
    parents, parent = None, None
    for level in LEVELS:
        rows = hosts.groupBy(*LEVELS[: LEVELS.index(level) + 1]).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        if parents is None:
            rows = rows.withColumn("prior", F.lit(overall))
        else:
            rows = rows.join(parents, parent)
        weight = _prior_weight(rows, F.col("prior"))
        rows = rows.select(
            level,
            ((F.col("good") + weight * F.col("prior")) / (F.col("n") + weight)).alias("rate"),
            (F.col("n") + weight).alias("weight"),
        )
        result = result.unionByName(rows.select(F.lit(level).alias("level"), F.col(level).alias("name"), "rate", "weight"))
        parents, parent = rows.select(level, F.col("rate").alias("prior")), level
    return result


def host_verdicts(hosts: DataFrame, outcomes: DataFrame, min_good_rate: float = MIN_GOOD_RATE) -> DataFrame:
    """Reputation and verdict of each distinct ``host``: its own posterior or the nearest known parent's."""
    known = reputations(outcomes)
    rows = with_levels(hosts.select("host").distinct())
    found = []
    for level in reversed(LEVELS):
        side = known.where(F.col("level") == level)
        side = side.select(F.col("name").alias(level), F.struct("level", "rate", "weight").alias(f"of_{level}"))
        rows = rows.join(side, level, "left")
        found.append(F.col(f"of_{level}"))
    overall = known.where("level = 'all'").first()
    default = F.struct(F.lit("all").alias("level"), F.lit(overall["rate"]).alias("rate"), F.lit(overall["weight"]).alias("weight"))
    rows = rows.select("host", F.coalesce(*found, default).alias("r"))
    rate, weight = F.col("r.rate"), F.col("r.weight")
    bound = rate + BOUND_WIDTH * F.sqrt(rate * (1 - rate) / (weight + 1))
    return rows.select(
        "host",
        rate.alias("good_rate"),
        bound.alias("good_rate_bound"),
        F.when(bound < min_good_rate, "block").otherwise("allow").alias("reputation"),
    )


def filter_urls(
    pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule] = RULES, min_good_rate: float = MIN_GOOD_RATE
) -> DataFrame:
    """The verdict on every row of ``pages`` (``page_id``, ``url``).

    ``outcomes`` has ``url`` and ``good`` (0/1) of labelled pages. Returns
    ``page_id``, ``host``, ``path``, ``rule`` (null where none fits),
    ``verdict`` and the host's ``good_rate`` with its upper bound. Null and
    malformed URLs share the empty host, judged like any other.
    """
    host, path = url_parts(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    labelled = outcomes.select(url_parts(F.col("url"))[0].alias("host"), "good")
    rule, ruled = matching_rule(F.col("host"), F.col("path"), rules)
    verdicts = host_verdicts(parsed, labelled, min_good_rate)
    return parsed.join(verdicts, "host", "left").select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        F.coalesce(ruled, "reputation").alias("verdict"),
        "good_rate",
        "good_rate_bound",
    )


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's URL is allowed.

    A page's path names the document made from it; that document's quality
    label is the page's outcome.
    """
    pages = spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{base}/labels.parquet").where("doc_id is not null")
    document = F.regexp_extract("url", r"://[^/?#]*/[^/?#]*/([0-9]{1,18})", 1)
    outcomes = pages.withColumn("doc_id", document.try_cast("bigint"))
    return filter_urls(pages, outcomes.join(labels, "doc_id").select("url", F.col("quality").alias("good")))
