"""URL filter: host and path rules first, boosted trees on the URL's look for all others."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

ALLOW, BLOCK = "allow", "block"
MAX_SAMPLE = 20_000
MAX_SUFFIXES = 1_000

FEATURES = [
    "url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_ratio", "hyphens",
    "entropy", "parameters", "suffix_share", "suffix_blocked",
]


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host, its subdomains, and paths that start with ``path`` (which begins with a slash)."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """``urls`` with ``host`` (A-Z as a-z) and ``path``; both empty for a null url or one without ``://``."""
    after = F.when(F.col("url").contains("://"), F.expr("substring(url, locate('://', url) + 3)"))
    host = F.regexp_extract(after, r"^([^/?#]*)", 1)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return urls.withColumns({"host": F.coalesce(lowered, F.lit("")), "path": F.coalesce(path, F.lit(""))})


def matching_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule (host and path together) that fits, as a struct of name and verdict; null if none does.

    For a rule list that fits a query plan, up to some hundreds.
    """
    fits = [
        F.when(
            ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path),
            F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: (-len(r.name), r.name))
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<name:string,verdict:string>")


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls`` (url, host, path) with the lexical features and ``suffix``, the host's last label."""
    url = F.coalesce("url", F.lit(""))
    length = F.length(url)
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    share = lambda c: (length - F.length(F.replace(url, c, F.lit("")))) / length
    return urls.withColumns({
        "url_length": length.cast("double"),
        "host_length": F.length("host").cast("double"),
        "path_length": F.length("path").cast("double"),
        "host_depth": count("host", r"\."),
        "path_depth": count("path", "/[^/]"),
        "digit_ratio": F.coalesce(F.try_divide(count(url, "[0-9]"), length), F.lit(0.0)),
        "hyphens": count(url, "-"),
        "entropy": F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda total, c: total - F.when((c != "") & (length > 0), share(c) * F.log2(share(c))).otherwise(0.0)),
        "parameters": count(url, r"[?&][^=&#]+="),
        "suffix": F.substring_index("host", ".", -1),
    })


@dataclass
class UrlModel:
    """Trained trees with the suffix statistics they rely on; ``trees`` is None if the labels had one verdict only."""

    suffixes: DataFrame
    trees: GBTClassificationModel | None
    only_verdict: str


def _with_suffix_statistics(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    # At most MAX_SUFFIXES rows.
    joined = urls.join(F.broadcast(suffixes), "suffix", "left")
    return joined.fillna({"suffix_share": 0.0, "suffix_blocked": 0.5})


def train(labelled: DataFrame, max_sample: int = MAX_SAMPLE) -> UrlModel:
    """Learn from ``labelled`` (url, host, path, verdict).

    The MAX_SUFFIXES most frequent host suffixes get their share of all rows
    and of blocked ones.  The trees are fitted on at most about ``max_sample``
    rows, chosen by the hash of the url.
    """
    rows = lexical_features(labelled.select("url", "host", "path", (F.col("verdict") == BLOCK).cast("double").alias("label")))
    total, blocked = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    counted = rows.groupBy("suffix").agg(F.count("*").alias("n"), F.sum("label").alias("bad"))
    top = counted.orderBy(F.desc("n"), "suffix").limit(MAX_SUFFIXES).collect()
    suffixes = rows.sparkSession.createDataFrame(
        [(r.suffix, r.n / total, (r.bad + 0.5) / (r.n + 1)) for r in top], "suffix string, suffix_share double, suffix_blocked double"
    )
    if blocked in (0, total):
        return UrlModel(suffixes, None, BLOCK if blocked else ALLOW)
    share = min(1.0, max_sample / total)
    sample = rows.where(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(share * 1_000_000))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(_with_suffix_statistics(sample, suffixes))
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=7).fit(vectors.select("features", "label").coalesce(4))
    return UrlModel(suffixes, trees, ALLOW)


def block_probability(urls: DataFrame, model: UrlModel) -> DataFrame:
    """``urls`` (url, host, path) with ``block_score``, the model's probability that the url is to be blocked."""
    if model.trees is None:
        return urls.withColumn("block_score", F.lit(1.0 if model.only_verdict == BLOCK else 0.0))
    featured = _with_suffix_statistics(lexical_features(urls), model.suffixes)
    scored = model.trees.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(featured))
    return scored.withColumn("block_score", vector_to_array("probability")[1]).select(*urls.columns, "block_score")


def filter_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """page_id, host, path, rule, verdict and block_score for each row of ``pages`` (page_id, url).

    A url that a rule fits gets the verdict of the longest such rule.  All
    others are judged by trees trained on the urls that rules decide: blocked
    from a probability of 0.5 on.  Null urls and those without ``://`` have an
    empty host and path and are judged like any other; if no rule decides any
    url, all are allowed.
    """
    ruled = with_host_and_path(pages.select("page_id", "url")).withColumn("fit", matching_rule(rules))
    labelled = ruled.where("fit is not null").select("url", "host", "path", F.col("fit.verdict").alias("verdict"))
    scored = block_probability(ruled, train(labelled))
    by_score = F.when(F.col("block_score") >= 0.5, BLOCK).otherwise(ALLOW)
    return scored.select("page_id", "host", "path", F.col("fit.name").alias("rule"), F.coalesce("fit.verdict", by_score).alias("verdict"), "block_score")
