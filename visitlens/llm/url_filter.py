"""Allow or block web addresses by rules, and by what blocked addresses look like where no rule fits.

Addresses that a rule decides are the labelled ones: gradient-boosted trees
learn from their lexical features (length, depth, share of digits, entropy,
number of parameters) and from how often addresses with the same ending of the
host, or the same first directory, are blocked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

ALLOW, BLOCK = "allow", "block"
#: Labelled addresses that the model learns from, at most.
SAMPLE_URLS = 20_000

_LEXICAL = ["length", "depth", "digit_ratio", "entropy", "parameters", "host_labels"]
_ENDINGS = ["suffix", "section"]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, capitals, capitals.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of ``rules`` (each a host and a path) that fits: the host or a subdomain of it, and a path that starts so."""
    def fits(rule: str) -> Column:
        own_host, slash, rest = rule.partition("/")
        same = (host == own_host) | F.endswith(host, F.lit("." + own_host))
        return same & F.startswith(path, F.lit(slash + rest))

    longest_first = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*(F.when(fits(rule), F.lit(rule)) for rule in longest_first), F.lit(None).cast("string"))


def lexical_features(pages: DataFrame) -> DataFrame:
    """``pages`` (with ``url``, ``host`` and ``path``) with the features of each address; a null address counts as empty."""
    url = F.coalesce(F.col("url"), F.lit(""))
    length = F.length(url)
    runs = F.regexp_extract_all(F.array_join(F.array_sort(F.split(url, "")), ""), F.lit(r"(?s)((.)\2*+)"), F.lit(1))
    repeated = F.aggregate(runs, F.lit(0.0), lambda total, run: total + F.length(run) * F.log2(F.length(run).cast("double")))
    empty = length == 0
    return pages.withColumns({
        "length": length.cast("double"),
        "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
        "digit_ratio": F.when(empty, 0.0).otherwise(F.regexp_count(url, F.lit("[0-9]")) / length),
        "entropy": F.when(empty, 0.0).otherwise(F.log2(length.cast("double")) - repeated / length),
        "parameters": F.regexp_count(url, F.lit("[?&][^?&#=]+=")).cast("double"),
        "host_labels": F.regexp_count("host", F.lit("[^.]+")).cast("double"),
        "suffix": F.substring_index("host", ".", -1),
        "section": F.concat_ws("/", F.substring_index("host", ".", -1), F.regexp_extract("path", "^/([^/]*)/", 1)),
    })


class UrlModel:
    """Boosted trees and the blocked shares of address endings; without both labels, one verdict for all."""

    def __init__(self, trees, shares: dict[str, DataFrame], overall: float):
        self.trees, self.shares, self.overall = trees, shares, overall

    def verdicts(self, featured: DataFrame) -> DataFrame:
        """``featured`` with ``predicted``: ``allow`` or ``block``."""
        if self.trees is None:
            return featured.withColumn("predicted", F.lit(BLOCK if self.overall > 0.5 else ALLOW))
        scored = self.trees.transform(_assembled(featured, self.shares, self.overall))
        blocked = vector_to_array("probability")[1] > 0.5
        return scored.withColumn("predicted", F.when(blocked, BLOCK).otherwise(ALLOW)).select(*featured.columns, "predicted")


def _assembled(featured: DataFrame, shares: dict[str, DataFrame], overall: float) -> DataFrame:
    with_shares = reduce(lambda df, ending: df.join(F.broadcast(shares[ending]), ending, "left"), _ENDINGS, featured)
    columns = [f"{ending}_{kind}" for ending in _ENDINGS for kind in ("share", "seen")]
    filled = with_shares.fillna({c: overall if c.endswith("share") else 0.0 for c in columns})
    return VectorAssembler(inputCols=_LEXICAL + columns, outputCol="features").transform(filled)


def fit_url_model(labelled: DataFrame, sample_urls: int = SAMPLE_URLS, trees: int = 15, depth: int = 4) -> UrlModel:
    """Learn from addresses with ``blocked`` (0 or 1) and the columns of :func:`lexical_features`.

    The ``sample_urls`` rows with the smallest hashes of their address are
    used: one half for the blocked shares of endings, the other for the trees,
    so that no address is judged by its own label.
    """
    hashed = labelled.withColumn("_hash", F.xxhash64("url")).select("_hash", *_LEXICAL, *_ENDINGS, F.col("blocked").cast("double"))
    sample = stored(hashed.orderBy(*hashed.columns).limit(sample_urls), "labelled_urls")
    for_shares, for_trees = (sample.where(F.pmod(F.shiftright("_hash", 7), F.lit(2)) == half) for half in (0, 1))
    overall, low, high = sample.agg(F.coalesce(F.avg("blocked"), F.lit(0.0)), F.min("blocked"), F.max("blocked")).first()
    classes = for_trees.select("blocked").distinct().count()
    if low == high or classes < 2:
        return UrlModel(None, {}, overall)
    shares = {
        ending: for_shares.groupBy(ending).agg(
            ((F.sum("blocked") + overall) / (F.count(F.lit(1)) + 1)).alias(f"{ending}_share"),
            F.log1p(F.count(F.lit(1)).cast("double")).alias(f"{ending}_seen"),
        )
        for ending in _ENDINGS
    }
    learner = GBTClassifier(labelCol="blocked", maxIter=trees, maxDepth=depth, seed=7)
    return UrlModel(learner.fit(_assembled(for_trees, shares, overall)), shares, overall)


def filter_urls(pages: DataFrame, blocked: list[str], allowed: list[str], sample_urls: int = SAMPLE_URLS) -> DataFrame:
    """Judge every page's ``url``: one row ``(page_id, host, path, rule, verdict)`` per row of ``pages``.

    Rules are a host and the start of a path, such as ``example.com/de/``; a
    rule also holds for subdomains, and the longest that fits decides.  Where
    none does, ``rule`` is null and a model learned from the decided addresses
    gives the verdict.  Null addresses and those without ``://`` have empty
    ``host`` and ``path``.
    """
    url = F.col("url")
    parts = pages.select("page_id", url, host_of(url).alias("host"), path_of(url).alias("path"))
    judged = lexical_features(parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*blocked, *allowed])))
    by_rule = F.when(F.col("rule").isin(blocked), BLOCK).when(F.col("rule").isNotNull(), ALLOW)
    model = fit_url_model(judged.where("rule is not null").withColumn("blocked", (by_rule == BLOCK).cast("double")), sample_urls)
    return model.verdicts(judged).select("page_id", "host", "path", "rule", F.coalesce(by_rule, "predicted").alias("verdict"))
