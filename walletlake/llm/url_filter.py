"""URL filtering: host and path rules first, and a learned judgement for all other pages.

URLs that a rule decides are the labelled examples.  Gradient-boosted trees learn from their
lexical features what blocked URLs look like.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlake.session import materialize

# Labelled URLs that the trees learn from, at most.
TRAINING_URLS = 20_000

_FEATURES = ["url_length", "host_length", "host_labels", "depth", "digit_share", "hyphens", "entropy",
             "n_parameters", "suffix_rate", "suffix_seen", "first_segment_rate", "first_segment_seen"]


class Rule(NamedTuple):
    """Holds for a host and its subdomains, for paths that start with ``path``."""
    verdict: str            # allow or block
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (with A-Z in lower case) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(F.col(url), r"(?s)^.*?://", ""))
    host = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^[^/?#]*", 0)
    path = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^[^/?#]*(/[^?#]*)?", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as (rule, verdict), or null."""
    out = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.host)):
        fits = (((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host))
                & F.col("path").startswith(rule.path))
        out = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(out)
    return out


def _entropy(text: Column) -> Column:
    """Bits per character under the text's own character frequencies."""
    n = F.length(text)
    parts = F.transform(F.array_distinct(F.split(text, "")), lambda c: (
        n - F.length(F.replace(text, c, F.lit("")))).cast("double"))
    bits = F.aggregate(F.filter(parts, lambda k: k > 0), F.lit(0.0), lambda a, k: a + k * F.log2(k))
    return F.when(n > 0, F.log2(n) - bits / n).otherwise(0.0)


def _lexical(pages: DataFrame, url: str) -> DataFrame:
    u = F.coalesce(F.col(url), F.lit(""))

    def count(pattern: str, of: Column) -> Column:
        return (F.length(of) - F.length(F.regexp_replace(of, pattern, ""))).cast("double")

    return pages.withColumns({
        "url_length": F.length(u).cast("double"), "host_length": F.length("host").cast("double"),
        "host_labels": count(r"\.", F.col("host")) + 1, "depth": count("/", F.col("path")),
        "digit_share": count("[0-9]", u) / F.greatest(F.length(u), F.lit(1)), "hyphens": count("-", u),
        "entropy": _entropy(u), "n_parameters": count("=", u),
        "suffix": F.substring_index("host", ".", -1), "first_segment": F.split_part("path", F.lit("/"), F.lit(2))})


def _block_rates(train: DataFrame, key: str) -> DataFrame:
    """Share of blocked URLs per value of ``key``, drawn towards one half for rare values."""
    return train.groupBy(key).agg(((F.sum("label") + 1) / (F.count(F.lit(1)) + 2)).alias(f"{key}_rate"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], page_id: str = "page_id", url: str = "url",
               training_urls: int = TRAINING_URLS) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, block_probability.

    The longest fitting rule decides.  All other URLs get the verdict of the trees, which learn
    from at most ``training_urls`` different URLs that rules decided, chosen by hash.  If rules gave only
    one verdict or none, the other URLs get that one, or ``allow``.  A null URL has an empty host
    and path.  The rules are written into the plan, so their number should stay below a few
    hundred.
    """
    host, path = url_parts(url)
    read = (pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), host.alias("host"), path.alias("path"))
            .withColumn("match", matching_rule(rules)))
    read = materialize(_lexical(read, "url"), "url-features")
    train = (read.where("match is not null").withColumn("label", (F.col("match.verdict") == "block").cast("double"))
             .drop("page_id").distinct().orderBy(F.xxhash64("url"), "url").limit(training_urls))
    train = materialize(train, "url-training")
    verdicts = sorted(r[0] for r in train.select("match.verdict").distinct().collect())     # two at most
    out = ["page_id", "host", "path", F.col("match.rule").alias("rule")]
    if len(verdicts) < 2:
        return read.select(*out, F.coalesce("match.verdict", F.lit((verdicts or ["allow"])[0])).alias("verdict"),
                           F.lit(None).cast("double").alias("block_probability"))

    # As many rows as the training set has at most, so they can be sent to every task.
    rates = {key: F.broadcast(_block_rates(train, key)) for key in ("suffix", "first_segment")}

    def with_rates(df: DataFrame) -> DataFrame:
        df = reduce(lambda d, key: d.join(rates[key], key, "left"), rates, df)
        return df.withColumns({f"{k}_seen": F.col(f"{k}_rate").isNotNull().cast("double") for k in rates} | {
            f"{k}_rate": F.coalesce(f"{k}_rate", F.lit(0.5)) for k in rates})

    trees = GBTClassifier(featuresCol="features", labelCol="label", maxIter=12, maxDepth=4, seed=7)
    model = Pipeline(stages=[VectorAssembler(inputCols=_FEATURES, outputCol="features"), trees]).fit(with_rates(train))
    judged = model.transform(with_rates(read))
    return judged.select(*out, F.coalesce("match.verdict", F.when(F.col("prediction") == 1, "block").otherwise("allow")).alias("verdict"),
                         vector_to_array("probability")[1].alias("block_probability"))

