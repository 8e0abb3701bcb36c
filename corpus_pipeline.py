"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, folder of tables) and returns the documents that go on.  The run
writes every stage's result to the shared checkpoint folder before the next one starts, so a lost
executor costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.llm import decontaminate, line_dedup, ngram_join, quality, source_mix
from walletlake.llm.jobs import held_out
from walletlake.session import materialize
from walletlake.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model, learned from the labelled ones, rejects."""
    labels = read_table(spark, folder, "labels", ("doc_id", "quality"))
    # Labels belong to the texts as they were delivered, and so does what is learned from them.
    return quality.drop_poor(docs, labels, learn_from=~held_out())


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that several documents share from all but one of them."""
    shorter = line_dedup.dedup_lines(docs)
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return shorter.select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the smallest id of each group of near copies."""
    return ngram_join.drop_similar(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that benchmark passages make up a good part of."""
    return decontaminate.drop_contaminated(docs, read_table(spark, folder, "benchmark", ("item_id", "text")))


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents of every source towards its weight, some of them several times."""
    return source_mix.mix_sources(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark_copies),
    ("source_mix", mix_by_weight),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents", ("doc_id", "text", "source"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus-{name}")
    return docs
