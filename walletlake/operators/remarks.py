"""What payers write in the remarks of their payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletlake.functions.timeparts import year_month_text
from walletlake.operators.enrich import PRODUCT_KEYS
from walletlake.operators.joins import broadcast_if_small, null_safe_join
from walletlake.session import materialize

GROUP = ("product_name", "month")
# Most frequent words of a group whose pairs show how frequent a listed pair is at least.
FIRST_WORDS = 48


def remark_words(remark: str) -> Column:
    """The different words of a remark, sorted: runs of letters, combining marks and digits in lower case."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(remark), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))))


def _count_pairs(remarks: DataFrame) -> DataFrame:
    """Payments for each pair of words that stand in one remark.

    ``remarks`` has one row per group and set of remarks, ``texts``, with the ``payments`` that have
    just these.  A pair counts for the first of the texts that holds it, so once per payment.
    """
    alike = remarks.groupBy(*GROUP, "texts").agg(F.sum("payments").alias("payments"))
    words = (alike.select("*", F.posexplode("texts").alias("nth", "words")).where(F.size("words") > 1)
             .select(*GROUP, "payments", "words", F.slice("texts", F.lit(1), F.col("nth")).alias("earlier"),
                     F.posexplode("words").alias("place", "word_a")))
    pairs = words.select(*GROUP, "payments", "earlier", "word_a",
                         F.explode(F.slice("words", F.col("place") + 2, F.size("words"))).alias("word_b"))
    counted = F.exists("earlier", lambda t: F.array_contains(t, F.col("word_a")) & F.array_contains(t, F.col("word_b")))
    return pairs.where(~counted).groupBy(*GROUP, "word_a", "word_b").agg(F.sum("payments").alias("payments"))


def _keep_words(remarks: DataFrame, kept: DataFrame) -> DataFrame:
    """``remarks`` with only the words in ``kept`` of their group."""
    return (remarks.join(broadcast_if_small(kept.withColumn("bytes", F.array_join("kept", " ")), ["bytes"]).drop("bytes"), [*GROUP])
            .withColumn("texts", F.transform("texts", lambda t: F.array_intersect(t, F.col("kept")))).drop("kept"))


def _most_frequent(pairs: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy(*GROUP).orderBy(F.desc("payments"), "word_a", "word_b")
    return pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= top)


def remark_topics(transactions: DataFrame, products: DataFrame, top: int = 20) -> DataFrame:
    """The word pairs most often written together, for each product name and month.

    ``payments`` counts different txn_id, so repeated rows change nothing.  ``lift`` is how much more
    often two words meet than they would by chance.  Payments with the same remarks are counted as
    one row with a weight.  A pair is no more frequent than either of its words: the pairs of each
    group's most frequent words tell from which count on a word can matter, and long remarks lose
    all rarer words before their pairs are formed.
    """
    names = products.where("product_name IS NOT NULL").select(*PRODUCT_KEYS, "product_name").distinct()
    written = null_safe_join(transactions.where("remarks IS NOT NULL AND last_modified_date IS NOT NULL"),
                             broadcast_if_small(names, ["product_name"]), PRODUCT_KEYS)
    remarks = materialize(
        written.select("product_name", year_month_text("last_modified_date").alias("month"), "txn_id", remark_words("remarks").alias("words"))
        .groupBy(*GROUP, "txn_id").agg(F.array_sort(F.collect_set("words")).alias("texts"))
        .groupBy(*GROUP, "texts").agg(F.count(F.lit(1)).alias("payments")), "remarks")

    words = materialize(remarks.select(*GROUP, "payments", F.explode(F.array_distinct(F.flatten("texts"))).alias("word"))
                        .groupBy(*GROUP, "word").agg(F.sum("payments").alias("n")), "remark-words")
    by_count = Window.partitionBy(*GROUP).orderBy(F.desc("n"), "word")
    first = (words.withColumn("place", F.row_number().over(by_count)).where(F.col("place") <= FIRST_WORDS)
             .groupBy(*GROUP).agg(F.collect_list("word").alias("kept")))
    least = (_most_frequent(_count_pairs(_keep_words(remarks, first)), top).where(F.col("place") == top)
             .select(*GROUP, F.col("payments").alias("least")))
    # Groups with too few pairs among their first words keep all words.
    kept = (words.join(least, [*GROUP], "left").where(F.col("n") >= F.coalesce("least", F.lit(1)))
            .groupBy(*GROUP).agg(F.collect_list("word").alias("kept")))
    found = _most_frequent(_count_pairs(_keep_words(remarks, materialize(kept, "kept-words"))), top)

    found = found.join(remarks.groupBy(*GROUP).agg(F.sum("payments").alias("n")), [*GROUP])
    for side in ("a", "b"):
        found = found.join(words.select(*GROUP, F.col("word").alias(f"word_{side}"), F.col("n").alias(f"n_{side}")),
                           [*GROUP, f"word_{side}"])
    lift = F.col("payments").cast("double") * F.col("n") / (F.col("n_a").cast("double") * F.col("n_b"))
    return found.select(*GROUP, "place", "word_a", "word_b", "payments", lift.alias("lift"))


REMARK_TOPICS_SQL = r"""
WITH names AS (SELECT DISTINCT product_id, product_type_id, module_id, product_name FROM products WHERE product_name IS NOT NULL),
remarks AS (
  SELECT DISTINCT p.product_name, strftime(t.last_modified_date, '%Y-%m') AS month, t.txn_id,
         list_distinct(regexp_extract_all(lower(t.remarks), '[\p{L}\p{M}\p{Nd}]+')) AS words
  FROM rw_transaction_data t JOIN names p
    ON t.product_id IS NOT DISTINCT FROM p.product_id AND t.product_type_id IS NOT DISTINCT FROM p.product_type_id
   AND t.module_id IS NOT DISTINCT FROM p.module_id
  WHERE t.remarks IS NOT NULL AND t.last_modified_date IS NOT NULL),
totals AS (SELECT product_name, month, COUNT(DISTINCT txn_id) AS n FROM remarks GROUP BY ALL),
one AS (SELECT product_name, month, txn_id, words, unnest(words) AS word FROM remarks),
singles AS (SELECT product_name, month, word, COUNT(DISTINCT txn_id) AS n FROM one GROUP BY ALL),
two AS (SELECT product_name, month, txn_id, word AS word_a, unnest(words) AS word_b FROM one),
pairs AS (SELECT product_name, month, word_a, word_b, COUNT(DISTINCT txn_id) AS payments FROM two WHERE word_a < word_b GROUP BY ALL),
placed AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_name, month ORDER BY payments DESC, word_a, word_b) AS place FROM pairs)
SELECT product_name, month, CAST(place AS INTEGER) AS place, word_a, word_b, payments,
       CAST(payments AS DOUBLE) * totals.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM placed JOIN totals USING (product_name, month)
JOIN singles a USING (product_name, month) JOIN singles b USING (product_name, month)
WHERE place <= 20 AND a.word = word_a AND b.word = word_b
"""
