"""Reject documents by rules on their own text and by how often their host breaks them.

Each text gets its base figures.  Failures are counted for each host and the
host's failure rate is shrunk towards all hosts' rates with a beta prior fitted to
them, so that a host with three documents is not judged by chance.  Documents of
hosts whose shrunken rate is over ``worst_rate`` go with the failed ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import checkpoint

SPACES = r"[ \t\n\x0B\f\r]+"
SYMBOLS = "[#*$%&|<>]"


def text_figures(texts: DataFrame) -> DataFrame:
    """``texts`` (host, id, text) with word, symbol, repeated-line and repeated-word counts for text."""
    return (
        texts.withColumn("text", F.coalesce("text", F.lit("")))
        .withColumn("words", F.array_remove(F.split("text", SPACES), ""))
        .withColumn("lines", F.expr(r"filter(split(text, '\n'), x -> length(btrim(x, ' \t\n\u000B\u000C\r')) > 0)"))
        .withColumn("n_words", F.size("words").cast("bigint"))
        .withColumn("word_chars", F.char_length(F.array_join("words", "")).cast("bigint"))
        .withColumn("n_symbols", (F.char_length("text") - F.char_length(F.regexp_replace("text", SYMBOLS, ""))).cast("bigint"))
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint"))
        # Three-word windows in the order of their hashes: equal ones are neighbours.
        .withColumn("windows", F.expr(
            "sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)),"
            " (w, i) -> struct(xxhash64(w, get(words, i + 1), get(words, i + 2)) as h, i as i)))"))
        .withColumn("found", F.expr(
            "sort_array(transform(filter(windows, (x, j) -> x.h = get(windows, j - 1).h or x.h = get(windows, j + 1).h), x -> x.i))"))
        # A repeated window covers three words, or those up to the next repeated one.
        .withColumn("n_repeat_words", F.expr(
            "aggregate(transform(found, (p, j) -> least(3, coalesce(get(found, j + 1) - p, 3))), 0L, (a, x) -> a + x)"))
        .select("host", "id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))


def host_rates(figures: DataFrame) -> DataFrame:
    """Each host's documents, failures and failure rate shrunk by the beta prior of all hosts."""
    hosts = (figures.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("bigint")).alias("failed"))
             .withColumn("rate", F.col("failed") / F.col("n")))
    mean = hosts.agg(F.avg("rate")).scalar()
    spread = hosts.agg(F.var_pop("rate")).scalar()
    return (hosts.withColumn("mean", mean).withColumn("spread", spread)
            # Moments of a beta distribution; hosts that all agree give a strong prior, wild ones a weak one.
            .withColumn("weight", F.expr("least(greatest(coalesce(try_divide(mean * (1 - mean), spread) - 1, 1000), 1), 1000)"))
            .withColumn("shrunken_rate", F.expr("(failed + mean * weight) / (n + weight)"))
            .select("host", "n", "failed", "shrunken_rate"))


def quality_rules(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, worst_rate: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """One row per input row: id, the base figures, ``base_failed``, ``host_rate`` and ``kept``.

    A text fails with fewer than ``min_words`` words, or if over ``max_repeat_percent`` of them lie in
    three-word windows that occur twice or more in it.  A null text has no words; rows with a null
    host are one host.  ``kept`` is false for failed documents and for all documents of a host whose
    shrunken failure rate is over ``worst_rate``.
    """
    texts = docs.select(F.col(host_col).cast("string").alias("host"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    figures = checkpoint(text_figures(texts).withColumn(
        "base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))))
    rates = host_rates(figures).select(F.col("host").alias("rated"), F.col("shrunken_rate").alias("host_rate"))
    return (figures.join(rates, F.col("host").eqNullSafe(F.col("rated")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("host_rate") <= worst_rate))
            .drop("host", "rated").withColumnRenamed("id", id_col))
