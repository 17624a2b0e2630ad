"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns what it
keeps, with the same columns; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.exact_duplicates import exact_duplicates
from marquee.llm.host_rules import quality_rules
from marquee.llm.near_duplicates import near_duplicates
from marquee.llm.packing import pack
from marquee.llm.queries import documents, tokenizer_file
from marquee.llm.repeated_text import remove_repeated_text
from marquee.session import new_run_dir


def _new_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``docs`` has such a column."""
    while name in map(str.lower, docs.columns):
        name += "_"
    return name


def _with_key(spark: SparkSession, docs: DataFrame, order: Column) -> tuple[DataFrame, str]:
    """``docs`` and the name of a column that tells all its rows apart.

    That is ``doc_id`` where no row lacks or repeats it.  Otherwise the rows are numbered in
    the given order of ids and written, so that a row has the same number whenever it is read.
    """
    ids = docs.groupBy("doc_id").agg(F.count("*").alias("n"))
    if not ids.agg(F.max(F.col("doc_id").isNull() | (F.col("n") > 1))).first()[0]:
        return docs, "doc_id"
    # The place in the input spreads rows with one id over several ranges.
    path, key = new_run_dir(spark, "keyed"), _new_name(docs, "row_key")
    (docs.withColumn(key, F.monotonically_increasing_id()).repartitionByRange(order, key)
     .sortWithinPartitions(order, key).withColumn(key, F.monotonically_increasing_id()).write.parquet(path))
    return spark.read.parquet(path), key


def _kept(keyed: DataFrame, verdicts: DataFrame, key: str) -> DataFrame:
    """Rows of ``keyed`` whose key has a verdict to keep it, without a key that was added."""
    kept = keyed.join(verdicts.where("kept").select(key), key, "left_semi")
    return kept if key == "doc_id" else kept.drop(key)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive documents and those of hosts that mostly have such."""
    keyed, key = _with_key(spark, docs, F.asc("doc_id"))
    return _kept(keyed, quality_rules(keyed, id_col=key), key)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts: that with the greatest id."""
    keyed, key = _with_key(spark, docs, F.asc_nulls_first("doc_id"))
    return _kept(keyed, exact_duplicates(keyed, id_col=key), key)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group linked by 80 percent of common five-word shingles: that with the least id."""
    keyed, key = _with_key(spark, docs, F.asc_nulls_last("doc_id"))
    return _kept(keyed, near_duplicates(keyed, size=5, percent=80, id_col=key), key)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 words and more that an earlier document holds; documents left without a word go.

    Documents are in the order of their ids, those without an id last.
    """
    keyed, key = _with_key(spark, docs, F.asc_nulls_last("doc_id"))
    cut_text = _new_name(docs, "cut_text")
    cut = (remove_repeated_text(keyed, size=50, id_col=key).where("n_words > n_removed or n_removed = 0")
           .select(key, F.col("text").alias(cut_text)))
    changed = {"text": F.col(cut_text), "n_chars": F.char_length(cut_text).cast("bigint")}
    return keyed.join(cut, key).select(*[changed.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return pack(docs, tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("byte_bpe_50k.json"), 2048)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("exact deduplication", drop_exact_duplicates),
    ("near deduplication", drop_near_duplicates),
    ("passage deduplication", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is a table in the shared run folder."""
    docs, folder = documents(spark, sf_dir), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
