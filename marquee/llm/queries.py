"""The corpus operators applied to a folder of tables (``documents.parquet``, ``labels.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.exact_duplicates import exact_duplicates
from marquee.llm.host_rules import SPACES, quality_rules
from marquee.llm.languages import fit_languages, identify_languages
from marquee.llm.lexical_search import rank_documents
from marquee.llm.near_duplicates import near_duplicates
from marquee.llm.packing import pack
from marquee.llm.pieces import decode_pieces, encode_pieces, read_model
from marquee.llm.quality_model import fit_quality, score_quality
from marquee.llm.repeated_lines import remove_repeated_lines
from marquee.llm.repeated_text import remove_repeated_text
from marquee.llm.sharding import assign_shards
from marquee.llm.token_counts import count_tokens
from marquee.sources.tables import table_path


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "documents"))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Contents of a tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return read_model(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def fold(folds: int) -> Column:
    """Fold of a document by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of each document, learnt from the labels of two folds of three; fold 1 is held out."""
    docs = documents(spark, sf_dir)
    model = fit_quality(docs, spark.read.parquet(table_path(sf_dir, "labels")).where(fold(3) != 1))
    return score_quality(docs, model).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def sentencepiece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's piece ids, and the text decoded from them, as digests."""
    model = tokenizer_file("piece_bpe_32k.model")
    return decode_pieces(encode_pieces(documents(spark, sf_dir), model), model).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 4096 tokens."""
    return count_tokens(documents(spark, sf_dir), tokenizer_file("piece_bpe_32k.model")).withColumn("over_limit", F.col("n_tokens") > 4096)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of each document, learnt from three folds of four; fold 2 is held out."""
    docs = documents(spark, sf_dir)
    return identify_languages(docs, fit_languages(docs.where(fold(4) != 2))).select(
        "doc_id", (fold(4) == 2).alias("held_out"), F.col("lang").alias("lang_pred"), "score", "spans")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return pack(documents(spark, sf_dir), tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("byte_bpe_50k.json"), 2048)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that 50-word passages of earlier documents cover, removed from each document."""
    one_space = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " "))
    return remove_repeated_text(documents(spark, sf_dir), size=50).select(
        "doc_id", "n_words", "n_removed", F.sha2(one_space, 256).alias("kept_sha256"), "spans")


def shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 16 shards by their id."""
    return assign_shards(documents(spark, sf_dir), 16).withColumn("law", F.lit("key"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by 85 percent or more."""
    return near_duplicates(documents(spark, sf_dir), size=3, percent=85)


def host_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word, symbol and repetition rules for each document, and the verdict on its source."""
    return quality_rules(documents(spark, sf_dir))


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of equal texts, whatever the case of A-Z."""
    return exact_duplicates(documents(spark, sf_dir))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that share most terms with each benchmark item."""
    return rank_documents(documents(spark, sf_dir), spark.read.parquet(table_path(sf_dir, "benchmark")))


def common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the lines that five or more of them hold, except in the last of these."""
    return remove_repeated_lines(documents(spark, sf_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
