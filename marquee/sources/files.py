"""File sources and sinks: daily movie CSV files, cached money batch files,
rating documents as one JSON array, and CSV exports of tables.

All readers take an explicit schema (no inference) and read a whole folder
in one scan.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.schemas import MONEY_CSV, MOVIE_TEXT_COLUMNS, RATING_DOCS

log = logging.getLogger(__name__)

#: CSV dialect of the feeds: header line, ``"`` quotes doubled inside quoted
#: fields, spaces kept, an empty unquoted field is null and ``""`` is empty text.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "multiLine": "false",
}

#: Reading: an unquoted empty field comes back from the parser as its null
#: marker, a quoted ``""`` as empty text; a marker that never occurs in text
#: keeps the two apart.
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}

#: Writing: null as an empty unquoted field, empty text as ``""``.
WRITE_OPTIONS = {**CSV_OPTIONS, "nullValue": "", "emptyValue": '""'}

_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in MOVIE_TEXT_COLUMNS])


def _line_numbers(df: DataFrame, file_col: str, out: str) -> DataFrame:
    """Number the data lines of each file 2, 3, ... (the header is line 1).

    A file may be read in several splits; rows of a split keep file order and
    ``monotonically_increasing_id`` counts them up by one, so a summary with
    one row per split (its first id and row count) gives each split's offset
    within its file, and no file, however large, is sorted in one task.  Both scans see the same splits, hence
    the same ids.
    """
    tagged = (df.withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_split", F.col("_metadata.file_block_start")))
    splits = tagged.groupBy(file_col, "_split").agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(file_col).orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = tagged.join(splits.drop("_n"), [file_col, "_split"])
    return joined.withColumn(out, (F.col("_off") + F.col("_mid") - F.col("_first") + 2).cast("long")).drop(
        "_mid", "_split", "_first", "_off")


#: Text that stands for a missing value, besides an empty field.
MISSING_MARKS = ("#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
                 "NULL", "NaN", "None", "n/a", "nan", "null")


def marks_to_null(df: DataFrame, columns: Sequence[str], marks: Sequence[str] = MISSING_MARKS) -> DataFrame:
    """Null in place of empty text and of text that is exactly one of ``marks``, case and spaces included."""
    return df.withColumns({c: F.when(~F.col(c).isin("", *marks), F.col(c)) for c in columns})


def read_movie_csv(spark: SparkSession, folder: str | list[str]) -> DataFrame:
    """Daily movie CSV files (a folder, or a list of files) to all-text rows with ``source_file`` and ``line_no``.

    Values are kept exactly: spaces, empty text (quoted ``""``) versus null
    (an empty unquoted field), and Unicode form.
    """
    df = spark.read.schema(_TEXT).options(**READ_OPTIONS).csv(folder)
    df = df.withColumn("source_file", F.col("_metadata.file_name"))
    df = _line_numbers(df, "source_file", "line_no")
    return df.select("source_file", "line_no", *MOVIE_TEXT_COLUMNS)


def read_money_batches_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Cached money answers from ``batch_<n>.csv`` files as one typed table.

    Lines with more fields than the header, and lines whose id, date or
    amounts do not parse, are skipped; a file holding bytes that are not valid
    UTF-8 is skipped whole.  Per-file facts (line offsets, undecodable text)
    are small summaries joined back, so the rows themselves are not shuffled.  ``batch_no`` comes from
    the file name and ``line_no`` from the line's position in its file.

    Fields are read as text into one more column than the header has (an
    overflow column that must stay null) and typed afterwards, so a short or
    malformed line is told apart from a missing value.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in MONEY_CSV.fields]
                        + [T.StructField("_extra", T.StringType())])
    df = (spark.read.schema(text).options(**READ_OPTIONS).option("mode", "PERMISSIVE")
          .option("pathGlobFilter", "batch_*.csv").csv(folder))
    df = df.withColumn("_file", F.col("_metadata.file_name"))
    bad = bad_files(spark, folder).select(F.element_at(F.split("path", "/"), -1).alias("_file"), F.lit(True).alias("_bad_file"))
    df = _line_numbers(df, "_file", "line_no").join(bad, "_file", "left")
    df = df.withColumn("_bad_file", F.coalesce("_bad_file", F.lit(False)))
    typed = df.select(
        "_file", "line_no", "_bad_file", "_extra",
        *[F.col(c).alias(f"_t_{c}") for c in MONEY_CSV.fieldNames()],
        F.col("id").try_cast("long").alias("id"), F.col("title"),
        F.try_to_date(F.col("release_date"), "yyyy-MM-dd").alias("release_date"),
        F.col("budget").try_cast("double").alias("budget"),
        F.col("revenue").try_cast("double").alias("revenue"))
    parsed_ok = F.lit(True)
    for c in ("id", "release_date", "budget", "revenue"):
        parsed_ok = parsed_ok & (F.col(f"_t_{c}").isNull() | F.col(c).isNotNull())
    good = typed.where(~F.col("_bad_file") & F.col("_extra").isNull() & parsed_ok)
    return good.select(
        *MONEY_CSV.fieldNames(),
        F.regexp_extract("_file", r"^batch_([0-9]+)\.csv$", 1).cast("long").alias("batch_no"),
        "line_no")


def bad_files(spark: SparkSession, folder: str, pattern: str = "batch_*.csv") -> DataFrame:
    """Files of ``folder`` that are not valid UTF-8 (one row per file), for logging."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
             .select("path", F.is_valid_utf8(F.col("content").cast("string")).alias("ok")))
    return files.where(~F.col("ok")).select("path")


def read_ratings_json(spark: SparkSession, path: str, lines: bool = False) -> DataFrame:
    """Rating documents with the nested schema.

    By default each file holds one top-level JSON array.  If every line of the files
    holds whole documents, tasks share the lines; otherwise, as in an indented array,
    a document may begin in one line and end in another, and each file is read by one
    task.  ``lines=True`` reads JSON Lines, one document per line.  An absent
    ``std_dev`` reads as null and the bare token ``NaN`` as NaN.
    """
    options = {"allowNonNumericNumbers": "true"}
    if not lines:
        found = _documents_by_line(spark, path, options)
        check = found.agg(F.count_if((F.col("text") != "") & F.col("documents").isNull()).alias("parts"), F.count_if("opens").alias("opened"),
                          F.count_if("closes").alias("closed"), F.count_distinct("file").alias("files")).first()
        if check["parts"] == 0 and check["opened"] == check["closed"] == check["files"]:
            return found.select(F.explode("documents").alias("document")).select("document.*")
    return spark.read.schema(RATING_DOCS).options(multiLine=not lines, **options).json(path)


def _documents_by_line(spark: SparkSession, path: str, options: dict[str, str]) -> DataFrame:
    """Each line of files with a JSON array: its ``documents`` (null if it isn't made of whole ones), and whether it opens or closes the array."""
    # What is left of a line without the array's brackets and the commas between lines.
    rows = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.btrim("value", F.lit("[], \t\r")).alias("text"),
        F.ltrim("value").startswith("[").alias("opens"), F.rtrim("value").endswith("]").alias("closes"))
    whole = F.col("text").startswith("{") & F.col("text").endswith("}")
    return rows.withColumn("documents", F.from_json(
        F.when(whole, F.concat(F.lit("["), "text", F.lit("]"))), T.ArrayType(RATING_DOCS), options))


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header (UTF-8, no byte-order mark),
    replacing an earlier export.  Dates are ``yyyy-MM-dd``; spaces are kept."""
    (df.write.mode("overwrite").options(**WRITE_OPTIONS)
     .option("dateFormat", "yyyy-MM-dd").option("quoteAll", "false").csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` back with ``schema``."""
    return (spark.read.schema(schema).options(**READ_OPTIONS)
            .option("dateFormat", "yyyy-MM-dd").option("multiLine", "true").option("mode", "FAILFAST").csv(path))
