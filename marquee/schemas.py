"""Fixed schemas of the raw inputs, the cleaned layer and the star schema.

Raw sources are always read with these schemas (never inferred), and every
star table is conformed to its spec before it is written, as inserting into
typed warehouse tables would.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# --- raw inputs -------------------------------------------------------------

MOVIES_RAW = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("budget", T.StringType()),
    T.StructField("revenue", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("extracted_at", T.TimestampType()),
    T.StructField("delivered_at", T.TimestampType()),
])

#: The five text columns of one movie CSV line.
MOVIE_TEXT_COLUMNS = ["id", "title", "release_date", "budget", "revenue"]

MOVIE_ATTRIBUTES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("production_companies", T.StringType()),
    T.StructField("production_countries", T.StringType()),
    T.StructField("spoken_languages", T.StringType()),
    T.StructField("delivered_at", T.TimestampType()),
])

RATINGS_SUMMARY = T.StructType([
    T.StructField("avg_rating", T.DoubleType()),
    T.StructField("total_ratings", T.LongType()),
    T.StructField("std_dev", T.DoubleType()),
])

RATING_DOCS = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("ratings_summary", RATINGS_SUMMARY),
    T.StructField("last_rated", T.LongType()),
])

#: Rating documents as they arrive day by day.
RATING_DELIVERIES = T.StructType([*RATING_DOCS.fields, T.StructField("delivered_at", T.TimestampType())])

MONEY_BATCHES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("budget", T.DoubleType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("batch_no", T.LongType()),
    T.StructField("line_no", T.LongType()),
])

#: Columns of one cached money answer as it appears in a batch CSV file.
MONEY_CSV = T.StructType(MONEY_BATCHES.fields[:5])

DATE_HITS = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("hit_rank", T.IntegerType()),
    T.StructField("hit_release_date", T.StringType()),
])

LANGUAGE_CODES = T.StructType([
    T.StructField("iso_639_1", T.StringType()),
    T.StructField("name", T.StringType()),
])

RAW_SCHEMAS = {
    "movies_raw": MOVIES_RAW,
    "movie_attributes": MOVIE_ATTRIBUTES,
    "rating_docs": RATING_DOCS,
    "money_batches": MONEY_BATCHES,
    "date_hits": DATE_HITS,
    "language_codes": LANGUAGE_CODES,
}

# --- cleaned layer ----------------------------------------------------------

CLEAN_MOVIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("budget", T.DoubleType()),
    T.StructField("revenue", T.DoubleType()),
])

CLEAN_ATTRIBUTES = T.StructType([T.StructField("id", T.LongType())] + MOVIE_ATTRIBUTES.fields[1:])

CLEAN_RATINGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("avg_rating", T.DoubleType()),
    T.StructField("total_ratings", T.LongType()),
    T.StructField("std_dev", T.DoubleType()),
    T.StructField("last_rated", T.LongType()),
])

# --- star schema ------------------------------------------------------------


@dataclass(frozen=True)
class ForeignKey:
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: its typed columns, primary key and foreign keys.

    ``numbers`` is the column whose values the primary key numbers; ``owner`` is
    the column of the movie whose rows belong together.
    """

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)
    numbers: str | None = None
    owner: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _s(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in cols])


_I, _L, _D, _S = T.IntegerType(), T.LongType(), T.DoubleType(), T.StringType()

STAR_SPECS: dict[str, TableSpec] = {
    spec.name: spec
    for spec in [
        TableSpec("dim_date", _s(("date_id", _I), ("full_date", T.DateType()), ("year", _I),
                                 ("quarter", _I), ("month", _I), ("month_name", _S), ("day", _I),
                                 ("week_of_year", _I), ("day_of_week", _I), ("day_name", _S),
                                 ("is_weekend", T.BooleanType())), ("date_id",)),
        TableSpec("dim_genre", _s(("genre_id", _I), ("genre_name", _S)), ("genre_id",),
                  numbers="genre_name"),
        TableSpec("dim_production_company", _s(("company_id", _I), ("company_name", _S)),
                  ("company_id",), numbers="company_name"),
        TableSpec("dim_production_countries", _s(("iso_3166_1", _S), ("name", _S)), ("iso_3166_1",)),
        TableSpec("dim_spoken_language", _s(("iso_639_1", _S), ("name", _S)), ("iso_639_1",)),
        TableSpec("fact_movies", _s(("id", _L), ("title", _S), ("date_id", _I), ("budget", _D),
                                    ("revenue", _D)), ("id",),
                  (ForeignKey(("date_id",), "dim_date", ("date_id",)),)),
        TableSpec("dim_ratings", _s(("id", _L), ("avg_rating", _D), ("total_ratings", _L),
                                    ("std_dev", _D), ("last_rated", _L)), ("id",),
                  (ForeignKey(("id",), "fact_movies", ("id",)),)),
        TableSpec("br_movie_genres", _s(("movie_id", _L), ("genre_id", _I)), ("movie_id", "genre_id"),
                  (ForeignKey(("movie_id",), "fact_movies", ("id",)),
                   ForeignKey(("genre_id",), "dim_genre", ("genre_id",))), owner="movie_id"),
        TableSpec("br_movie_companies", _s(("movie_id", _L), ("company_id", _I)),
                  ("movie_id", "company_id"),
                  (ForeignKey(("movie_id",), "fact_movies", ("id",)),
                   ForeignKey(("company_id",), "dim_production_company", ("company_id",))), owner="movie_id"),
        TableSpec("br_movie_countries", _s(("movie_id", _L), ("iso_3166_1", _S)),
                  ("movie_id", "iso_3166_1"),
                  (ForeignKey(("movie_id",), "fact_movies", ("id",)),
                   ForeignKey(("iso_3166_1",), "dim_production_countries", ("iso_3166_1",))), owner="movie_id"),
        TableSpec("br_movie_languages", _s(("movie_id", _L), ("iso_639_1", _S)),
                  ("movie_id", "iso_639_1"),
                  (ForeignKey(("movie_id",), "fact_movies", ("id",)),
                   ForeignKey(("iso_639_1",), "dim_spoken_language", ("iso_639_1",))), owner="movie_id"),
    ]
}

#: Star tables in load order: every parent before its children.
LOAD_ORDER = [
    "dim_date", "dim_genre", "dim_production_company", "dim_production_countries",
    "dim_spoken_language", "fact_movies", "dim_ratings", "br_movie_genres",
    "br_movie_companies", "br_movie_countries", "br_movie_languages",
]


#: Star tables grouped so that every table's parents are in an earlier group;
#: tables of one group can be written at the same time.
LOAD_LEVELS = [
    ["dim_date", "dim_genre", "dim_production_company", "dim_production_countries", "dim_spoken_language"],
    ["fact_movies"],
    ["dim_ratings", "br_movie_genres", "br_movie_companies", "br_movie_countries", "br_movie_languages"],
]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
