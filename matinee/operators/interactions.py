"""The common schema for interaction tables (training exports, silver and gold), with basic filters and helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    lit,
    transform,
    unix_micros,
)
from pyspark.sql.types import ArrayType, TimestampNTZType

from matinee.functions.numbers import finite
from matinee.functions.ratings import is_valid_rating
from matinee.functions.text import genre_names, strip
from matinee.functions.times import parse_utc
from matinee.operators.joins import broadcast_if_small, salted_lookup_join
from matinee.runtime.scratch import materialize

PAIR_KEYS = ["user_id", "movie_id"]
NUMERIC_METADATA_COLUMNS = (
    "runtime",
    "vote_average",
    "vote_count",
    "popularity",
    "revenue",
    "budget",
)

_MAX_TIMESTAMP = 2**63 - 1
_GENRE_LIST_COLUMN = "_genre_list"


def find_time_column(df: DataFrame) -> str | None:
    return next((name for name in ("ts", "timestamp") if name in df.columns), None)


def normalize_interactions(df: DataFrame) -> DataFrame:
    """Normalize any interaction table to the schema that the operators expect.

    Ids are cast to strings, the timestamp column is named ``ts``, and watch minutes and numeric metadata are finite
    or null. Missing columns are filled with nulls, so silver can be used wherever gold can. ``row_no``,
    the position in the file, is kept if present.
    """
    dtypes = {field.name: field.dataType for field in df.schema}

    def col_or_null(name: str | None) -> Column:
        return col(name) if name in dtypes else lit(None)

    time_column = find_time_column(df)
    if isinstance(dtypes.get(time_column), TimestampNTZType):
        ts = parse_utc(col(time_column).cast("string"))
    else:
        ts = col_or_null(time_column).try_cast("timestamp")
    genres = col_or_null("genres").cast(
        "array<string>" if isinstance(dtypes.get("genres"), ArrayType) else "string"
    )
    return df.select(
        *(["row_no"] if "row_no" in dtypes else []),
        *(col(name).cast("string") for name in PAIR_KEYS),
        ts.alias("ts"),
        col_or_null("rating").try_cast("double").alias("rating"),
        genres.alias("genres"),
        *(
            finite(col_or_null(name).try_cast("double")).alias(name)
            for name in ("watch_minutes", *NUMERIC_METADATA_COLUMNS)
        ),
    )


def genre_list(interactions: DataFrame) -> Column:
    """Return ``genres`` as a non-null array of names, whether the column is a string or an array."""
    if _GENRE_LIST_COLUMN in interactions.columns:
        return coalesce(_GENRE_LIST_COLUMN, array())
    if isinstance(interactions.schema["genres"].dataType, ArrayType):
        return F.filter(
            transform(coalesce("genres", array()), strip), lambda name: name != ""
        )
    return genre_names("genres")


def with_genre_list(interactions: DataFrame) -> DataFrame:
    """Eagerly parse each distinct ``genres`` string once, so that :func:`genre_list` does not parse every row."""
    if isinstance(interactions.schema["genres"].dataType, ArrayType):
        return interactions
    lookup_df = materialize(
        interactions.select("genres")
        .distinct()
        .withColumn(_GENRE_LIST_COLUMN, genre_names("genres"))
    )
    return salted_lookup_join(interactions, broadcast_if_small(lookup_df), "genres")


def get_file_order_columns(interactions: DataFrame) -> list[str]:
    """Return the columns that identify and order rows: ``row_no`` if present, otherwise the user and movie ids."""
    return ["row_no"] if "row_no" in interactions.columns else PAIR_KEYS


def drop_null_ids(interactions: DataFrame) -> DataFrame:
    return interactions.filter(isnotnull("user_id") & isnotnull("movie_id"))


def filter_valid_ratings(interactions: DataFrame) -> DataFrame:
    """Keep the rows usable for training: non-null ids and an in-range rating. Does not deduplicate pairs."""
    return drop_null_ids(interactions).filter(is_valid_rating(col("rating")))


def time_order(interactions: DataFrame) -> list[Column | str]:
    """Return sort keys that order by timestamp (nulls last), then by position in the file."""
    return [
        coalesce(unix_micros("ts"), lit(_MAX_TIMESTAMP)),
        *get_file_order_columns(interactions),
    ]
