"""Validation of recommendation requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    when,
)

from matinee.functions.once import with_optimizer_barrier
from matinee.functions.text import WHITESPACE_PATTERN, first_match

REQUEST_SCHEMA = "request_no bigint, ts timestamp, raw_user_id string, params array<struct<name string, value string>>"
DEFAULT_LIST_LENGTH = 20
MAX_LIST_LENGTH = 100

# IDs are kept as strings because they may overflow any integer type.
_POSITIVE_INTEGER_PATTERN = (
    rf"^{WHITESPACE_PATTERN}*+\+?0*+([1-9][0-9]*+){WHITESPACE_PATTERN}*+\z"
)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``accepted`` and ``error_code``, plus ``user_id``, ``n`` and ``unexpected_params`` for accepted requests.

    The user ID must be a positive integer and is normalized to its canonical form. The first ``n`` parameter sets
    the list length. Other parameters are recorded but never cause a rejection.
    """
    n_param = get(F.filter("params", lambda param: param["name"] == "n"), 0)
    list_length = first_match(n_param["value"], _POSITIVE_INTEGER_PATTERN).try_cast(
        "int"
    )
    unexpected_params = array_except(coalesce("params.name", array()), lit(["n", None]))
    parsed_cols = {
        "user_id": first_match("raw_user_id", _POSITIVE_INTEGER_PATTERN),
        "n": when(n_param.isNull(), DEFAULT_LIST_LENGTH).otherwise(list_length),
        "unexpected_params": sort_array(unexpected_params),
    }
    error_code = when(isnull("user_id"), "INVALID_USER_ID").when(
        isnull("n") | (col("n") > MAX_LIST_LENGTH), "INVALID_PARAMETER"
    )
    is_accepted = error_code.isNull()
    return requests.select("*", with_optimizer_barrier(**parsed_cols)).select(
        *requests.columns,
        is_accepted.alias("accepted"),
        error_code.alias("error_code"),
        *(when(is_accepted, col(name)).alias(name) for name in parsed_cols),
    )


def build_malformed_request_records(validated_df: DataFrame) -> DataFrame:
    """Build a log record, with the raw values, for each request that was rejected or has unexpected parameters."""
    error_type = coalesce(
        "error_code", when(size("unexpected_params") > 0, "UNEXPECTED_PARAMETERS")
    )
    return validated_df.select(
        col("ts").alias("timestamp"),
        "request_no",
        error_type.alias("error_type"),
        "raw_user_id",
        "params",
        "unexpected_params",
    ).filter(isnotnull("error_type"))
