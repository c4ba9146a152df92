"""Assignment of users to the two arms of an A/B experiment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, md5, substring, when

VARIANTS = ("A", "B")


def assign_arm(user_id: Column | str) -> Column:
    """Return 'A' if the MD5 hash of the user id is even, else 'B'. Deterministic, so no assignment table is needed."""
    last_digit = substring(md5(user_id), -1, 1)
    return when(lit("02468ace").contains(last_digit), "A").otherwise("B")
