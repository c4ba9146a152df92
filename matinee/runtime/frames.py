"""Transfer bounded-size results, such as summaries, between Python and Spark."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from in-memory rows. Missing fields are null."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def input_files(scan: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file of a scan. Unlike ``inputFiles``, this keeps the listing in the JVM."""
    spark = scan.sparkSession
    jvm_paths = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(scan._jdf.inputFiles())
        .toVector()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(jvm_paths, string_encoder).toDF(), spark
    ).toDF("path")


def count_input_files(scan: DataFrame) -> int:
    return len(scan._jdf.inputFiles())


def collect_records(df: DataFrame) -> list[dict[str, Any]]:
    """Collect a DataFrame to the driver as dicts. Use only for bounded-size results, such as summaries."""
    return df.toArrow().to_pylist()
