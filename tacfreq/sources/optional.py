"""Reading data that may not be there."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tacfreq.schema import RECORD_COLUMNS

log = logging.getLogger(__name__)

# Errors that mean "no data here" rather than "cannot read".
NO_DATA_CONDITIONS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def _reader(spark: SparkSession, schema: StructType | None, tolerant: bool):
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if tolerant:
        reader = reader.option("ignoreCorruptFiles", "true")
    return reader


def read_optional(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    tolerant: bool = False,
    **options: str,
) -> DataFrame | None:
    """Parquet at ``path``; for a missing path or one without data files, an
    empty table of ``schema``, or None when no schema is given.

    With ``tolerant`` unreadable files are skipped; that can lower counts
    unnoticed, so it is off by default.
    """
    try:
        return _reader(spark, schema, tolerant).options(**options).parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in NO_DATA_CONDITIONS:
            raise
        log.warning("no data at %s; reading it as empty", path)
        return None if schema is None else spark.createDataFrame([], schema)


def empty_records(spark: SparkSession, like: StructType | None = None) -> DataFrame:
    """A record table without rows, its columns typed as those of ``like``
    where that has them and as text elsewhere."""
    known = {f.name: f.dataType for f in like.fields} if like else {}
    fields = [StructField(name, known.get(name, StringType())) for name in RECORD_COLUMNS]
    return spark.createDataFrame([], StructType(fields))
