"""Reader for CSV deliveries that may contain corrupt records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from gridshare.sources.schemas import ddl
from gridshare.sources.tables import materialize


def read_delivery(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Read CSV files with a header and return typed records and corrupt records (``raw_text``, ``file_name``).

    A record is corrupt if a non-empty field cannot be parsed as its declared type or the field count is wrong.
    A header that doesn't match the declared columns raises an error.
    """
    parsed = spark.read.csv(
        path,
        ddl({**columns, "raw_text": "string"}),
        header=True,
        enforceSchema=False,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord="raw_text",
    )
    # Column pruning hides parse errors in columns that a query doesn't select, so materialize all columns up front.
    records = materialize(parsed.selectExpr("*", "_metadata.file_name AS file_name"))
    valid_records = records.filter("raw_text IS NULL").select(*columns)
    return valid_records, records.filter("raw_text IS NOT NULL").select(
        "raw_text", "file_name"
    )
