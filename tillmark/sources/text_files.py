"""Lossless export and import of tables as CSV and JSON Lines.

In CSV, null is an empty field and an empty string is a pair of quotes; quotes are escaped by doubling
and line breaks are quoted. Timestamps keep microsecond precision.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tillmark.workspace import materialize

RAW_RECORD_COLUMN = "raw_record"

_DATE_FORMAT_OPTIONS = {
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}
_FORMAT_OPTIONS = {
    "csv": {
        **_DATE_FORMAT_OPTIONS,
        "header": "true",
        "multiLine": "true",
        "lineSep": "\n",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "enforceSchema": "false",
    },
    "json": _DATE_FORMAT_OPTIONS,
}
TEXT_FORMATS = tuple(_FORMAT_OPTIONS)
# Cap the file size, because each compressed file is read by a single task.
_FILE_OPTIONS = {"maxRecordsPerFile": "500000", "zlib.compress.level": "BEST_SPEED"}


def export_text(
    df: DataFrame, path: str, file_format: str, compression: str = "gzip"
) -> None:
    """Write ``df`` to the new folder ``path`` as 'csv' or 'json'.

    Plain text is many times the size of a stored table, so the files are compressed unless ``compression`` is 'none'.
    """
    df.write.options(
        **_FORMAT_OPTIONS[file_format], **_FILE_OPTIONS, compression=compression
    ).save(path, file_format)


def load_text(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType,
    quarantine_path: str,
) -> DataFrame:
    """Read an export with ``schema`` and return its well-formed records.

    Malformed records do not fail the load: their raw text and source file are written to the new folder
    ``quarantine_path``. Quoted line breaks make a CSV file unsplittable, so a large CSV export should
    consist of many files, as written by ``export_text``.
    """
    reader = spark.read.schema(
        StructType([*schema, StructField(RAW_RECORD_COLUMN, StringType())])
    ).options(
        **_FORMAT_OPTIONS[file_format],
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=RAW_RECORD_COLUMN,
        # Use a random null marker, because by default Spark reads empty strings as null.
        nullValue=uuid.uuid4().hex,
    )
    records_df = reader.load(path, file_format)
    parsed_df = materialize(
        records_df.selectExpr(
            "*",
            f"IF({RAW_RECORD_COLUMN} IS NULL, NULL, _metadata.file_path) AS source_file",
        )
    )
    parsed_df.filter(f"{RAW_RECORD_COLUMN} IS NOT NULL").select(
        "source_file", RAW_RECORD_COLUMN
    ).write.parquet(quarantine_path)
    return parsed_df.filter(f"{RAW_RECORD_COLUMN} IS NULL").selectExpr(*schema.names)
