"""A table of receipt totals, several times smaller than the receipt lines table."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.numbers import cast_to_doubles
from tillmark.functions.periods import date_literal
from tillmark.operators.receipts import receipt_totals, drop_null_receipt_keys
from tillmark.sources.readers import read_table
from tillmark.sources.schemas import RECEIPT_KEY
from tillmark.sources.tables import Table, WriteMode
from tillmark.warehouse.batches import MERGE_FROM
from tillmark.workspace import create_scratch_database

logger = logging.getLogger(__name__)


def write_receipt_totals(
    lines: DataFrame, table: Table, mode: WriteMode = WriteMode.REPLACE
) -> None:
    """Write one row of totals per receipt, excluding lines with a null in any receipt key column."""
    totals = receipt_totals(drop_null_receipt_keys(lines))
    table.save(
        totals.select(
            *RECEIPT_KEY,
            "line_count",
            *cast_to_doubles("revenue", "quantity"),
            "any_card",
        ),
        mode,
    )


def receipt_totals_table(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    append_from: date = MERGE_FROM,
) -> DataFrame:
    """Exercise the write modes on the totals table and return it, with exactly one row per receipt.

    Historical receipts are loaded and then overwritten by a reload. Receipts dated ``append_from`` or later
    are appended. A final error-if-exists write is rejected because the table already exists.
    """
    lines = read_table(spark, data_dir, "receipt_lines")
    table = Table(spark, f"{database or create_scratch_database(spark)}.receipt_totals")
    historical_lines = lines.filter(f"date_key < {date_literal(append_from)}")
    write_receipt_totals(historical_lines, table)
    write_receipt_totals(historical_lines, table)
    write_receipt_totals(
        lines.filter(f"date_key >= {date_literal(append_from)}"),
        table,
        WriteMode.APPEND,
    )
    try:
        write_receipt_totals(lines, table, WriteMode.REFUSE)
    except AnalysisException as error:
        if error.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
            raise
        logger.warning("Refused to load %s, which already exists", table.name)
    return table.read()
