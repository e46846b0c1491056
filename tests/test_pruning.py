"""Tests for partition pruning in household analyses of receipts partitioned by month."""

from datetime import date

import pytest

from tests.support import SINGLE_STORE_TABLES, assert_rows_equal, header, line
from tillmark.functions.periods import Period, DatesBefore, truncate_to_month
from tillmark.operators.households import banner_visits, purchases, store_visits, visits
from tillmark.sources.readers import RECEIPT_TABLES, Sources

DAYS = ["2025-01-10", "2025-02-10", "2025-02-20", "2025-03-10"]
FEBRUARY = Period(date(2025, 2, 1), date(2025, 2, 1))


@pytest.fixture
def by_month(spark, folder_of, tmp_path):
    """Return sources with receipts partitioned by month. The March files are corrupted so that reading them fails."""
    headers = [header(day, cust_id="K1") for day in DAYS]
    unpartitioned_sources = Sources.in_folder(
        spark,
        folder_of(
            receipt_lines=[*map(line, DAYS)],
            receipt_headers=headers,
            **SINGLE_STORE_TABLES
        ),
    )
    for table in RECEIPT_TABLES:
        df = unpartitioned_sources.read(table).withColumn(
            "sale_month", truncate_to_month()
        )
        df.write.parquet(str(tmp_path / table), partitionBy="sale_month")
        (march_file,) = (tmp_path / table).glob("*2025-03-01/*.parquet")
        march_file.write_bytes(b"not Parquet")
    return unpartitioned_sources.replacing(
        **{table: str(tmp_path / table) for table in RECEIPT_TABLES}
    )


@pytest.mark.parametrize(
    ("dates", "days"),
    [(FEBRUARY, DAYS[1:3]), (DatesBefore(date(2025, 2, 15)), DAYS[:2])],
)
def test_pruned_partitions_are_not_scanned_for_data_or_statistics(
    by_month, no_broadcasts, dates, days
):
    for operator in (visits, store_visits, banner_visits, purchases):
        assert_rows_equal(
            operator(by_month, dates).selectExpr("string(date_key)"),
            [(day,) for day in days],
        )


def test_pruned_sources_are_cached_for_same_months(by_month):
    february_sources = by_month.pruned(dates=FEBRUARY)
    assert february_sources is not by_month and february_sources is by_month.pruned(
        dates=FEBRUARY
    ) is february_sources.pruned(dates=FEBRUARY)
