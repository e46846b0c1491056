"""Tests for source readers, table writes and maintenance, and text file import and export."""

import random
from datetime import date
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    header,
    line,
    shuffles_at_most,
    fetch_sql_rows,
)
from tillmark import Period, Rules, Sources, Table, loyalty_report
from tillmark.jobs.sql import SCHEDULED_REPORT_REFRESH
from tillmark.sources.readers import read_table
from tillmark.sources.schemas import SCHEMAS, SourceError
from tillmark.sources.tables import WriteMode
from tillmark.sources.text_files import TEXT_FORMATS, export_text, load_text
from tillmark.streaming.header_versions import stream_header_dedup
from tillmark.streaming.matching import stream_receipt_matching
from tillmark.streaming.site_sales import stream_daily_site_sales
from tillmark.streaming.spells import stream_household_spells
from tillmark.warehouse import compaction
from tillmark.warehouse.compaction import (
    CompactionError,
    FileLimits,
    compact,
    list_data_files,
    line_table_compaction,
)
from tillmark.warehouse.erasure import (
    DEFAULT_CUTOFF,
    erase_inactive,
    inactive_household_erasure,
)
from tillmark.warehouse.feeds import load_feeds
from tillmark.warehouse.headers import (
    delete_header_rows,
    get_header_table,
    header_upsert,
    upsert_headers,
)
from tillmark.warehouse.presence import (
    household_month_merge,
    merge_visits,
    get_presence_table,
)
from tillmark.warehouse.receipts import receipt_totals_table
from tillmark.warehouse.sql import LINE_PARTITIONS, PROTECTED_CARDS

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        values, "month date, name string, amount int"
    )


@pytest.fixture(params=["in the database", "at a location"])
def table(request, spark, database, tmp_path):
    location = str(tmp_path / "amounts") if request.param == "at a location" else None
    return Table(
        spark, f"{database}.amounts", partition_by=["month"], location=location
    )


def read_table_contents(table):
    return table.read().select("month", "name", "amount")


def list_partition_files(table, month):
    return {path for path in table.read().inputFiles() if f"month={month}" in path}


def test_write_modes(spark, database, rows):
    table = Table(spark, f"{database}.amounts", partition_by=["month"])
    table.save(rows((JANUARY, "old", 1)))
    table.save(rows((FEBRUARY, "a", 2)))
    table.save(rows((FEBRUARY, "b", 3)), WriteMode.APPEND)
    table.append(rows((MARCH, "c", 4)).select("amount", "month", "name"))
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        table.save(rows((MARCH, "refused", 5)), WriteMode.REFUSE)
    assert_rows_equal(
        read_table_contents(table),
        [(FEBRUARY, "a", 2), (FEBRUARY, "b", 3), (MARCH, "c", 4)],
    )


def test_save_does_not_overwrite_non_empty_location(spark, database, tmp_path, rows):
    (tmp_path / "notes.txt").write_text("not part of the table")
    with pytest.raises(ValueError, match="would empty"):
        Table(spark, f"{database}.amounts", location=str(tmp_path)).save(
            rows((JANUARY, "a", 1))
        )
    assert (tmp_path / "notes.txt").exists()


def test_replace_and_upsert_rewrite_only_affected_partitions(spark, table, rows):
    table.save(
        rows((JANUARY, "a", 1), (FEBRUARY, "a", 2), (None, None, 3), (None, "b", 4)),
        WriteMode.REFUSE,
    )
    january_files = list_partition_files(table, JANUARY)
    table.replace_partitions(rows((FEBRUARY, "z", 9)))
    table.replace_partitions(rows())
    table.upsert(rows((None, None, 30), (MARCH, "c", 5)), ["month", "name"])

    expected = [
        (JANUARY, "a", 1),
        (FEBRUARY, "z", 9),
        (None, None, 30),
        (None, "b", 4),
        (MARCH, "c", 5),
    ]
    assert_rows_equal(read_table_contents(table), expected)
    assert list_partition_files(table, JANUARY) == january_files
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "STATIC"


def test_delete_keeps_rows_with_null_predicate_and_drops_empty_partitions(
    spark, table, rows
):
    initial_df = rows(
        (JANUARY, "a", 1),
        (FEBRUARY, "b", 9),
        (FEBRUARY, "c", None),
        (MARCH, "d", 9),
        (None, "e", 9),
    )
    table.save(initial_df, WriteMode.REFUSE)
    january_files = list_partition_files(table, JANUARY)
    march_files = list_partition_files(table, MARCH)

    assert table.delete(F.col("amount") > 5) == 3
    assert table.delete(F.col("amount") > 5) == 0
    assert_rows_equal(
        read_table_contents(table), [(JANUARY, "a", 1), (FEBRUARY, "c", None)]
    )
    assert_rows_equal(
        spark.sql(f"SHOW PARTITIONS {table.name}"),
        [("month=2025-01-01",), ("month=2025-02-01",)],
    )
    assert list_partition_files(table, JANUARY) == january_files
    assert not any(Path(unquote(urlparse(path).path)).exists() for path in march_files)


def test_external_table_is_recovered_when_missing_from_catalog(
    spark, database, tmp_path, rows
):
    table = Table(
        spark,
        f"{database}.amounts",
        partition_by=["month"],
        location=str(tmp_path / "it's here"),
    )
    table.create(rows().schema)
    table.append(rows((JANUARY, "a", 1)))
    spark.sql(f"DROP TABLE {table.name}")
    table.upsert(rows((JANUARY, "b", 2)), ["month", "name"])
    assert_rows_equal(
        read_table_contents(table), [(JANUARY, "a", 1), (JANUARY, "b", 2)]
    )


def test_create_rejects_existing_table_with_different_partitioning(
    spark, database, rows
):
    Table(spark, f"{database}.amounts").save(rows((JANUARY, "a", 1)))
    with pytest.raises(ValueError, match="is partitioned by"):
        Table(spark, f"{database}.amounts", partition_by=["month"]).create(
            rows().schema
        )


def test_file_and_catalog_sources_match_columns_case_insensitively(
    spark, database, tmp_path
):
    cards = spark.createDataFrame(
        [("x", "A1", "C1")], "extra string, ACCOUNT_KEY string, Card_Key string"
    )
    cards.write.orc(str(tmp_path / "cards.orc"))
    cards.write.saveAsTable(f"{database}.cards")
    file_sources = Sources.in_folder(spark, str(tmp_path), "orc")
    catalog_sources = Sources(spark, {"cards": f"{database}.cards"}, "table")
    for sources in (file_sources, catalog_sources):
        sources.check("cards")
        assert_rows_equal(sources.cards, [("C1", "A1")])
        with pytest.raises(SourceError, match="sites"):
            sources.check("sites")


def test_feed_with_missing_or_mistyped_column_fails_before_writing(
    spark, folder_of, database
):
    sources = Sources.in_folder(spark, folder_of(receipt_lines=[line("2025-01-05")]))
    bad_sources = sources.replacing(
        receipt_headers=sources.headers.drop("cust_id").withColumn("site_key", F.lit(1))
    )
    with pytest.raises(
        SourceError, match="site_key is int, not string; cust_id is missing"
    ):
        load_feeds(bad_sources, database)
    assert not spark.catalog.tableExists(f"{database}.receipt_lines")


def test_load_feeds_is_idempotent_and_preserves_rows(spark, folder_of, database):
    lines = [
        line("2025-01-05", country_key=""),
        line(None, amount=None),
        *[line("2025-01-05", amount=None)] * 2,
    ]
    sources = Sources.in_folder(spark, folder_of(receipt_lines=lines))
    load_feeds(sources, database)
    counts = load_feeds(sources, database).drop("source")

    assert_rows_equal(
        counts,
        [
            ("loaded", JANUARY, "", 1),
            ("null_key", None, "ESP", 1),
            ("null_amount", JANUARY, "ESP", 2),
        ],
    )
    quarantined = spark.table(f"{database}.receipt_lines_quarantine").drop("outcome")
    assert_rows_equal(
        quarantined, sources.lines.filter("sal_amt_wtax IS NULL").collect()
    )


def test_upsert_keeps_latest_header_regardless_of_batch_order(
    spark, folder_of, database
):
    versions = [
        header("2025-01-05", customer="old", loaded_at="2025-01-06"),
        header("2025-01-05", customer=None, loaded_at="2025-02-01"),
        header(
            "2025-01-05", customer="tied", activity_type=None, loaded_at="2025-02-01"
        ),
    ]
    batches = [
        read_table(spark, folder_of(receipt_headers=[version]), "receipt_headers")
        for version in versions
    ]
    for name, ordered_batches in (("forwards", batches), ("backwards", batches[::-1])):
        table = get_header_table(spark, f"{database}.{name}")
        for batch in ordered_batches:
            upsert_headers(table, batch)
        assert_rows_equal(
            table.read().select("activity_type", "cust_id"), [("STORE", None)]
        )


def test_headers_with_incomplete_key_are_quarantined(spark, folder_of, database):
    folder = folder_of(
        receipt_headers=[header("2025-01-05"), header("2025-01-05", ticket=None)]
    )
    assert header_upsert(spark, folder, database).count() == 1
    assert_rows_equal(
        spark.table(f"{database}.current_headers_quarantine").select("trx_key"),
        [(None,)],
    )


def test_late_arriving_visit_updates_only_its_month_partition(spark, database):
    def make_visits(*days):
        values = [("ESP", "K1", day.replace(day=1), day) for day in days]
        return spark.createDataFrame(
            values,
            "country_key string, household string, sale_month date, date_key date",
        )

    table = get_presence_table(spark, f"{database}.presence")
    merge_visits(table, make_visits(date(2025, 1, 31), date(2025, 2, 2)))
    february_files = list_partition_files(table, FEBRUARY)
    merge_visits(table, make_visits(date(2025, 1, 1), date(2025, 1, 31)))

    assert_rows_equal(
        table.read().select("visit_days", "first_date", "last_date"),
        [(2, JANUARY, date(2025, 1, 31)), (1, date(2025, 2, 2), date(2025, 2, 2))],
    )
    assert february_files and list_partition_files(table, FEBRUARY) == february_files


@pytest.mark.parametrize("file_format", TEXT_FORMATS)
def test_export_round_trips_arbitrary_text(spark, folder_of, tmp_path, file_format):
    # Synthetic data covering every character that is special to a CSV or JSON parser.
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\\N",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "'",
        "\0",
    ]
    tokens += ["\N{BYTE ORDER MARK}", "\N{LINE SEPARATOR}", "🛒", "007", "null"]
    rng = random.Random(0)
    texts = [
        None,
        "",
        "x" * 50_000,
        *tokens,
        *("".join(rng.choices(tokens, k=4)) for _ in range(2000)),
    ]
    timestamp = "2025-03-30 02:30:00.000001"
    headers = [
        header(
            "2025-03-30",
            customer=text,
            business_service=rng.choice(texts),
            loaded_at=timestamp,
        )
        for text in texts
    ]
    original = read_table(spark, folder_of(receipt_headers=headers), "receipt_headers")
    export_text(original, str(tmp_path / "export"), file_format)
    loaded = load_text(
        spark,
        str(tmp_path / "export"),
        file_format,
        original.schema,
        str(tmp_path / "quarantine"),
    )
    assert_rows_equal(loaded, original.collect())


@pytest.mark.parametrize(
    ("file_format", "good", "bad"),
    # The malformed records are synthetic.
    [
        (
            "csv",
            "table_id,creation_time\nfine,2025-01-01T00:00:00",
            ["late,yesterday", "too,many,fields"],
        ),
        (
            "json",
            '{"table_id": "fine"}',
            ['{"table_id": "late", "creation_time": "yesterday"}', '{"table_id": '],
        ),
    ],
)
def test_malformed_records_are_quarantined(spark, tmp_path, file_format, good, bad):
    (tmp_path / "export").write_text("\n".join([good, *bad]) + "\n")
    quarantine_path = str(tmp_path / "quarantine")
    loaded = load_text(
        spark,
        str(tmp_path / "export"),
        file_format,
        SCHEMAS["table_inventory"],
        quarantine_path,
    )
    assert_rows_equal(loaded.select("table_id"), [("fine",)])
    assert_rows_equal(
        spark.read.parquet(quarantine_path).select("raw_record"),
        [(record,) for record in bad],
    )


@pytest.mark.parametrize(
    "job",
    [
        receipt_totals_table,
        header_upsert,
        household_month_merge,
        delete_header_rows,
        inactive_household_erasure,
        line_table_compaction,
        stream_daily_site_sales,
        stream_header_dedup,
        stream_receipt_matching,
        stream_household_spells,
    ],
)
def test_job_with_missing_column_fails_before_writing(spark, folder_of, database, job):
    folder = folder_of(
        receipt_lines=[line("2025-01-05")], receipt_headers=[header("2025-01-05")]
    )
    for name, column in (
        ("receipt_lines", "euro_rate"),
        ("receipt_headers", "cust_id"),
    ):
        pq.write_table(
            pq.read_table(f"{folder}/{name}.parquet").drop_columns(column),
            f"{folder}/{name}.parquet",
        )
    with pytest.raises(SourceError, match="is missing"):
        job(spark, folder, database=database)
    assert spark.sql(f"SHOW TABLES IN {database}").filter("NOT isTemporary").isEmpty()


def test_upsert_shuffles_only_receipts_in_batch(spark, folder_of, database):
    existing = [header("2025-01-05", str(i)) for i in range(1000)] + [
        header("2025-02-05")
    ]
    batch = [
        header("2025-01-05", ticket, "new", loaded_at="2025-03-01")
        for ticket in ("7", "unknown")
    ]
    table = get_header_table(spark, f"{database}.headers")
    upsert_headers(
        table, read_table(spark, folder_of(receipt_headers=existing), "receipt_headers")
    )
    february_files = list_partition_files(table, FEBRUARY)
    with shuffles_at_most(spark, 10):
        upsert_headers(
            table,
            read_table(spark, folder_of(receipt_headers=batch), "receipt_headers"),
        )
    assert_rows_equal(
        table.read().groupBy("cust_id").count(), [("K1", 1000), ("new", 2)]
    )
    assert february_files and list_partition_files(table, FEBRUARY) == february_files


def test_erasure_purges_ids_from_files_preserves_report_and_is_idempotent(
    spark, tangled_dir, database
):
    erased = inactive_household_erasure(spark, tangled_dir, database=database)
    headers = get_header_table(spark, f"{database}.header_history")
    cards = Table(spark, f"{database}.card_history")
    assert_matches_sql(
        cards.read(), tangled_dir, f"FROM cards WHERE card_key IN ({PROTECTED_CARDS})"
    )
    sources = Sources.in_folder(spark, tangled_dir).replacing(
        receipt_headers=erased, cards=cards.read()
    )
    assert_matches_sql(
        loyalty_report(sources, Rules(), Period(JANUARY, MARCH)),
        tangled_dir,
        SCHEDULED_REPORT_REFRESH,
    )

    database_dir = Path(urlparse(spark.catalog.getDatabase(database).locationUri).path)
    files = set(database_dir.rglob("*.parquet"))
    on_disk = {
        (card,)
        for file in files
        for card in pq.ParquetFile(file).read()["card_key"].drop_null().to_pylist()
    }
    assert on_disk <= set(fetch_sql_rows(tangled_dir, PROTECTED_CARDS))
    erase_inactive(headers, cards, DEFAULT_CUTOFF)
    assert set(database_dir.rglob("*.parquet")) == files


def test_inactive_card_is_retained_only_if_its_account_has_an_active_card(
    spark, folder_of
):
    scans = [("2023-02-01", "used"), ("2023-02-01", "-1"), (None, "undated")]
    scans += [("2023-01-31", "relative"), ("2023-01-31", "idle")]
    cards = [
        ("used", "A"),
        ("relative", "A"),
        ("-1", "B"),
        ("idle", "B"),
        ("used", None),
        ("undated", None),
    ]
    folder = folder_of(
        receipt_headers=[header(day, card, card, card_key=card) for day, card in scans],
        cards=cards,
    )
    assert_rows_equal(
        inactive_household_erasure(spark, folder).select(
            "trx_key", "card_key", "cust_id"
        ),
        [
            ("used",) * 3,
            ("-1",) * 3,
            ("relative", "relative", None),
            ("idle", None, None),
            ("undated", None, None),
        ],
    )


def test_compaction_merges_small_files_splits_large_files_and_preserves_rows(
    spark, folder_of, database
):
    load_dates = ["2025-01-06", "2025-04-01", "2025-07-01"]
    countries = ["ITA", "ita", "", None]
    lines = [
        line("2025-01-05", country_key=code, loaded_at=day)
        for code in countries
        for day in load_dates
    ]
    lines += [line(None)] * 9 + [line("2025-02-05")] * 5
    folder = folder_of(receipt_lines=lines)
    limits = FileLimits(target_rows=4, max_rows=6)
    result = line_table_compaction(spark, folder, limits, database)

    assert_matches_sql(
        result.drop("files_before", "files_after"), folder, LINE_PARTITIONS
    )
    assert_rows_equal(
        result.select("line_count", "files_before", "files_after"),
        [(3, 3, 1)] * 4 + [(9, 1, 3), (5, 1, 1)],
    )
    table = Table(
        spark, f"{database}.line_history", partition_by=("sale_month", "country_part")
    )
    assert_matches_sql(
        table.read().drop(*table.partition_by), folder, "FROM receipt_lines"
    )
    files = list_data_files(table).collect()
    compact(table, limits)
    assert_rows_equal(list_data_files(table), files)


def test_compaction_keeps_original_files_on_row_count_mismatch(
    spark, database, rows, monkeypatch
):
    table = Table(spark, f"{database}.amounts", partition_by=["month"])
    for amount in (1, 2):
        table.save(rows((JANUARY, "a", amount)), WriteMode.APPEND)
    files = list_partition_files(table, JANUARY)
    original_lookup = compaction.lookup
    monkeypatch.setattr(
        compaction, "lookup", lambda *args: original_lookup(*args).filter("amount = 1")
    )
    with pytest.raises(CompactionError, match="off by 1"):
        compact(table)
    assert len(files) == 2 and list_partition_files(table, JANUARY) == files


@pytest.mark.parametrize("file_format", TEXT_FORMATS)
def test_export_is_compressed(spark, tmp_path, file_format):
    df = spark.range(0, 2000, numPartitions=1).selectExpr(
        "id", "repeat('Home Delivery ', 5) AS service"
    )
    export_text(df, str(tmp_path / "export"), file_format)
    assert (
        sum(file.stat().st_size for file in (tmp_path / "export").iterdir())
        < 2000 * 70 / 4
    )
    loaded = load_text(
        spark,
        str(tmp_path / "export"),
        file_format,
        df.schema,
        str(tmp_path / "quarantine"),
    )
    assert_rows_equal(loaded, df.collect())
