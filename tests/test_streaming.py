"""Tests for streaming jobs across micro-batches: late data, lagging feeds and batch replay after a failure."""

from datetime import date, datetime
from itertools import count

import pytest

from tests.support import (
    SINGLE_STORE_TABLES,
    assert_matches_sql,
    assert_rows_equal,
    header,
    line,
    shuffles_at_most,
    write_table,
)
from tillmark import ITALY, Period, Rules, Settings, Sources, Table, loyalty_report
from tillmark.jobs.report_run import read_report
from tillmark.streaming import feeds as feeds_module
from tillmark.streaming.alerts import get_alert_table, raise_alerts
from tillmark.streaming.feeds import catch_up, read_feed_stream, replay
from tillmark.streaming.header_versions import append_new_versions
from tillmark.streaming.matching import match_arrivals, match_receipts, add_match_flag
from tillmark.streaming.report import maintain_report
from tillmark.streaming.site_sales import maintain_site_sales, get_site_sales_table
from tillmark.streaming.snapshots import SnapshotStateStore
from tillmark.streaming.spells import (
    get_spell_state_store,
    stream_household_spells,
    track_spells,
)
from tillmark.streaming.sql import HOUSEHOLD_SPELLS
from tillmark.warehouse.headers import get_header_table
from tillmark.workspace import materialize


class StreamDirectories:
    """Manage the input and checkpoint directories of a streaming job under test."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.numbers = count()

    def stream(self, table):
        (self.folder / table).mkdir()
        return read_feed_stream(self.spark, str(self.folder / table), table)

    def deliver(self, job, **tables):
        for table, rows in tables.items():
            write_table(
                self.folder / table / f"{next(self.numbers)}.parquet", table, rows
            )
        return catch_up(job, str(self.folder / "checkpoint"))

    def repeat_last_batch(self, job):
        """Replay the last micro-batch, simulating a crash between writing its output and committing the checkpoint."""
        commits_dir = self.folder / "checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for filename in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / filename).unlink()
        self.deliver(job)
        assert (commits_dir / str(last_batch_id)).exists()


@pytest.fixture
def feeds(spark, tmp_path):
    return StreamDirectories(spark, tmp_path)


def test_site_sales_count_late_lines_exactly_once(spark, feeds, database):
    table = get_site_sales_table(spark, f"{database}.sales")
    job = maintain_site_sales(feeds.stream("receipt_lines"), table)
    feeds.deliver(
        job, receipt_lines=[line("2024-01-05"), line("2024-01-06"), line("2025-03-01")]
    )
    feeds.deliver(
        job, receipt_lines=[line("2024-01-05", amount=5, loaded_at="2025-03-02")]
    )
    feeds.repeat_last_batch(job)
    assert_rows_equal(
        table.read().select("date_key", "line_count", "revenue"),
        [
            (date(2024, 1, 5), 2, 15),
            (date(2024, 1, 6), 1, 10),
            (date(2025, 3, 1), 1, 10),
        ],
    )


def test_header_versions_deduplicate_years_later_and_keep_corrections(
    spark, feeds, database
):
    table = get_header_table(spark, f"{database}.versions")
    job = append_new_versions(feeds.stream("receipt_headers"), table)
    feeds.deliver(job, receipt_headers=[header("2021-01-05", customer=None)] * 2)
    resent_headers = [
        header("2021-01-05", customer=customer_id, loaded_at="2025-01-01")
        for customer_id in (None, "")
    ]
    feeds.deliver(job, receipt_headers=resent_headers)
    feeds.repeat_last_batch(job)
    assert_rows_equal(table.read().select("cust_id"), [(None,), ("",)])


def test_lines_are_buffered_for_lagging_header_feed_then_evicted(
    spark, feeds, database
):
    daily_state = SnapshotStateStore(spark, f"{database}.days")
    job = match_receipts(
        feeds.stream("receipt_lines"), feeds.stream("receipt_headers"), daily_state
    )

    def get_january_metrics():
        return [
            row[2:]
            for row in daily_state.read()
            .filter("date_key = DATE '2025-01-01'")
            .collect()
        ]

    lines = [
        line("2025-01-01", "in time", 1),
        line("2025-01-01", "too late", 2),
        line("2025-03-01"),
    ]
    feeds.deliver(job, receipt_lines=lines)
    assert get_january_metrics() == [(0, 2, 0, 3)]
    late_headers = [
        *[header("2025-01-01", "in time", loaded_at="2025-01-08")] * 2,
        header("2025-01-01", "too late", loaded_at="2025-01-08 00:00:00.000001"),
        header("2025-03-02"),
    ]
    feeds.deliver(job, receipt_headers=late_headers)
    feeds.repeat_last_batch(job)
    assert get_january_metrics() == [(1, 1, 1, 2)]
    assert_rows_equal(
        spark.table(f"{daily_state.name}_open").select("date_key"),
        [(date(2025, 3, 1),), (date(2025, 3, 2),)],
    )


def test_late_visit_merges_two_spells(spark, feeds, folder_of, database):
    spell_state = get_spell_state_store(spark, f"{database}.spells")
    job = track_spells(
        feeds.stream("receipt_headers"),
        Sources.in_folder(spark, folder_of()),
        spell_state,
    )
    other_household_header = header("2024-01-01", customer="K2")
    feeds.deliver(
        job,
        receipt_headers=[
            header("2024-01-01"),
            header("2024-06-29"),
            other_household_header,
        ],
    )
    assert spell_state.read().count() == 3
    feeds.deliver(job, receipt_headers=[header("2024-03-31"), header("2024-01-01")])
    feeds.repeat_last_batch(job)
    assert_rows_equal(
        spell_state.read().select(
            "household", "spell_start", "spell_end", "visit_days"
        ),
        [
            ("K1", date(2024, 1, 1), date(2024, 6, 29), 3),
            ("K2", date(2024, 1, 1), date(2024, 1, 1), 1),
        ],
    )


def test_alert_is_upserted_as_its_hourly_window_updates(spark, feeds, database):
    def make_slow_query(finish_time):
        return {
            "job_id": 1,
            "finished_at": f"2025-03-30 {finish_time}",
            "seconds": 500.0,
        }

    table = get_alert_table(spark, f"{database}.alerts")
    job = raise_alerts(feeds.stream("query_log"), table)
    feeds.deliver(job, query_log=[make_slow_query("02:00"), make_slow_query("02:50")])
    feeds.deliver(job, query_log=[{**make_slow_query("02:59"), "seconds": 1.0}])
    feeds.repeat_last_batch(job)
    assert_rows_equal(
        table.read().select("window_start", "statements", "costly_count"),
        [(datetime(2025, 3, 30, 2), 3, 2)],
    )
    assert (
        feeds.deliver(
            job, query_log=[make_slow_query("02:00") | {"finished_at": "2025-03-01"}]
        )
        == 4
    )


def test_late_line_recomputes_retention_only_for_its_country(
    spark, feeds, folder_of, database
):
    headers = [header("2025-03-05"), header("2023-06-01")]
    sources = Sources.in_folder(
        spark, folder_of(receipt_headers=headers, **SINGLE_STORE_TABLES)
    )
    table = Settings(destination=f"{database}.report").report_table(spark)
    job = maintain_report(
        feeds.stream("receipt_lines"),
        sources,
        Rules(),
        Period.before(date(2025, 4, 1), 2),
        table,
    )

    def get_spain_metrics():
        metric_columns = [
            "CA_Tous_Clients",
            "Nb_transactions_Tous_Clients",
            "nb_foyers_constants",
            "nb_foyers_gagnes",
        ]
        return (
            table.read()
            .filter("Country = 'SP' AND Enseigne = 'Hyper'")
            .select(*metric_columns)
        )

    feeds.deliver(
        job, receipt_lines=[line("2025-03-05"), line("2025-03-05", country_key="ITA")]
    )
    assert_rows_equal(get_spain_metrics(), [(10, 1, None, 1)])
    italy_files = {path for path in table.read().inputFiles() if "Country=IT" in path}
    feeds.deliver(job, receipt_lines=[line("2025-03-05"), line("2023-06-01")])
    feeds.repeat_last_batch(job)
    assert_rows_equal(get_spain_metrics(), [(20, 1, 1, None)])
    assert italy_files and italy_files <= set(table.read().inputFiles())


def test_report_stream_advances_period_without_reingesting_lines(
    spark, feeds, folder_of, database
):
    purchase_dates = {
        "retained": ["2023-06-01", "2024-12-05", "2025-01-05"],
        "lost": ["2023-02-01", "2024-01-31"],
        "forgotten": ["2023-01-31"],
        "gained": ["2025-01-31", "2031-01-01", "9999-12-31"],
    }
    lines = [
        line(day, name) for name, days in purchase_dates.items() for day in days
    ] + [line("2025-01-09", country_key="ITA")]
    headers = [
        header(day, name, name) for name, days in purchase_dates.items() for day in days
    ]
    late_lines = [line("2025-01-05", "retained"), line("2024-12-05", "retained")]
    sources = Sources.in_folder(
        spark,
        folder_of(
            receipt_lines=lines + late_lines,
            receipt_headers=headers,
            **SINGLE_STORE_TABLES,
        ),
    )
    december, january = (Period.before(date(2025, month, 1), 1) for month in (1, 2))
    table = Settings(destination=f"{database}.report").report_table(spark)
    periods = [december]
    job = maintain_report(
        stream := feeds.stream("receipt_lines"),
        sources,
        Rules(),
        lambda: periods[-1],
        table,
    )
    feeds.deliver(job, receipt_lines=lines)
    december_rows = read_report(table).collect()
    assert {
        (row.Mois, row.nb_foyers_constants, row.nb_foyers_perdus)
        for row in december_rows
    } == {(december.last, 2, 1)}

    periods.append(january)
    feeds.deliver(job, receipt_lines=late_lines)
    feeds.repeat_last_batch(job)
    assert_rows_equal(
        read_report(table),
        december_rows + loyalty_report(sources, Rules(), january).collect(),
    )
    assert spark.table(f"{table.name}_receipts").filter(december.contains()).isEmpty()
    with pytest.raises(ValueError, match="has forgotten the months before 2025-01"):
        maintain_report(stream, sources, Rules(), december, table)
    with pytest.raises(ValueError, match="built under the rules"):
        maintain_report(stream, sources, Rules([ITALY]), january, table)


@pytest.mark.parametrize("broadcasts", [True, False])
def test_small_batch_does_not_shuffle_or_rewrite_large_state(
    spark, tmp_path, folder_of, database, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    headers = [header("2025-03-05", str(i), f"K{i}") for i in range(1000)]
    sources = Sources.in_folder(
        spark, folder_of(receipt_headers=headers[:20], **SINGLE_STORE_TABLES)
    )
    report_table = Settings(destination=f"{database}.report").report_table(spark)
    period = Period.before(date(2025, 4, 1), 1)
    spell_state = get_spell_state_store(spark, f"{database}.spells")
    versions_table = get_header_table(spark, f"{database}.versions")
    lines = [line("2025-03-05", str(i)) for i in range(1000)]
    jobs = {
        "spells_batches": (
            "receipt_headers",
            headers,
            lambda stream: track_spells(stream, sources, spell_state),
        ),
        "versions": (
            "receipt_headers",
            headers,
            lambda stream: append_new_versions(stream, versions_table),
        ),
        "report_receipts_batches": (
            "receipt_lines",
            lines,
            lambda stream: maintain_report(
                stream, sources, Rules(), period, report_table
            ),
        ),
    }
    for state_table, (table, rows, build_job) in jobs.items():
        (tmp_path / state_table).mkdir()
        feeds = StreamDirectories(spark, tmp_path / state_table)
        job = build_job(feeds.stream(table))
        feeds.deliver(job, **{table: rows})
        initial_files = set(
            Table(spark, f"{database}.{state_table}").read().inputFiles()
        )
        with shuffles_at_most(spark, 50):
            feeds.deliver(job, **{table: [rows[0], rows[1] | {"trx_key": "new"}]})
        assert initial_files and initial_files < set(
            Table(spark, f"{database}.{state_table}").read().inputFiles()
        )


def test_interrupted_stream_resumes_from_checkpoint_with_new_catalog(
    spark, tangled_dir, tmp_path, monkeypatch
):
    def catch_up_then_interrupt(job, checkpoint):
        catch_up(job, checkpoint)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(feeds_module, "catch_up", catch_up_then_interrupt)
        stream_household_spells(spark, tangled_dir, folder=str(tmp_path))
    for _ in ("resumed", "with nothing left to do"):
        spells_df = stream_household_spells(spark, tangled_dir, folder=str(tmp_path))
        assert_matches_sql(spells_df, tangled_dir, HOUSEHOLD_SPELLS)


@pytest.mark.parametrize("layout", ["file", "partitioned folder"])
def test_replay_streams_backlog_without_copying_it(spark, folder_of, tmp_path, layout):
    days = [
        "2023-06-01",
        "2025-01-31",
        "2025-01-31",
        "2025-02-01",
        "2025-03-01",
        "2025-04-10",
    ]
    sources = Sources.in_folder(spark, folder_of(receipt_lines=map(line, days)))
    rows = sources.lines.orderBy("loaded_at").collect()
    if layout == "partitioned folder":
        sources.lines.write.parquet(str(tmp_path / "lines"), partitionBy="country_key")
        sources = sources.replacing(receipt_lines=str(tmp_path / "lines"))
    batches, input_files = [], []

    def collect_batch(batch_df, _):
        batches.append(batch_df.drop("file").orderBy("loaded_at").collect())
        input_files.append([row.file for row in batch_df.collect()])

    def build_job(lines_df):
        return lines_df.selectExpr(
            "*", "input_file_name() AS file"
        ).writeStream.foreachBatch(collect_batch)

    replay(
        sources, ["receipt_lines"], build_job, cuts=[date(2025, 2, 1), date(2025, 3, 1)]
    )
    assert batches == [rows[:3], rows[3:4], rows[4:]]
    assert all(sources.locations["receipt_lines"] in path for path in input_files[0])


def test_report_scans_batch_once_for_sales_and_once_for_visits(
    spark, feeds, folder_of, database
):
    days = ["2023-06-01", "2025-03-05"]
    sources = Sources.in_folder(
        spark, folder_of(receipt_headers=map(header, days), **SINGLE_STORE_TABLES)
    )
    table = Settings(destination=f"{database}.report").report_table(spark)
    job = maintain_report(
        feeds.stream("receipt_lines"),
        sources,
        Rules(),
        Period.before(date(2025, 4, 1), 1),
        table,
    )
    write_table(
        feeds.folder / "receipt_lines" / "all.parquet", "receipt_lines", map(line, days)
    )
    query = (
        job.option("checkpointLocation", str(feeds.folder / "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2 * len(
        days
    )
    assert_rows_equal(
        table.read().select("CA_Tous_Clients", "nb_foyers_constants"), [(10, 1)] * 2
    )


def test_skewed_receipt_key_is_matched_across_multiple_tasks(spark, skew_in_small):
    key_exprs = "DATE '2025-01-01' AS date_key, 'ITA' AS country_key, 'S1' AS site_key, 'S' AS trx_type, 'POS' AS rec_src"
    arrivals_df = spark.range(0, 3000, numPartitions=4).selectExpr(
        *key_exprs.split(", "),
        "IF(id % 50 = 7, string(id), 'hot') AS trx_key",
        "TIMESTAMP_NTZ '2025-01-01' + id * INTERVAL 1 HOUR AS loaded_at",
        "id IN (500, 2000) AS has_header",
    )
    flagged_rows = (
        add_match_flag(materialize(arrivals_df), 168)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert sum(row.matched for row in flagged_rows) == 2 * (168 + 1 + 168 - 7)
    assert len({row.task for row in flagged_rows if row.trx_key == "hot"}) > 1


def test_matching_shuffles_at_most_input_row_count(
    spark, feeds, database, no_broadcasts
):
    daily_state = SnapshotStateStore(spark, f"{database}.days")
    trx_keys = [str(i) for i in range(500)]
    streams = []
    for table, make_row in (("receipt_lines", line), ("receipt_headers", header)):
        write_table(
            feeds.folder / table / "all.parquet",
            table,
            [make_row("2025-03-05", trx_key) for trx_key in trx_keys],
        )
        streams.append(read_feed_stream(spark, str(feeds.folder / table), table))
    with shuffles_at_most(spark, 1000):
        catch_up(
            match_receipts(*streams, daily_state), str(feeds.folder / "checkpoint")
        )
    assert_rows_equal(
        daily_state.read().select("matched_lines", "unmatched_lines"), [(500, 0)]
    )


@pytest.mark.parametrize("rows_per_task", [100, 100_000])
def test_regular_and_skewed_keys_match_consistently_across_dst_transition(
    spark, rows_per_task
):
    key_exprs = "DATE '2025-03-01' AS date_key, 'ITA' AS country_key, 'S1' AS site_key, 'S' AS trx_type, 'POS' AS rec_src"
    arrivals_df = spark.range(0, 1500, numPartitions=2).selectExpr(
        *key_exprs.split(", "),
        "CASE id % 10 WHEN 7 THEN string(id % 70) WHEN 3 THEN NULL ELSE 'hot' END AS trx_key",
        "TIMESTAMP_NTZ '2025-03-01' + id * INTERVAL 1 HOUR AS loaded_at",
        "id IN (600, 603, 607, 717, 1200) AS has_header",
    )
    assert_rows_equal(
        match_arrivals(arrivals_df, 168, rows_per_task),
        add_match_flag(arrivals_df, 168).collect(),
    )
