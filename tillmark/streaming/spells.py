"""Streaming sessionization of receipt headers into household activity spells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillmark.functions.columns import aliased_columns
from tillmark.operators.households import HOUSEHOLD_KEY, visits
from tillmark.sources.readers import Sources
from tillmark.streaming.feeds import get_table_location, replay
from tillmark.streaming.journal import BucketedStateStore
from tillmark.workspace import cached, create_scratch_database

LAPSE_DAYS = 90


def sessionize_visits(
    visit_dates: DataFrame, lapse_days: int = LAPSE_DAYS
) -> DataFrame:
    """Return one row per spell: a sequence of a household's visit dates with no gap longer than ``lapse_days``.

    Each spell stores its distinct ``dates``, so that a late-arriving visit can be distinguished from a
    duplicate.
    """
    starts_expr = f"filter(sequence(1, size(dates)), i -> i = 1 OR datediff(dates[i - 1], dates[i - 2]) > {lapse_days:d})"
    next_start_expr = "coalesce(get(starts, n + 1), size(dates) + 1)"
    spells_expr = f"transform(starts, (start, n) -> slice(dates, start, {next_start_expr} - start))"
    return (
        visit_dates.groupBy(*HOUSEHOLD_KEY)
        .agg(*aliased_columns(dates="sort_array(collect_set(date_key))"))
        .selectExpr("*", f"{starts_expr} AS starts")
        .selectExpr(*HOUSEHOLD_KEY, f"explode({spells_expr}) AS dates")
        .selectExpr(
            *HOUSEHOLD_KEY,
            "dates[0] AS spell_start",
            "element_at(dates, -1) AS spell_end",
            "bigint(size(dates)) AS visit_days",
            "dates",
        )
    )


def get_spell_state_store(
    spark: SparkSession, name: str, location: str | None = None
) -> BucketedStateStore:
    return BucketedStateStore(spark, name, location, keys=HOUSEHOLD_KEY)


def track_spells(
    headers: DataFrame,
    sources: Sources,
    state_store: BucketedStateStore,
    lapse_days: int = LAPSE_DAYS,
) -> DataStreamWriter:
    """Recompute spells only for the households in each micro-batch. A late visit may extend a spell or merge two."""

    def merge_spells(spells: DataFrame) -> DataFrame:
        return sessionize_visits(
            spells.selectExpr(*HOUSEHOLD_KEY, "explode(dates) AS date_key"), lapse_days
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(
            sessionize_visits(
                visits(sources.replacing(receipt_headers=batch)), lapse_days
            )
        ) as batch_spells:
            state_store.update(batch_id, batch_spells, merge_spells)

    return headers.writeStream.foreachBatch(process_batch)


def stream_household_spells(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Stream all headers into activity spells to track lapses and reactivations as they happen."""
    sources = Sources.in_folder(spark, data_dir)
    sources.check("cards")
    state_store = get_spell_state_store(
        spark,
        f"{database or create_scratch_database(spark)}.household_spells",
        get_table_location(folder, "spells"),
    )
    replay(
        sources,
        ["receipt_headers"],
        lambda headers: track_spells(headers, sources, state_store),
        folder,
    )
    return state_store.read().drop("dates")
