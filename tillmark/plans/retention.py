"""Households retained, gained and lost between two consecutive 12-month windows.

A household's purchase history at a banner is a 64-bit bitmask with one bit per month. History is thus
scanned once for all report months, and windows are compared with bitwise operations instead of joins.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns
from tillmark.functions.numbers import safe_divide
from tillmark.functions.periods import (
    AS_OF,
    WINDOW_MONTHS,
    Period,
    date_literal,
    month_index,
    calendar_months_between,
)
from tillmark.functions.retail import NO_CARD_KEY, TOTAL_BANNER, is_online
from tillmark.operators.banner_sales import LEVEL_KEY, aggregate_with_country_total
from tillmark.operators.headers import join_headers
from tillmark.operators.households import HOUSEHOLD_KEY, card_accounts
from tillmark.operators.receipts import drop_null_receipt_keys
from tillmark.operators.sites import (
    join_banners,
    count_site_matches,
    site_stores,
    with_banners,
)
from tillmark.plans.profiles import Rules
from tillmark.plans.slices import MAX_REPORT_MONTHS, validate_period_length
from tillmark.sources.readers import Sources
from tillmark.sources.schemas import RECEIPT_KEY

SHOPPER_KEY = ["country_key", "banner", "shopper"]
RETENTION_CONDITIONS = {
    "households": "known AND in_month",
    "retained": "known AND in_current AND in_previous",
    "gained": "known AND in_current AND NOT in_previous",
    "lost": "known AND in_previous AND NOT in_current",
    "unknown_current": "NOT known AND in_current",
    "unknown_previous": "NOT known AND in_previous",
}
CALENDAR_BLOCK_MONTHS = 60
_WINDOW_MASK = (1 << WINDOW_MONTHS) - 1


def with_shopper(headers: DataFrame, rules: Rules) -> DataFrame:
    """Add the ``online``, ``shopper`` and ``is_visit`` columns to the headers.

    The shopper is the card key or the customer id, depending on the country. A receipt without a card
    is not a visit, while one without a customer id counts as a visit with a null shopper.
    """
    return headers.withColumns(
        {"by_card": rules.by_card, "online": is_online()}
    ).selectExpr(
        "*",
        "IF(by_card, card_key, cust_id) AS shopper",
        f"NOT by_card OR card_key <> '{NO_CARD_KEY}' AS is_visit",
    )


def join_reported_banners(df: DataFrame, sources: Sources, rules: Rules) -> DataFrame:
    """Filter ``with_shopper`` output to visits and return one row per visit and reported ``banner``."""
    banners = count_site_matches(
        with_banners(site_stores(sources).filter(rules.keeps_store)), "online", "banner"
    )
    return join_banners(df.filter("is_visit"), banners, sources)


def reported_visits(
    sources: Sources, rules: Rules, date_filter: Column | None = None
) -> DataFrame:
    """Return reported receipts that have lines, with their ``banner`` and ``shopper``, once per header."""
    headers = with_shopper(
        drop_null_receipt_keys(rules.scope(sources.headers, date_filter)).filter(
            rules.keeps_header
        ),
        rules,
    )
    visit_headers = join_reported_banners(headers, sources, rules).selectExpr(
        *RECEIPT_KEY, "banner", "shopper"
    )
    line_receipt_keys = drop_null_receipt_keys(
        rules.scope(sources.lines, date_filter)
    ).selectExpr(*RECEIPT_KEY)
    return join_headers(line_receipt_keys.distinct(), visit_headers, sources)


def with_household(shoppers: DataFrame, sources: Sources, rules: Rules) -> DataFrame:
    """Add each shopper's ``household``, which is null for a card without an account. Drop unknown cards.

    Callers aggregate by shopper first. The card table is then joined to a few rows per card, however
    often a card is used, and may be of any size.
    """
    if not rules.reads_cards:
        return shoppers.withColumnRenamed("shopper", "household")
    return (
        shoppers.withColumn("by_card", rules.by_card)
        .join(
            card_accounts(sources.cards),
            F.expr("by_card AND shopper = card_key"),
            "left",
        )
        .filter("NOT by_card OR card_key IS NOT NULL")
        .selectExpr("*", "IF(by_card, account_key, shopper) AS household")
    )


def household_presence(sources: Sources, rules: Rules, period: Period) -> DataFrame:
    """Return a bitmask of purchase months by household and banner, covering ``period`` and its lookback.

    Bit ``n`` of ``month_bits`` represents ``n`` months before the period's last month. A household has
    one row per card, and presence from separate batches of lines can be unioned.
    """
    history = period.with_history()
    visits = reported_visits(
        sources.pruned(rules.codes, history), rules, history.contains()
    )
    return presence_from_visits(visits, sources, rules, period)


def presence_from_visits(
    visits: DataFrame, sources: Sources, rules: Rules, period: Period
) -> DataFrame:
    """Compute ``household_presence`` from rows with a shopper, a banner and any ``date_key`` in the sale month."""
    validate_period_length(period)
    shoppers = (
        visits.withColumn(
            "age", calendar_months_between("date_key", date_literal(period.last))
        )
        .groupBy(*SHOPPER_KEY)
        .agg(*aliased_columns(month_bits="bit_or(shiftleft(1L, age))"))
    )
    return with_household(shoppers, sources, rules).selectExpr(
        *HOUSEHOLD_KEY, "banner", "month_bits"
    )


def calendar_presence(visits: DataFrame, sources: Sources, rules: Rules) -> DataFrame:
    """Compute a period-independent ``presence_from_visits`` that can be stored and reused for any period.

    The calendar is split into fixed blocks of ``CALENDAR_BLOCK_MONTHS``, whose bits count back from ``last_month``.
    """
    shoppers = (
        visits.withColumn(
            "age",
            CALENDAR_BLOCK_MONTHS
            - 1
            - F.pmod(month_index("date_key"), F.lit(CALENDAR_BLOCK_MONTHS)),
        )
        .groupBy(
            *SHOPPER_KEY,
            *aliased_columns(last_month="add_months(trunc(date_key, 'month'), age)"),
        )
        .agg(*aliased_columns(month_bits="bit_or(shiftleft(1L, age))"))
    )
    return with_household(shoppers, sources, rules).selectExpr(
        *HOUSEHOLD_KEY, "banner", "last_month", "month_bits"
    )


def presence_for_period(presence_blocks: DataFrame, period: Period) -> DataFrame:
    """Convert ``calendar_presence`` to ``household_presence`` for ``period``. Later months are shifted out."""
    aligned_bits = "IF(ahead >= 0, shiftright(month_bits, ahead), shiftleft(month_bits, -ahead)) AS month_bits"
    return (
        presence_blocks.withColumn(
            "ahead", calendar_months_between(date_literal(period.last), "last_month")
        )
        .filter(
            f"ahead < {CALENDAR_BLOCK_MONTHS} AND -ahead < {len(period.with_history())}"
        )
        .selectExpr(*HOUSEHOLD_KEY, "banner", aligned_bits)
    )


def retention_counts(presence: DataFrame, period: Period) -> DataFrame:
    """Count the ``households`` buying in each ``report_month``, and those ``retained``, ``gained``
    and ``lost`` between its two windows, per banner and country total.

    A status with no households has a null count. Sales to a null household are not counted, but turn
    a null ``gained`` or ``lost`` into 0 when they fall in the current or previous window respectively.
    """
    return finalize_retention_counts(partial_retention_counts(presence, period))


def partial_retention_counts(presence: DataFrame, period: Period) -> DataFrame:
    """Compute partial counts for ``RETENTION_CONDITIONS``, which are additive over disjoint sets of households."""
    validate_period_length(period)
    households = aggregate_with_country_total(
        presence, HOUSEHOLD_KEY, aliased_columns(month_bits="bit_or(month_bits)")
    )
    window_flags = (
        households.selectExpr("*", f"explode(sequence(0, {len(period) - 1})) AS age")
        .selectExpr(
            *LEVEL_KEY,
            "age",
            "household IS NOT NULL AS known",
            "getbit(month_bits, age) = 1 AS in_month",
            f"(shiftright(month_bits, age) & {_WINDOW_MASK}) <> 0 AS in_current",
            f"(shiftright(month_bits, age + {WINDOW_MONTHS}) & {_WINDOW_MASK}) <> 0 AS in_previous",
        )
        .filter("in_current OR in_previous")
    )
    count_exprs = {
        name: f"count_if({condition})"
        for name, condition in RETENTION_CONDITIONS.items()
    }
    counts = window_flags.groupBy("age", *LEVEL_KEY).agg(
        *aliased_columns(**count_exprs)
    )
    return counts.selectExpr(
        f"add_months({date_literal(period.last)}, -age) AS report_month",
        "* EXCEPT (age)",
    )


def finalize_retention_counts(partial_counts: DataFrame) -> DataFrame:
    """Convert ``partial_retention_counts`` to ``retention_counts`` by applying its null handling."""
    return partial_counts.selectExpr(
        "report_month",
        *LEVEL_KEY,
        "households",
        "nullif(retained, 0) AS retained",
        "IF(gained + unknown_current > 0, gained, NULL) AS gained",
        "IF(lost + unknown_previous > 0, lost, NULL) AS lost",
    )


def retention_history(sources: Sources, rules: Rules, period: Period) -> DataFrame:
    """Return monthly retention of known households for every banner with at least one in either window."""
    sources.check(*rules.tables)
    presence = household_presence(sources, rules, period).filter(
        "household IS NOT NULL"
    )
    return (
        retention_counts(presence, period)
        .filter("is_total OR banner IS NOT NULL")
        .fillna(0, ["retained", "gained", "lost"])
        .select(
            "report_month",
            *aliased_columns(
                country=rules.label,
                is_total="is_total",
                banner=f"IF(is_total, '{TOTAL_BANNER}', banner)",
            ),
            "retained",
            "gained",
            "lost",
            safe_divide("retained", "retained + lost").alias("retention_rate"),
        )
    )


def retention_status(sources: Sources, rules: Rules, as_of: date) -> DataFrame:
    """Return each household's retention status per non-null banner and at country level."""
    sources.check(*rules.tables)
    boundary = date_literal(Period.before(as_of).first)

    def status_expr(first_date: str, last_date: str) -> str:
        return f"CASE WHEN {first_date} >= {boundary} THEN 'gained' WHEN {last_date} < {boundary} THEN 'lost' ELSE 'retained' END"

    lookback = Period.before(as_of, 2 * WINDOW_MONTHS)
    shoppers = (
        reported_visits(
            sources.pruned(rules.codes, lookback), rules, lookback.contains()
        )
        .groupBy(*SHOPPER_KEY)
        .agg(*aliased_columns(first_date="min(date_key)", last_date="max(date_key)"))
    )
    household_window = "OVER (PARTITION BY country_key, household)"
    return (
        with_household(shoppers, sources, rules)
        .filter("household IS NOT NULL")
        .groupBy(*HOUSEHOLD_KEY, "banner")
        .agg(*aliased_columns(first_date="min(first_date)", last_date="max(last_date)"))
        .select(
            rules.label.alias("country"),
            "banner",
            "household",
            *aliased_columns(
                status=status_expr("first_date", "last_date"),
                country_status=status_expr(
                    f"min(first_date) {household_window}",
                    f"max(last_date) {household_window}",
                ),
            ),
            "last_date",
        )
        .filter("banner IS NOT NULL")
    )


def banner_retention_history(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return retention per banner over the last 37 months, including banners that have stopped selling."""
    return retention_history(
        Sources.in_folder(spark, data_dir),
        Rules(),
        Period.before(as_of, MAX_REPORT_MONTHS),
    )


def household_retention_status(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return household-level detail of the latest retention counts, for win-back and welcome campaigns."""
    return retention_status(Sources.in_folder(spark, data_dir), Rules(), as_of)
