"""The 23-column loyalty report: one row per month, country and banner, plus each country's total."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tillmark.functions.columns import aliased_columns
from tillmark.functions.numbers import safe_divide, round_to_whole_units
from tillmark.functions.periods import WINDOW_MONTHS, Period
from tillmark.functions.retail import TOTAL_BANNER
from tillmark.operators.banner_sales import group_receipts
from tillmark.plans.kpis import (
    sales_kpis,
    build_shopper_receipts,
    aggregate_site_months,
    with_household_counts,
)
from tillmark.plans.profiles import Rules
from tillmark.plans.retention import (
    join_reported_banners,
    household_presence,
    presence_from_visits,
    retention_counts,
)
from tillmark.sources.readers import Sources
from tillmark.workspace import materialize

# Downstream consumers depend on these column names and their order.
_COLUMNS = (
    ("Mois", DateType(), "First day of the reported month"),
    ("Country", StringType(), "Label of the country"),
    ("Enseigne", StringType(), "Banner, or Total Group for the whole country"),
    ("CA_Tous_Clients", DoubleType(), "Euros sold to anyone"),
    ("CA_Tous_Clients_local", DoubleType(), "Reserved; always null"),
    ("CA_Porteurs", DoubleType(), "Euros sold to cardholders"),
    ("CA_Porteurs_local", DoubleType(), "Reserved; always null"),
    ("Taux_CA_encarte", DoubleType(), "Fraction of the euros sold to cardholders"),
    ("Nb_transactions_Tous_Clients", LongType(), "Receipts with a header"),
    (
        "Nb_transactions_porteurs",
        LongType(),
        "Receipts with a header and a line sold to a cardholder",
    ),
    (
        "Taux_transactions_encartees",
        DoubleType(),
        "Fraction of the receipts made by cardholders",
    ),
    ("Nb_foyers", LongType(), "Distinct households buying in the month"),
    ("Frequence_porteurs", DoubleType(), "Cardholder receipts per household"),
    ("Panier_moyen_Porteurs", DoubleType(), "Euros per cardholder receipt"),
    ("nb_articles", LongType(), "Units sold to anyone, rounded"),
    ("nb_articles_porteur", LongType(), "Units sold to cardholders, rounded"),
    ("Families", LongType(), "Reserved; always null"),
    ("Seniors", LongType(), "Reserved; always null"),
    ("CA_promo", DoubleType(), "Euros sold on promotion"),
    ("CA_promo_local", DoubleType(), "Reserved; always null"),
    (
        "nb_foyers_constants",
        LongType(),
        "Households buying in the last 12 months and in the 12 before",
    ),
    (
        "nb_foyers_gagnes",
        LongType(),
        "Households buying in the last 12 months but not in the 12 before",
    ),
    (
        "nb_foyers_perdus",
        LongType(),
        "Households buying in the 12 months before the last 12 but not since",
    ),
)
REPORT_SCHEMA = StructType(
    [
        StructField(name, dtype, True, {"comment": comment})
        for name, dtype, comment in _COLUMNS
    ]
)


def loyalty_report(
    sources: Sources,
    rules: Rules,
    period: Period,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Build the report for every country in ``rules`` and every month in ``period``.

    Retention needs two years of receipts, but only their keys, so short periods scan their sales
    separately. For a year or more the two scans would overlap too much, so lines and headers are joined
    once, and ``materialize_fn`` materializes the aggregated result for both KPIs and retention.
    """
    history = period.with_history()
    if len(period) < WINDOW_MONTHS:
        groups = aggregate_site_months(
            sources.pruned(rules.codes, period), rules, period.contains()
        )
        presence = household_presence(sources, rules, period)
    else:
        receipts = materialize_fn(
            build_shopper_receipts(
                sources.pruned(rules.codes, history), rules, history.contains()
            )
        )
        groups = group_receipts(
            receipts.filter("is_first").filter(period.contains("sale_month"))
        )
        visits = join_reported_banners(receipts, sources, rules).withColumnRenamed(
            "sale_month", "date_key"
        )
        presence = presence_from_visits(visits, sources, rules, period)
    return assemble_report(
        sales_kpis(groups, sources, rules), retention_counts(presence, period), rules
    )


def assemble_report(kpis: DataFrame, retention: DataFrame, rules: Rules) -> DataFrame:
    """Combine ``sales_kpis`` and ``retention_counts`` and map them to the report schema.

    Stores without a chain name form a second 'Total Group' row, which has its own monthly KPIs
    but the country's retention. Month, country and banner are therefore not a unique key.
    """

    def banner_or_country_count(count_col: str) -> str:
        country_total = f"max(IF(is_total, {count_col}, NULL)) OVER (PARTITION BY sale_month, country_key)"
        return f"IF(banner IS NULL, {country_total}, {count_col})"

    exprs = {
        "Mois": "sale_month",
        "Country": rules.label,
        "Enseigne": f"coalesce(banner, '{TOTAL_BANNER}')",
        "CA_Tous_Clients": "double(revenue)",
        "CA_Porteurs": "double(cardholder_revenue)",
        "Taux_CA_encarte": safe_divide("cardholder_revenue", "revenue"),
        "Nb_transactions_Tous_Clients": "transactions",
        "Nb_transactions_porteurs": "cardholder_transactions",
        "Taux_transactions_encartees": safe_divide(
            "cardholder_transactions", "transactions"
        ),
        "Nb_foyers": "households",
        "Frequence_porteurs": safe_divide("cardholder_transactions", "households"),
        "Panier_moyen_Porteurs": safe_divide(
            "cardholder_revenue", "cardholder_transactions"
        ),
        "nb_articles": round_to_whole_units("quantity"),
        "nb_articles_porteur": round_to_whole_units("cardholder_quantity"),
        "CA_promo": "double(promo_revenue)",
        "nb_foyers_constants": banner_or_country_count("retained"),
        "nb_foyers_gagnes": banner_or_country_count("gained"),
        "nb_foyers_perdus": banner_or_country_count("lost"),
    }
    columns = {
        name: exprs.get(name, f"CAST(NULL AS {dtype.simpleString()})")
        for name, dtype, _ in _COLUMNS
    }
    return with_household_counts(kpis, retention).select(*aliased_columns(**columns))
