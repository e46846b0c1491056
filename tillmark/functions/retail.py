"""Column expressions for the business rules applied to point-of-sale receipts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmark.functions.columns import all_of, any_of

# Point-of-sale codes and report labels.
NO_CARD_KEY = "-1"
ONLINE_ACTIVITY = "ECM"
ONLINE_BANNER = "E-commerce"
TOTAL_BANNER = "Total Group"


def amount_in_euros() -> Column:
    """Return the line amount in euros, or null if the amount or exchange rate is null."""
    return F.expr("sal_amt_wtax * euro_rate")


def is_online() -> Column:
    """Return whether a header is an e-commerce order. The result is never null."""
    return F.expr(f"activity_type <=> '{ONLINE_ACTIVITY}'")


def sale_banner(online: Column) -> Column:
    """Return the banner a sale is attributed to: e-commerce if online, otherwise the store's chain name."""
    return F.when(online, ONLINE_BANNER).otherwise(F.col("chain_type_desc"))


def recode(column: str, labels: Mapping[str, str]) -> Column:
    """Map codes to their labels, leaving unmapped codes unchanged."""
    code = F.col(column)
    return F.coalesce(
        *(F.when(code == key, label) for key, label in labels.items()), code
    )


def not_excluded(value: Column, excluded: Iterable[str]) -> Column:
    """Return a predicate that filters out excluded values. Nulls are also filtered out unless the list is empty."""
    excluded = list(excluded)
    return ~value.isin(excluded) if excluded else F.lit(True)


def brand_exclusion_filter(brands: Iterable[str]) -> Column:
    """Return a predicate that filters out the given trading brands, case-insensitively."""
    return not_excluded(F.lower("business_brand"), (brand.lower() for brand in brands))


def online_exclusion_filter(rules: Iterable[Mapping[str, str]]) -> Column:
    """Return a predicate that filters out e-commerce headers matching any rule.

    A rule is a set of equality conditions on header columns; empty rules are ignored. The predicate
    deliberately uses three-valued logic: a header is also dropped if nulls make its match unknown.
    """
    matches = [
        all_of(F.col(name) == value for name, value in rule.items())
        for rule in rules
        if rule
    ]
    if not matches:
        return F.lit(True)
    return ~(F.expr(f"activity_type = '{ONLINE_ACTIVITY}'") & any_of(matches))
