"""Per-country reporting rules. Adding a country requires only a new profile, with no query changes."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import StrEnum
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.columns import any_of
from tillmark.functions.retail import (
    not_excluded,
    brand_exclusion_filter,
    online_exclusion_filter,
    recode,
)
from tillmark.sources.schemas import SCHEMAS


class Identity(StrEnum):
    """How a country identifies cardholders and households."""

    CARD = "card"  # Cardholders by the line's card flag, households by the account of the header's card.
    CUSTOMER_ID = "customer_id"  # Both by the header's customer id.


@dataclass(frozen=True)
class CountryProfile:
    """Reporting settings and exclusions for one country.

    An empty list excludes nothing. A non-empty list also drops rows where its column is null.

    Attributes:
        code: Country code in the source tables.
        label: Country label in the report, if it differs from ``code``.
        excluded_chain_keys: Store formats to exclude. Defaults to cash and carry.
        excluded_chains: Chain names to exclude, including their stores' online sales. Case-sensitive.
        excluded_brands: Trading brands to exclude. Case-insensitive.
        excluded_online_orders: Exclusion rules for e-commerce orders, each a set of equality conditions
            on header columns.
    """

    code: str
    label: str | None = None
    identity: Identity = Identity.CARD
    excluded_chain_keys: Sequence[str] = ("CAC",)
    excluded_chains: Sequence[str] = ()
    excluded_brands: Sequence[str] = ()
    excluded_online_orders: Sequence[Mapping[str, str]] = ()

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+", self.code, re.ASCII):
            raise ValueError(
                f"A country code holds letters, digits and underscores only, not {self.code!r}"
            )
        object.__setattr__(self, "identity", Identity(self.identity))
        for exclusions in (
            self.excluded_chain_keys,
            self.excluded_chains,
            self.excluded_brands,
        ):
            if isinstance(exclusions, str):
                raise ValueError(
                    f"{self.code}: exclusions must be lists, not the single text {exclusions!r}"
                )
        rule_cols = {
            column.lower() for rule in self.excluded_online_orders for column in rule
        }
        unknown_cols = rule_cols - set(SCHEMAS["receipt_headers"].names)
        if unknown_cols:
            raise ValueError(
                f"{self.code}: headers have no column {', '.join(sorted(unknown_cols))}"
            )

    @property
    def report_label(self) -> str:
        return self.label or self.code

    @property
    def needs_header(self) -> bool:
        """Whether any rule uses header columns, in which case lines without a header are excluded."""
        return bool(self.excluded_brands) or any(self.excluded_online_orders)

    def keeps_chain_key(self) -> Column:
        return not_excluded(F.col("chain_type_key"), self.excluded_chain_keys)

    def keeps_chain(self) -> Column:
        return not_excluded(F.col("chain_type_desc"), self.excluded_chains)

    def keeps_brand(self) -> Column:
        return brand_exclusion_filter(self.excluded_brands)

    def keeps_order(self) -> Column:
        return online_exclusion_filter(self.excluded_online_orders)


# The labels and exclusions that the published report uses.
ITALY = CountryProfile("ITA", "IT", excluded_chains=("SUPECO", "Galerie", "AUTRES"))
SPAIN = CountryProfile(
    "ESP",
    "SP",
    Identity.CUSTOMER_ID,
    excluded_brands=("supeco",),
    excluded_online_orders=({"business_brand": "alcampo", "activity_type": "ECM"},),
)
# Spain's alternative e-commerce rules: exclude store pickups and non-food home deliveries.
CHANNEL_RULES = (
    {"delivery_channel": "PICKUP_STORE"},
    {"business_service": "Home Delivery Non Food"},
)
SPAIN_BY_CHANNEL = replace(SPAIN, excluded_online_orders=CHANNEL_RULES)

BUILT_IN_PROFILES = (ITALY, SPAIN)


def select_profiles(
    codes: Iterable[str], profiles: Iterable[CountryProfile]
) -> list[CountryProfile]:
    """Return the profile for each distinct country code, raising ``ValueError`` if a code has no profile."""
    profiles_by_code = {profile.code: profile for profile in profiles}
    codes = list(dict.fromkeys(codes))
    unsupported = [code for code in codes if code not in profiles_by_code]
    if unsupported:
        raise ValueError(
            f"No rules are registered for {unsupported}; the supported countries are {list(profiles_by_code)}"
        )
    return [profiles_by_code[code] for code in codes]


class Rules:
    """Country profiles combined into expressions on ``country_key``, so that one plan handles all countries."""

    def __init__(self, profiles: Iterable[CountryProfile] = BUILT_IN_PROFILES) -> None:
        self._profiles = tuple(profiles)
        for names in (
            [profile.code for profile in self],
            [profile.report_label for profile in self],
        ):
            if len(set(names)) < len(names):
                raise ValueError(f"Countries must differ in code and in label: {names}")

    def __iter__(self) -> Iterator[CountryProfile]:
        return iter(self._profiles)

    @property
    def codes(self) -> list[str]:
        return [profile.code for profile in self]

    @property
    def reads_cards(self) -> bool:
        return any(profile.identity is Identity.CARD for profile in self)

    @property
    def tables(self) -> list[str]:
        """The input tables required for these countries' reports."""
        return [
            "receipt_lines",
            "receipt_headers",
            "sites",
            "stores",
            *(["cards"] if self.reads_cards else []),
        ]

    @cached_property
    def covers(self) -> Column:
        return self._countries(lambda profile: True)

    @cached_property
    def by_card(self) -> Column:
        return self._countries(lambda profile: profile.identity is Identity.CARD)

    @cached_property
    def needs_header(self) -> Column:
        return self._countries(lambda profile: profile.needs_header)

    @cached_property
    def label(self) -> Column:
        return recode(
            "country_key",
            {profile.code: profile.label for profile in self if profile.label},
        )

    @cached_property
    def keeps_store(self) -> Column:
        return self.each(
            lambda profile: profile.keeps_chain_key() & profile.keeps_chain()
        )

    @cached_property
    def keeps_header(self) -> Column:
        return self.each(lambda profile: profile.keeps_brand() & profile.keeps_order())

    def each(self, predicate: Callable[[CountryProfile], Column]) -> Column:
        """Build a filter that applies ``predicate`` with each row's country profile; false for other countries."""
        country = F.col("country_key")
        return any_of(
            (country == profile.code) & predicate(profile) for profile in self
        )

    def scope(self, df: DataFrame, date_filter: Column | None) -> DataFrame:
        """Filter lines or headers to these countries and ``date_filter``, or to any non-null date if it is None."""
        return df.filter(
            self.covers
            & (F.expr("date_key IS NOT NULL") if date_filter is None else date_filter)
        )

    def _countries(self, predicate: Callable[[CountryProfile], bool]) -> Column:
        return F.col("country_key").isin(
            [profile.code for profile in self if predicate(profile)]
        )
