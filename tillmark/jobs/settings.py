"""Report job settings. In increasing precedence: defaults, config file, environment variables, arguments."""

from __future__ import annotations

import json
import os
import re
import tomllib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from datetime import UTC, date, datetime
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from tillmark.functions.periods import Period
from tillmark.jobs.staging import StagingArea
from tillmark.plans.profiles import (
    BUILT_IN_PROFILES,
    CountryProfile,
    Rules,
    select_profiles,
)
from tillmark.plans.slices import resolve_period
from tillmark.sources.readers import Sources
from tillmark.sources.tables import Table

ENVIRONMENT_PREFIX = "TILLMARK_"


@dataclass(frozen=True)
class Settings:
    """Configuration for a single report run.

    Attributes:
        source_dir: Directory containing the input tables.
        source_tables: Locations of individual input tables by name; takes precedence over ``source_dir``.
        source_format: A file format, or 'table' when the locations are catalog names.
        destination: The report table, as ``database.table``.
        destination_path: Storage location of the report table. Defaults to Spark's warehouse directory.
        staging_path: Location of staged slices and their metadata. Defaults to a folder next to the report table.
        countries: Country codes to report on, as they appear in the source data.
        country_rules: ``CountryProfile`` fields by country code, used to override a built-in profile or
            register a new country.
        start_month, end_month: An explicit range as yyyy-MM-dd, used only when both are given.
        last_n_months: Number of complete months before ``run_date`` to restate when no explicit range is given.
        run_date: Logical date of the run. Defaults to the date of ``now``.
        now: UTC time used to timestamp and expire staging tables. Defaults to the system clock.
        run_log: Table to which each run appends the status and row counts of its slices.
        watch_line_edits: Also hash line amounts in incremental runs to detect in-place updates.
            The first run after changing this setting recomputes every slice.
        months_per_commit: Number of months published per write. Stop requests are honoured between writes.
        max_attempts, retry_seconds: Maximum attempts for a failing slice, and the initial exponential backoff delay.
        timeout_seconds: Time limit after which the run requests a stop.
        stale_staging_hours: Age at which another run's staging table is considered orphaned.
        skip_cleanup: Skip the cleanup of stale staging tables at the start of the run.
        cleanup_wait_seconds: Maximum time to wait for that cleanup before continuing.
        staging_lifetime_hours: Time to live (TTL) of a staging table.
        spark_settings: Spark session configs that the CLI applies on top of the recommended ones.
    """

    source_dir: str | None = None
    source_tables: Mapping[str, str] = field(default_factory=dict)
    source_format: str = "parquet"
    destination: str = "loyalty.monthly_report"
    destination_path: str | None = None
    destination_format: str = "parquet"
    staging_path: str | None = None
    countries: Sequence[str] = ("ITA", "ESP")
    country_rules: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)
    start_month: str | None = None
    end_month: str | None = None
    last_n_months: int = 3
    run_date: date | None = None
    now: datetime | None = None
    run_id: str | None = None
    run_log: str | None = None
    watch_line_edits: bool = False
    months_per_commit: int = 12
    max_attempts: int = 5
    retry_seconds: float = 1.0
    timeout_seconds: float | None = None
    stale_staging_hours: float = 1.0
    skip_cleanup: bool = False
    cleanup_wait_seconds: float = 25.0
    staging_lifetime_hours: float = 24.0
    spark_settings: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if "." not in self.destination:
            raise ValueError(
                f"destination must be database.table, not {self.destination!r}"
            )
        if self.run_id and not re.fullmatch(r"\w+", self.run_id, re.ASCII):
            raise ValueError(
                f"run_id may hold letters, digits and underscores only, not {self.run_id!r}"
            )
        if min(self.months_per_commit, self.max_attempts) < 1:
            raise ValueError("months_per_commit and max_attempts must be at least 1")

    @property
    def database(self) -> str:
        return self.destination.rpartition(".")[0]

    def clock(self) -> datetime:
        """Return ``now``, or the current time if it is unset, as a naive UTC datetime."""
        timestamp = self.now or datetime.now(UTC)
        return (
            timestamp.astimezone(UTC).replace(tzinfo=None)
            if timestamp.tzinfo
            else timestamp
        )

    def period(self) -> Period:
        run_date = self.run_date or self.clock().date()
        return resolve_period(
            self.start_month, self.end_month, self.last_n_months, run_date
        )

    def rules(self) -> Rules:
        profiles = {profile.code: profile for profile in BUILT_IN_PROFILES}
        for code, overrides in self.country_rules.items():
            _reject_unknown_keys(overrides or {}, CountryProfile, f"rules for {code}")
            profiles[code] = replace(
                profiles.get(code, CountryProfile(code)), **(overrides or {})
            )
        return Rules(select_profiles(self.countries, profiles.values()))

    def sources(self, spark: SparkSession) -> Sources:
        if self.source_dir:
            return Sources.in_folder(
                spark, self.source_dir, self.source_format
            ).replacing(**self.source_tables)
        return Sources(spark, self.source_tables, self.source_format)

    def report_table(self, spark: SparkSession) -> Table:
        return Table(
            spark,
            self.destination,
            partition_by=("Mois", "Country"),
            sort_by=("Enseigne",),
            description="Monthly loyalty KPIs and household retention per country and banner",
            location=self.destination_path,
            file_format=self.destination_format,
            small_partitions=True,
        )

    def staging_area(self, spark: SparkSession) -> StagingArea:
        return StagingArea(
            spark,
            self.database,
            self.staging_path or self.report_table(spark).beside("staging"),
        )


def _parse_bool(text: str) -> bool:
    return bool(json.loads(text.lower()))


# Parsers for non-string settings that are supplied as strings.
_SETTING_PARSERS: Mapping[str, Callable[[str], Any]] = {
    "source_tables": json.loads,
    "countries": lambda text: [
        code.strip() for code in text.split(",") if code.strip()
    ],
    "country_rules": json.loads,
    "last_n_months": int,
    "run_date": date.fromisoformat,
    "now": datetime.fromisoformat,
    "watch_line_edits": _parse_bool,
    "months_per_commit": int,
    "max_attempts": int,
    "retry_seconds": float,
    "timeout_seconds": float,
    "stale_staging_hours": float,
    "skip_cleanup": _parse_bool,
    "cleanup_wait_seconds": float,
    "staging_lifetime_hours": float,
    "spark_settings": json.loads,
}


def load_settings(
    path: str | None = None,
    environment: Mapping[str, str] = os.environ,
    defaults: Mapping[str, Any] | None = None,
    **overrides: Any,
) -> Settings:
    """Merge ``defaults``, a TOML, JSON or YAML file, ``TILLMARK_<SETTING>`` variables and ``overrides``, in that order.

    ``path`` defaults to ``TILLMARK_SETTINGS``, if set. Mappings are deep-merged, so a later layer can
    override one exclusion list without repeating the others.
    """
    path = path or environment.get(f"{ENVIRONMENT_PREFIX}SETTINGS")
    env_vars = {
        setting.name: ENVIRONMENT_PREFIX + setting.name.upper()
        for setting in fields(Settings)
    }
    env_values = {
        name: environment[env_var]
        for name, env_var in env_vars.items()
        if env_var in environment
    }
    values: dict[str, Any] = {}
    for layer in (
        defaults or {},
        _read_config_file(Path(path)) if path else {},
        env_values,
        overrides,
    ):
        _reject_unknown_keys(layer, Settings, "settings")
        values = _merge_settings(
            values, {name: _parse_setting(name, value) for name, value in layer.items()}
        )
    return Settings(**values)


def _read_config_file(path: Path) -> dict[str, Any]:
    text = path.read_text(encoding="utf-8")
    if path.suffix == ".json":
        return json.loads(text)
    if path.suffix in (".yaml", ".yml"):
        try:
            import yaml
        except ImportError as error:
            raise ValueError(
                f"Reading {path} needs PyYAML; TOML and JSON need nothing"
            ) from error
        return yaml.safe_load(text) or {}
    return tomllib.loads(text)


def _parse_setting(name: str, value: Any) -> Any:
    if isinstance(value, date) and name != "now":
        value = value.strftime("%Y-%m-%d")
    if not isinstance(value, str):
        return value
    try:
        return _SETTING_PARSERS.get(name, str)(value)
    except ValueError as error:
        raise ValueError(f"{name} cannot be {value!r}: {error}") from error


def _merge_settings(
    base: Mapping[str, Any], overrides: Mapping[str, Any]
) -> dict[str, Any]:
    merged = dict(base)
    for key, value in overrides.items():
        both_mappings = isinstance(value, Mapping) and isinstance(
            base.get(key), Mapping
        )
        merged[key] = _merge_settings(base[key], value) if both_mappings else value
    return merged


def _reject_unknown_keys(
    values: Mapping[str, Any], dataclass_type: type, label: str
) -> None:
    unknown_keys = set(values) - {member.name for member in fields(dataclass_type)}
    if unknown_keys:
        raise ValueError(f"Unknown {label}: {', '.join(sorted(unknown_keys))}")
