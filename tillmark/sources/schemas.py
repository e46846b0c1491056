"""Declared schemas of the input tables. All columns are nullable."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_LONG = LongType()
_TIMESTAMP_NTZ = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_RECEIPT_KEY_TYPES = {
    "date_key": DateType(),
    "country_key": _STRING,
    "site_key": _STRING,
    "trx_key": _STRING,
    "trx_type": _STRING,
    "rec_src": _STRING,
}

RECEIPT_KEY = list(_RECEIPT_KEY_TYPES)
SITE_KEY = ["country_key", "site_key"]
STORE_KEY = ["country_key", "store_key"]
HEADER_DETAIL_COLUMNS = [
    "activity_type",
    "card_key",
    "cust_id",
    "business_brand",
    "delivery_channel",
    "business_service",
]

SCHEMAS = {
    "receipt_lines": _build_schema(
        **_RECEIPT_KEY_TYPES,
        sal_amt_wtax=DecimalType(18, 2),
        euro_rate=DecimalType(9, 6),
        card_flag=_STRING,
        promo_flag=_STRING,
        sal_unit_qty=DecimalType(18, 3),
        loaded_at=_TIMESTAMP_NTZ,
    ),
    "receipt_headers": _build_schema(
        **_RECEIPT_KEY_TYPES,
        **dict.fromkeys(HEADER_DETAIL_COLUMNS, _STRING),
        loaded_at=_TIMESTAMP_NTZ,
    ),
    "cards": _build_schema(card_key=_STRING, account_key=_STRING),
    "sites": _build_schema(
        country_key=_STRING, site_key=_STRING, main_site_key=_STRING
    ),
    "stores": _build_schema(
        country_key=_STRING,
        store_key=_STRING,
        chain_type_key=_STRING,
        chain_type_desc=_STRING,
    ),
    "run_requests": _build_schema(
        run_id=_STRING,
        requested_at=_TIMESTAMP_NTZ,
        start_month=_STRING,
        end_month=_STRING,
        last_n_months=IntegerType(),
        countries=ArrayType(_STRING),
    ),
    "table_inventory": _build_schema(table_id=_STRING, creation_time=_TIMESTAMP_NTZ),
    "query_log": _build_schema(
        job_id=_LONG,
        run_id=_STRING,
        finished_at=_TIMESTAMP_NTZ,
        query_text=_STRING,
        params=_STRING,
        seconds=DoubleType(),
        bytes=_LONG,
        bytes_billed=_LONG,
        cache_hit=BooleanType(),
        slot_ms=_LONG,
    ),
    "stage_log": _build_schema(
        job_id=_LONG, stage_id=_LONG, stage_name=_STRING, start_ms=_LONG, end_ms=_LONG
    ),
    "metric_log": _build_schema(
        seq=_LONG, run_id=_STRING, name=_STRING, kind=_STRING, value=DoubleType()
    ),
    "offer_assignments": _build_schema(
        campaign_date=DateType(),
        country_key=_STRING,
        household=_STRING,
        offered=BooleanType(),
    ),
}


class SourceError(ValueError):
    """Raised when an input table is missing or does not match its declared schema."""


def validate_schema(table: str, actual_schema: StructType) -> None:
    """Raise ``SourceError`` unless ``actual_schema`` has every declared column of ``table``, with the declared type.

    Column names are case-insensitive, and extra columns are allowed.
    """
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in SCHEMAS[table]:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SourceError(f"{table}: {'; '.join(errors)}")
