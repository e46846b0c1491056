"""Generate synthetic tables with a high rate of edge cases.

Keys have low cardinality, so duplicates, conflicts and ties are frequent. The data includes nulls, empty
strings and dates on window boundaries, and one hot receipt key accounts for a third of the lines.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from typing import Any

from tests.support import Record

_BOUNDARY_DAYS = "2020-03-31 2023-03-31 2023-04-01 2024-02-29 2024-03-31 2024-04-01 2025-03-31 2025-04-01".split()
_CHAINS = ["Hyper", "Super", "super", "SUPECO", "E-commerce", "", "Ｚona", "🛒", None]
_NOW = datetime(2025, 4, 15, 6)


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    return (
        _generate_dimensions(rng)
        | _receipts(rng)
        | _generate_logs(rng)
        | _generate_offers(rng)
    )


def _generate_dimensions(rng: random.Random) -> dict[str, list]:
    pick = rng.choice
    cards = [
        (f"C{number}", pick([f"A{rng.randrange(25)}"] * 8 + ["", None]))
        for number in [*range(40), *range(8)]
    ]
    cards += [("-1", "A1"), ("-1", None), (None, "A2"), ("", "A3"), *cards[10:14]]
    sites = [(None, "S0", "T0"), ("ITA", None, "T0")]
    stores = [(None, "T0", "HYP", "Hyper"), ("ESP", None, "HYP", "Hyper")]
    for country in ("ITA", "ESP", "POL", ""):
        stores += [
            (country, f"T{number}", "HYP", chain)
            for number, chain in enumerate(_CHAINS)
        ]
        stores += [
            (
                country,
                f"T{rng.randrange(10)}",
                pick(["HYP", "CAC", None]),
                pick(_CHAINS),
            )
            for _ in range(6)
        ]
        sites += [(country, f"S{number}", f"T{number % 11}") for number in range(13)]
        sites += [
            (country, f"S{rng.randrange(7)}", pick(["T0", "T1", None]))
            for _ in range(3)
        ]
        sites += [
            (country, "S13", "S1"),
            (country, "S14", "S13"),
            (country, "S15", "S16"),
            (country, "S16", "S15"),
        ]
    return {"cards": cards, "sites": sites, "stores": stores}


def _receipts(rng: random.Random) -> dict[str, list]:
    pick = rng.choice

    def maybe_inject_edge_case(default: Any, *edge_cases: Any) -> Any:
        return pick(edge_cases) if rng.random() < 0.03 else default

    def sample_sale_date() -> date:
        recent_date = date(2025, 4, 7) - timedelta(weeks=rng.randrange(14))
        historical_date = date(2025, 4, 14) - timedelta(
            days=rng.randrange(pick([800, 1900]))
        )
        return pick(
            [
                recent_date,
                recent_date,
                historical_date,
                historical_date,
                historical_date,
                date.fromisoformat(pick(_BOUNDARY_DAYS)),
            ]
        )

    def sample_load_time(day: date) -> datetime:
        delay = timedelta(
            hours=pick([26] * 8 + [-30, 194, 194, 900, 3000]),
            microseconds=pick([0, 0, 1]),
        )
        return min(datetime.combine(day, datetime.min.time()) + delay, _NOW)

    def make_line(key: Record, day: date) -> Record:
        return key | {
            "sal_amt_wtax": pick([10, 10, 10, 20, -10, 0, "0.35", None]),
            "euro_rate": pick([1] * 12 + ["1.1", "0.230001", 0, None]),
            "card_flag": pick(["1", "1", "0", "Y", None]),
            "promo_flag": pick(["1", "0", "0", "", None]),
            "sal_unit_qty": pick([1, "0.5", "-0.5", None]),
            "loaded_at": sample_load_time(day),
        }

    def make_header(key: Record, day: date) -> Record:
        customer_id = int(rng.expovariate(0.2)) + (day.year - 2020) * pick([0, 7, 7, 7])
        return key | {
            "activity_type": pick(["STORE"] * 6 + ["ECM", "ECM", "ecm", None]),
            "card_key": pick([f"C{customer_id}"] * 8 + ["-1", "", None]),
            "cust_id": (
                pick([f"K{customer_id}"] * 8 + ["", "C1", None])
                if key["country_key"] == "ESP"
                else None
            ),
            "business_brand": pick(
                ["main"] * 6 + ["alcampo", "Alcampo", "SuPeco", " supeco", "", None]
            ),
            "delivery_channel": pick(["HOME", "PICKUP_STORE", None]),
            "business_service": pick(["Food", "Food", "Home Delivery Non Food", None]),
            "loaded_at": sample_load_time(day),
        }

    lines, headers = [], []
    for _ in range(1500):
        day = sample_sale_date()
        open_sites = [
            number for number in range(18) if day.year < 2025 or number not in (7, 8)
        ]
        key = {
            "date_key": maybe_inject_edge_case(day, None),
            "country_key": maybe_inject_edge_case(
                pick(["ITA", "ITA", "ESP", "ESP", "POL"]), "ita", "", None
            ),
            "site_key": maybe_inject_edge_case(
                f"S{pick([0] * 8 + open_sites)}", "", None
            ),
            "trx_key": maybe_inject_edge_case(str(rng.randrange(6)), "", None),
            "trx_type": maybe_inject_edge_case("S", "R", None),
            "rec_src": maybe_inject_edge_case("POS", "WEB", None),
        }
        lines += [
            make_line(key, day) for _ in range(pick([0, 1, 1, 1, 2, 3]))
        ] * maybe_inject_edge_case(1, 2)
        headers += [
            make_header(key, day) for _ in range(pick([0, 1, 1, 1, 1, 2, 3]))
        ] * pick([1, 1, 1, 2])
    day = date(2025, 3, 3)
    hot_key = {
        "date_key": day,
        "country_key": "ITA",
        "site_key": "S0",
        "trx_key": "hot",
        "trx_type": "S",
        "rec_src": "POS",
    }
    lines += [make_line(hot_key, day) for _ in range(len(lines) // 2)]
    headers += [make_header(hot_key, day) for _ in range(2)]
    return {"receipt_lines": lines, "receipt_headers": headers}


def _generate_logs(rng: random.Random) -> dict[str, list]:
    pick = rng.choice
    run_ids = [f"{rng.getrandbits(32):08x}" for _ in range(200)]
    end_dates = [None, None, "", "2022-03-31", "2022-02-01", "2025-03-01", "2025-03-20"]
    end_dates += ["2023-02-30", "2025-3-1", "2025-03-01\n", "0000-01-01"]
    window_lengths = [None, 0, 3, -1, 37, 38, 2**31 - 1]
    countries = [
        ["ITA", "ESP"],
        ["ITA", "ESP"],
        ["ESP", "ESP"],
        [],
        None,
        ["ITA", None],
        [" ITA"],
    ]
    requests = [
        (
            run_id,
            pick([_NOW, datetime(2024, 1, 31, 23, 59)]),
            pick(end_dates),
            pick(end_dates),
            pick(window_lengths),
            pick(countries),
        )
        for run_id in run_ids
    ]

    ages = [
        timedelta(hours=hours, microseconds=micros)
        for hours in (-1.5, 0.5, 1, 24, 387.5, 9000)
        for micros in (0, 1)
    ]
    prefixes = [
        "temp_data_ITA_",
        "temp_data_",
        "tempXdata\n",
        "temp_data",
        "TEMP_DATA_",
        "old_temp_data_",
    ]
    inventory = [
        (
            f"{pick(prefixes)}{pick(['job_', 'job🛒', 'jobjob_', 'job'])}{pick(run_ids[:3] + ['ffffffff'])}"
            f"{pick(['', '_job_' + pick(run_ids[:9])])}_{number}",
            _NOW - pick(ages),
        )
        for number in range(300)
    ]

    # The timestamps span the hour skipped by Italy's daylight saving time (DST) transition.
    dst_day_start = datetime(2025, 3, 30)
    queries = [
        {
            "job_id": job_id,
            "run_id": pick([*run_ids[:4], None]),
            "finished_at": dst_day_start
            + timedelta(minutes=5 * rng.randrange(80), microseconds=pick([0, -1])),
            "query_text": pick(["SELECT 1", "", "é🛒" * 1200]),
            "seconds": pick([1.0, 419.99, 420.0]),
            "bytes": pick([None, 0, 20 * 1024**3 - 1, 20 * 1024**3]),
        }
        for job_id in range(60)
    ]
    times = [None, 0, 5, 10, 15, 20]
    stages = [
        (job_id, stage_id, pick(["scan", None]), pick(times), pick(times))
        for job_id in range(5, 70)
        for stage_id in range(job_id % 9)
    ]
    metrics = [
        (
            seq,
            pick([*run_ids[:2], None]),
            pick(["a", "a", "A", "b", "", f"rare{seq % 7}"]),
            pick(["series", "series", "counter", "gauge"]),
            pick([None, 0.5, 1.0, float(seq)]),
        )
        for seq in rng.sample(range(-1000, 1000), 2000)
    ]
    return {
        "run_requests": requests,
        "table_inventory": inventory,
        "query_log": queries,
        "stage_log": stages,
        "metric_log": metrics,
    }


def _generate_offers(rng: random.Random) -> dict[str, list]:
    households = [("ITA", f"A{number}") for number in range(30)] + [
        ("ESP", f"K{number}") for number in range(40)
    ]
    households += [("POL", "A1"), ("POL", ""), ("ita", "A1")]
    assignments = [
        (date(year, 4, 1), *household, rng.choice([True, True, False, False, None]))
        for year in range(2021, 2026)
        for household in households
    ]
    return {"offer_assignments": assignments + assignments[::7]}
