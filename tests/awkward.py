"""A small synthetic market dataset with ties, extreme values and deliberately corrupted input."""

import math
import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from candlemill.schemas import INPUT_SCHEMAS

TODAY = date(2025, 6, 30)
WEEKDAYS = [
    day
    for days_ago in range(430, -2, -1)
    if (day := TODAY - timedelta(days_ago)).weekday() < 5
]
RUNS = [
    datetime(2025, 7, 1, 7),
    datetime(2025, 7, 1, 7, 0, 0, 500),
    datetime(2025, 7, 8, 23, 59, 59),
]

LARGEST_PRICE = 9999999999.99
NAMES = [
    "",
    " ",
    "alpha",
    "Alpha",
    "é",
    "é",
    "e",
    "a b",
    "a-b",
    "ab",
    "한국",
    "📈",
    'q"\\',
    "a\nb",
    "NULL",
]
CORRELATED_CODES = ["F1", "f1", "F2.KS.KS", "F3.KQ.KS", "￮", "😀"]
RANDOM_WALK_CODES = [
    "IXMAIN",
    "0004200.KS",
    "007",
    "7",
    " 7",
    "",
    "it's",
    "A.K.KSQ",
    "x" * 20,
]

# Deterministic close prices as a function of the trading day index.
PRICE_PATTERNS = {
    "FLAT": lambda n: 50,
    "SAW": lambda n: [10, 12, 9, 12, 9, 24, 18][n % 7],
    "RISING": lambda n: 1 + n / 100,
    "LIMIT": lambda n: [100, 130, 91, 118.31][n % 4],
    "HUGE": lambda n: LARGEST_PRICE - n % 3 / 100,
    "BLANK": lambda n: None,
    "SIGNS": lambda n: [0.01, -0.02, 0, -0.01, None, 0.02][n % 6],
}

# Short price histories that end on TODAY.
FINAL_CLOSES = {
    "TIE": [800, 799],
    "TINY": [100000, 100001],
    "LEAP": [0.01, LARGEST_PRICE],
    "NEGATIVE": [-800, -799],
    "ZERO_BEFORE": [0, 5],
    "ZERO_LAST": [5, 0],
    "NULL_BEFORE": [7, None, 9],
    "ONE": [1234.5],
    "NONE": [],
}


def write_tables(rows_by_table: dict[str, list[tuple]], folder: Path) -> None:
    """Write every input table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )


def tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    histories = _generate_histories(rng)
    codes = list(histories)
    listed_codes = [*codes[:-3], "NONE", "NEW", "NEW", "new", "007", "007"]
    requested_codes = [*codes, "NEW", "ixmain", "IXMAIN "]
    rows_by_table = {
        "stocks": [
            (
                code,
                rng.choice(NAMES),
                _random_instrument_type(rng),
                rng.choice([None, RUNS[0]]),
            )
            for code in codes
        ],
        "stock_prices": _generate_stored_bars(rng, histories),
        "listings": [
            (n, code, rng.choice(NAMES), _random_instrument_type(rng))
            for n, code in enumerate(listed_codes)
        ],
        "raw_bars": _with_duplicates(
            rng, _generate_raw_bars(rng, histories, requested_codes)
        ),
        "bar_files": _generate_bar_files(rng, codes),
        "history_requests": _with_duplicates(
            rng, _generate_requests(rng, requested_codes)
        ),
        "listing_updates": _with_duplicates(
            rng, _generate_updates(rng, requested_codes)
        ),
        "delistings": [
            (code, RUNS[0]) for code in ["ANCIENT", "007", "007", "NONE", "f2", None]
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in rows_by_table.items()}


def _random_instrument_type(rng: random.Random) -> str:
    return rng.choice(["stock"] * 12 + ["index", "index", "Index", "etf", ""])


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 50


def _generate_histories(rng: random.Random) -> dict[str, dict[date, float | None]]:
    def compound_returns(log_returns: list[float]) -> dict[date, float | None]:
        return {
            day: round(1000 * math.exp(sum(log_returns[:n])), 2)
            for n, day in enumerate(WEEKDAYS)
        }

    correlated_returns = [rng.gauss(0, 0.02) for _ in WEEKDAYS]
    histories = {}
    for code in CORRELATED_CODES:
        correlated_returns = [
            log_return + rng.gauss(0, 0.008) for log_return in correlated_returns
        ]
        histories[code] = compound_returns(correlated_returns)
    for code in RANDOM_WALK_CODES:
        closes = compound_returns([rng.gauss(0, 0.03) for _ in WEEKDAYS])
        histories[code] = {
            day: rng.choices([close, None, 0, -close, close * 10], [96, 1, 1, 1, 1])[0]
            for day, close in closes.items()
            if rng.random() < 0.9
        }
    histories |= {
        code: {day: pattern(n) for n, day in enumerate(WEEKDAYS)}
        for code, pattern in PRICE_PATTERNS.items()
    }
    histories |= {
        code: dict(zip(WEEKDAYS[-2::-1], closes[::-1]))
        for code, closes in FINAL_CLOSES.items()
    }
    return {"ANCIENT": {date(2021, 12, 31): 3, date(2022, 1, 1): 4}, **histories}


def _generate_stored_bars(rng: random.Random, histories: dict) -> list[tuple]:
    def to_decimal(value: float | None) -> Decimal | None:
        return None if value is None else Decimal(f"{value:.2f}")

    bars = []
    for code, closes in histories.items():
        for day, close in closes.items():
            open_high_low = rng.choices([close, None, 0, 5, 1e6], [60, 1, 1, 2, 2], k=3)
            volume = rng.choices(
                [rng.randrange(1, 5000), 100, None, 0, -5, 2**63 - 1],
                [150, 40, 2, 2, 2, 1],
            )[0]
            stored_at = datetime.combine(day, time(7)) + timedelta(
                rng.choice([0, 0, 0, -3, 9])
            )
            created_at = rng.choices([stored_at, None, RUNS[0]], [18, 1, 1])[0]
            bars.append(
                (
                    3 * len(bars) - 10,
                    code,
                    day,
                    *map(to_decimal, [*open_high_low, close]),
                    volume,
                    created_at,
                )
            )
    return bars


def _generate_raw_bars(
    rng: random.Random, histories: dict, codes: list[str]
) -> list[tuple]:
    accepted_values = [
        None,
        math.nan,
        0.0,
        -0.0,
        -12.9,
        2.675,
        0.125,
        0.005,
        -0.005,
        1e-320,
        9999999999.994,
    ]
    invalid_values = [
        math.inf,
        -math.inf,
        9999999999.995,
        -1e10,
        2.0**63,
        -(2.0**63),
        1e300,
    ]
    rows = []
    for run_at in RUNS:
        boundary_dates = [
            run_at.date() - timedelta(days_ago) for days_ago in (731, 730, 0, 0, 0, -1)
        ]
        for code in rng.sample(codes, len(codes) - 4):
            scale = rng.choice([1, 1, 1, 0.5, 1.01])
            days = [
                *rng.sample(WEEKDAYS[-45:], rng.choice([2, 40])),
                *rng.sample(boundary_dates, 3),
            ]
            for day in days * (
                rng.choice([1, 2]) if code != "IXMAIN" else 2000 // len(days)
            ):
                close = histories.get(code, {}).get(
                    day, rng.choice([50, 52.5, 52.51, 47.5, 1000])
                )
                ohlcv = [
                    None if close is None else min(close * scale, LARGEST_PRICE)
                ] * 4 + [100.7]
                if rng.random() < 0.2:
                    ohlcv[rng.randrange(5)] = rng.choice(accepted_values)
                rows.append(
                    [
                        run_at,
                        code,
                        datetime.combine(day, rng.choice([time.min, time.max])),
                        *ohlcv,
                        None,
                    ]
                )
            faults = [
                (2, None),
                (8, ""),
                (8, "timed out"),
                *[(rng.randrange(3, 8), value) for value in invalid_values],
            ]
            if rng.random() < 0.35:
                column_index, value = rng.choice(faults)
                rows[-rng.randint(1, 5)][column_index] = value
    rows.append([datetime(2025, 7, 4), "UNLISTED", None, *[-(2.0**63)] * 5, None])
    sequence_numbers = rng.sample(range(-500, 3 * len(rows)), len(rows))
    return [(seq, *row) for seq, row in zip(sequence_numbers, rows)]


def _generate_bar_files(rng: random.Random, codes: list[str]) -> list[tuple]:
    header = "Date,Open,High,Low,Close,Volume"
    numbers = [
        "",
        "NaN",
        "nan",
        "inf",
        "Infinity",
        "1e999",
        "1e10",
        "9999999999.995",
        "9.3e18",
        "+.5",
        "5.",
        ".",
    ]
    numbers += [
        "-1E-2",
        "1d",
        "0x10",
        " 1",
        "1 ",
        "1\r",
        "１",
        "2.675",
        "1e",
        "-NaN",
        "9223372036854775807",
    ]
    dates = [
        "2025-02-29",
        "2024-02-29",
        "2025-6-30",
        "2025-06-30 24:00:00",
        "2025-06-30 23:59:59",
    ]
    dates += [
        "2025-06-30T01:00:00",
        "",
        "0000-01-01",
        "2025-03-09 02:30:00",
        "2025-06-30 ",
        "2025-13-01",
    ]
    bodies = [
        None,
        "",
        "\r\n\n",
        header,
        "<html>\nService unavailable\n</html>",
        f"{header}\n2025-06-30,1,2",
    ]
    bodies += [
        f"{header}\n2025-06-30,1,2,3,4,5,6",
        f"{header.lower()}\n2025-06-30,1,2,3,4,5",
        f"{header}\n \n",
    ]
    bodies += [
        "\n\nVolume,Note,Close,Low,High,Open,Date\r\n9,x,4,3,2,1,2025-06-27\r\n\r\n8,,5,3,2,1,2025-06-27\r\n"
    ]
    bodies += [
        f"{header}\n2025-06-27,1,2,3,1e10,5\n2025-06-27,1,2,3,x,5\nyesterday,1,2,3,4,5"
    ]
    bodies += [
        f"{header}\n2025-06-30,1,2,3,{number},5\n2025-07-02,1,1,1,1,1"
        for number in numbers
    ]
    bodies += [f"{header}\n2025-06-30,1,2,3,4,{number}" for number in numbers]
    bodies += [f"{header}\n{day},1,2,3,4,5\n" for day in dates]
    file_codes = [*codes[:4], "NONE"] * 4 + ["UNKNOWN"]
    return [
        (n, rng.choice(RUNS[:2]), rng.choice(file_codes), body)
        for n, body in enumerate(bodies * 2)
    ]


def _generate_requests(rng: random.Random, codes: list[str]) -> list[tuple]:
    valid = [None, "30", "31", "90", "730", "0030", "0" * 40 + "45"]
    invalid = [
        "29",
        "731",
        "",
        " 30",
        "30\n",
        "+30",
        "-90",
        "30.0",
        "1e2",
        "٣٠",
        "9" * 30,
        "4294967326",
    ]
    timestamps = [datetime(2025, 6, day, 7) for day in range(1, 31)]
    timestamps += [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 6, 30, 6, 59, 59, 999999),
        datetime(2026, 1, 1),
    ]
    return [
        (
            n - 70,
            rng.choice(timestamps),
            rng.choice(codes),
            rng.choice(valid * 4 + invalid),
        )
        for n in range(600)
    ]


def _generate_updates(rng: random.Random, codes: list[str]) -> list[tuple]:
    target_codes = [*codes[:8], *codes[-3:], None, "📈" * 20, "📈" * 21]
    names = [*NAMES, None, "한" * 100, "한" * 101]
    instrument_types = [None, "stock", "index", "", "t" * 20, "t" * 21]
    return [
        (n, rng.choice(RUNS), *map(rng.choice, (target_codes, names, instrument_types)))
        for n in range(80)
    ]
