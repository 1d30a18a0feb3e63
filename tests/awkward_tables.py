"""Small synthetic input tables that cover edge cases for the tests."""

import datetime
import random

import numpy as np

from pricehorizon.columns import SERIES
from tests.support import (
    INF,
    NAN,
    parse_date,
    parse_timestamp,
    month,
    panel_records,
    random_walk,
)

_EDGE_CASE_VALUES = (None, NAN, INF, -INF, 0.0, -3.5)


def _random_value(rng: random.Random, edge_case_rate: float = 0.15) -> float | None:
    return (
        rng.choice(_EDGE_CASE_VALUES)
        if rng.random() < edge_case_rate
        else round(rng.uniform(90, 110), 1)
    )


def _generate_versions(
    rng: random.Random, observed_at: datetime.datetime, make_row
) -> list[tuple]:
    """Generate one to three versions of an observation, loaded up to years late, with occasional duplicates."""
    delays = rng.sample([-1, 0, 3, 45, 400, 1500], rng.choice([1, 1, 1, 2, 3]))
    rows = [make_row(observed_at + datetime.timedelta(days=delay)) for delay in delays]
    return rows + rows[: rng.random() < 0.2]


def market_bars() -> list[tuple]:
    rng = random.Random(1)
    start = parse_timestamp("2020-01-01")
    timestamps_by_source = {
        "MONTHLY": [
            parse_timestamp(str(month(n))) for n in range(-3, 58) if n not in (7, 8, 30)
        ],
        "monthly": [parse_timestamp("2021-05-01")],
        "ADJUSTED": [start + datetime.timedelta(days=11 * n) for n in range(160)],
        "TICKS": [
            start + datetime.timedelta(days=17 * n, minutes=31 * tick)
            for n in range(100)
            for tick in range(rng.choice([1, 2, 12, 13, 24, 25, 40]))
        ],
        "DST": [
            parse_timestamp("2018-11-03 23:30"),
            parse_timestamp("2018-11-04 00:30"),
            parse_timestamp("2018-11-04 01:30"),
        ],
    }
    rows = [
        (
            "BLANK",
            parse_timestamp(str(month(n))),
            None,
            NAN,
            parse_timestamp("2022-01-01"),
        )
        for n in range(5)
    ]
    rows += [
        (
            "FLAT",
            parse_timestamp(str(month(n))),
            0.1,
            None,
            parse_timestamp(str(month(n + 1))),
        )
        for n in range(30)
    ]
    rows += [
        (
            "FLAT",
            parse_timestamp("2024-08-01"),
            0.1,
            0.05,
            parse_timestamp("2024-09-01"),
        )
    ]
    for source, timestamps in timestamps_by_source.items():
        for bar_ts in timestamps:
            rows += _generate_versions(
                rng,
                bar_ts,
                lambda loaded_at: (
                    source,
                    bar_ts,
                    _random_value(rng, 0.04),
                    _random_value(rng) if source == "ADJUSTED" else None,
                    loaded_at,
                ),
            )
    return rows


def macro_observations() -> list[tuple]:
    rng = random.Random(2)
    dates_by_source = {
        "WEEKLY": [
            parse_date("2019-12-03") + datetime.timedelta(days=7 * n)
            for n in range(250)
        ],
        "Größe": [month(n) for n in range(60)],
        "MONTHLY": [month(n) for n in range(0, 60, 3)],
    }
    rows = [
        ("EMPTY", month(n), NAN, "no figure", parse_timestamp("2021-01-01"))
        for n in range(3)
    ]
    for source, dates in dates_by_source.items():
        for date in dates:
            rows += _generate_versions(
                rng,
                parse_timestamp(str(date)),
                lambda loaded_at: (
                    source,
                    date,
                    _random_value(rng),
                    rng.choice([None, str(loaded_at)]),
                    loaded_at,
                ),
            )
    return rows


def studies() -> list[tuple]:
    date_ranges = [
        (None, None),
        ("2020-01-18", "2023-03-01"),
        ("2021-02-02", "2021-02-23"),
        ("2022-06-01", "2020-06-01"),
        ("2020-07-15", None),
        ("1990-01-01", "1995-01-01"),
        ("2024-08-01", "9999-12-31"),
        (None, None),
    ]
    return [
        (study_id, None, start and parse_date(start), end and parse_date(end))
        for study_id, (start, end) in enumerate(date_ranges)
    ]


def series_catalog() -> list[tuple]:
    entries = [
        ("gold", "market", "ADJUSTED"),
        ("equity", "market", "TICKS"),
        ("stock", "market", "FLAT"),
        ("dollar", "market", "BLANK"),
        ("oil", "macro", "WEEKLY"),
        ("fx", "macro", "WEEKLY"),
        ("ppi", "macro", "MONTHLY"),
        ("aluminum", "macro", "WEEKLY "),
        ("auto_sales", "macro", "EMPTY"),
        ("bond_yield", "other", "TICKS"),
        ("Price", "macro", "Größe"),
    ]
    rows = [
        (study_id, *entry)
        for study_id in (0, 1, 2, 3, 4, 5, 6, 99)
        for entry in entries
    ]
    rows.remove((4, "equity", "market", "TICKS"))
    rows += [
        (study_id, "price", "market", "TICKS" if study_id == 2 else "MONTHLY")
        for study_id in (0, 1, 2, 4, 99)
    ]
    return rows + rows[::5]


def raw_panels() -> list[tuple]:
    rng = random.Random(3)

    def generate_random_walks(seed: int, length: int, names=SERIES) -> dict:
        return {
            name: random_walk(100 * seed + index, length).round(2)
            for index, name in enumerate(names)
        }

    def inject_edge_cases(series: dict) -> dict:
        return {
            name: [
                rng.choice(_EDGE_CASE_VALUES) if rng.random() < 0.03 else x
                for x in values
            ]
            for name, values in series.items()
        }

    late_gold_series = generate_random_walks(3, 58) | {
        "gold": [None] * 55 + [5.0, 6.0, 7.0]
    }
    price_shock_series = generate_random_walks(4, 60, ["price", "oil"])
    price_shock_series["price"][40:] *= 2
    return [
        *panel_records(1, **generate_random_walks(1, 60)),
        *panel_records(2, -20, **inject_edge_cases(generate_random_walks(2, 80))),
        *panel_records(3, **late_gold_series),
        *panel_records(
            4, **price_shock_series, manufacturing=random_walk(7, 60) * 1e11
        ),
        *panel_records(5, price=[0.1] * 30, oil=random_walk(8, 30)),
        *panel_records(6, price=np.arange(1, 31) ** 2, gold=[2.5] * 30),
        *panel_records(7, gold=random_walk(9, 30)),
        *panel_records(8, price=[4.0]),
        *panel_records(9, price=[4.0, 5.0, None, 3.0, 3.5]),
        *[
            row
            for index, row in enumerate(
                panel_records(10, **generate_random_walks(10, 60))
            )
            if index % 7 not in (2, 3)
        ],
        *panel_records(-11, price=[*random_walk(11, 30), *[80.0] * 20]),
    ]


def forecast_log() -> list[tuple]:
    rng, rows = random.Random(4), []
    for panel_id in (1, 2, 5, 9, 10, 404):
        for origin in map(month, range(-4, 60)):
            for model in (
                "trend",
                "demand",
                "carry",
                *rng.choices(["trial", "Trend", "trend "], k=origin.month == 5),
            ):
                rows += _generate_versions(
                    rng,
                    parse_timestamp(str(origin)),
                    lambda issued_at: (
                        panel_id,
                        origin,
                        model,
                        rng.choice([rng.gauss(0, 0.1)] * 20 + [None, NAN, INF]),
                        issued_at,
                    ),
                )
    return rows


def panel_files() -> list[tuple]:
    oil = random_walk(5, 50)
    price = random_walk(6, 50)
    long_csv_lines = [f"{oil[n]:.3f},{month(n)},x,{price[n]:.4e}" for n in range(50)]
    long_csv_text = "\r\n".join(
        [
            "oil,Date,remark,price",
            *long_csv_lines[:20],
            *long_csv_lines[22:],
            "1.5,2022-08-01,again,90",
        ]
    )
    # Deliberately corrupted lines.
    numbers = ["", "NaN", "nan", "+1.5", "-.5", "7.", "1E+2"]
    numbers += ["1e999", "Infinity", "1d", "0x10", " 1", "1 ", "١٢", "1\r\r", "."]
    dates = [
        "2020-1-01",
        "2020-01-02",
        "2020-13-01",
        "0000-01-01",
        "2020-01-01 ",
        "",
        "Date",
    ]
    dirty_lines = [f"{month(n)},{number}" for n, number in enumerate(numbers)] + [
        f"{date},1" for date in dates
    ]
    deliveries = [
        (
            ' desk "A",\nné.csv ',
            "2024-01-01",
            "Date,price\n2019-01-01,1\n2019-02-01,2\n",
        ),
        (
            ' desk "A",\nné.csv ',
            "2024-02-01",
            "\N{BYTE ORDER MARK}\r\n\n" + long_csv_text,
        ),
        (' desk "A",\nné.csv ', "2024-03-01", "Date,Price\n2020-01-01,1\n"),
        (
            "dirty.csv",
            "2024-01-01",
            "\n".join(
                ["Date,price", *dirty_lines, "", "2023-01-01", "2023-02-01,1,2", " "]
            ),
        ),
        ("tie.csv", "2024-01-01", "Date,price\n2020-01-01,1\n"),
        ("tie.csv", "2024-01-01", "price,Date\n2,2020-01-01\n3,2020-01-01"),
        ("emptied.csv", "2024-01-01", long_csv_text),
        ("emptied.csv", "2024-01-02", ",".join(["Date", *SERIES])),
        ("bad.csv", "2024-01-01", None),
        ("bad.csv", "2024-01-02", ""),
        ("bad.csv", "2024-01-03", "\N{BYTE ORDER MARK}\n\r\n"),
        ("bad.csv", "2024-01-04", "Date,price,,\n2020-01-01,1,,"),
        ("bad.csv", "2024-01-05", "\n\N{BYTE ORDER MARK}Date,price\n2020-01-01,1"),
        ("bad.csv", "2024-01-06", "Date,price\r"),
    ]
    return [
        (100 - index, path, parse_timestamp(received_at), text)
        for index, (path, received_at, text) in enumerate(deliveries)
    ]


def lineitem() -> list[tuple]:
    rng = random.Random(5)
    part_keys = [1, 1, 2, 3, None]
    rows = [
        (
            rng.choice(part_keys),
            _random_value(rng),
            parse_timestamp(f"{month(rng.randrange(40))} 13:00"),
        )
        for _ in range(150)
    ]
    rows += [(4, 0.1, parse_timestamp(str(month(n // 3)))) for n in range(70) if n % 4]
    return [*rows, (5, 1.0, None), (6, None, parse_timestamp("2020-01-01"))]


def generate_all_tables() -> dict[str, list[tuple]]:
    factories = (
        studies,
        series_catalog,
        market_bars,
        macro_observations,
        raw_panels,
        forecast_log,
        panel_files,
        lineitem,
    )
    return {factory.__name__: factory() for factory in factories}
