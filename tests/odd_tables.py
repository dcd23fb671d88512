"""Small edge-case input tables. All data, including malformed response bodies, is synthetic."""

import json
import math
import random
from datetime import date, datetime, time, timedelta

NAMES = [
    "Aldora",
    "aldora",
    "Aldora ",
    'Bel, "the" Isles',
    "Cl\u00e9ra",
    "Cle\u0301ra",
    "Dov.`ia\\",
    "Two\r\nLines",
    "\uff21yle",
    "\U0001d4b1arn",
    "",
]
CURRENCIES = ["HOT", "AAA", "BBB", "FLAT", "hot", "NONE", "OVR", "USD"]
INDICATORS = [
    "gdp",
    "inflation",
    "gdp_local",
    "unemployment",
    "policy_rate",
    "current_account",
]
WB_CODES = [f"W{index}" for index in range(8)]


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every input table.

    Keys are skewed: the first name, currency and code each account for about a third of the rows.
    """
    rng = random.Random(seed)

    def skewed_choice(values: list):
        return values[0] if rng.random() < 0.3 else rng.choice(values)

    def random_value(low: float = -8, high: float = 12):
        if rng.random() < 0.2:
            return rng.choice(
                [None, None, math.nan, math.inf, -math.inf, 0.0, 1.0, -100.0]
            )
        return round(rng.uniform(low, high), 3)

    def random_timestamp(days: int) -> datetime:
        return datetime(2026, 1, 1, 23, 59, 59, 999999) + timedelta(
            days=rng.randrange(days)
        )

    def random_status() -> int | None:
        return rng.choice([200] * 6 + [None, 404, 503])

    def random_region() -> str | None:
        return skewed_choice(["North", "South", "north", None])

    def make_log_rows(rows: list[tuple]) -> list[tuple]:
        """Assign random IDs, duplicate some rows, repeat one row many times, and shuffle."""
        ids = rng.sample(range(-50, 10 * len(rows)), len(rows))
        rows_with_ids = [(row_id, *row) for row_id, row in zip(ids, rows)]
        log_rows = rows_with_ids + rng.sample(rows_with_ids, len(rows) // 10)
        log_rows += rows_with_ids[:1] * (len(rows) // 3)
        return rng.sample(log_rows, len(log_rows))

    country_keys = rng.sample(range(500, 600), 22)
    years = dict(zip(rng.sample(range(300, 330), 12), [2013, *range(2016, 2027)]))
    currencies = [
        skewed_choice([code for code in CURRENCIES if code != "NONE"])
        for _ in range(45)
    ]
    return {
        "registry": [
            (
                ordinal,
                skewed_choice([*NAMES, "New", "Newer"]),
                random_region(),
                skewed_choice(CURRENCIES),
                skewed_choice(WB_CODES),
            )
            for ordinal in rng.sample(range(-5, 90), 30)
        ],
        "indicators": [(name.upper(), name) for name in INDICATORS],
        "fx_overrides": [
            *(
                ("OVR", year, random_value(1, 3))
                for year in (2018, 2020, 2021, 2023, 2024, 2026)
            ),
            ("BBB", 2030, math.nan),
            ("UNUSED", 2020, 5.0),
        ],
        "fx_responses": make_log_rows(
            [
                (random_timestamp(9), code, random_status(), _fx_body(rng, code))
                for code in currencies
            ]
        ),
        "indicator_responses": make_log_rows(
            [
                (
                    random_timestamp(9),
                    skewed_choice(WB_CODES),
                    skewed_choice(["GDP", "INFLATION", "GDP_LOCAL", "gdp"]),
                    random_status(),
                    _indicator_body(rng),
                )
                for _ in range(110)
            ]
        ),
        "fx_daily": make_log_rows(_quotes(rng)),
        "indicator_obs": make_log_rows(
            [
                (
                    datetime(2025, 7, 1) + timedelta(days=30 * rng.randrange(-4, 3)),
                    skewed_choice(WB_CODES),
                    rng.choice([*INDICATORS[:3] * 3, *INDICATORS[3:], "GDP"]),
                    rng.choice([None, *range(2019, 2027)]),
                    rng.choice([2.5, random_value(), random_value()]),
                )
                for _ in range(700)
            ]
        ),
        "staged_panel": make_log_rows(
            [
                (
                    random_timestamp(5),
                    skewed_choice(WB_CODES),
                    skewed_choice([*NAMES, "Aldroa", "Nowhere"]),
                    skewed_choice([2024, None, 24, 2014, *range(2020, 2027)]),
                    rng.choice([2.0, random_value(1, 3)]),
                    rng.choice([None, math.nan, random_value()]),
                    rng.choice([3.0, 3.0, random_value()]),
                    rng.choice(["feed", "override", "fallback", "Fallback", None]),
                )
                for _ in range(400)
            ]
        ),
        "dim_countries": [
            (key, name, skewed_choice(CURRENCIES), random_region())
            for key, name in zip(
                country_keys, [*NAMES[:3], *NAMES, "Retired", *NAMES[:1] * 7]
            )
        ],
        "dim_time": list(years.items()),
        "fact_macro_indicators": [
            (
                key,
                time_key,
                random_value(1 + (year - 2010) / 4, 2 + (year - 2010) / 4),
                random_value(),
                random_value(),
            )
            for key in [*country_keys[2:-3], 900]
            for time_key, year in [*list(years.items())[1:], (999, 2020)]
            if rng.random() < 0.85
        ]
        + [
            (key, time_key, 2.5, 3.0, 0.1)
            for key in country_keys[-3:]
            for time_key in list(years)[1:]
        ],
    }


def _fx_body(rng: random.Random, code: str) -> str | None:
    rates_by_date = {
        f"{rng.randrange(2019, 2028)}-02-{rng.randrange(1, 31):02d}": rng.choice(
            [{code: round(rng.uniform(1, 9), 4)}] * 4
            + [{}, {code: None}, {code: 0, "X": "n/a"}]
        )
        for _ in range(12)
    }
    if rng.random() < 0.7:
        return json.dumps(
            {"base": "USD", "rates": rates_by_date}, indent=rng.choice([None, 1])
        )
    bad_entries = [
        {"latest": {}},
        {"": {}},
        {"04-03-2021": {}},
        {"2021": None},
        {"2022": {code: "1.5"}},
    ]
    bad_body = json.dumps({"rates": {**rates_by_date, **rng.choice(bad_entries)}})
    return rng.choice(
        [bad_body] * 5 + [None, "", bad_body[:-9], bad_body + "}", "[]", '{"rates":{}}']
    )


def _indicator_body(rng: random.Random) -> str | None:
    observations = [
        {
            "country": {"value": 'Ald\u00f6ra "x"\n'},
            "date": str(rng.randrange(2018, 2028)),
            "value": rng.choice(
                [None, 0, 10**17, *(round(rng.uniform(-5, 9), 2) for _ in "abcd")]
            ),
        }
        for _ in range(8)
    ]
    if rng.random() < 0.7:
        return json.dumps([{"page": 1}, [*observations, {"date": "2023Q1"}]])
    bad_entries = [
        {"date": "2023Q1", "value": 1},
        {"value": 1},
        {"date": "2020", "value": "1"},
        7,
        None,
    ]
    bad_body = json.dumps([{}, [*observations, rng.choice(bad_entries)]])
    return rng.choice(
        [bad_body] * 5 + [None, "<html>", bad_body[:-1], "[{}]", "[{},null]", "[{},[]]"]
    )


def _quotes(rng: random.Random) -> list[tuple]:
    """Generate FX quotes for several exchange rate regimes.

    Includes floating currencies quoted at different intervals, a currency that tracks another,
    two pegs, and a peg devalued in 2023.
    """
    intervals_by_currency = {
        "HOT": [0, 1, 7, 8],
        "AAA": [1, 3, 29, 30],
        "hot": [400],
        "FLAT": [40],
        "OVR": [90],
        "BBB": [30],
    }
    bad_dates = [
        None,
        "",
        "n/a",
        "2021-3-4",
        "2021-02-30",
        "04-03-2021",
        "2021/03/04",
        "0000-01-01",
    ]
    rows = []
    for code, intervals in intervals_by_currency.items():
        day, rate = date(2019, 12, 31), 2.0
        while day.year < 2027:
            pegs = {"FLAT": 0.1, "OVR": 2.0, "BBB": 2.0 if day.year < 2023 else 3.0}
            rate = pegs.get(code, rate * math.exp(rng.gauss(0, 0.03)))
            obs_date, value = day.isoformat(), round(rate, 2)
            if rng.random() < 0.05:
                obs_date = rng.choice(
                    [*bad_dates, f"{obs_date}\n", f"{obs_date}T00:00:00"]
                )
            if rng.random() < 0.06:
                misscaled_rate = value if code in pegs else value * 10
                value = rng.choice(
                    [None, math.nan, math.inf, 0.0, -value, misscaled_rate]
                )
            published_at = datetime.combine(
                day + timedelta(rng.choice([0, 0, 0, 30, 31])), time.min
            )
            rows.append((published_at, code, obs_date, value))
            day += timedelta(days=rng.choice(intervals))
    return rows + [(ts, "TWIN", *quote) for ts, code, *quote in rows if code == "HOT"]
