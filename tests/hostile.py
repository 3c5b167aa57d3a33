"""Small, deliberately dirty input tables. All data is synthetic, including the API keys.

Values are drawn from short lists, so ties, duplicates and boundary cases are frequent. To simulate skew, one
observation key accounts for a third of the staged rows and of the releases.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from seriesflow.sources.inputs import SCHEMAS
from tests.builders import build_arrow_table, decimal, month

ENTITIES = [-3, 0, 1, 2, 3, 4, 2**40]
HEADLINE_SERIES_IDS = ["FEDFUNDS", "CPIAUCSL", "UNRATE", "USREC"]
KNOWN_SERIES_IDS = [
    *HEADLINE_SERIES_IDS,
    "UNRATE ",
    "unrate",
    "Ünïcode\U0001f4c8",
    "",
    "a.b`c",
    "*",
]
ALL_SERIES_IDS = [*KNOWN_SERIES_IDS, "UNKNOWN", "X" * 21]

STORED_VALUES = {
    "USREC": [0, 0, 0, 1, 1, 1, 1, 0.5, 1.4999, 1.5, 0.4999, -0.5, 40_000, None],
    "CPIAUCSL": [31, 32, 32, 33, 33, 100, 101.015, 147.2, 151.8, 0, -32, None],
}
OTHER_VALUES = [
    0,
    2,
    4,
    4,
    4.25,
    4.35,
    5.005,
    5.005,
    5.01,
    -0.001,
    -0.3,
    25,
    25.0001,
    1234.5,
    None,
]
STAGED_VALUES = [
    0.0,
    0.5,
    1.0,
    1.00005,
    -1.00005,
    4.25,
    25.0,
    25.01,
    -0.01,
    99_999_999.99994,
    1e-7,
]
BAD_STAGED_VALUES = [None, math.nan, math.nan, None, math.inf, -99_999_999.99995]
TEXT_VALUES = [
    "1",
    "4.25",
    " 1.5 ",
    "+.5",
    "4.",
    "1e3",
    "-1.00005",
    "1.2E-3",
    "99999999.99994",
    2.5,
    7,
    "32",
    "33",
]
BAD_TEXT_VALUES = [
    ".",
    "",
    None,
    "NaN",
    "7d",
    "1,204",
    "１２",
    "1\n",
    "\t1",
    True,
    "99999999.99995",
    "1e999",
]
BAD_DATES = [
    None,
    "",
    "",
    None,
    "2021-02-29",
    "2020-1-1",
    " 2020-01-01",
    "2020-01-01T00:00",
]
BAD_BODIES = [
    None,
    "",
    "null",
    "<html></html>",
    '[{"observations": []}]',
    '{"Observations": []}',
    '{"observations": null}',
    '{"observations": "[]"}',
    '{"observations": {}}',
    '{"observations": []}',
    '{"observations": []} extra',
    '{"observations": [{"date": "2021-01-01", "value": "1"}',
    '{"observations": [1, null, "x", [], {"date": "2024-01-01", "value": "1"}]}',
]


class EdgeCaseTables:
    """Generates edge-case input data. Each table has a method of the same name that returns its rows."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def write(self, output_dir: Path) -> str:
        for name, schema in SCHEMAS.items():
            rows = getattr(self, name)()
            self.random.shuffle(rows)
            pq.write_table(
                build_arrow_table(schema, rows), output_dir / f"{name}.parquet"
            )
        return str(output_dir)

    def pick(self, choices, edge_cases=(), edge_case_rate=0.0):
        return self.random.choice(
            edge_cases if self.random.random() < edge_case_rate else choices
        )

    def pairs(self, series_ids):
        all_pairs = [
            (entity_id, series_id) for entity_id in ENTITIES for series_id in series_ids
        ]
        return [
            pair
            for pair in all_pairs
            if self.random.random() < (0.9 if pair[1] in HEADLINE_SERIES_IDS else 0.4)
        ]

    def dates(self, entity_id, start_offset, count):
        """Generate monthly dates with gaps and a few irregular dates, around 1970 for entity IDs below 1, else 2020."""
        year = 2018 if entity_id > 0 else 1966
        months = [
            month(offset, year)
            for offset in range(start_offset, start_offset + count)
            if offset != entity_id * 9
        ]
        irregular_dates = [
            date(year + 2, 2, 29),
            date(year + 1, 2, 28),
            date(year + 3, 2, 28),
            date(1949, 12, 31),
        ]
        sampled_months = [day for day in months if self.random.random() < 0.95]
        return sampled_months + [
            day for day in irregular_dates if self.random.random() < 0.05
        ]

    def moment(self):
        return datetime(2025, 8, 1, 23) + timedelta(hours=self.random.randrange(40))

    def stored_value(self, series_id) -> Decimal | None:
        return decimal(self.pick(STORED_VALUES.get(series_id, OTHER_VALUES)))

    def with_ids(self, rows, copies=0.0):
        ids = self.random.sample(range(-50, 20 * len(rows)), len(rows))
        rows = [(row_id, *row) for row_id, row in zip(ids, rows)]
        return rows + [row for row in rows * 2 if self.random.random() < copies]

    def observations(self):
        return self.with_ids(
            [
                (*pair, day, self.stored_value(pair[1]), self.moment(), self.moment())
                for pair in self.pairs(KNOWN_SERIES_IDS)
                for day in self.dates(
                    pair[0],
                    self.random.randrange(3),
                    self.pick([60, 58, 61], [1, 9], 0.1),
                )
            ]
        )

    def dim_series(self):
        frequencies = ["Monthly", " MONTHLY ", "monthly", "Weekly", None]
        return [
            (series_id, "Old name", None, None, self.pick(frequencies), self.moment())
            for series_id in KNOWN_SERIES_IDS
        ]

    def series_catalog(self):
        return self.with_ids(
            [
                (
                    *pair,
                    self.pick(["A", "B", "\U0001f4c8" * 100], [None, "n" * 101], 0.15),
                    self.pick([None, "Text"]),
                    self.pick([None, "u" * 50], ["u" * 51], 0.05),
                    self.pick([None, "Monthly"], ["f" * 21], 0.05),
                )
                for pair in self.pairs(ALL_SERIES_IDS) + self.pairs(ALL_SERIES_IDS)[::3]
            ]
        )

    def quality_rules(self):
        return [
            ("FEDFUNDS", 0.0, 25.0, 20),
            ("CPIAUCSL", math.nan, 100.0, None),
            ("UNRATE", 0.0, None, 0),
            ("USREC", 0.0, 1.0, 800),
            ("unrate", 5.0, 1.0, 1),
            ("", 1.0, math.nan, 1),
        ]

    def response_body(self, entity_id):
        days = self.dates(
            entity_id, self.pick([0, 45, 58, 60, 63]), self.pick([1, 3, 20, 21, 40])
        )
        days += days[-1:] * self.pick([0], [1], 0.1)
        observations = [
            {
                "date": self.pick([str(day)], BAD_DATES, 0.006),
                "value": self.pick(TEXT_VALUES, BAD_TEXT_VALUES, 0.03),
            }
            for day in days
        ]
        return json.dumps(
            {"count": 1, "observations": observations}, indent=self.pick([None, 1])
        )

    def api_responses(self):
        start_dates = [
            date(1950, 1, 1),
            date(1950, 1, 1),
            date(2022, 12, 2),
            date(2023, 1, 2),
        ]
        errors = [
            None,
            "GET /s?api_key=made-up&x=1 then api_key=",
            "api_key=made-up\tand api_key=again",
        ]
        rows = [
            (
                *pair,
                self.pick(start_dates),
                self.moment(),
                self.pick([200], [None, 429, 500], 0.08),
                self.pick([self.response_body(pair[0])], BAD_BODIES, 0.15),
                self.pick(errors),
            )
            for _ in range(6)
            for pair in self.pairs(ALL_SERIES_IDS)
        ]
        return self.with_ids(rows, copies=0.1)

    def staged_observations(self):
        rows = []
        for pair in self.pairs(ALL_SERIES_IDS):
            days = self.dates(
                pair[0], self.pick([0, 44, 58]), self.pick([2, 20, 21, 40])
            )
            days += self.pick(
                [[]], [[None], [None] * 9, days[-1:], days[-2:] * 9], 0.35
            )
            rows += [
                (*pair, day, self.pick(STAGED_VALUES, BAD_STAGED_VALUES, 0.04))
                for day in days
            ]
        rows += [
            (1, "UNRATE", month(40), self.pick(STAGED_VALUES[:2], [None], 0.2))
            for _ in rows[::2]
        ]
        return self.with_ids(rows)

    def observation_releases(self):
        rows = [
            (
                *pair,
                day,
                self.pick([self.stored_value(pair[1])], [None, Decimal(1)], 0.5),
                self.moment(),
            )
            for pair in self.pairs(ALL_SERIES_IDS)
            for day in self.dates(pair[0], self.pick([7, 40, 57, 59]), 6)
            for _ in range(self.pick([1, 2, 3, 25]))
        ]
        timestamps = [
            self.moment() + timedelta(minutes=self.random.randrange(60))
            for _ in rows[::2]
        ]
        rows += [
            (
                1,
                "UNRATE",
                month(40),
                self.pick([Decimal(1)], [None], ts.hour % 3 / 3),
                ts,
            )
            for ts in timestamps
        ]
        return self.with_ids(rows, copies=0.1)

    def snapshot_file(self, entity_id):
        columns = [
            "cpi_index",
            "fed_funds_rate",
            "unemployment",
            "is_recession",
            "cpi_yoy",
            "extra",
            "CPI_INDEX",
        ]
        header = self.random.sample(columns, 6)
        header.insert(self.random.randrange(6), "obs_date")
        raw_values = [
            "",
            "4.",
            " 1.5 ",
            '"4,5"',
            '"7.25"',
            "#N/A",
            "NaN",
            "1e9",
            "1e999",
            "0.123456",
            "1.00005",
            "-2",
        ]
        lines = [",".join(self.pick([name, f'"{name}"']) for name in header)]
        for day in self.dates(entity_id, 50, 20) * 2:
            raw_date = self.pick(
                [str(day), f'"{day}"'], ["", "total", "2021-02-29"], 0.1
            )
            fields = [
                raw_date if name == "obs_date" else self.pick(raw_values)
                for name in [*header, "surplus"]
            ]
            lines.append(",".join(fields[: self.pick([7], [0, 3, 8], 0.2)]))
        return self.pick(["\n", "\r\n"]).join(lines + self.pick([[], [""]]))

    def snapshot_files(self):
        contents = {entity_id: self.snapshot_file(entity_id) for entity_id in ENTITIES}
        contents |= {7: "", 8: "obs_date,cpi_index\n", 9: "day,cpi_index\n2020-01-01,1"}
        return [
            (entity_id, self.moment(), content)
            for entity_id, content in contents.items()
        ]

    def dashboard_requests(self):
        years = [
            None,
            None,
            -5,
            1967,
            1969,
            1970,
            2018,
            2019,
            2020,
            2021,
            2022,
            2**31 - 1,
        ]
        return self.with_ids(
            [
                (
                    self.pick([*ENTITIES, 99]),
                    self.pick(years),
                    self.pick(years),
                    self.moment(),
                )
                for _ in range(600)
            ]
        )
