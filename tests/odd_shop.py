"""Small test tables with many edge cases. All data is synthetic, including the corrupt text.

One user is a hot key with a third of the sessions and a third of the orders. Times are drawn from
a small set of values, so ties within a second and rows exactly on a range boundary are common.
"""

from __future__ import annotations

import json
import random
from datetime import timedelta

from tests.support import parse_utc

STANDARD_CHANNELS = ["Search", "Typed Address", "Feed Ads", "Mail"]
UNICODE_CHANNELS = ["é", "e\u0301", "🎁", "\uff21"]
EDGE_CASE_CHANNELS = [
    "",
    "NULL",
    "search",
    " Mail ",
    'a "b", c\\',
    "two\nlines",
    *UNICODE_CHANNELS,
]
DATES = [
    "2023-08-29",
    "2023-08-31",
    "2023-09-01",
    "2023-09-17",
    "2023-09-24",
    "2023-09-30",
    "2023-10-01",
    "2023-10-10",
]
TIMES = [
    "00:00:00",
    "00:00:00.900",
    "02:30:00",
    "08:00:02",
    "11:59:59.5",
    "12:00:00",
    "23:59:59",
]
INVALID_DATES = ["", "n/a", "2023-09-31", "2023-9-1", "2023-09-01 "]
INVALID_TIMES = [
    "",
    "24:00:00",
    "8:00:00",
    "12:00",
    "12:00:60",
    "12:00:00Z",
    "12:00:00.",
]
CREDITS = [0.0, 0.25, 0.5, 1.0, 1.5, -0.25]
USERS = ["", "U1", *(f"u{i}" for i in range(45))]


def tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _ShopDataGenerator(random.Random(seed))
    sessions = [generator.session(f"s{i}") for i in range(420)]
    conversions = [generator.conversion(f"c{i}") for i in range(75)]
    conversions.append(("c75", "never seen", "2023-09-17", "12:00:00", 15.0))
    matched_keys = [
        (c[0], s[0]) for c in conversions[:55] for s in sessions if s[1] == c[1]
    ]
    random_keys = [
        (f"c{generator.below(90)}", f"s{generator.below(480)}") for _ in range(40)
    ]
    credit_keys = sorted(
        {
            *generator.random.sample(matched_keys, min(300, len(matched_keys))),
            *random_keys,
        }
    )
    return {
        "session_sources": sessions,
        "conversions": conversions,
        "session_costs": [
            generator.cost(f"s{i}") for i in range(440) if generator.chance(0.8)
        ],
        "stored_credits": [(*key, generator.pick(CREDITS)) for key in credit_keys],
        "scoring_responses": generator.repeated(
            [generator.response(i) for i in range(70)]
        ),
        "session_arrivals": generator.arrivals(
            sessions[:5] + generator.versions(generator.session, "s", 400)
        ),
        "conversion_arrivals": generator.arrivals(
            generator.versions(generator.conversion, "c", 60)
        ),
        "cost_arrivals": generator.arrivals(
            generator.versions(generator.cost, "s", 395)
        ),
        "redistribution_rules": [
            ("Typed Address", 1.0),
            ("Mail", 0.25),
            ("Mail", 0.5),
            ("Mail", 1.5),
            ("Search", 0.0),
            ("Feed Ads", None),
            (None, 0.5),
            ("", 0.125),
        ],
        "report_snapshots": generator.repeated(generator.snapshots()),
    }


class _ShopDataGenerator:
    """Generate random rows. Amounts are exact binary fractions, so sums cancel to zero in any order."""

    def __init__(self, source: random.Random) -> None:
        self.random = source
        self.pick = source.choice
        self.below = source.randrange

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def event(self) -> tuple[str, str, str]:
        return (
            "shared" if self.chance(1 / 3) else self.pick(USERS),
            self.pick(INVALID_DATES if self.chance(0.05) else DATES),
            self.pick(INVALID_TIMES if self.chance(0.07) else TIMES),
        )

    def session(self, session_id: str) -> tuple:
        channel = self.pick(
            EDGE_CASE_CHANNELS if self.chance(0.06) else STANDARD_CHANNELS
        )
        flags = (self.pick([0, 0, 0, 0, 1, 1, 2, -1]) for _ in range(3))
        return (session_id, *self.event(), channel, *flags)

    def conversion(self, conv_id: str) -> tuple:
        return (
            conv_id,
            *self.event(),
            self.pick([0.0, -20.5, 12.25, 37.0, 100.0, 4096.5]),
        )

    def cost(self, session_id: str) -> tuple:
        return (session_id, self.pick([None, None, 0.0, -0.375, 0.5, 1.25, 2.0, 640.0]))

    def response(self, response_id: int) -> tuple:
        conv_ids = [f"c{self.below(30)}" for _ in range(self.below(3))]
        scores = [
            self.score(conv_id)
            for conv_id in conv_ids
            for _ in range(1 + self.below(2))
        ]
        errors = [
            {
                "conversion_id": self.pick([None, "c1", "c2", "c3", "c40"]),
                "message": message,
            }
            for message in self.random.sample(
                [None, "too long", "no start"], self.below(3)
            )
        ]
        status = self.pick([200, 200, 200, 200, 206, 206, 400, 406, 503, None])
        fields = {"value": scores, "extra": {"statusCode": 1}, "statusCode": status}
        body = json.dumps(
            {**fields, "partialFailureErrors": errors}, indent=self.pick([None, 1])
        )
        if self.chance(0.2):
            malformed_bodies = [
                None,
                "",
                body[:-1],
                f"{body} x",
                f"[{body}]",
                body.replace('"', "'"),
            ]
            body = self.pick(
                [*malformed_bodies, "<html>busy</html>", "{}", '{"statuscode": 200}']
            )
        return (response_id, self.below(50), self.moment(), body)

    def score(self, conv_id: str) -> dict:
        numeric_fields = ("initializer", "holder", "closer", "credit")
        score = {"conversion_id": conv_id, "session_id": f"s{self.below(8)}"}
        score |= {name: self.below(5) / 4 for name in numeric_fields}
        return {name: value for name, value in score.items() if self.chance(0.98)}

    def snapshots(self) -> list[tuple]:
        metric_values = [2.0, 2.0, 2.0, 2.0 + 2**-30, 0.0, -0.5]
        return [
            (
                report_id,
                parse_utc(DATES[run]),
                channel,
                date,
                *self.random.choices(metric_values, k=3),
            )
            for report_id, runs in enumerate(([0], [1, 2], [0, 1, 3, 4, 7]))
            for run in runs
            for channel in EDGE_CASE_CHANNELS
            for date in ("2023-08-29", "")
            if self.chance(0.75)
        ]

    def moment(self):
        return parse_utc("2023-10-11 23:00:00") + timedelta(
            hours=self.pick([0, 1, 13, 25, 72])
        )

    def versions(self, row_factory, prefix: str, start_id: int) -> list[tuple]:
        return [row_factory(f"{prefix}{start_id + self.below(35)}") for _ in range(50)]

    def arrivals(self, rows: list[tuple]) -> list[tuple]:
        rows_with_nulls = [
            [None if self.chance(0.03) else value for value in row] for row in rows
        ]
        return self.repeated(
            [(i, self.moment(), *row) for i, row in enumerate(rows_with_nulls)]
        )

    def repeated(self, rows: list[tuple]) -> list[tuple]:
        rows_with_duplicates = rows + self.random.sample(rows, len(rows) // 5)
        return self.random.sample(rows_with_duplicates, len(rows_with_duplicates))
