"""Synthetic dataset of seven sessions and five orders, with hand-calculated expected results."""

SESSIONS = [
    ("s1", "u1", "2023-09-01", "08:00:00", "Paid", 1, 0, 0),  # credited for two orders
    ("s2", "u1", "2023-09-01", "10:00:00", "Email", 1, 1, 0),  # has a null cost
    ("s3", "u1", "2023-09-01", "12:00:00", "Paid", 0, 0, 1),  # same timestamp as c1
    (
        "s4",
        "u2",
        "2023-09-02",
        "09:00:00",
        "Direct",
        0,
        0,
        0,
    ),  # after the user's only order
    ("s5", "u3", "2023-09-01", "09:00:00", "Paid", 0, 0, 0),  # user has no orders
    ("s6", "u4", "2023-09-02", "07:00:00", "Direct", 0, 0, 0),  # has no cost row
    (
        "s7",
        "u4",
        "2023-09-02",
        "07:00:00",
        "Email",
        0,
        0,
        0,
    ),  # same timestamp as s6, zero cost
]

CONVERSIONS = [
    ("c1", "u1", "2023-09-01", "12:00:00", 100.0),
    ("c2", "u1", "2023-09-02", "12:00:00", 60.0),
    ("c3", "u2", "2023-09-02", "08:00:00", 40.0),
    ("c4", "u4", "2023-09-02", "08:00:00", 30.0),
    ("c5", "u5", "2023-09-02", "08:00:00", 10.0),
]

COSTS = [("s1", 2.0), ("s2", None), ("s3", 4.0), ("s4", None), ("s5", 3.0), ("s7", 0.0)]

CREDITS = [
    ("c1", "s1", 0.5),
    ("c1", "s2", 0.5),
    ("c2", "s1", 0.5),
    ("c2", "s2", 0.5),
    ("c2", "s3", 0.0),
    ("c4", "s6", 0.5),
    ("c4", "s7", 0.5),
]

# Channel, date, cost, credit, attributed revenue, cost per order and return on ad spend.
REPORT = [
    ("Paid", "2023-09-01", 9.0, 1.0, 80.0, 9.0, 80 / 9),
    ("Email", "2023-09-01", 0.0, 1.0, 80.0, 0.0, None),
    ("Direct", "2023-09-02", 0.0, 0.5, 15.0, 0.0, None),
    ("Email", "2023-09-02", 0.0, 0.5, 15.0, 0.0, None),
]

CODED_REPORT = [
    ("Paid", "2023-09-01", 8.0, 1 / 3, 2.0, 24.0, 0.25),
    ("Email", "2023-09-01", 2.0, 0.5, 0.0, 4.0, 0.0),
    ("Email", "2023-09-02", 0.0, 0.5, 0.0, 0.0, None),
]

STORED_REPORT = [row[:5] for row in REPORT]

TABLES = {
    "session_sources": SESSIONS,
    "conversions": CONVERSIONS,
    "session_costs": COSTS,
    "stored_credits": CREDITS,
    "redistribution_rules": [("Direct", 0.5)],
}
