"""Synthetic device fleet data with a high rate of edge cases.

Timestamps are drawn from a small set around every boundary the jobs use, so ties, changes at the
exact alarm time and rows exactly at the lateness threshold are frequent. One hot key accounts for
a third of each feed. Labels, time zones and store keys are deliberately dirty.
"""

import random
from datetime import UTC, datetime

from sandglass.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, WEEK_MS
from sandglass.period import END_MS, REPORT_MS, START_MS

HALF_HOUR_MS = 30 * MINUTE_MS

IDS = [0, -5, 2**62, *range(1, 38)]
DEVICES = [0, -3, 2**61, *range(100, 107)]
ZONES = [
    *(
        "UTC",
        "America/New_York",
        "Europe/Berlin",
        "Australia/Lord_Howe",
        "Asia/Calcutta",
        "Pacific/Kiritimati",
        "EST",
    ),
    *(None, "", "unknown", "europe/berlin", " UTC", "PST", "+02:00", "SystemV/EST5"),
]
LABELS = [
    *(
        "TRIP",
        "TRIP",
        "trip",
        " TRIP ",
        "",
        "\t",
        "\N{IDEOGRAPHIC SPACE}\xa0",
        "\N{ZERO WIDTH SPACE}",
        "\x85",
    ),
    *(
        "line\n",
        'a "b",\r\nc',
        "caf\xe9",
        "cafe\N{COMBINING ACUTE ACCENT}",
        "\N{FULLWIDTH TILDE}",
    ),
    *("\N{PARTY POPPER}" * 25, "  ABCDEFGHIJKLMNOPQRSTU VWXYZ"),
]
KINDS = [
    "refresh",
    "update",
    "boot",
    "target_reached",
    "target_reached",
    "target_reached",
    "BOOT",
    None,
]
EDGE_CASE_LOCAL_TIMES = [
    *(
        (2024, 11, 3, 1, 30),
        (2025, 3, 9, 2, 30),
        (2024, 10, 27, 2, 0),
        (2024, 10, 6, 2, 15),
        (2025, 4, 6, 1, 45),
    ),
    *(
        (2025, 2, 29, 0, 0),
        (2024, 12, 1, 24, 0),
        (2024, 12, 1, 0, 60),
        (20245, 1, 1, 0, 0),
        (0, 1, 1, 0, 0),
    ),
    *(
        (2024, None, 1, 0, 0),
        (2024, 13, 1, 0, 0),
        (2**31 - 1,) * 5,
        (1969, 12, 31, 23, 59),
        (9999, 12, 30, 0, 0),
    ),
]
MALFORMED_KEYS = [
    *(
        None,
        "tint_1",
        "LABEL_1",
        "label_",
        "label_01",
        "label_+1",
        "label_-0",
        "label_1\n",
    ),
    "label_\N{ARABIC-INDIC DIGIT ONE}",
]


class _RandomDataGenerator(random.Random):
    def instant(self):
        boundary_ms = self.choice(
            [START_MS, REPORT_MS, REPORT_MS + DAY_MS, END_MS - WEEK_MS, END_MS]
        )
        return boundary_ms + self.randint(-4, 4) * HALF_HOUR_MS + self.nudge()

    def nudge(self):
        return self.choice([0, 0, 0, 500, 500, -500, 1, -1, 501, 499])

    def target(self, event_ms):
        near_ms = (
            event_ms // HALF_HOUR_MS + self.randint(0, 3)
        ) * HALF_HOUR_MS + self.nudge()
        return self.choice(
            [near_ms] * 8 + [self.instant(), event_ms, event_ms + WEEK_MS, 0, -1, -7, 1]
        )

    def arrival(self, event_ms):
        return event_ms + self.choice(
            [0] * 6 + [-3 * HOUR_MS, HALF_HOUR_MS, HOUR_MS, HOUR_MS + 1, 9 * DAY_MS]
        )

    def deadline_id(self):
        return IDS[0] if self.random() < 1 / 3 else self.choice(IDS)

    def or_null(self, value, share=0.08):
        return None if self.random() < share else value

    def feed(self, count, make_row):
        """Generate shuffled rows with random ids of -1 or more, duplicating some to simulate redelivery."""
        rows = [
            (row_id, *make_row(self.instant()))
            for row_id in self.sample(range(-1, count), count)
        ]
        rows += self.choices(rows, k=count // 5)
        self.shuffle(rows)
        return rows

    def change(self, event_ms):
        op = self.choice(["upsert"] * 8 + ["delete", "delete", "UPSERT"])
        values = self.or_null(self.target(event_ms)), self.or_null(self.choice(LABELS))
        return (
            event_ms,
            self.deadline_id(),
            op,
            *values,
            self.or_null(self.choice(DEVICES)),
            self.arrival(event_ms),
        )

    def request(self, event_ms):
        near_time = datetime.fromtimestamp(
            (event_ms + self.randint(0, 3) * HALF_HOUR_MS) // 1000, UTC
        ).timetuple()[:5]
        local_time = self.choice(
            [near_time, near_time, self.choice(EDGE_CASE_LOCAL_TIMES)]
        )
        zone = self.choice(["UTC", self.choice(ZONES[:4]), self.choice(ZONES)])
        label = self.or_null(self.choice(LABELS))
        return (
            event_ms,
            self.or_null(self.deadline_id()),
            *local_time,
            zone,
            label,
            self.arrival(event_ms),
        )

    def removal(self, event_ms):
        return (
            event_ms,
            self.or_null(self.deadline_id()),
            self.choice(DEVICES),
            self.arrival(event_ms),
        )

    def message(self, as_of_ms):
        deadline_id = self.or_null(self.deadline_id(), share=0.15)
        return (
            as_of_ms,
            deadline_id,
            self.choice(KINDS),
            self.choice(DEVICES),
            self.arrival(as_of_ms),
        )

    def dump(self, dumped_ms):
        keys = [
            prefix + str(i)
            for prefix in ("target_millis_", "label_")
            for i in (*self.sample(IDS, 3), 2**63)
        ]
        entries = [
            self.or_null(
                (
                    key,
                    self.or_null(self.choice([-1, self.instant()])),
                    self.or_null(self.choice(LABELS)),
                )
            )
            for key in self.choices(keys * 3 + MALFORMED_KEYS, k=self.randint(0, 9))
        ]
        return dumped_ms, self.choice(DEVICES), self.or_null(entries)


def generate_edge_case_tables(seed):
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    shared_targets = [rng.instant() for _ in range(3)]
    order_dates = [
        None,
        datetime(1969, 12, 2),
        datetime(1998, 5, 2, 12, 34, 56, 789_999),
        datetime(1999, 3, 21, 3),
    ]
    tables = {
        "devices": [
            (
                device,
                rng.choice(ZONES[:9]),
                rng.choice([None, 30, 31, 34]),
                rng.choice([None, True, False]),
            )
            for device in DEVICES[:-1]
        ],
        "roster": [
            (i, rng.choice(DEVICES[1:])) for i in (IDS[0], *rng.sample(IDS[1:], 30))
        ],
        "deadlines": [
            (
                i,
                rng.choice([*shared_targets, rng.target(START_MS), rng.instant()]),
                rng.choice(LABELS[:6]),
            )
            for i in rng.sample(IDS, 26)
        ],
        "deadline_changes": rng.feed(500, rng.change),
        "requests": rng.feed(400, rng.request),
        "removals": rng.feed(
            40, lambda ms: (ms, rng.or_null(rng.deadline_id()), rng.choice(DEVICES))
        ),
        "refreshes": rng.feed(600, rng.message),
        "form_opens": rng.feed(
            400, lambda ms: (ms, rng.or_null(rng.deadline_id()), rng.choice(ZONES))
        ),
        "store_dumps": rng.feed(40, rng.dump),
        "orders": [
            (
                key,
                rng.choice(["O", "P", "p", None]),
                rng.choice(order_dates),
                rng.or_null(rng.choice(LABELS)),
            )
            for key in range(40)
        ],
        "removal_feed": rng.feed(60, rng.removal),
        "host_messages": rng.feed(200, rng.message),
    }
    # Add an id that is renewed on consecutive days, which random sampling would not produce.
    renewed_id = 99
    days = [REPORT_MS + n * DAY_MS for n in range(8)]
    tables["roster"].append((renewed_id, DEVICES[-1]))
    tables["deadline_changes"] += [
        (ms, ms, renewed_id, "upsert", ms + HOUR_MS, "PILL", None, ms) for ms in days
    ]
    return tables
