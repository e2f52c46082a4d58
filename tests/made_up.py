"""Builders for test source data. All people, firms, addresses and places are fictional."""

from __future__ import annotations

import random
from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from deskmart.sources.schemas import SCHEMAS

Rows = list[dict]


def at(text: str) -> datetime:
    """Parse a string such as `06-15 12:00` into a timestamp in 2025."""
    return datetime.fromisoformat(f"2025-{text}")


def make_source_table(name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the named source schema; columns missing from a row are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def write_sources(source_dir: Path, **tables: Rows | None) -> str:
    """Write the source tables as Parquet. Tables default to empty; None (the `country_wealth` default) skips one."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in (
        {name: [] for name in SCHEMAS} | {"country_wealth": None} | tables
    ).items():
        if rows is not None:
            pq.write_table(
                make_source_table(name, rows), source_dir / f"{name}.parquet"
            )
    return str(source_dir)


def make_df(spark: SparkSession, columns: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and space-separated column names."""
    table = pa.table(dict(zip(columns.split(), map(list, zip(*rows)))))
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def make_worked_example_tables() -> dict[str, Rows]:
    """Build a dataset small enough to verify every result by hand. June 2 is a Monday."""
    tickets = [
        (
            1,
            "ada@x.example",
            "Ada",
            "",
            "resolved",
            "high",
            "06-02 10:00",
            "06-02 12:00",
            "kyc,payment",
            None,
        ),
        (
            2,
            "ada@x.example",
            "Ada",
            "",
            "closed",
            "low",
            "06-03 10:00",
            "06-03 16:00",
            "payment,kyc",
            None,
        ),
        (
            3,
            "desk@elm.example",
            "Sam",
            "About Ada Lorn",
            "open",
            "low",
            "06-02 12:00",
            None,
            "kyc",
            None,
        ),
        (
            4,
            "other@y.example",
            "Mr Bo Vale",
            "",
            "resolved",
            "low",
            "06-04 04:00",
            "06-04 08:00",
            "portal",
            None,
        ),
        (
            5,
            "lorn@x.example",
            "Ada Lörm",
            "",
            " Open",
            "low",
            "06-04 10:00",
            "06-04 09:00",
            "misc",
            "oak",
        ),
    ]
    status_changes = [
        (1, 1, "open", "06-02 10:00"),
        *[(2, 1, "pending", "06-02 11:00")] * 2,
        (3, 1, "Pending", "06-02 11:30"),
        (4, 1, "resolved", "06-02 12:00"),
        (5, 1, "open", "06-02 14:00"),
        (6, 3, "open", "06-02 12:00"),
        (7, 2, "open", "06-03 10:00"),
        (8, 2, "closed", "06-03 16:00"),
    ]
    tables = {
        "countries": [
            ("NOR", "Norland", None, "NO", "North", "Upper", "UTC"),
            ("sud", "Sudmark", None, "SU", "South", "Lower", "UTC+05:30"),
        ],
        "partners": [
            ("p1", " Oak Wealth", "Wealth_Manager"),
            ("p2", "Elm Capital", "family_office"),
        ],
        "entities": [
            ("e1", "Lorn Trust", "p1", "Trust", "approved"),
            ("e2", "Orrin", "p2", "individual", "FAILED "),
        ],
        "relationship_managers": [("m1", "p2", " Sam", "Desk@elm.example")],
        "investors": [
            (
                "ada",
                "u1",
                " Ada@x.example",
                "Ada Lorn",
                "e1",
                "Norland",
                at("01-01 00:00"),
                "m1",
            ),
            (
                "bo",
                "u2",
                "bo@y.example",
                "Bo Vale",
                "e1",
                "Sudmark",
                at("06-03 00:00"),
                "m1",
            ),
            (
                "cy",
                "u1",
                "cy@x.example",
                "Cy Orrin",
                "e2",
                "Atlantis",
                at("01-01 00:00"),
                " ",
            ),
        ],
        "fund_closes": [
            ("c1", "f1", "First", "p1", 1, date(2025, 6, 5), "Completed", 100),
            ("c2", "f1", "First", "p1", 2, date(2025, 9, 1), "upcoming", 300),
            ("c3", "f2", "Second", "p2", 1, date(2025, 9, 1), " cancelled", 50),
        ],
        "commitments": [
            *[(1, "ada", "c1", 10), (2, "ada", "c2", 10), (2, "ada", "c2", 10)],
            *[
                (3, "bo", "c1", 5),
                (4, "bo", "c2", 5),
                (5, "bo", "c3", 5),
                (6, "cy", "c2", 0),
                (7, "cy", "c3", None),
            ],
        ],
        "tickets": [
            (*row[:6], at(row[6]), row[7] and at(row[7]), *row[8:]) for row in tickets
        ],
        "ticket_status_history": [
            (*row[:3], at(row[3]), f"agent {row[0]}", at(row[3]))
            for row in status_changes
        ],
    }
    return {
        name: [dict(zip(SCHEMAS[name].names, row)) for row in rows]
        for name, rows in tables.items()
    }


# Values chosen to produce ties, overlaps and boundary cases. The strings are deliberately dirty.
_DAYS = [
    date(2025, month, day)
    for month, day in [
        (2, 22),
        (3, 1),
        (3, 2),
        (3, 9),
        (3, 31),
        (4, 1),
        (5, 16),
        (6, 13),
        (6, 15),
        (6, 16),
        (6, 17),
    ]
]
_TIMES = [
    time(0),
    time(2, 30),
    time(8, 59, 59, 999999),
    time(9),
    time(13),
    time(17, 30),
    time(18),
    time(23, 45),
]
_NAMES = [
    "Ada Lorn",
    "ada lorn ",
    "Ada Lörn",
    "Ada-Lorn",
    "Ada  Lorn",
    "Ada Lorne",
    "Eda Lorn",
    "Ada",
    "Bo Li",
    "Missy Orr",
    "Jean-Luc O'Dair",
    "Jean Luc O'Dair",
    "Юна Лорн",
    "ЮНА ЛОРН",
    "Юна Лорна",
    "(Kit) Vale",
    "Kit Vale",
    "",
    " ",
    None,
]
_TITLES = ["", "", "", "Mr. ", "DR\t", "mrs ", "Mr Dr ", "Mrs.", " Lady  "]
_PARTNER_NAMES = [
    "Ash Wealth",
    " ash wealth ",
    "Ash Wealth Two",
    "Ashby Capital",
    "Émile & Co",
    "100% Trust",
    "Oak_Row",
    "Zu\\Co",
    "Qu",
    None,
]
_LABELS = [
    "ASH WEALTH",
    "ash",
    "As",
    "Ashby WM",
    "via Émile & co desk",
    "emile & co",
    "%",
    "_",
    "k_r",
    "\\",
    "A Firm",
    "wealth",
    "acquired",
    "nobody",
    "",
    "  ",
    None,
    None,
]
_TAGS = [
    "kyc",
    "onboarding,payment",
    " KYC , kyc,,Portal",
    "accessibility",
    "documents,e-signature,commitment",
    "account",
    "fund-info,portal",
    "payment,onboarding,kyc,zeta",
    "portal,access",
    "misc",
    ",",
    "",
    None,
]
_STATUSES = [
    "open",
    " Open",
    "pending",
    "PENDING ",
    "resolved",
    "closed",
    "on hold",
    "",
]
_PRIORITIES = ["low", "Medium", " high", "URGENT", "critical", "", None]
_SPELLINGS = [
    "Norland",
    "NORLAND ",
    "Republic of Norland",
    "Südmark",
    "Sudmark",
    "Eastia",
    "Old Eastia",
    "the west isles (far)",
    "Westisle",
    "Gmtia",
    "Farout",
    "Lost (realm)",
    "Atlantis",
    "",
    " ",
    None,
]
_COUNTRIES = [
    ("NOR", " Norland", "Republic of Norland", "NA", "North ", "Upper", "UTC+05:30"),
    ("nor", "Shadow", "Shadow", "sh", "North", None, "UTC"),
    ("SUD", "Südmark", "Eastia", "su", "South", None, "UTC-03:30"),
    ("EAS", "Eastia", "Kingdom of Eastia", "E", "North", "Lower", " UTC"),
    ("WES", "Westisle", None, None, None, None, "UTC-9:5"),
    ("WEB", "Westisle", None, "WB", "South", "Lower", "UTC+12:45"),
    ("GMT", "Gmtia", None, "GM", "South", "Lower", "GMT"),
    ("FARO", "Farout", None, "FA", None, None, "UTC+26:00"),
]
_ALIASES = [
    (4, "prefix", "old", "WES"),
    (2, "prefix", "old east", "EAS"),
    (3, "contains", "west isles", "WES"),
    (5, "equals", "sudmark", "SUD"),
    (6, "prefix", "lost (", "ZZZ"),
    (7, "suffix", "antis", "NOR"),
    (8, "equals", "norland", "SUD"),
    (9, "equals", "atlan", "NOR"),
    (10, "prefix", "tlantis", "NOR"),
]


def make_edge_case_tables(seed: int) -> dict[str, Rows]:
    """Generate small tables with nulls, ties, duplicates, orphaned foreign keys and a third of the rows on hot keys."""
    rng = random.Random(seed)
    pick = rng.choice

    def to_records(table_name: str, rows: list[tuple]) -> Rows:
        return [dict(zip(SCHEMAS[table_name].names, row)) for row in rows]

    def random_foreign_key(prefix: str, count: int) -> str | None:
        hot_key = f"{prefix}0"
        maybe_orphaned_key = f"{prefix}{rng.randrange(count + 1)}"
        return pick(
            [
                hot_key,
                maybe_orphaned_key,
                pick([None, *[f"{prefix}{n}" for n in range(count)]]),
            ]
        )

    def random_timestamp(days: list[date] = _DAYS) -> datetime:
        return datetime.combine(pick(days), pick(_TIMES))

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.1 else value

    def random_email(num_users: int) -> str | None:
        valid_email = f"user{rng.randrange(num_users)}@{pick(['one', 'two'])}.example"
        invalid_email = pick(
            ["", None, "nobody", "odd@", "a@b@one.example", "gap@ one.example"]
        )
        return pick([valid_email] * 6 + [f" {valid_email.upper()}", invalid_email])

    def make_ticket(ticket_id: int) -> tuple:
        created_at = maybe_null(random_timestamp())
        name = pick(_NAMES)
        typical_duration = timedelta(minutes=rng.randrange(9000))
        duration = pick(
            [
                None,
                timedelta(0),
                timedelta(hours=-3),
                timedelta(days=400),
                typical_duration,
            ]
        )
        email = pick(
            [
                "desk@firm.example",
                random_email(30),
                pick([random_email(90), f"rm{rng.randrange(6)}@firm.example"]),
            ]
        )
        subject = maybe_null(
            f" re: {pick(_NAMES)}{pick(['', 's', ', ', ' and '])}{pick(['', *_NAMES])}"
        )
        requester_name = name and pick(_TITLES) + name + pick(["", "", "x"])
        resolved_at = (
            None if duration is None else (created_at or random_timestamp()) + duration
        )
        state = (
            maybe_null(pick(_STATUSES)),
            pick(_PRIORITIES),
            created_at,
            resolved_at,
        )
        return (
            ticket_id,
            email,
            requester_name,
            subject,
            *state,
            pick(_TAGS),
            pick(_LABELS),
        )

    def random_arrival_time(event_time: datetime) -> datetime:
        return event_time + pick(
            [timedelta(0), timedelta(minutes=2), timedelta(hours=24), timedelta(days=2)]
        )

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        all_rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * 20
        return rng.sample(all_rows, len(all_rows))

    def random_ticket_id() -> int:
        return 2**32 + pick([0, rng.randrange(60), rng.randrange(280, 320)])

    recent_days = _DAYS[-4:]
    versions = sorted(
        {(random_ticket_id(), random_timestamp(recent_days)) for _ in range(150)}
    )
    status_changes = [
        (random_ticket_id(), random_timestamp(recent_days)) for _ in range(250)
    ]
    status_changes += [
        (ticket_id, event_time - timedelta(minutes=pick([0, 30, 60, 61])))
        for ticket_id, event_time in versions * 2
    ]
    close_days = [
        day + timedelta(days=offset)
        for day in _DAYS
        for offset in (-31, -30, -5, 0, 1, 5, 7, 8, 30)
    ]
    tables = {
        "tickets": [make_ticket(2**32 + n) for n in range(300)],
        "ticket_updates": with_duplicates(
            [
                (*make_ticket(ticket_id), event_time, random_arrival_time(event_time))
                for ticket_id, event_time in versions
            ]
        ),
        "ticket_status_history": with_duplicates(
            [
                (
                    n,
                    ticket_id,
                    pick(_STATUSES),
                    event_time,
                    pick(["agent", "requester", None]),
                    random_arrival_time(event_time),
                )
                for n, (ticket_id, event_time) in enumerate(status_changes)
            ]
        ),
        "investors": [
            (
                f"i{n}",
                pick([f"u{rng.randrange(70)}"] * 5 + ["", None, "user1@one.example"]),
                random_email(30),
                pick(_NAMES),
                random_foreign_key("e", 20),
                pick(_SPELLINGS),
                maybe_null(random_timestamp()),
                pick(
                    [
                        random_foreign_key("m", 8),
                        random_foreign_key("m", 8),
                        " m1 ",
                        "",
                        " ",
                    ]
                ),
            )
            for n in range(60)
        ],
        "entities": [
            (
                f"e{n}",
                maybe_null(f" Holding {n}"),
                random_foreign_key("p", 10),
                pick(["Trust", " individual", "club", "", None]),
                pick(["approved", "Approved ", "FAILED", "pending", None]),
            )
            for n in range(20)
        ],
        "partners": [
            (f"p{n}", name, pick(["Wealth_Manager", "family_office ", None]))
            for n, name in enumerate(_PARTNER_NAMES)
        ],
        "relationship_managers": [
            (
                f"m{n}",
                random_foreign_key("p", 4),
                " Sam",
                " Desk@firm.example" if n < 2 else maybe_null(f"rm{n}@firm.example"),
            )
            for n in range(8)
        ],
        "fund_closes": [
            (
                f"c{n}",
                random_foreign_key("f", 9),
                " Fund ",
                random_foreign_key("p", 10),
                maybe_null(n % 4 + 1),
                maybe_null(pick(close_days)),
                pick(["completed", " Cancelled", None]),
                pick([None, 0, -5, 49_999_999, 50_000_000, 250_000_000]),
            )
            for n in range(40)
        ],
        "commitments": with_duplicates(
            [
                (
                    n,
                    random_foreign_key("i", 60),
                    random_foreign_key("c", 40),
                    pick([None, 0, 10, 250]),
                    random_timestamp(),
                )
                for n in range(260)
            ]
        ),
        "countries": _COUNTRIES,
        "country_aliases": _ALIASES,
        "country_wealth": [
            ("NOR", 5),
            (" nor", 2**33),
            ("SUD", 2**40),
            ("EAS", 0),
            ("WES", None),
            ("ZZZ", 7),
        ],
        "ticket_export_lines": [
            (n, "export.csv", line) for n, line in enumerate(export_lines(rng))
        ],
    }
    return {name: to_records(name, rows) for name, rows in tables.items()}


def export_lines(rng: random.Random) -> list[str]:
    """Generate shuffled CSV export lines, most of them deliberately corrupted in one field."""
    valid_fields = [
        "7",
        "a@one.example",
        '"Lorn, Ada"',
        '"say ""hi""\n"',
        "open",
        "NA",
        "2025-03-09 02:30:00",
        "",
        '""',
        "x\\",
    ]
    edge_case_values = [
        "",
        '""',
        '"',
        '"""',
        '""""',
        'a"b',
        '"a"b',
        ' "a"',
        "a,b",
        '"7"',
        " 7",
        "7\n",
        "-7",
        "٧",
        "9" * 18,
        "9" * 19,
        "2025-02-29 10:00:00",
        "2024-02-29 10:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01 10:00:60",
        "2025-1-1 10:00:00",
        "2025-01-01T10:00:00",
        "2025-01-01",
        "🙂" * 50,
        "é" * 51,
        "x" * 255,
        "x" * 256,
        "x" * 500,
        "x" * 501,
    ]
    records = [
        ",".join([*valid_fields[:index], value, *valid_fields[index + 1 :]])
        for index in range(10)
        for value in edge_case_values
    ]
    header = ",".join(SCHEMAS["tickets"].names)
    lines = [
        *records,
        ",".join(valid_fields),
        ",".join(valid_fields),
        ",".join(valid_fields[:9]),
        header,
        header + " ",
        "",
        " ",
    ]
    return rng.sample(lines, len(lines))
