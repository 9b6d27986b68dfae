"""Edge-case tables for a small fictional company, with nulls, duplicates, ties and unusual strings.

All names and messages are synthetic test data.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weekwatch.sources.tables import SCHEMAS, table_path

SKEWED_USER = "svc"
USERS = [
    None,
    "",
    " ",
    "ann",
    "Ann",
    "ann ",
    " ann",
    "a|b",
    'q"x,y',
    "é",
    "É",
    "𠮷",
    "ｚ",
    "PC-1",
    "bo",
    "cy",
    "di",
]
HOSTS = [
    None,
    "",
    "PC-1",
    "pc-1",
    "PC-1 ",
    "ann",
    "é",
    "𠮷",
    "ｚ",
    *(f"srv-{n}" for n in range(8)),
]
WORDS = (
    "I QUIT. quite équit 𠮷quit 😀quit quit_ quit2 frustrat frustrated angry, (leaving) résumé RÉSUMÉ 機密 極機密 "
    "c++ c++x n.d.a nxdxa admin$ admin$1 $$ a\\b it's job offer plain words here"
).split()
INVALID_DATES = [
    None,
    "",
    "150885",
    "2025-02-30 10:00:00",
    "2024-11-04 24:00:00",
    "0000-01-01",
    "2024-11-04\n",
    "13/1/2025 1:00:00",
]
DATE_FORMATS = [
    "%Y-%m-%d",
    "%Y-%m-%dT%H:%M:%S.%f789Z",
    " %Y-%m-%dt%H:%M:%S-11:00 ",
    "%m/%d/%Y %H:%M:%S",
    "%a, %d %b %Y %H:%M:%S -0800 (PST)",
    "%d %b %Y %H:%M:%S",
]


def write_table(folder: Path, table: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), table_path(folder, table))


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    rng = random.Random(seed)

    def random_user() -> str | None:
        return SKEWED_USER if rng.random() < 1 / 3 else rng.choice(USERS)

    def random_timestamp() -> datetime | None:
        if rng.random() < 0.06:
            # Cover a clock reset, a pre-epoch timestamp, and a time in the daylight saving gap.
            return rng.choice(
                [
                    None,
                    datetime(2001, 1, 1),
                    datetime(1969, 12, 31, 23, 40),
                    datetime(2025, 3, 9, 2, 30),
                ]
            )
        day = datetime(2024, 11, 18) + timedelta(
            weeks=rng.randrange(10), days=rng.choice([0, 0, 0, 1, 6])
        )
        return day + timedelta(
            hours=rng.choice([0, 6, 7, 8, 19, 20, 21, 23]),
            seconds=rng.choice([0, 0.4, 1800, 3599.9]),
        )

    def make_log_rows(count: int, make_fields) -> list[tuple]:
        rows = [(rng.randrange(count), *make_fields()) for _ in range(count)]
        received_times = [
            datetime(2024, 11, 30, 23, 59, 59),
            datetime(2024, 12, 1),
            datetime(2024, 12, 9),
            datetime(2025, 1, 13),
        ]
        return [
            (*row, rng.choice(received_times))
            for row in rows + rng.choices(rows, k=count // 10)
        ]

    def make_common_fields() -> tuple:
        return random_timestamp(), random_user(), rng.choice(HOSTS[:6])

    def make_auth_fields() -> tuple:
        status = rng.choice(
            ["Success", "OK", "TRUE", "1", "Fail", "Denied", "0", " ok", "", None]
        )
        return (
            random_timestamp(),
            random_user(),
            rng.choice(HOSTS + 20 * ["PC-1"]),
            rng.choice(HOSTS),
            "ticket",
            status,
        )

    def make_mail_fields() -> tuple:
        sent_at = random_timestamp()
        sender = random_user()
        return (
            (
                sent_at.strftime(rng.choice(DATE_FORMATS))
                if sent_at and rng.random() < 0.9
                else rng.choice(INVALID_DATES)
            ),
            sender
            and rng.choice(
                ["{}@firm.example"] * 6 + ["{}", "<{}@x>", "{}\u00a0B <b@x>", "{}>"]
            ).format(sender),
            rng.choice(
                [
                    None,
                    "",
                    " ; ,",
                    "A@firm.example , a@FIRM.example;b@out",
                    "b@out,b@out",
                    "\tc@firm.example\t",
                ]
            ),
            rng.choice([None, "", "hello"]),
            (
                None
                if rng.random() < 0.1
                else rng.choice([" ", "\n"]).join(
                    rng.choices(WORDS, k=rng.choice([0, 3, 30]))
                )
            ),
        )

    logon_actions = ["Logon", "LOGON", "Logoff", "logoff", "Log off", " logon", None]
    file_actions = ["Write", "write", "Read", "File Write", None]
    sizes = [None, 0, -1, 5, 499_999_995, 3_000_000_000]
    tables = {
        "logon_log": make_log_rows(
            900, lambda: (*make_common_fields(), rng.choice(logon_actions))
        ),
        "file_log": make_log_rows(
            2500,
            lambda: (
                *make_common_fields(),
                "x" * rng.choice([1, 64, 65]),
                rng.choice(file_actions),
                rng.choice(sizes),
            ),
        ),
        "device_log": make_log_rows(
            600,
            lambda: (
                *make_common_fields(),
                rng.choice(["Mount", "MOUNT", "Unmount", "Connect", None]),
            ),
        ),
        "auth_log": make_log_rows(2500, make_auth_fields),
        "mail_log": make_log_rows(900, make_mail_fields),
        "csv_uploads": [],
        "zip_uploads": [],
        "site_rules": [
            ("a", "logons", ">=", 2.0, "T", "One", None),
            ("a", "logons", ">=", 2.0, "T", "One", None),
            ("b", "success_rate", "<=", 0.5, None, "100%s", "X"),
            ("c", "emails", "<", 1.0, "T", "One", None),
            ("d", "bytes_total", ">", float("-inf"), "É", "Two", "Y"),
            ("e", "logons", "<", float("nan"), "T", "Never", "Z"),
            ("f", "Logons", ">", 0.0, "T", "Never", "Z"),
            ("g", "logons", "=", 1.0, "T", "Never", "Z"),
            (None, "logons", ">", 0.0, "T", "Never", "Z"),
        ],
        "watch_words": [
            *(
                (word, "one")
                for word in [
                    "Résumé",
                    "résumé",
                    "機密",
                    "c++",
                    "n.d.a",
                    "job offer",
                    "",
                    None,
                ]
            ),
            *(
                (word, "two")
                for word in ["admin$", "$$", "a\\b", "it's", "c++", "(leaving)"]
            ),
            ("plain", None),
        ],
    }
    for table, rows in tables.items():
        write_table(folder, table, rows)
