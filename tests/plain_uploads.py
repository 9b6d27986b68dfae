"""Sequential upload readers built on the csv and zipfile modules, used as a reference for the Spark readers."""

import csv
import io
import re
import zipfile
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from weekwatch.catalog import LOGS
from weekwatch.functions.csv_text import NULL_TOKENS
from weekwatch.sources.tables import table_path

csv.field_size_limit(1 << 30)


def parse_time(text: str | None) -> datetime | None:
    text = (text or "").strip(" ").upper()
    try:
        if re.fullmatch(
            r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?", text
        ):
            return datetime.fromisoformat(text).replace(tzinfo=None)
        if mail_date_match := re.fullmatch(
            r"(?:[A-Z]{3}, )?(\d+ [A-Z]{3} \d{4} \d\d:\d\d:\d\d)( .*)?", text
        ):
            return datetime.strptime(mail_date_match[1], "%d %b %Y %H:%M:%S")
        return datetime.strptime(text, "%m/%d/%Y %H:%M:%S")
    except ValueError:
        return None


@dataclass
class ReferenceFile:
    kind: str
    upload_id: int
    name: str
    content: bytes

    def __post_init__(self):
        self.log = next(
            (
                log
                for log in LOGS.values()
                if self.name.lower().endswith(log.file_suffix)
            ),
            None,
        )
        self.log_name = self.log and self.log.name
        try:
            lines = (
                list(
                    csv.reader(
                        io.StringIO(self.content.decode("utf-8-sig"), newline="")
                    )
                )
                if self.log
                else []
            )
        except UnicodeDecodeError:
            lines = []
        self.headers, self.lines = lines[0] if lines else [], [
            line for line in lines[1:] if line
        ]
        fields = self.log.fields if self.log else {}
        self.chosen = {
            column: next((alias for alias in aliases if alias in self.headers), None)
            for column, aliases in fields.items()
        }
        self.user_column = self.chosen.get("user_name") or self.chosen.get("sender")
        self.accepted = bool(self.user_column and self.chosen["event_time"])

    def header_check(self) -> tuple:
        if not self.log:
            return self.upload_id, None, None, None, None, "unrouted"
        missing = sorted(
            aliases[0]
            for column, aliases in self.log.optional_fields.items()
            if not self.chosen[column]
        )
        verdict = (
            "accepted"
            if self.accepted
            else "no_user" if self.chosen["event_time"] else "no_time"
        )
        return (
            self.upload_id,
            self.log_name,
            self.user_column,
            self.chosen["event_time"],
            missing,
            verdict,
        )

    def records(self) -> Iterator[defaultdict]:
        for line in self.lines if self.accepted else []:
            if len(line) <= len(self.headers):
                yield self._typed(line + [""] * len(self.headers))

    def _typed(self, line: list[str]) -> defaultdict:
        raw_values = {
            column: line[self.headers.index(header)]
            for column, header in self.chosen.items()
            if header
        }
        record = defaultdict(
            lambda: None,
            {
                column: text
                for column, text in raw_values.items()
                if text not in NULL_TOKENS
            },
        )
        record.update(
            upload_id=self.upload_id,
            member_name=self.name,
            log_name=self.log_name,
            has=set(raw_values),
        )
        record["event_time"] = parse_time(record["event_time"])
        if "user_name" not in raw_values:
            record["user_name"] = re.split(r"[@>\s]", record["sender"] or "")[0] or None
        is_bigint = (
            re.fullmatch(r"[+-]?[0-9]+", record["bytes"] or "")
            and abs(int(record["bytes"])) < 2**63
        )
        record["bytes"] = int(record["bytes"]) if is_bigint else None
        if "success" in raw_values:
            record["success"] = {"1": 1, "true": 1, "0": 0, "false": 0}.get(
                raw_values["success"].lower()
            )
        elif self.log_name == "auth":
            record["success"] = int(
                raw_values.get("status", "ok").lower() in ("success", "ok", "true", "1")
            )
        return record

    def audit(self) -> tuple:
        records = list(self.records())
        timestamped = [record for record in records if record["event_time"]]
        valid_count = sum(record["user_name"] is not None for record in timestamped)
        counts = (
            len(self.lines) - len(records),
            len(records) - len(timestamped),
            len(timestamped) - valid_count,
            valid_count,
        )
        return self.upload_id, self.log_name, len(self.lines), *counts


def read_csv_uploads(data_dir: str) -> list[ReferenceFile]:
    rows = pq.read_table(table_path(data_dir, "csv_uploads")).to_pylist()
    return [
        ReferenceFile(
            "csv", row["upload_id"], row["file_name"], row["csv_text"].encode()
        )
        for row in rows
    ]


def read_bundle_members(
    data_dir: str,
) -> tuple[list[ReferenceFile], list[tuple[int, str]]]:
    """Return the members of readable ZIP bundles, and the upload ID and file name of each corrupt bundle."""
    members, corrupt_bundles = [], []
    for row in pq.read_table(table_path(data_dir, "zip_uploads")).to_pylist():
        try:
            archive = zipfile.ZipFile(io.BytesIO(row["payload"]))
            entries = [entry for entry in archive.infolist() if not entry.is_dir()]
            members += [
                ReferenceFile(
                    "zip", row["upload_id"], entry.filename, archive.read(entry)
                )
                for entry in entries
            ]
        except zipfile.BadZipFile:
            corrupt_bundles.append((row["upload_id"], row["file_name"]))
    return members, corrupt_bundles


def reference_profile(files: list[ReferenceFile], source: str) -> list[tuple]:
    user_weeks = defaultdict(lambda: defaultdict(list))
    for record in (record for file in files for record in file.records()):
        if record["user_name"] is not None and (time := record["event_time"]):
            user_weeks[record["user_name"], time.date() - timedelta(time.weekday())][
                record["log_name"]
            ].append(record)

    def count_activity(records: list, activity: str) -> int:
        return sum((record["activity"] or "").lower() == activity for record in records)

    def count_missing_column(records: list, column: str) -> int:
        return sum(column not in record["has"] for record in records)

    def count_values(records: list, column: str) -> int:
        return sum(
            record[column] is not None for record in records
        ) + count_missing_column(records, column)

    def count_distinct(records: list, column: str) -> int:
        return len(
            {record[column] for record in records} - {None}
        ) + count_missing_column(records, column)

    def count_off_hours(records: list, first_hour: int, last_hour: int) -> int:
        return sum(
            not first_hour <= record["event_time"].hour <= last_hour
            for record in records
        )

    rows = []
    for key, logs in user_weeks.items():
        logon, file, device, auth, mail = (logs[name] for name in LOGS)
        if source == "host" and logon:
            total_bytes = sum(
                (
                    r["bytes"] or 0
                    if "bytes" in r["has"]
                    else count_values([r], "activity")
                )
                for r in file
            )
            logon_count = count_activity(logon, "logon") + count_missing_column(
                logon, "activity"
            )
            rows.append(
                (
                    *key,
                    logon_count,
                    count_activity(logon, "logoff"),
                    count_distinct(logon, "pc"),
                    count_off_hours(logon, 8, 19),
                )
                + (
                    count_values(file, "activity"),
                    count_activity(file, "write"),
                    total_bytes,
                    count_values(device, "activity"),
                    count_activity(device, "mount"),
                )
            )
        if source == "auth" and auth:
            outcomes = [
                record["success"] for record in auth if record["success"] is not None
            ]
            host_counts = count_distinct(auth, "src_host"), count_distinct(
                auth, "dst_host"
            )
            rows.append(
                (
                    *key,
                    len(outcomes),
                    sum(outcomes),
                    *host_counts,
                    count_off_hours(auth, 7, 20),
                    sum(outcomes) / max(len(outcomes), 1),
                )
            )
        if source == "mail" and mail:
            bodies = [record["body"] or "" for record in mail]
            keywords = {"resign", "quit", "leaving", "angry", "frustrat", "complain"}
            keyword_hits = sum(
                not keywords.isdisjoint(re.split(r"\W", body.lower()))
                for body in bodies
            )
            rows.append(
                (
                    *key,
                    count_values(mail, "subject"),
                    sum(map(len, bodies)) / len(bodies),
                    keyword_hits,
                )
            )
    return rows
