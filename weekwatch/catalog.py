"""Definitions of the five log types, the three sources built from them, and their event vocabulary."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

USER_WEEK_KEYS = ["user_name", "week_start"]
COMPANY_DOMAIN = "firm.example"
FOLD_SEPARATOR = "/"


@dataclass(frozen=True)
class Log:
    """A log type and the CSV headers accepted for its fields.

    ``fields`` maps each event column to its headers: the canonical name first, then its
    aliases in order of preference. The user is taken from the first of ``user_fields`` that is present.
    """

    name: str
    file_suffix: str
    fields: Mapping[str, tuple[str, ...]]
    user_fields: tuple[str, ...] = ("user_name",)

    @property
    def optional_fields(self) -> dict[str, tuple[str, ...]]:
        required = (*self.user_fields, "event_time")
        return {
            column: headers
            for column, headers in self.fields.items()
            if column not in required
        }


# File name suffixes and header aliases of the supported exports.
LOGS = {
    "logon": Log(
        "logon",
        "logon.csv",
        {
            "user_name": ("user", "id"),
            "event_time": ("time", "date"),
            "pc": ("pc", "computer"),
            "activity": ("activity", "event"),
        },
    ),
    "file": Log(
        "file",
        "file.csv",
        {
            "user_name": ("user",),
            "event_time": ("time", "date"),
            "activity": ("operation", "activity"),
            "bytes": ("bytes",),
        },
    ),
    "device": Log(
        "device",
        "device.csv",
        {
            "user_name": ("user",),
            "event_time": ("time", "date"),
            "activity": ("action", "activity"),
        },
    ),
    "auth": Log(
        "auth",
        "auth.csv",
        {
            "user_name": ("user", "user_name", "source_user", "account"),
            "event_time": ("time",),
            "src_host": ("src_host", "source_host", "src", "computer"),
            "dst_host": ("dst_host", "dest_host", "destination_host", "target_host"),
            "success": ("success",),
            "status": ("status",),
        },
    ),
    "mail": Log(
        "mail",
        "emails.csv",
        {
            "user_name": ("user",),
            "event_time": ("date", "Date", "datetime", "time"),
            "sender": ("from", "sender", "from_address"),
            "recipients": ("to", "recipients", "to_address"),
            "subject": ("subject", "Subject"),
            "body": ("body",),
        },
        user_fields=("user_name", "sender"),
    ),
}

# Data types of the event columns across all log types.
EVENT_TYPES = {
    "user_name": "string",
    "event_time": "timestamp_ntz",
    "pc": "string",
    "activity": "string",
    "bytes": "bigint",
    "src_host": "string",
    "dst_host": "string",
    "success": "int",
    "status": "string",
    "sender": "string",
    "recipients": "string",
    "subject": "string",
    "body": "string",
}

# The logs each source requires, and its weekly features in model input order.
SOURCE_LOGS = {
    "host": ("logon", "file", "device"),
    "auth": ("auth",),
    "mail": ("mail",),
}
FEATURES = {
    "host": (
        "logons",
        "logoffs",
        "unique_pcs",
        "offhour_logons",
        "file_ops",
        "file_writes",
        "bytes_total",
        "usb_events",
        "usb_mounts",
    ),
    "auth": (
        "auth_events",
        "auth_success",
        "uniq_src",
        "uniq_dst",
        "night_auth",
        "success_rate",
    ),
    "mail": ("emails", "mean_len", "kw_hits"),
}
SOURCES = tuple(FEATURES)
ALL_FEATURES = tuple(feature for features in FEATURES.values() for feature in features)
FRACTIONAL_FEATURES = ("success_rate", "mean_len")

# First and last hour (inclusive) of normal daytime activity.
OFFICE_HOURS = (8, 19)
AUTH_DAY_HOURS = (7, 20)

# Lowercase status values that indicate a successful authentication.
SUCCESS_STATUSES = ("success", "ok", "true", "1")


@dataclass(frozen=True)
class Vocabulary:
    """Lowercase activity values counted by each feature, and mail keywords that signal dissatisfaction."""

    logon: tuple[str, ...] = ("logon",)
    logoff: tuple[str, ...] = ("logoff",)
    write: tuple[str, ...] = ("write",)
    mount: tuple[str, ...] = ("mount",)
    unmount: tuple[str, ...] = ("unmount",)
    keywords: tuple[str, ...] = (
        "resign",
        "quit",
        "leaving",
        "angry",
        "frustrat",
        "complain",
    )


def feature_type(feature: str) -> str:
    return "double" if feature in FRACTIONAL_FEATURES else "bigint"


def feature_count(source: str) -> int:
    """Return the feature vector length for a source, or for one of its folds such as 'auth/3'."""
    return len(FEATURES[source.partition(FOLD_SEPARATOR)[0]])


def get_log_for_file(file_name: str) -> str | None:
    """Return the name of the log whose suffix matches the file name, ignoring case, or None."""
    return next(
        (
            log.name
            for log in LOGS.values()
            if file_name.lower().endswith(log.file_suffix)
        ),
        None,
    )


def get_source_for_log(log_name: str) -> str:
    return next(source for source, logs in SOURCE_LOGS.items() if log_name in logs)


def complete_sources(log_names: Collection[str]) -> list[str]:
    """Return the sources whose required logs are all in ``log_names``."""
    return [
        source for source, logs in SOURCE_LOGS.items() if set(logs) <= set(log_names)
    ]
