"""Column expressions for local timestamps and calendar weeks, independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from weekwatch.functions.literals import sql_list, sql_text

_MONTHS = "jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec"
_WEEKDAYS = "mon|tue|wed|thu|fri|sat|sun"
_YEAR = r"(?!0000)\d{4}"
_TIME_OF_DAY = r"\d\d:\d\d:\d\d"

# 2024-11-04T09:15:02.25+09:00 | 11/4/2024 9:15:02 | Mon, 4 Nov 2024 09:15:02 -0800 (PST)
_ISO_PATTERN = rf"(?i)^ *({_YEAR}-\d\d-\d\d)(?:[ T]({_TIME_OF_DAY}(?:\.\d+)?)(?:Z|[+-]\d\d:\d\d)?)? *\z"
_MONTH_FIRST_PATTERN = rf"^ *(\d\d?)/(\d\d?)/({_YEAR}) (\d\d?:\d\d:\d\d) *\z"
_MAIL_DATE_PATTERN = rf"(?is)^ *(?:(?:{_WEEKDAYS}), )?(\d\d?) (?:{_MONTHS}) ({_YEAR}) ({_TIME_OF_DAY})(?: .*)?\z"


def parse_event_time(text: str, formats: Sequence[str] = ()) -> Column:
    """Parse a timestamp in ISO, month-first or email date format, or one of ``formats``. Return null if none match.

    ``formats`` are Spark datetime patterns without a time zone, such as 'dd.MM.yyyy HH:mm', and are tried first.
    Weekday names and time zones are ignored because behaviour is evaluated in the user's local time.
    """
    return F.coalesce(
        *(parse_with_format(text, pattern) for pattern in formats),
        parse_known_formats(text),
    )


def parse_with_format(text: str, pattern: str) -> Column:
    """Parse a timestamp using a Spark datetime pattern without a time zone. Return null on failure.

    Values are parsed as UTC to avoid daylight saving gaps. Failed parses are slow, so strings
    missing a required separator are skipped.
    """
    separators = sorted(set(pattern.partition("[")[0]) & set("-/.:"))
    has_separators = " AND ".join(
        ["true", *(f"contains({text}, '{separator}')" for separator in separators)]
    )
    utc_timestamp = (
        f"try_to_timestamp(trim({text}) || ' Z', {sql_text(pattern + ' X')})"
    )
    return F.expr(
        f"IF({has_separators}, timestampadd(MICROSECOND, unix_micros({utc_timestamp}), TIMESTAMP_NTZ '1970'), NULL)"
    )


def parse_known_formats(text: str) -> Column:
    """Parse an ISO, month-first or email timestamp. Each is normalized to ISO, then one cast rejects invalid values."""
    month_name = rf"lower(regexp_extract({text}, r'\d ([A-Za-z]+) '))"
    month = f"string(array_position(array{sql_list(_MONTHS.split('|'))}, {month_name}))"
    return F.expr(f"""try_cast(CASE
            WHEN {text} RLIKE r'{_ISO_PATTERN}' THEN regexp_replace({text}, r'{_ISO_PATTERN}', '$1 $2')
            WHEN {text} RLIKE r'{_MONTH_FIRST_PATTERN}' THEN regexp_replace({text}, r'{_MONTH_FIRST_PATTERN}', '$3-$1-$2 $4')
            WHEN {text} RLIKE r'{_MAIL_DATE_PATTERN}' THEN replace(regexp_replace({text}, r'{_MAIL_DATE_PATTERN}', '$2-M-$1 $3'), 'M', {month})
        END AS timestamp_ntz)""")


def week_start(timestamp: str = "event_time") -> Column:
    """Return the Monday on or before ``timestamp``."""
    return F.expr(f"trunc(date({timestamp}), 'week')")


def is_off_hours(hours: tuple[int, int], timestamp: str = "event_time") -> Column:
    """Check whether the hour is outside the inclusive range ``hours``. Weekends are treated like weekdays."""
    return F.expr(f"hour({timestamp}) NOT BETWEEN {hours[0]} AND {hours[1]}")


def entity_key(user: str = "user_name", week: str = "week_start") -> Column:
    """Build the user-week identifier ``USER|YYYY-MM-DD``, the only join key between sources."""
    return F.expr(f"concat({user}, '|', string({week}))")
