"""Pure-Python character-level CSV parser and type inference, used as a reference for the Spark readers."""

import re

from tests.plain_uploads import parse_time
from weekwatch.functions.csv_text import NULL_TOKENS


def _find_closing_quote(text: str, open_pos: int) -> int | None:
    pos = text.find('"', open_pos + 1)
    while pos >= 0 and text.startswith('""', pos):
        pos = text.find('"', pos + 2)
    return (
        pos
        if pos >= 0
        and (pos + 1 == len(text) or text.startswith((",", "\n", "\r\n"), pos + 1))
        else None
    )


def parse_csv_records(text: str) -> list[tuple[list[str], bool]]:
    """Return each record's values and whether an unclosed quote follows them. Empty lines have no values."""
    records, pos = [], 0
    while pos < len(text):
        record_start, values, malformed = pos, [], False
        while True:
            if text.startswith('"', pos) and (
                close_pos := _find_closing_quote(text, pos)
            ):
                values.append(text[pos + 1 : close_pos].replace('""', '"'))
                pos = close_pos + 1
            else:
                field_start = pos
                malformed = text.startswith('"', pos)
                while pos < len(text) and not text.startswith(
                    ("\n", "\r\n") if malformed else (",", "\n", "\r\n"), pos
                ):
                    pos += 1
                values += [] if malformed else [text[field_start:pos]]
            if not text.startswith(",", pos):
                break
            pos += 1
        records.append((values if pos > record_start else [], malformed))
        pos += 2 if text.startswith("\r\n", pos) else 1
    return records


def parse_csv_table(content: bytes) -> tuple[list[str], list[list[str | None]]]:
    """Return a file's headers and its well-formed records, padded with nulls to the header width."""
    (headers, _), *records = parse_csv_records(content.decode("utf-8-sig")) or [
        ([], False)
    ]
    width = len(headers)
    valid_rows = (
        values + [""] * width
        for values, malformed in records
        if 0 < len(values) <= width and not malformed
    )
    return headers, [
        [None if text in NULL_TOKENS else text for text in values[:width]]
        for values in valid_rows
    ]


def _typed(text: str, column_type: str):
    trimmed = text.strip(" ")
    if column_type == "bigint":
        return (
            int(trimmed)
            if re.fullmatch("[+-]?[0-9]+", trimmed) and -(2**63) <= int(trimmed) < 2**63
            else None
        )
    if column_type == "double":
        return (
            float(trimmed)
            if re.fullmatch(
                r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", trimmed
            )
            else None
        )
    if column_type == "boolean":
        return {"true": True, "false": False}.get(trimmed.lower())
    return parse_time(text)


def infer_and_cast_column(raw_values: list[str | None]) -> tuple[str, list]:
    """Return a column's inferred type and its values cast to that type."""
    for column_type in ("bigint", "double", "boolean", "timestamp"):
        values = [
            None if text is None else _typed(text, column_type) for text in raw_values
        ]
        if values.count(None) == raw_values.count(None) < len(raw_values):
            return column_type, values
    return "string", raw_values
