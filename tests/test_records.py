"""Tests for parsing records from plain or zipped files of any size. All data, including corrupt data, is synthetic."""

import csv
import io
import random
import zipfile
import zlib
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import rows_of, make_zip
from tests.plain_csv import parse_csv_records
from weekwatch.sources.bundles import split_into_chunks

CSV_FRAGMENTS = [
    "a",
    "b",
    ",",
    ",",
    '"',
    '"',
    '""',
    "\n",
    "\n",
    "\r\n",
    "\r",
    "é",
    "\n\n\n\n",
    "a,b\na,b\na,b\n",
]


@settings(max_examples=1_500, deadline=None)
@given(
    st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=40).map("".join),
    st.integers(1, 20),
)
def test_chunking_preserves_records(text, chunk_bytes):
    chunks = [
        chunk.decode()
        for chunk in split_into_chunks(io.BytesIO(text.encode()), chunk_bytes)
    ]
    assert "".join(chunks) == text
    assert [
        record for chunk in chunks for record in parse_csv_records(chunk)
    ] == parse_csv_records(text)


@given(st.lists(st.lists(st.text('a,"\r\n', max_size=5), max_size=4), max_size=5))
def test_parser_round_trips_stdlib_csv_output(rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    assert parse_csv_records(buffer.getvalue()) == [(row, False) for row in rows]
