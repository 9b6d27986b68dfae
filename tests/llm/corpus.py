"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwatch.session import small_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\r\n\x0b\x0c",
    "x",
    "1234 !?",
    "\x00" * 70,
    "Ünï çödé 日本語 🙂 " * 9,
    "a" * 5000,
]


def make_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    return small_table(spark, rows, schema).repartition(3)


def with_extra_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add a string column for each of ``column_names``, a map column, and a column with a dot in its name."""
    extra_columns = [F.lit(f"own {name}").alias(name) for name in column_names.split()]
    return df.select(
        "*",
        *extra_columns,
        F.create_map(F.lit("k"), F.lit(1)).alias("tags"),
        F.lit(7).alias("odd.name"),
    )


def read_table_rows(data_dir: str, table: str, columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=columns.split())
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


def write_pages(folder: Path, rows: Iterable[Sequence]) -> None:
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    pages = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(pages, folder / "pages.parquet")


def run_sql(sql: str, data_dir: str | Path) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW pages AS SELECT * FROM '{data_dir}/pages.parquet'")
        return connection.sql(sql).fetchall()


def words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(words(random.Random(seed), num_words, alphabet))
