"""Pipeline that converts raw documents into token IDs for training.

Each stage reads the full output of the previous stage and writes its result to shared storage as Parquet, so losing
an executor only requires rerunning its in-flight tasks. Every stage except the last preserves its input columns.
Empty input produces empty output, and long texts are never truncated.

Usage: ``spark-submit corpus_pipeline.py TABLES OUTPUT``. A restarted job resumes after the last completed stage.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwatch.functions.literals import with_pushdown_barrier
from weekwatch.llm import bpe
from weekwatch.llm.frames import (
    nest_columns,
    read_corpus_table,
    shuffle_partitions,
    load_or_compute,
    unnest_columns,
)
from weekwatch.llm.language import fit_language_model, identify_language
from weekwatch.llm.mixing import Mixture, capped_mixture, mix_sources
from weekwatch.llm.near_duplicates import SimilaritySettings, drop_near_duplicates
from weekwatch.llm.repeats import find_repeats, remove_span_text
from weekwatch.session import session_builder
from weekwatch.storage.files import join_path
from weekwatch.storage.workspace import new_scratch_path

MIN_LANGUAGE_SCORE = 0.65
NEAR_DUPLICATE_SETTINGS = SimilaritySettings(words=5, threshold=0.8)
MIN_REPEAT_BYTES = 50
SOURCE_CAP = 2.0


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose language is confidently identified by a model trained on the corpus's own labels.

    Drops mixed-language, unknown-language and ambiguous texts, as well as null texts and texts with no letters.
    If there are no labels to train on, every text containing a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.gains:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = identify_language(nest_columns(docs, text=F.col("text")), model)
    return unnest_columns(scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest ID in each group. Texts with no words are always kept."""
    return drop_near_duplicates(docs, NEAR_DUPLICATE_SETTINGS)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also appear in a document with a lower ID, and update ``n_chars``.

    Passages are removed on character boundaries, and documents reduced to whitespace are dropped. Documents with
    nothing to remove, including null and empty ones, are unchanged.
    """
    repeats_df = find_repeats(
        nest_columns(docs, doc_id=F.col("doc_id")),
        MIN_REPEAT_BYTES,
        text_col="row.text",
    )
    cleaned_df = repeats_df.select(
        "row",
        "spans",
        with_pushdown_barrier(
            remove_span_text(F.col("row.text"), F.col("spans"))
        ).alias("text"),
    )
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    is_unchanged = F.size("spans") == 0
    filtered_df = cleaned_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return unnest_columns(
        filtered_df.withColumn(
            "row", F.when(is_unchanged, F.col("row")).otherwise(updated_row)
        )
    )


def mix_to_target_weights(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    mixture: Mixture | DataFrame | None = None,
) -> DataFrame:
    """Interleave sources by their ``mixture`` weights until one is exhausted, and return the rows in schedule order.

    By default, each source's weight is capped at ``SOURCE_CAP`` times the mean, and a source below the cap keeps all
    its documents, however rare it is. Each part file is a contiguous range of the schedule, so the target weights
    hold regardless of file read order. Null is treated as a regular source. Text content and duplicates are ignored.
    """
    nested_df = nest_columns(docs, source=F.col("source"))
    mixture = capped_mixture(nested_df, SOURCE_CAP) if mixture is None else mixture
    mixed_df = (
        mix_sources(nested_df, mixture).filter("selected").select("row", "position")
    )
    num_partitions = shuffle_partitions(docs)
    partition_id = F.expr(
        f"int(position * {num_partitions} div {max(docs.count(), 1)})"
    )
    return unnest_columns(
        mixed_df.repartitionById(num_partitions, partition_id).sortWithinPartitions(
            "position"
        )
    )


def _file_row_order(docs: DataFrame) -> Column:
    """Return a sort key built from the part file number and row index, or null for rows not read from part files."""
    try:
        file_metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return F.lit(None).cast("bigint")
    part_number = F.regexp_extract(
        file_metadata["file_name"], r"^part-(\d+)", 1
    ).try_cast("bigint")
    return F.shiftleft(part_number, 40) + file_metadata["row_index"]


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text in full, replacing it with ``token_ids``, ``n_tokens`` and a ``round_trips`` flag.

    Sorting by ``mixture_order`` restores the previous stage's schedule. Existing columns with any of these four names
    are overwritten. Null text is treated as empty, and duplicate rows are preserved.
    """
    nested_df = nest_columns(docs, mixture_order=_file_row_order(docs))
    encoded_df = bpe.encode_verified(
        nested_df, bpe.Vocabulary.load(), text_col="row.text"
    )
    with_counts_df = encoded_df.withColumn(
        "n_tokens", F.size("token_ids").cast("bigint")
    )
    return unnest_columns(
        with_counts_df, "token_ids", "n_tokens", "round_trips", "mixture_order"
    ).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encoding", encode_tokens),
]


def run_stages(
    spark: SparkSession,
    sf_dir: str,
    folder: str,
    mixture: Mixture | DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return their outputs, keyed by stage name.

    Each output is saved under its stage name in ``folder``. Stages completed by an earlier run are loaded instead of
    recomputed, so use a new folder when the documents or the ``mixture`` weights change.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        options = {"mixture": mixture} if stage is mix_to_target_weights else {}
        docs = results[name] = load_or_compute(
            spark,
            join_path(folder, name),
            partial(stage, spark, docs, sf_dir, **options),
        )
    return results


def run(
    spark: SparkSession, sf_dir: str, mixture: Mixture | DataFrame | None = None
) -> DataFrame:
    """Run the pipeline from scratch on the ``documents`` table in ``sf_dir`` and return the final output."""
    *_, tokens_df = run_stages(
        spark, sf_dir, new_scratch_path(spark, "corpus-pipeline"), mixture
    ).values()
    return tokens_df


def _parse_source_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and print the document count for each stage."""
    parser = argparse.ArgumentParser(
        description="From raw documents to token ids for training."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output",
        help="the folder for every stage's result; stages finished there are not run again",
    )
    parser.add_argument(
        "--weights",
        nargs="+",
        type=_parse_source_weight,
        metavar="SOURCE=WEIGHT",
        help="the target mixture",
    )
    parser.add_argument(
        "--others",
        type=float,
        default=0,
        help="the weight of all sources not among --weights",
    )
    args = parser.parse_args(argv)
    mixture = Mixture(dict(args.weights), args.others) if args.weights else None
    for name, stage_df in run_stages(
        session_builder().getOrCreate(), args.tables, args.output, mixture
    ).items():
        print(f"{name}: {stage_df.count()} documents")


if __name__ == "__main__":
    main()
