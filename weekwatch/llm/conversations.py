"""Detection of structural faults in conversations, and their repair with minimum-cost edits.

A normal-sized conversation is shuffled once and forms one *segment*. A long one is range-partitioned and split into
many. Each of its segments is searched for every pair of entry and exit states, and only these small per-segment results
are combined to choose the boundary states. The resulting edits match a single search over the whole conversation.
The search operates only on a segment's shape (one character per turn), and column expressions apply the edits.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekwatch.llm import arrays
from weekwatch.llm.batches import map_partition_rows
from weekwatch.llm.edit_search import (
    START,
    STATES,
    EditSearch,
    closing_insertions,
    total_edit_cost,
    edit_codes,
)
from weekwatch.llm.frames import shuffle_partitions, stored
from weekwatch.operators.joins import hot_keys_from_counts, skew_safe_join
from weekwatch.session import union_all
from weekwatch.storage.tables import schema_ddl

# Conversations exceeding either threshold are split into segments of up to ``SEGMENT_TURNS`` distinct turns.
LONG_TURNS = 256
LONG_CONVERSATION_BYTES = 16 << 20
SEGMENT_TURNS = 32

_RANGE_PREFIX = 64
_ROUTED_ROWS = 4096
_FAULTS = ("blank", "duplicate", "truncated")
_SUM_COLUMNS = ("turns", *_FAULTS, "illegal", "cost")
_EDITS_SCHEMA = "array<struct<edit string, place int, role string, cost int>>"
_EDIT_TYPE = pa.struct(
    {"edit": pa.string(), "place": pa.int32(), "role": pa.string(), "cost": pa.int32()}
)

_FAULT_EXPR = r"""CASE WHEN ending = '' THEN 'blank' WHEN repeated THEN 'duplicate'
                  WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' END"""
_LAST_CHAR_EXPR = r"right(trim(TRAILING ' \t\n\u000B\u000C\r' FROM text), 1)"
_ROLE_INITIAL_EXPR = "IF(left(t.role, 1) IN ('s', 'u', 'a'), left(t.role, 1), 'o')"
_SHAPE_EXPR = f"""array_join(transform(turns, t ->
    CASE WHEN t.fault IS NULL THEN {_ROLE_INITIAL_EXPR} WHEN t.fault = 'truncated' THEN upper({_ROLE_INITIAL_EXPR}) ELSE '-' END), '')"""


def _build_segments(turns: DataFrame) -> DataFrame:
    """Aggregate turns into segments. Each input row must have a ``repeated`` flag and a ``copies`` count."""
    flagged_df = turns.withColumn("ending", F.expr(_LAST_CHAR_EXPR)).withColumn(
        "fault", F.expr(_FAULT_EXPR)
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("turn", "role", "text", "repeated", "copies", "fault"))
    )
    return (
        flagged_df.groupBy("conv_id", "segment")
        .agg(sorted_turns.alias("turns"))
        .withColumn("shape", F.expr(_SHAPE_EXPR))
    )


def _build_unsplit_segments(turns: DataFrame) -> DataFrame:
    is_duplicate = (
        F.row_number().over(
            Window.partitionBy("conv_id", "role", "text").orderBy("turn")
        )
        > 1
    )
    flagged_df = turns.repartition("conv_id").withColumns(
        {"segment": F.lit(0), "repeated": is_duplicate, "copies": F.expr("1L")}
    )
    boundary_exprs = [
        f"{START} AS entry",
        "int(NULL) AS goal",
        "IF(false, turns[0], NULL) AS before",
    ]
    return _build_segments(flagged_df).selectExpr("*", *boundary_exprs)


def _split_conversations(turns: DataFrame) -> DataFrame:
    """Split conversations into segments, collapsing identical rows first so no range partition holds duplicates."""
    keys = ["conv_id", "turn", "role"]
    deduped_df = stored(
        turns.groupBy(*keys, "text").agg(F.count("*").alias("rows")), "long-turns"
    )
    partitioned_df = deduped_df.repartitionByRange(
        shuffle_partitions(turns), *keys, F.left("text", F.lit(_RANGE_PREFIX))
    )
    indexed_df = stored(
        partitioned_df.sortWithinPartitions(*keys, "text"),
        "placed-turns",
        number_col="position",
    )
    first_seen_df = indexed_df.groupBy("conv_id", "role", F.sha2("text", 256)).agg(
        F.min("position").alias("position")
    )
    flagged_df = indexed_df.join(
        first_seen_df.selectExpr("position", "1L AS new"), "position", "left"
    ).fillna({"new": 0})
    copies_expr = "inline(array(struct(false AS repeated, new AS copies), struct(true AS repeated, rows - new AS copies)))"
    segmented_df = flagged_df.selectExpr(
        *keys, "text", f"position div {SEGMENT_TURNS} AS segment", copies_expr
    ).filter("copies > 0")
    return stored(_build_segments(segmented_df), "segments")


def _min_cost_transitions(shape: str) -> list[int]:
    """Return flattened (entry state, exit state, cost) triples for a segment's cheapest paths, sorted by edit codes."""
    searches = {goal: EditSearch(shape, goal) for goal in STATES}
    paths = (
        (searches[goal].cheapest(entry), entry, goal)
        for entry, goal in product(STATES, STATES)
    )
    sorted_paths = sorted(
        (edit_codes(edits), entry, goal, total_edit_cost(edits))
        for edits, entry, goal in paths
        if edits is not None
    )
    return [value for _, *transition in sorted_paths for value in transition]


def _resolve_boundary_states(segments: Iterator[dict]) -> Iterator[list[dict]]:
    """Choose each segment's entry and exit states. Each conversation's segments must arrive in descending order."""
    for conv_id, conv_segments in groupby(segments, itemgetter("conv_id")):
        remaining_costs = {
            state: total_edit_cost(closing_insertions(state)) for state in STATES
        }
        backpointers = []
        for segment in conv_segments:
            transitions = iter(segment["passages"])
            costs = {}
            exit_states = bytearray(len(STATES))
            for entry, goal, cost in zip(
                transitions, transitions, transitions, strict=True
            ):
                if entry not in costs or cost + remaining_costs[goal] < costs[entry]:
                    costs[entry], exit_states[entry] = (
                        cost + remaining_costs[goal],
                        goal,
                    )
            remaining_costs = costs
            backpointers.append((segment["segment"], bytes(exit_states)))
        state, batch = START, []
        while backpointers:
            segment_id, exit_states = backpointers.pop()
            goal = exit_states[state] if backpointers else None
            batch.append(
                {
                    "conv_id": conv_id,
                    "segment": segment_id,
                    "entry": state,
                    "goal": goal,
                }
            )
            state = goal
            if goal is None or len(batch) == _ROUTED_ROWS:
                yield batch
                batch = []


def _with_boundary_states(segments: DataFrame) -> DataFrame:
    """Add each segment's ``entry`` and ``goal`` states, and the preceding turn (without its text) as ``before``."""

    @F.arrow_udf("array<int>")
    def transitions_udf(shapes: pa.Array) -> pa.Array:
        indices, unique_shapes = arrays.factorize(shapes)
        return pa.array(
            map(_min_cost_transitions, unique_shapes.to_pylist()), pa.list_(pa.int32())
        ).take(indices)

    keys = ["conv_id", "segment"]
    num_partitions = shuffle_partitions(segments)
    transitions_df = segments.repartition(num_partitions, *keys).select(
        *keys, transitions_udf("shape").alias("passages")
    )
    reversed_df = transitions_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.desc("segment")
    )
    states_df = map_partition_rows(
        reversed_df,
        _resolve_boundary_states,
        f"{segments.select(keys).schema.toDDL()}, entry int, goal int",
    )
    last_turn = F.expr("element_at(turns, -1)").withField("text", F.lit(""))
    previous_turn = F.lag("last_turn").over(
        Window.partitionBy("conv_id").orderBy("segment")
    )
    previous_turns_df = segments.withColumn("last_turn", last_turn).select(
        *keys, previous_turn.alias("before")
    )
    return segments.join(states_df, keys).join(previous_turns_df, keys)


def _with_edits(segments: DataFrame) -> DataFrame:
    def find_edits(query: str) -> list[tuple]:
        shape, entry, *goal = query.split()
        return EditSearch(shape, *map(int, goal)).cheapest(int(entry))

    @F.arrow_udf(_EDITS_SCHEMA)
    def edits_udf(queries: pa.Array) -> pa.Array:
        indices, unique_queries = arrays.factorize(queries)
        return pa.array(
            map(find_edits, unique_queries.to_pylist()), pa.list_(_EDIT_TYPE)
        ).take(indices)

    steps_expr = """zip_with(edits, transform(edits, e -> get(turns, e.place)), (e, t) -> named_struct(
        'edit', e.edit, 'turn', t.turn, 'role', coalesce(e.role, t.role), 'text', coalesce(t.text, ''),
        'fault', t.fault, 'copies', coalesce(t.copies, 1), 'cost', e.cost * coalesce(t.copies, 1)))"""
    edits_df = segments.withColumn(
        "edits", edits_udf(F.concat_ws(" ", "shape", "entry", "goal"))
    )
    return edits_df.selectExpr(
        "conv_id.id AS conv_id",
        "bigint(segment)",
        "before",
        "turns",
        f"{steps_expr} AS steps",
    )


def _summarize_segments(segments: DataFrame) -> DataFrame:
    def sum_array(array_col: str, value_expr: str, name: str) -> Column:
        return F.expr(
            f"aggregate(transform({array_col}, (t, n) -> {value_expr}), 0L, (sum, one) -> sum + one)"
        ).alias(name)

    previous_turn = "IF(n = 0, before, get(turns, n - 1))"
    is_valid_transition = (
        f"(left({previous_turn}.role, 1) || left(t.role, 1) IN ('su', 'ua', 'au'))"
    )
    return segments.select(
        "conv_id",
        "segment",
        F.expr("array_min(turns.turn) AS first_turn"),
        F.expr("array_max(turns.turn) AS last_turn"),
        sum_array(
            "turns", f"int(t.turn IS DISTINCT FROM {previous_turn}.turn)", "turns"
        ),
        *(
            sum_array("turns", f"IF(t.fault = '{fault}', t.copies, 0)", fault)
            for fault in _FAULTS
        ),
        sum_array(
            "turns", f"t.copies - int({is_valid_transition} IS NOT FALSE)", "illegal"
        ),
        sum_array("steps", "t.cost", "cost"),
        F.expr(
            "array_join(transform(steps, t -> repeat(t.edit, int(t.copies))), '') AS audit"
        ),
        F.expr(
            r"array_join(transform(steps, t -> IF(t.edit = 'D', NULL, t.role || ':' || t.text)), '\n') AS repaired"
        ),
    )


def _merge_summaries(summaries: Iterator[dict]) -> Iterator[list[dict]]:
    """Merge sorted segment summaries into one per conversation. Text is hashed incrementally rather than buffered."""
    for conv_id, conv_summaries in groupby(summaries, itemgetter("conv_id")):
        totals = Counter(dict.fromkeys(_SUM_COLUMNS, 0))
        audit = []
        digest = hashlib.sha256()
        separator = b""
        first_turn = None
        for summary in conv_summaries:
            totals.update({name: summary[name] for name in _SUM_COLUMNS})
            audit.append(summary["audit"])
            first_turn = summary["first_turn"] if first_turn is None else first_turn
            if summary["repaired"]:
                digest.update(separator + summary["repaired"])
                separator = b"\n"
        turn_range = {
            "conv_id": conv_id,
            "first_turn": first_turn,
            "last_turn": summary["last_turn"],
        }
        yield [
            {
                **turn_range,
                **totals,
                "audit": "".join(audit),
                "repaired_sha256": digest.hexdigest(),
            }
        ]


@dataclass(frozen=True)
class RepairResult:
    """The edited segments of unsplit conversations (``whole``) and of split ones (``cut``), if any."""

    whole: DataFrame
    cut: DataFrame | None

    def steps(self) -> DataFrame:
        """Return each ``edit`` with its resulting ``role`` and ``text``, ``cost``, and original ``turn`` and ``fault``.

        ``segment`` and ``step`` define the order within a conversation. One deletion may cover multiple ``copies``.
        """
        segment_dfs = (
            df.select("conv_id", "segment", "steps")
            for df in (self.whole, self.cut)
            if df is not None
        )
        exploded_df = union_all(segment_dfs).select(
            "conv_id", "segment", F.posexplode("steps").alias("step", "own")
        )
        return exploded_df.select("conv_id", "segment", "step", "own.*")

    def turns(self) -> DataFrame:
        """Return the repaired turns. ``segment`` and ``step`` define their order; inserted rows have a null ``turn``."""
        return (
            self.steps()
            .filter("edit != 'D'")
            .select("conv_id", "segment", "step", "turn", "role", "text")
        )

    def report(self, expected: DataFrame | None = None) -> DataFrame:
        """Return one row per conversation with its fault counts, edit ``cost``, edit codes (``audit``) and checksum.

        ``gaps`` counts missing turn numbers between the first and last turn, and ``illegal`` counts invalid role
        transitions between adjacent rows. ``repaired_sha256`` is the hash of the repaired 'role:text' lines. Any
        ``conv_id`` in ``expected`` that has no rows is reported as an empty conversation.
        """
        summaries = _summarize_segments(self.whole).withColumn(
            "repaired_sha256", F.sha2("repaired", 256)
        )
        summaries = summaries.drop("segment", "repaired")
        if self.cut is not None:
            segment_summaries = _summarize_segments(self.cut).withColumn(
                "repaired", F.col("repaired").cast("binary")
            )
            sorted_df = segment_summaries.repartition("conv_id").sortWithinPartitions(
                "conv_id", "segment"
            )
            summaries = summaries.unionByName(
                map_partition_rows(sorted_df, _merge_summaries, schema_ddl(summaries))
            )
        if expected is not None:
            expected_ids_df = expected.select(
                F.col("conv_id").alias("listed")
            ).distinct()
            summaries = summaries.join(
                expected_ids_df, F.expr("conv_id <=> listed"), "full"
            )
            summaries = summaries.withColumn("conv_id", F.coalesce("conv_id", "listed"))
        return summaries.selectExpr(
            "conv_id",
            "nvl2(last_turn, try_cast(last_turn - CAST(first_turn AS decimal(20)) + 1 - turns AS bigint), 0) AS gaps",
            *(f"coalesce({name}, 0) AS {name}" for name in _SUM_COLUMNS[1:]),
            "coalesce(audit, '') AS audit",
            "coalesce(repaired_sha256, sha2('', 256)) AS repaired_sha256",
        )


def repair_conversations(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> RepairResult:
    """Repair each conversation so it is either empty or an optional system turn followed by user/assistant pairs.

    Rows are ordered by turn (nulls first), then role and text. Roles are identified by their first letter.
    A row gets the first matching fault: 'blank' (whitespace only), 'duplicate' (same role and text as an earlier
    row) or 'truncated' (does not end in '.', '!' or '?'). Blank and duplicate rows are deleted. Costs are defined
    in ``edit_search``, and ties are broken by the lexicographic order of the edit codes.

    Null roles and texts are treated as empty strings, and null is a valid conversation id. Texts and conversations
    may be of any length, other columns are ignored, and empty input produces empty results.
    """
    normalized_df = turns.select(
        F.struct(turns[id_col].alias("id")).alias("conv_id"),
        turns[turn_col].cast("bigint").alias("turn"),
        F.coalesce(turns[role_col], F.lit("")).alias("role"),
        F.coalesce(turns[text_col], F.lit("")).alias("text"),
    )
    sizes_df = normalized_df.groupBy("conv_id").agg(
        F.count("*").alias("count"), F.sum(F.octet_length("text")).alias("bytes")
    )
    long_convs_df = stored(
        sizes_df.filter(f"count > {LONG_TURNS} OR bytes > {LONG_CONVERSATION_BYTES}"),
        "long-conversations",
    )
    if long_convs_df.isEmpty():
        return RepairResult(_with_edits(_build_unsplit_segments(normalized_df)), None)
    short_df, long_df = (
        skew_safe_join(
            normalized_df,
            long_convs_df.select("conv_id"),
            ["conv_id"],
            how,
            lambda _, keys: hot_keys_from_counts(long_convs_df, keys),
        )
        for how in ("left_anti", "left_semi")
    )
    return RepairResult(
        _with_edits(_build_unsplit_segments(short_df)),
        _with_edits(_with_boundary_states(_split_conversations(long_df))),
    )
