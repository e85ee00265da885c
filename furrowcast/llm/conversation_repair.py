"""Minimum-cost repair of conversations so that user and assistant messages alternate.

A valid conversation is either empty, or an optional system message followed by user/assistant
message pairs. Roles are matched on their first letter. Each edit has a one-letter code:

- **K**eep a row, at no cost.
- **R**erole a row: change its role to user or assistant.
- **D**elete a row. Blank and duplicate rows are always deleted.
- **I**nsert an empty user or assistant message.

The audit string lists a conversation's edits in order. Cost ties are broken by its ASCII order.

Conversations are split into pieces with a bounded row count, and branch-and-bound solves each piece
for every pair of start and end states. The pieces of a longer conversation then become the steps of
the same search, recursively, so the result is exact and no task holds an entire long conversation.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    greatest,
    inline,
    isnotnull,
    lag,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    repeat,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from furrowcast.llm.branch_and_bound import Transition, Step, best_route, suffix_bounds
from furrowcast.llm.frames import named_struct, store, text_or_empty
from furrowcast.operators.series import (
    TrailingFeature,
    add_series_features,
    running_count,
)
from furrowcast.operators.skew import sample_range_bounds
from furrowcast.workers import freeze_imports

PIECE_STEPS = 64
USER, ASSISTANT = "user", "assistant"

_START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT, _DONE = range(5)
_ROLE_TRANSITIONS = {
    _START: {"s": _AFTER_SYSTEM, "u": _AFTER_USER},
    _AFTER_SYSTEM: {"u": _AFTER_USER},
    _AFTER_USER: {"a": _AFTER_ASSISTANT},
    _AFTER_ASSISTANT: {"u": _AFTER_USER},
}
# Each row is encoded as one search symbol: s, u, a or _OTHER, uppercased if the row is truncated.
_OTHER = "o"
_DOOMED = "."
_OPENING = "^"
_CLOSING = "$"
_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_ROW_ORDER = ["turn", "role", "opening", "n_chars", "digest"]
_PREFIX_CHARS = 100
_DIGESTS_PER_BATCH = 1000


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus the penalty for retaining a `truncated` row."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert < 1:
            raise ValueError(
                "No cost may be negative, and an insert must cost something"
            )


@dataclass(frozen=True)
class RepairResult:
    """The materialised result of `repair_conversations`.

    `rows` holds the deduplicated input. `edits` omits the text and has one row per `row_id`, plus
    an end row per conversation. It is keyed by `conv` (a struct wrapping the ID) and `position`.
    """

    rows: DataFrame
    edits: DataFrame

    def report(self) -> DataFrame:
        """Return fault counts (gaps, blank, duplicate, truncated, illegal) and cost per conv_id.

        `gaps` counts missing turn numbers between the first and last turn, and `illegal` counts
        invalid role transitions between adjacent rows.
        """
        metric_cols = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
        sums = [
            F.sum(zeroifnull(name)).cast("long").alias(name) for name in metric_cols
        ]
        return self.edits.groupBy("conv.conv_id").agg(*sums)

    def messages(self) -> DataFrame:
        """Return the repaired messages: conv_id, an increasing `seq`, turn, role, text and `edit`.

        Inserted messages have empty text and a null turn.
        """
        return self._outcomes("conv_id", "row_id").select("conv_id", inline("messages"))

    def digests(self) -> DataFrame:
        """Return each conv_id's `audit` string and the `repaired_sha256` of its `role:text` lines.

        Partial SHA-256 hashes cannot be merged, so each conversation is streamed through a single
        task, which accumulates only the audit string.
        """
        lines = transform(
            "messages", lambda msg: concat_ws(":", msg["role"], msg["text"])
        )
        sorted_df = (
            self._outcomes("conv_id")
            .select(
                "conv_id",
                "position",
                "audit",
                lines.cast("array<binary>").alias("lines"),
            )
            .sortWithinPartitions("conv_id", "position")
        )
        digest_fields = StructType.fromDDL("audit string, repaired_sha256 string")
        schema = StructType([sorted_df.schema["conv_id"], *digest_fields]).toNullable()
        arrow_schema = to_arrow_schema(schema)

        def compute_digests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            freeze_imports()
            rows = (row for batch in batches for row in batch.to_pylist())
            results = (
                _conversation_digest(*group)
                for group in groupby(rows, itemgetter("conv_id"))
            )
            while chunk := [*islice(results, _DIGESTS_PER_BATCH)]:
                yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

        return sorted_df.mapInArrow(compute_digests, schema)

    def _outcomes(self, *partition_cols: str) -> DataFrame:
        """Apply the edits, returning each row's audit fragment and the messages that replace it."""
        label = col("label")
        position = col("position")
        ends_with_user = col("target") == _AFTER_USER

        def build_message(edit: Column, idx: Column) -> Column:
            # Infer the role by alternating backwards from the row's target state.
            is_user = ((length(label) - 1 - idx) % 2 == 0) == ends_with_user
            role = (
                when(edit == "K", col("role")).when(is_user, USER).otherwise(ASSISTANT)
            )
            return named_struct(
                seq=3 * position + idx,
                turn=when(edit != "I", col("turn")),
                role=role,
                text=when(edit != "I", col("text")).otherwise(""),
                edit=edit,
            )

        messages = transform(regexp_extract_all(label, lit("[IKR]"), 0), build_message)
        keys = ["conv_id", "row_id"]
        edits_df = self.edits.select(
            "conv.conv_id", "row_id", position, label, "target", "audit"
        )
        texts_df = self.rows.select(*keys, "turn", "role", "text")
        # Use union and groupBy: unlike a join, it can reuse a partitioning on a subset of its keys.
        union_df = edits_df.unionByName(texts_df, allowMissingColumns=True).repartition(
            *partition_cols
        )
        agg_exprs = [
            any_value(name, True).alias(name) for name in union_df.drop(*keys).columns
        ]
        merged_df = union_df.groupBy(*keys).agg(*agg_exprs)
        return merged_df.select(
            "conv_id", position, "audit", messages.alias("messages")
        )


def repair_conversations(
    turns_df: DataFrame, costs: EditCosts = EditCosts(), piece_steps: int = PIECE_STEPS
) -> RepairResult:
    """Detect faults and find minimum-cost edits for conversations in (conv_id, turn, role, text).

    Each row is assigned the first fault that applies: blank (only ASCII whitespace), duplicate
    (same role and text as an earlier row in the conversation) or truncated (last non-whitespace
    character is not one of . ! ?). `piece_steps` only affects how the work is split.

    Rows are ordered by turn, nulls first. Ties are broken by role, then by text prefix, length and
    hash, so identical rows are adjacent. A null role or text is treated as empty, rows with a null
    conv_id form one conversation, and texts and conversations may be of any length. Other columns
    are ignored, and empty input produces empty results.
    """
    if piece_steps < 2:
        raise ValueError(f"A piece needs at least two steps, got {piece_steps}")
    deduped_df = store(_deduplicate_turns(turns_df), "distinct-turns")
    steps_df = store(
        _detect_faults(store(_with_positions(deduped_df), "numbered-turns")),
        "diagnosed-turns",
    )

    piece_id = expr(f"position div {piece_steps}").alias("piece")
    symbols = array_join(_collect_sorted("symbol", "position"), "")
    pieces_df = steps_df.groupBy("conv", piece_id).agg(symbols.alias("symbols"))
    encoded = concat(when(col("piece") == 0, _OPENING).otherwise(""), "symbols")
    routes_df = pieces_df.select(
        "conv", "piece", _row_routes(encoded, costs).alias("routes")
    )
    moves_df = _explode_moves(
        _select_best_routes(routes_df, piece_steps), piece_steps, "position"
    )

    extra_copies = zeroifnull(col("copies") - 1)
    edits_df = steps_df.join(moves_df.hint("merge"), ["conv", "position"]).withColumns(
        {
            "audit": concat("label", repeat(lit("D"), extra_copies.cast("int"))),
            "cost": col("cost") + costs.delete * extra_copies,
        }
    )
    return RepairResult(deduped_df, store(edits_df, "turn-edits"))


def _deduplicate_turns(turns_df: DataFrame) -> DataFrame:
    """Deduplicate turns, adding `row_id`, a `copies` count and text features for the search."""
    df = turns_df.select(
        "conv_id",
        col("turn").cast("long").alias("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    text = col("text")
    derived_cols = {
        "row_id": monotonically_increasing_id(),
        "opening": left(text, lit(_PREFIX_CHARS)),
        "n_chars": length(text),
        "digest": sha2(text, 256),
        "is_blank": ~text.rlike(f"[^{_WHITESPACE_CHARS}]"),
        # The anchored greedy prefix scans from the end, avoiding a match attempt at each character.
        "is_complete": text.rlike(rf"(?s)\A.*[.!?][{_WHITESPACE_CHARS}]*+\z"),
    }
    return (
        df.groupBy(*df.columns)
        .agg(count("*").alias("copies"))
        .withColumns(derived_cols)
    )


def _with_positions(df: DataFrame) -> DataFrame:
    """Add each row's `position` and the previous row's turn and role, and drop the text.

    Expects materialised, deduplicated rows.
    """
    features = {
        "position": running_count(lit(True)),
        "turn_before": TrailingFeature(1, lambda window: lag("turn").over(window)),
        "role_before": TrailingFeature(1, lambda window: lag("role").over(window)),
    }
    bounds = sample_range_bounds(df, ["conv_id", *_ROW_ORDER])
    return add_series_features(
        df.drop("text"), ["conv_id"], _ROW_ORDER, features, bounds
    ).select(
        struct("conv_id").alias("conv"),
        (col("position") - 1).alias("position"),
        *["row_id", "turn", "role", "digest", "copies", "is_blank", "is_complete"],
        *["turn_before", "role_before"],
    )


def _detect_faults(df: DataFrame) -> DataFrame:
    """Compute each row's fault counts and search symbol, and append an end row per conversation."""
    first_seen_df = df.groupBy("conv", "role", "digest").agg(
        F.min("position").alias("position")
    )
    first_seen_df = first_seen_df.select(
        "conv", "position", lit(True).alias("is_first")
    )
    is_blank = col("is_blank")
    copies = col("copies")
    role_initial = substring("role", 1, 1)
    can_keep = ~is_blank & isnotnull("is_first")
    role_code = when(role_initial.isin(*"sua"), role_initial).otherwise(_OTHER)
    symbol = when(~can_keep, _DOOMED).when(col("is_complete"), role_code)
    role_pair = concat(substring("role_before", 1, 1), role_initial)
    faults_df = df.join(
        first_seen_df.hint("merge"), ["conv", "position"], "left"
    ).select(
        "conv",
        "position",
        "row_id",
        "copies",
        symbol.otherwise(upper(role_code)).alias("symbol"),
        greatest(col("turn") - col("turn_before") - 1, lit(0)).alias("gaps"),
        when(is_blank, copies).alias("blank"),
        when(~is_blank, copies - can_keep.cast("int")).alias("duplicate"),
        (can_keep & ~col("is_complete")).cast("int").alias("truncated"),
        (copies - when(~role_pair.isin("su", "ua", "au"), 0).otherwise(1)).alias(
            "illegal"
        ),
    )
    end_df = df.groupBy("conv").agg(
        count("*").alias("position"), lit(_CLOSING).alias("symbol")
    )
    return faults_df.unionByName(end_df, allowMissingColumns=True)


def _select_best_routes(routes_df: DataFrame, piece_steps: int) -> DataFrame:
    """Select from each piece's `routes` the `route` on its conversation's optimal path."""
    pieces_df = store(routes_df, "searched-pieces")
    first_route = col("routes")[0]
    is_single_piece = (col("piece") == 0) & (first_route["target"] == _DONE)
    resolved_df = pieces_df.where(is_single_piece).select(
        "conv", "piece", first_route.alias("route")
    )
    unresolved_df = pieces_df.where(~is_single_piece)
    if unresolved_df.isEmpty():
        return resolved_df

    route_summaries = transform("routes", lambda route: route.dropFields("moves"))
    parents_df = (
        unresolved_df.withColumn("outlines", route_summaries)
        .groupBy("conv", expr(f"piece div {piece_steps}").alias("larger"))
        .agg(_collect_sorted("outlines", "piece").alias("steps"))
        .select(
            "conv", col("larger").alias("piece"), _piece_routes("steps").alias("routes")
        )
    )
    moves_df = _explode_moves(
        _select_best_routes(parents_df, piece_steps), piece_steps, "piece"
    )
    joined_df = unresolved_df.join(moves_df.hint("merge"), ["conv", "piece"])
    return resolved_df.unionByName(
        joined_df.selectExpr("conv", "piece", "routes[label] AS route")
    )


def _explode_moves(
    best_routes_df: DataFrame, piece_steps: int, index_col: str
) -> DataFrame:
    """Explode each piece's route into one row per move, with its step index in `index_col`."""
    df = best_routes_df.select("conv", "piece", posexplode("route.moves"))
    return df.select(
        "conv", (col("piece") * piece_steps + col("pos")).alias(index_col), "col.*"
    )


def _collect_sorted(value_col: str, sort_col: str) -> Column:
    return sort_array(collect_list(struct(sort_col, value_col)))[value_col]


def _row_routes(symbols: Column, costs: EditCosts) -> Column:
    """Find the best routes through each piece's rows, labelled with edit codes.

    Identical pieces within a batch are searched only once.
    """
    role_codes = [*"sua", _OTHER]
    alphabet = [*role_codes, *map(str.upper, role_codes), _DOOMED, _CLOSING]
    step_by_symbol = {symbol: _row_step(symbol, costs) for symbol in alphabet}
    return_type = _routes_type("string")
    arrow_type = to_arrow_type(return_type)

    def search_piece(encoded: str) -> list[tuple]:
        steps = [step_by_symbol[symbol] for symbol in encoded.removeprefix(_OPENING)]
        return _all_pairs_best_routes(
            steps, [_START] if encoded.startswith(_OPENING) else [*_ROLE_TRANSITIONS]
        )

    def search_batch(pieces: pa.Array) -> pa.Array:
        freeze_imports()
        dict_array = pieces.dictionary_encode()
        routes = pa.array(
            map(search_piece, dict_array.dictionary.to_pylist()), arrow_type
        )
        return routes.take(dict_array.indices)

    return arrow_udf(search_batch, return_type)(symbols)


def _piece_routes(summaries_col: str) -> Column:
    """Find the best routes through consecutive pieces, labelled with each piece's route index."""
    return_type = _routes_type("int")
    arrow_type = to_arrow_type(return_type)

    def search_group(pieces: list[list[dict]]) -> list[tuple]:
        steps: list[dict[int, list[Transition]]] = [{} for _ in pieces]
        for step, routes in zip(steps, pieces):
            for route_idx, route in enumerate(routes):
                move = Transition(route_idx, route["cost"], route["target"])
                step.setdefault(route["source"], []).append(move)
        return _all_pairs_best_routes(steps, [*steps[0]])

    def search_batch(groups: pa.Array) -> pa.Array:
        return pa.array([search_group(group.as_py()) for group in groups], arrow_type)

    return arrow_udf(search_batch, return_type)(summaries_col)


def _routes_type(label_type: str) -> DataType:
    moves_ddl = f"array<struct<label: {label_type}, cost: long, target: int>>"
    return DataType.fromDDL(
        f"array<struct<source: int, moves: {moves_ddl}, target: int, cost: long>>"
    )


def _all_pairs_best_routes(
    steps: Sequence[Step], sources: Sequence[int]
) -> list[tuple]:
    """Return the best route for each reachable (source, target), sorted by source and labels."""
    lower_bounds = suffix_bounds(steps)
    targets = {move.target for moves in steps[-1].values() for move in moves}
    return sorted(
        (source, [*map(tuple, route.moves)], target, route.cost)
        for source in sources
        for target in targets
        if (route := best_route(steps, lower_bounds, source, target))
    )


def _row_step(symbol: str, costs: EditCosts) -> Step:
    """Build a row's transitions: each possible edit, with any inserts directly before it.

    No other inserts can appear in the optimal audit string. An insert before a delete sorts later
    than one after it, and two consecutive inserts are redundant unless they complete a lone system
    message at the end of the conversation.
    """
    if symbol == _CLOSING:
        n_missing = {_START: 0, _AFTER_SYSTEM: 2, _AFTER_USER: 1, _AFTER_ASSISTANT: 0}
        return {
            state: [Transition("I" * n, n * costs.insert, _DONE)]
            for state, n in n_missing.items()
        }

    def get_next_state(state: int) -> int:
        return _AFTER_ASSISTANT if state == _AFTER_USER else _AFTER_USER

    step = {
        state: [Transition("D", costs.delete, state)] for state in _ROLE_TRANSITIONS
    }
    if symbol == _DOOMED:
        return step
    for source, moves in step.items():
        for inserts, state in [("", source), ("I", get_next_state(source))]:
            cost = len(inserts) * costs.insert + symbol.isupper() * costs.truncated
            if (
                keep_target := _ROLE_TRANSITIONS[state].get(symbol.lower())
            ) is not None:
                moves.append(Transition(f"{inserts}K", cost, keep_target))
            if keep_target != get_next_state(state):
                moves.append(
                    Transition(
                        f"{inserts}R", cost + costs.rerole, get_next_state(state)
                    )
                )
    return step


def _conversation_digest(conv_id: object, rows: Iterator[dict]) -> dict:
    audit = bytearray()
    sha256 = hashlib.sha256()
    separator = b""
    for row in rows:
        audit += row["audit"].encode()
        for line in row["lines"]:
            sha256.update(separator + line)
            separator = b"\n"
    return {
        "conv_id": conv_id,
        "audit": audit.decode(),
        "repaired_sha256": sha256.hexdigest(),
    }
