"""Minimum-cost repair of malformed conversations using a parallel Viterbi search (Maleki et al., 2014).

All rows form one sequence, which is split into chunks regardless of conversation boundaries, so a very large
conversation is spread over many tasks. Each chunk computes its backward costs from a speculative boundary vector.
Fix-up passes then recompute the chunks from the boundary vectors actually produced, stopping once the result
differs from the speculative run by a constant, usually within a few rows. The corrected costs drive a forward trace.

Some sequences never converge, such as a long run of one role, where the parity of the count matters to the end.
Propagating a vector only to the next chunk would then take one pass per chunk, so every new vector is evaluated
on all chunks at once. There are few distinct vectors, because no state is more than a few edits from another.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tabloop.functions.columns import quoted
from tabloop.llm.batches import text_or_empty
from tabloop.llm.repair_lattice import (
    DOOMED,
    END,
    STATES,
    EditCosts,
    Lattice,
    CostVector,
)
from tabloop.operators.frames import (
    Keep,
    checkpoint_as_table,
    collect_bounded,
    scratch_tables,
)
from tabloop.operators.ordering import positions

CHUNK_ROWS = 2_048
WHITESPACE = " \t\n\x0b\x0c\r"
TERMINAL_PUNCTUATION = ".!?"
SPECULATIVE_BOUNDARY_VECTOR = (0,) * len(STATES)
# One edit for the row itself, plus up to two inserts on either side of it.
EDITS_PER_ROW = 5

_VECTORS_TYPE = pa.list_(pa.list_(pa.int32()))
_ROW_EDITS_TYPE = pa.list_(
    pa.struct({"symbol": pa.string(), "edits": pa.string(), "roles": pa.string()})
)


def _with_position_and_fault(turns: DataFrame) -> DataFrame:
    """Add an increasing ``position``, contiguous within each partition, and any ``fault`` detectable from the row alone."""
    sort_cols = ["conv_id", "turn", "role", "text", "origin"]
    # Including the source partition ID lets even exact duplicates spread over several tasks.
    sorted_df = (
        turns.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    last_char = F.right(F.rtrim("text", F.lit(WHITESPACE)), F.lit(1))
    fault = F.when(last_char == "", "blank").when(
        ~last_char.isin(*TERMINAL_PUNCTUATION), "truncated"
    )
    return sorted_df.drop("origin").withColumns(
        {"position": F.monotonically_increasing_id(), "fault": fault}
    )


def _build_chunks(rows: DataFrame, chunk_rows: int) -> DataFrame:
    """Group rows into consecutively numbered chunks, each with its ``symbols`` and the position of its ``first`` row."""
    role_code_sql = "if(left(role, 1) in ('s', 'u', 'a'), left(role, 1), 'o')"
    symbol = F.expr(
        f"if(fault = 'truncated', upper({role_code_sql}), {role_code_sql}) as symbol"
    )
    duplicate_groups = rows.where("not fault <=> 'blank'").groupBy(
        "conv_id", "role", F.unhex(F.sha2("text", 256)), symbol
    )
    first_occurrences = duplicate_groups.agg(
        F.min("position").alias("position")
    ).select("position", "symbol")
    end_markers = (
        rows.groupBy("conv_id")
        .agg(F.max("position").alias("position"))
        .select("position", F.lit(END).alias("end"))
    )
    row_symbols = (
        rows.select("position")
        .join(first_occurrences, "position", "left")
        .join(end_markers, "position", "left")
    )
    entry = F.struct(
        "position", F.expr(f"concat(nvl(symbol, '{DOOMED}'), nvl(end, '')) as symbols")
    )
    chunks = row_symbols.groupBy(F.expr(f"position div {chunk_rows}")).agg(
        F.min("position").alias("first"),
        F.array_join(F.sort_array(F.collect_list(entry))["symbols"], "").alias(
            "symbols"
        ),
    )
    numbered_chunks = positions(chunks.select("first", "symbols"), [], ["first"])
    return numbered_chunks.selectExpr("position as chunk", "first", "symbols")


def _map_chunks(
    func: Callable, return_type: pa.DataType, costs: EditCosts, *arg_cols: str
) -> Column:
    """Apply ``func(lattice, symbols, speculative_vectors, *args)`` to each chunk, with ``args`` read from ``arg_cols``."""

    def process_batch(
        symbols: pa.Array, speculative: pa.Array, args: pa.Array
    ) -> pa.Array:
        lattice, results = Lattice(costs), []
        for chunk_symbols, chunk_vectors, chunk_args in zip(symbols, speculative, args):
            vectors = list(
                map(
                    tuple,
                    chunk_vectors.values.flatten()
                    .to_numpy()
                    .reshape(-1, len(STATES))
                    .tolist(),
                )
            )
            results.append(
                pa.array(
                    [
                        func(
                            lattice, chunk_symbols.as_py(), vectors, *chunk_args.as_py()
                        )
                    ],
                    return_type,
                )
            )
        return pa.concat_arrays(results)

    return F.arrow_udf(process_batch, from_arrow_type(return_type))(
        "symbols", "speculative", F.array(*arg_cols).cast("array<int>")
    )


def _resolve_boundary_vectors(
    chunks: DataFrame, costs: EditCosts, materialize: Keep
) -> tuple[list[CostVector], DataFrame]:
    """Return all reachable boundary vectors, and each chunk's ``outputs`` mapping input to output vector index."""
    boundaries = [SPECULATIVE_BOUNDARY_VECTOR]
    results = chunks.selectExpr("chunk", "0 as border", "speculative[0] as vector")

    def recompute(
        lattice: Lattice, symbols: str, speculative: list[CostVector]
    ) -> list[CostVector]:
        return [
            lattice.backward(symbols, boundary, speculative)[0]
            for boundary in new_boundaries
        ]

    latest_results = results
    while True:
        seen = {
            tuple(vector)
            for [vector] in collect_bounded(
                latest_results.select("vector").distinct(), "cost vectors"
            )
        }
        if not (new_boundaries := sorted(seen - set(boundaries))):
            break
        recomputed = chunks.select(
            "chunk",
            F.posexplode(_map_chunks(recompute, _VECTORS_TYPE, costs)).alias(
                "border", "vector"
            ),
        )
        latest_results = materialize(
            recomputed.withColumn("border", F.col("border") + len(boundaries))
        )
        boundaries = boundaries + new_boundaries
        results = results.union(latest_results)
    vector_index = (
        F.array_position(F.lit(list(map(list, boundaries))), F.col("vector")).cast(
            "int"
        )
        - 1
    )
    outputs = F.sort_array(
        F.collect_list(F.struct("border", vector_index.alias("output")))
    )["output"]
    return boundaries, results.groupBy("chunk").agg(outputs.alias("outputs"))


def _propagate_across_chunks(
    transitions: DataFrame, step: int, output_col: str, materialize: Keep
) -> DataFrame:
    """Compute each chunk's input, given that the first receives 0 and each passes ``outputs[input]`` to ``chunk + step``.

    A chunk whose outputs are all equal has converged and does not depend on other chunks. The rest are composed
    with their neighbours by pointer jumping, which doubles the stride in each pass.
    """
    transitions = materialize(transitions)
    stride = step
    has_converged = "size(array_distinct(outputs)) = 1"
    while not transitions.where(f"not {has_converged}").isEmpty():
        joined = transitions.join(
            transitions.selectExpr(f"chunk + {stride} as chunk", "outputs as inputs"),
            "chunk",
            "left",
        )
        composed_sql = f"if({has_converged}, outputs, transform(nvl(inputs, array(0)), input -> outputs[input]))"
        transitions = materialize(
            joined.selectExpr("chunk", f"{composed_sql} as outputs")
        )
        stride = 2 * stride
    return transitions.selectExpr(
        f"chunk + {step} as chunk", f"outputs[0] as {output_col}"
    )


def _compute_row_edits(
    chunks: DataFrame, costs: EditCosts, materialize: Keep
) -> DataFrame:
    """Return each ``position`` with its ``symbol`` and one-letter codes for the ``edits`` around it and their ``roles``."""

    def compute_speculative_costs(
        lattice: Lattice, symbols: str, _: list[CostVector]
    ) -> list[CostVector]:
        return lattice.backward(symbols, SPECULATIVE_BOUNDARY_VECTOR)

    def compute_exit_states(
        lattice: Lattice, symbols: str, speculative: list[CostVector], boundary_idx: int
    ) -> list[int]:
        backward_costs = lattice.backward(
            symbols, boundaries[boundary_idx], speculative
        )
        return [
            lattice.trace(symbols, backward_costs, state)[-1].state for state in STATES
        ]

    def trace_edits(
        lattice: Lattice,
        symbols: str,
        speculative: list[CostVector],
        boundary_idx: int,
        state: int,
    ) -> list[tuple]:
        backward_costs = lattice.backward(
            symbols, boundaries[boundary_idx], speculative
        )
        rows = []
        for symbol, move in zip(symbols, lattice.trace(symbols, backward_costs, state)):
            symbol, edits, roles = rows.pop() if symbol == END else (symbol, "", "")
            rows.append((symbol, edits + move.edits, roles + move.roles))
        return rows

    chunks = chunks.withColumn(
        "speculative", F.array().cast(from_arrow_type(_VECTORS_TYPE))
    )
    chunks = materialize(
        chunks.withColumn(
            "speculative", _map_chunks(compute_speculative_costs, _VECTORS_TYPE, costs)
        )
    )
    boundaries, transitions = _resolve_boundary_vectors(chunks, costs, materialize)
    chunks = chunks.join(
        _propagate_across_chunks(transitions, -1, "border", materialize),
        "chunk",
        "left",
    ).fillna(0, "border")
    transitions = chunks.select(
        "chunk",
        _map_chunks(compute_exit_states, pa.list_(pa.int32()), costs, "border").alias(
            "outputs"
        ),
    )
    chunks = chunks.join(
        _propagate_across_chunks(transitions, 1, "state", materialize), "chunk", "left"
    ).fillna(0, "state")
    row_edits = chunks.select(
        "first",
        F.posexplode(
            _map_chunks(trace_edits, _ROW_EDITS_TYPE, costs, "border", "state")
        ),
    )
    return row_edits.selectExpr("first + pos as position", "col.*")


def plan_repairs(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Compute the minimum-cost edits that make each conversation well formed.

    Returns one row per edit, with the sort key ``place``, the input row, its ``fault``, and the ``edit``, ``new_role``
    and ``cost``. An edit is K(eep), R(erole), D(elete) or I(nsert); an insert has empty text and a null turn and role.
    Ties between repairs of equal cost are broken by the alphabetical order of their edits. A row's fault is the first
    that applies of 'blank', 'duplicate' (same role and text earlier in the conversation) and 'truncated' (no terminal
    punctuation). Blank and duplicate rows are always deleted. Roles are classified by their first character.

    Rows are ordered by turn (nulls first), then by role and text. A null role or text is treated as empty, and null
    IDs form one conversation. A repeated row counts as a duplicate. Texts and conversations may have any length.
    Other columns are ignored, and empty input returns an empty result.
    """
    if min(costs) < 0 or costs.insert < 1:
        raise ValueError(
            "no edit may cost less than nothing, and an insert must cost something"
        )
    input_df = turns.select(
        quoted(id_col),
        quoted(turn_col),
        text_or_empty(role_col),
        text_or_empty(text_col),
    )
    with scratch_tables(turns.sparkSession) as materialize:
        rows = materialize(
            _with_position_and_fault(input_df.toDF("conv_id", "turn", "role", "text"))
        )
        rows_with_edits = rows.join(
            _compute_row_edits(_build_chunks(rows, chunk_rows), costs, materialize),
            "position",
        )
        edit_steps = rows_with_edits.selectExpr(
            "*", "posexplode(split(edits, '')) as (step, edit)"
        )
        expected_role_sql = "if(substr(roles, step + 1, 1) = 'u', 'user', 'assistant')"
        edit_cost_sql = f"decode(edit, 'R', {costs.rerole}, 'D', {costs.delete}, 'I', {costs.insert}, 0)"
        repairs = edit_steps.selectExpr(
            "conv_id",
            f"position * {EDITS_PER_ROW} + step as place",
            "if(edit = 'I', null, turn) as turn",
            "if(edit = 'I', null, role) as role",
            "if(edit = 'I', '', text) as text",
            f"if(edit = 'I', null, if(symbol = '{DOOMED}' and not fault <=> 'blank', 'duplicate', fault)) as fault",
            "edit",
            f"decode(edit, 'K', role, 'D', null, {expected_role_sql}) as new_role",
            f"{edit_cost_sql} + if(edit in ('K', 'R') and fault <=> 'truncated', {costs.truncated}, 0) as cost",
        )
        return checkpoint_as_table(repairs)


def apply_repairs(repairs: DataFrame) -> DataFrame:
    """Apply the edits from ``plan_repairs``. The new ``turn`` values are increasing but not consecutive."""
    return repairs.where("edit != 'D'").selectExpr(
        "conv_id", "place as turn", "new_role as role", "text"
    )
