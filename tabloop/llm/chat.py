"""Format conversations as text segments with loss flags, and validate role order with a finite-state machine.

The state is the role of the previous turn. A long conversation can therefore be formatted in
chunks, each of which needs only the last role and the turn count of the preceding chunks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloop.functions.columns import quoted
from tabloop.llm.batches import text_or_empty
from tabloop.llm.chat_template import INSTRUCT_TEMPLATE, ChatTemplate
from tabloop.operators.joins import LookupTable

_PART_KEYS = ["chat", "part"]


def _with_state(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``position``, ``is_last`` and ``state`` (the previous role, or null on a conversation's first turn)."""
    part_id = F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(2**63 - 1))
    turns_df = turns_df.withColumns({"chat": F.struct("conv_id"), "part": part_id})
    part_stats_df = turns_df.groupBy(*_PART_KEYS).agg(
        F.count("*").alias("n"), F.max(F.struct("turn", "role")).alias("last")
    )
    chat_window = Window.partitionBy("chat")
    entry_states_df = part_stats_df.select(
        *_PART_KEYS,
        (F.sum("n").over(chat_window.orderBy("part")) - F.col("n")).alias("n_before"),
        F.sum("n").over(chat_window).alias("n_turns"),
        F.lag("last.role").over(chat_window.orderBy("part")).alias("entry_state"),
    )
    part_window = Window.partitionBy(*_PART_KEYS).orderBy("turn", "role", "text")
    with_state_df = turns_df.join(entry_states_df, _PART_KEYS).withColumns(
        {
            "position": F.col("n_before") + F.row_number().over(part_window) - 1,
            "state": F.coalesce(F.lag("role").over(part_window), "entry_state"),
        }
    )
    return with_state_df.withColumn("is_last", F.expr("position = n_turns - 1"))


def _detect_violation(template: ChatTemplate) -> Column:
    state = F.col("state")
    role = F.col("role")
    roles = template.roles
    is_allowed = F.when(
        state.isNull(), role.isin([name for name in roles if roles[name].may_start])
    )
    for name in roles:
        is_allowed = is_allowed.when(
            state == name, role.isin(list(roles[name].followed_by))
        )
    return (
        F.when(~role.isin(list(roles)), "unknown_role")
        .when(~is_allowed.otherwise(True), "out_of_order")
        .when(
            F.col("is_last")
            & ~role.isin([name for name in roles if roles[name].may_end]),
            "unfinished",
        )
    )


def _render_segments(template: ChatTemplate) -> Column:
    def render_turn(
        opening: Column,
        closing: str,
        loss_on_text: bool = False,
        loss_on_closing: bool = False,
    ) -> Column:
        begin_marker = F.when(F.col("position") == 0, template.begin).otherwise("")
        text_loss_pairs = [
            (F.concat(begin_marker, opening), False),
            (template.escaped(F.col("text")), loss_on_text),
            (F.lit(closing), loss_on_closing),
        ]
        return F.array(
            *(
                F.struct(text.alias("text"), F.lit(loss).alias("loss"))
                for text, loss in text_loss_pairs
            )
        )

    before_role, before_text, after_text = template.other
    segments = render_turn(
        F.concat(
            F.lit(before_role), template.escaped(F.col("role")), F.lit(before_text)
        ),
        after_text,
    )
    for name, role in template.roles.items():
        role_segments = render_turn(
            F.lit(role.opening), role.closing, role.loss_on_text, role.loss_on_closing
        )
        segments = F.when(F.col("role") == name, role_segments).otherwise(segments)
    return segments


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    turns_per_part: int = 128,
) -> DataFrame:
    """Apply a chat template to each turn and validate the role order.

    Returns one row per turn with ``conv_id``, a 0-based ``position``, ``violation``, and ``segments``, an
    array of ``text`` and ``loss`` structs. A conversation's training text is its segments concatenated in order.

    ``violation`` is null for a valid turn, otherwise ``unknown_role``, ``out_of_order`` or, on the last turn,
    ``unfinished``. Invalid turns are still formatted, and validation continues from their role; any role may
    follow an unknown one.

    Turns are ordered by turn number (nulls last), then by role and text. Duplicate rows count as separate turns.
    A null role or text is treated as empty, and rows with a null id form one conversation. Text is never
    truncated, other columns are ignored, and empty input produces empty output.
    """
    turns_df = turns_df.select(
        F.col(quoted(conv_col)).alias("conv_id"),
        F.col(quoted(turn_col)).cast("long").alias("turn"),
        text_or_empty(role_col).alias("role"),
        text_or_empty(text_col).alias("text"),
    )
    return _with_state(turns_df, turns_per_part).select(
        "conv_id",
        "position",
        _detect_violation(template).alias("violation"),
        _render_segments(template).alias("segments"),
    )


def filter_valid_chats(formatted_df: DataFrame) -> DataFrame:
    """Keep only the turns of formatted conversations that have no violations."""
    formatted_df = formatted_df.withColumn("chat", F.struct("conv_id"))
    invalid_chats = LookupTable.of(
        formatted_df.where("violation is not null").select("chat").distinct()
    )
    return invalid_chats.join(formatted_df, ["chat"], "left_anti").drop("chat")


def concat_segment_text(segments: Column, only_loss: bool = False) -> Column:
    """Concatenate the text of all segments, or only of those flagged for loss if ``only_loss`` is set."""
    selected_segments = (
        F.filter(segments, lambda segment: segment["loss"]) if only_loss else segments
    )
    return F.array_join(selected_segments["text"], "")
