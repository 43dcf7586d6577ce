"""Chat formatting with loss masks and turn order validation, using only Spark SQL functions.

A `ChatTemplate` defines the turn delimiters, the roles to train on, and a finite-state machine of
valid role transitions. Control strings in message text are escaped to prevent turn injection, and
`parse_turns` recovers the original input exactly.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorwise.errors import UsageError
from floorwise.llm.frames import RANGE_CHARS, staged
from floorwise.operators.lookup import Lookup

START, REJECTED = "start", "rejected"

# Escape sequences use character reference syntax: `&amp;` for `&`, `&#n;` for control string n.
ESCAPED_AMPERSAND = "&amp;"


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters, loss settings and valid role transitions of a chat format.

    A turn is rendered as `turn_start`, the role, `role_end`, the text, `turn_end` and `separator`.
    `transitions` lists (state, role, next state) tuples, with `start` as the initial state; a role
    with no matching transition invalidates the conversation. The default is ChatML with an optional
    system turn followed by alternating user and assistant turns.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    other_controls: tuple[str, ...] = ("<|endoftext|>",)
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_turn_end: bool = False
    transitions: tuple[tuple[str, str, str], ...] = (
        (START, "system", "instructed"),
        (START, "user", "asked"),
        ("instructed", "user", "asked"),
        ("asked", "assistant", "answered"),
        ("answered", "user", "asked"),
    )
    final_states: tuple[str, ...] = ("answered",)

    def __post_init__(self):
        for control in self.role_controls:
            if (
                set(control) & set("&#;")
                or control in ESCAPED_AMPERSAND
                or control.isdigit()
            ):
                raise UsageError(
                    f"the control string {control!r} could be part of an escape"
                )
        if len({(state, role) for state, role, _ in self.transitions}) < len(
            self.transitions
        ):
            raise UsageError("a state has two transitions for one role")

    @property
    def text_controls(self) -> tuple[str, ...]:
        """The control strings to escape in a turn's text."""
        return (self.turn_start, self.turn_end, *self.other_controls)

    @property
    def role_controls(self) -> tuple[str, ...]:
        """The control strings to escape in a role."""
        return (*self.text_controls, self.role_end)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Apply a chat template to rows of `conv_id`, `turn`, `role` and `text`, ignoring other columns.

    Returns one row per `part` of at most `turns_per_part` turns, so very long conversations are
    distributed across tasks. Part numbers increase but may have gaps. Each row contains `segments`
    (`text` and `loss`) and their concatenation, `text`. It also has the conversation-level columns
    `n_parts`, `valid` (the turn order is allowed), `rejected_turn` (if it is not), and `complete`
    (the conversation ends in a final state). Invalid conversations are still formatted, leaving
    filtering to the caller. Empty input returns an empty DataFrame.

    A null text or role is treated as an empty string. Turns are sorted by number (nulls last), then
    by role and text. Duplicate rows are kept as separate turns. Rows with a null `conv_id` form a
    single conversation.
    """
    turns_df = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(2**63 - 1)).alias(
            "part"
        ),
        F.isnull("turn").alias("unnumbered"),
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turns_df = _split_oversized_parts(turns_df, turns_per_part)
    segments = F.flatten(
        F.transform("turns", lambda turn: _build_segments(turn, template))
    )
    return (
        _group_into_parts(turns_df, "text")
        .join(
            _validate_role_transitions(_group_into_parts(turns_df), template),
            ["conversation", "part"],
        )
        .withColumn("segments", segments)
        .select(
            "conversation.conv_id",
            "part",
            "n_parts",
            "segments",
            F.array_join("segments.text", "").alias("text"),
            (F.col("verdict.state") != REJECTED).alias("valid"),
            F.col("verdict.rejected_turn"),
            F.col("verdict.state").isin(*template.final_states).alias("complete"),
        )
    )


def parse_turns(text: Column | str, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into the unescaped `role` and `text` of each turn."""
    delimiters = (
        template.turn_start,
        template.role_end,
        template.turn_end + template.separator,
    )
    turn_pattern = F.lit("(?s)" + "(.*?)".join(map(re.escape, delimiters)))
    return F.zip_with(
        F.regexp_extract_all(text, turn_pattern, 1),
        F.regexp_extract_all(text, turn_pattern, 2),
        lambda role, content: F.struct(
            _unescape(role, template.role_controls).alias("role"),
            _unescape(content, template.text_controls).alias("text"),
        ),
    )


def extract_loss_text(
    segments: Column | str, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Unescape and concatenate, in order, the segments that contribute to the loss."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    unescaped = F.transform(
        loss_segments["text"], lambda text: _unescape(text, template.text_controls)
    )
    return F.array_join(unescaped, "")


def _split_oversized_parts(df: DataFrame, max_turns: int) -> DataFrame:
    """Reassign parts by row position in conversations with a part larger than `max_turns`.

    Oversized parts are caused by null or duplicate turn numbers.
    """
    oversized_df = (
        df.groupBy("conversation", "part").count().where(F.col("count") > max_turns)
    )
    if oversized_df.isEmpty():
        return df
    oversized_lookup = Lookup.measured(
        oversized_df.groupBy("conversation").count(), ("conversation",)
    )
    flagged_df = oversized_lookup.attach(df, how="left", spread_by="text")
    sort_cols = ("conversation", "unnumbered", "turn", "role")
    reassigned_df = (
        flagged_df.where("count IS NOT NULL")
        .repartitionByRange(*sort_cols, F.substring("text", 1, RANGE_CHARS))
        .sortWithinPartitions(*sort_cols, "text")
        .withColumn("part", F.expr(f"monotonically_increasing_id() DIV {max_turns:d}"))
    )
    return flagged_df.where("count IS NULL").unionByName(staged(reassigned_df))


def _group_into_parts(df: DataFrame, *extra_cols: str) -> DataFrame:
    turns = F.collect_list(F.struct("unnumbered", "turn", "role", *extra_cols))
    return df.groupBy("conversation", "part").agg(F.sort_array(turns).alias("turns"))


def _validate_role_transitions(
    parts_df: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Run the state machine on each part from every state, then compose the outcomes in order."""
    states = sorted({START, *(target for _, _, target in template.transitions)})

    def apply_turn(outcome: Column, turn: Column) -> Column:
        next_outcome = F.when(outcome["state"] == REJECTED, outcome)
        for state, role, target in template.transitions:
            is_allowed = (outcome["state"] == state) & (turn["role"] == role)
            next_outcome = next_outcome.when(is_allowed, _outcome_struct(F.lit(target)))
        return next_outcome.otherwise(_outcome_struct(F.lit(REJECTED), turn["turn"]))

    def apply_part(outcome: Column, part: Column) -> Column:
        return F.coalesce(F.try_element_at(part["outcomes"], outcome["state"]), outcome)

    outcomes = F.transform(
        F.lit(states),
        lambda state: F.aggregate("turns", _outcome_struct(state), apply_turn),
    )
    summary = F.struct("part", outcomes.alias("outcomes"))
    conversations_df = parts_df.groupBy("conversation").agg(
        F.sort_array(F.collect_list(summary)).alias("parts")
    )
    outcomes_by_state = F.transform(
        "parts",
        lambda part: F.struct(
            F.map_from_arrays(F.lit(states), part["outcomes"]).alias("outcomes")
        ),
    )
    final_outcome = F.aggregate(
        outcomes_by_state, _outcome_struct(F.lit(START)), apply_part
    )
    return conversations_df.withColumns(
        {"verdict": final_outcome, "n_parts": F.size("parts")}
    ).select(
        "conversation", F.explode("parts.part").alias("part"), "n_parts", "verdict"
    )


def _outcome_struct(state: Column, rejected_turn: Column | None = None) -> Column:
    return F.struct(
        state.alias("state"), F.lit(rejected_turn).cast("long").alias("rejected_turn")
    )


def _build_segments(turn: Column, template: ChatTemplate) -> Column:
    is_loss_role = turn["role"].isin(*template.loss_roles)
    role = _escape(turn["role"], template.role_controls)
    segments = (
        (
            F.concat(F.lit(template.turn_start), role, F.lit(template.role_end)),
            F.lit(False),
        ),
        (_escape(turn["text"], template.text_controls), is_loss_role),
        (F.lit(template.turn_end), is_loss_role & F.lit(template.loss_on_turn_end)),
        (F.lit(template.separator), F.lit(False)),
    )
    return F.array(
        *(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in segments)
    )


def _escape_pairs(controls: tuple[str, ...]) -> list[tuple[str, str]]:
    return [
        ("&", ESCAPED_AMPERSAND),
        *((control, f"&#{n};") for n, control in enumerate(controls)),
    ]


def _escape(text: Column, controls: tuple[str, ...]) -> Column:
    for raw, escaped in _escape_pairs(controls):
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text


def _unescape(text: Column, controls: tuple[str, ...]) -> Column:
    for raw, escaped in reversed(_escape_pairs(controls)):
        text = F.replace(text, F.lit(escaped), F.lit(raw))
    return text
