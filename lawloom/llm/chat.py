"""Minimum-cost repair of conversation roles, and rendering of conversations as training text.

Very long conversations are split into parts so that no task has to hold all of their turns. Each part produces a
small cost table for every pair of entry and exit states. The minimum-cost path through these tables determines the
boundary states. The parts are then repaired in parallel, at the same total cost as an unsplit repair.
"""

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lawloom.functions.columns import alias_columns, or_default, integer_divide
from lawloom.functions.nested import build_struct
from lawloom.llm.cluster import sanitize_utf8, broadcast_if_small, ship_library
from lawloom.llm.role_repair import (
    END,
    START,
    RoleAutomaton,
    Move,
    joined_crossings,
    states_between,
)
from lawloom.operators.keyed import semi_join_by_key, join_by_key, anti_join_by_key
from lawloom.operators.ordering import page_index, with_row_number
from lawloom.sources.scratch import materialize, materialize_counting

PARTS_PER_RUN = 1024

_CROSSINGS_SCHEMA = "array<struct<entry: string, exit: string, cost: bigint>>"
_REPAIRED_SCHEMA = (
    "part bigint, messages array<struct<role: string, content: string>>, continued boolean, text string, "
    "cost bigint, merges bigint, relabels bigint, insertions bigint"
)


class ChatTemplate(NamedTuple):
    """Message delimiters and the separator for merged turns. ``reserved`` markers are escaped in message content."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    reserved: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def defused(self, content: str) -> str:
        """Escape reserved markers with a space after their first character, so content cannot inject a turn."""
        for marker in self.reserved:
            content = content.replace(marker, f"{marker[0]} {marker[1:]}")
        return content


CHAT_ML = ChatTemplate()
DEFAULT_ROLE_AUTOMATON = RoleAutomaton()


def format_chats(
    turns: DataFrame,
    automaton: RoleAutomaton = DEFAULT_ROLE_AUTOMATON,
    template: ChatTemplate = CHAT_ML,
    *,
    id_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    part_turns: int = 1024,
) -> DataFrame:
    """Repair and render conversations, returning one row per ``part`` of at most ``part_turns`` turns.

    Each row has the repaired ``messages``, their rendered ``text``, the repair ``cost``, and counts of ``merges``,
    ``relabels`` and ``insertions``. Most conversations only have part 0. Concatenating the parts' texts in order
    gives the full conversation. A part is ``continued`` if its first message extends the previous part's last one.

    Turns are ordered by ``order_col``, nulls first, with ties broken by role, text prefix and text hash. Rows are
    deduplicated on all four columns. Null text is treated as empty, and null or unknown roles are relabelled.
    Rows with a null id form a single conversation.
    """
    ship_library(turns.sparkSession)
    role = sanitize_utf8(role_col)
    text = or_default(sanitize_utf8(text_col), "")
    sort_key = build_struct(
        turn=order_col,
        role=role,
        opening=F.left(text, F.lit(32)),
        digest=F.xxhash64(text),
    )
    df = turns.select(*alias_columns(chat=id_col, order=sort_key, text=text))
    long_chats = broadcast_if_small(
        df.groupBy("chat").count().where(F.col("count") > part_turns).select("chat")
    )
    short_chats = _group_turns_by_part(
        anti_join_by_key(df, long_chats, ["chat"]).withColumn(
            "part", F.lit(0).cast("long")
        )
    )
    parts = _with_default_boundary_states(short_chats)
    if not long_chats.isEmpty():
        parts = parts.unionByName(
            _split_long_chats(
                semi_join_by_key(df, long_chats, ["chat"]), automaton, part_turns
            )
        )

    schema = StructType([parts.schema["chat"], *StructType.fromDDL(_REPAIRED_SCHEMA)])
    repair = partial(
        _repair_parts,
        automaton=automaton,
        template=template,
        schema=to_arrow_schema(schema),
    )
    return parts.mapInArrow(repair, schema).withColumnRenamed("chat", id_col)


def _group_turns_by_part(df: DataFrame) -> DataFrame:
    sorted_turns = F.sort_array(F.collect_set(F.struct("order", "text")))
    parts = df.groupBy("chat", "part").agg(sorted_turns.alias("turns"))
    return parts.select(
        "chat", "part", *alias_columns(roles="turns.order.role", texts="turns.text")
    )


def _with_default_boundary_states(parts: DataFrame) -> DataFrame:
    return parts.withColumns({"entry": F.lit(START), "exit": F.lit(END)})


def _split_long_chats(
    df: DataFrame, automaton: RoleAutomaton, part_turns: int
) -> DataFrame:
    """Split long conversations into parts, with ``entry`` and ``exit`` states from the globally optimal repair."""
    turns, turn_count = materialize_counting(df.distinct())
    numbered = with_row_number(turns, "place", ["order"], ["chat"])
    parts = materialize(
        _group_turns_by_part(
            numbered.withColumn("part", page_index("place", part_turns))
        )
    )
    cost_table = F.udf(automaton.crossings, _CROSSINGS_SCHEMA, useArrow=False)(
        "roles"
    ).alias("crossings")
    states = _resolve_boundary_states(
        parts.select("chat", "part", cost_table), math.ceil(turn_count / part_turns)
    )
    return join_by_key(parts, states, ["chat", "part"])


def _resolve_boundary_states(parts: DataFrame, max_parts: int) -> DataFrame:
    """Compute each part's ``entry`` and ``exit`` states, recursively merging parts until each conversation has one."""
    cost_tables = F.sort_array(F.collect_list(F.struct("part", "crossings")))[
        "crossings"
    ].alias("stretches")
    runs = parts.groupBy(
        "chat", integer_divide("part", PARTS_PER_RUN).alias("part")
    ).agg(cost_tables)
    if max_parts <= PARTS_PER_RUN:
        runs = _with_default_boundary_states(runs)
    else:
        runs = materialize(runs)
        cost_table = F.udf(joined_crossings, _CROSSINGS_SCHEMA, useArrow=False)(
            "stretches"
        )
        merged = runs.select("chat", "part", cost_table.alias("crossings"))
        runs = join_by_key(
            runs,
            _resolve_boundary_states(merged, math.ceil(max_parts / PARTS_PER_RUN)),
            ["chat", "part"],
        )
    states_udf = F.udf(
        states_between, "array<struct<entry: string, exit: string>>", useArrow=False
    )
    states = runs.select(
        "chat",
        "part",
        F.posexplode(states_udf("stretches", "entry", "exit")).alias("step", "states"),
    )
    return states.select(
        "chat",
        (F.col("part") * PARTS_PER_RUN + F.col("step")).alias("part"),
        "states.*",
    )


def _repair_parts(
    batches: Iterator[pa.RecordBatch],
    automaton: RoleAutomaton,
    template: ChatTemplate,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [_repair_part(part, automaton, template) for part in batch.to_pylist()],
            schema,
        )


def _repair_part(part: dict, automaton: RoleAutomaton, template: ChatTemplate) -> dict:
    cost, moves = automaton.repairs(
        part["roles"], part["entry"], ends=part["exit"] == END
    )[part["exit"]]
    messages = _build_messages(moves, part["texts"], template.joiner)
    continued = moves[0].merged

    rendered = []
    for index, (role, content) in enumerate(messages):
        if index == 0 and continued:
            rendered.append(template.joiner)
        else:
            is_first = index == 0 and part["entry"] == START
            rendered += [
                "" if is_first else template.closing,
                template.opening.format(role=role),
            ]
        rendered.append(template.defused(content))
    text = "".join(rendered) + (template.closing if part["exit"] == END else "")

    edit_counts = Counter(
        merges=0, relabels=0, insertions=sum(len(move.inserted) for move in moves)
    )
    for original_role, move in zip(part["roles"], moves, strict=False):
        edit_counts.update(
            merges=int(move.merged),
            relabels=int(automaton.known_role(original_role) != move.role),
        )
    return {
        **part,
        **edit_counts,
        "messages": messages,
        "continued": continued,
        "text": text,
        "cost": cost,
    }


def _build_messages(
    moves: list[Move], texts: list[str], separator: str
) -> list[tuple[str, str]]:
    messages: list[tuple[str, list[str]]] = []
    for index, move in enumerate(moves):
        messages += [(role, []) for role in move.inserted]
        if move.role != END:
            if not (move.merged and messages):
                messages.append((move.role, []))
            messages[-1][1].append(texts[index])
    return [(role, separator.join(contents)) for role, contents in messages]
