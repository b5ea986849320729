"""Convert raw chat transcripts to canonical ChatML, inferring roles with Viterbi decoding.

Input rows hold a conversation id, position and text. A transcript may be split at any line
boundaries, from a single row to one row per line. Consecutive positions are grouped into parts,
and a task holds at most one part at a time. Multi-part conversations are still decoded exactly:
each part is reduced to a small matrix of best-path scores, and running Viterbi over those matrices
determines the states at the part boundaries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    collect_set,
    expr,
    inline,
    lit,
    lower,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    trim,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tabulyst.functions.columns import col
from tabulyst.llm.chat_model import (
    ANY_STATE,
    FEATURE_VALUES,
    FEATURES,
    SPEAKER_TO_ROLE_INDEX,
    ROLES,
    START_STATE,
    NUM_STATES,
    TurnModel,
    compose_steps,
    line_features,
    split_lines,
    viterbi,
    strip_speaker_marker,
)
from tabulyst.llm.texts import text_or_empty
from tabulyst.support.batches import aggregate_batches
from tabulyst.support.storage import checkpoint

POSITIONS_PER_PART = 1024
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

CHAT_TYPE = (
    "struct<roles: array<string>, text: string, "
    "assistant_spans: array<struct<start: bigint, end: bigint>>>"
)


def fit_turn_model(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    position_col: str = "turn",
    role_col: str = "role",
    text: str = "text",
) -> TurnModel:
    """Fit the HMM from transition and emission counts over raw labelled turns, markers included.

    Turns with a null or unknown role are skipped, and duplicate rows are counted once. Empty input
    returns the prior from :meth:`TurnModel.from_counts`.
    """
    content = struct(
        lower(trim(col(role_col))).alias("role"), _to_valid_utf8(text).alias("text")
    )
    parts = _group_by_part(
        _select_keyed_rows(turns, conversation_col, position_col, content)
    )
    is_first_part = (F.col("part") == 0).alias("opens")
    counts = aggregate_batches(
        parts.select(is_first_part, F.col("items.content").alias("turns")),
        _count,
        summary_bytes=4096,
    )
    return TurnModel.from_counts(*() if counts is None else _split_count_tables(counts))


def format_chats(
    transcripts: DataFrame,
    model: TurnModel,
    conversation_col: str = "conv_id",
    position_col: str = "turn",
    text: str = "text",
) -> DataFrame:
    """Format transcripts as ChatML, with one row per conversation and ``part`` (1,024 positions).

    ``text`` renders each turn as ``<|im_start|>role``, a newline, the trimmed content without its
    speaker marker, ``<|im_end|>`` and a newline. Concatenating the parts in order gives the full
    conversation. ``roles`` lists the roles of the ``n_turns`` turns that start in the part, and
    ``assistant_spans`` holds the code point ranges to train on. Control tokens in the content are
    escaped by inserting a space.

    Text is never truncated. Null text is treated as empty, and a blank transcript has no turns.
    Rows with a null conversation id form one conversation. Null positions sort first in part 0,
    position ties are broken by text, and duplicate rows are dropped. Empty input produces empty
    output. Other columns are ignored.
    """
    rows = _select_keyed_rows(
        transcripts, conversation_col, position_col, _to_valid_utf8(text)
    )
    transcript = array_join("items.content", "\n")
    score_udf = _row_wise_udf(
        lambda text: compose_steps(model.steps(split_lines(text))).ravel(),
        "array<double>",
    )
    render_udf = _row_wise_udf(lambda *part: _render_chat(model, *part), CHAT_TYPE)
    parts = _with_boundary_states(rows, score_udf(transcript))
    return parts.withColumn("chat", render_udf(transcript, "before", "last")).select(
        F.col("key.id").alias(conversation_col),
        "part",
        size("chat.roles").cast("bigint").alias("n_turns"),
        "chat.*",
    )


def _to_valid_utf8(text: str) -> Column:
    return make_valid_utf8(text_or_empty(text))


def _select_keyed_rows(
    df: DataFrame, conversation_col: str, position_col: str, content: Column
) -> DataFrame:
    """Select key, position and content. The id is wrapped in a struct for null-safe joins."""
    key = struct(col(conversation_col).alias("id")).alias("key")
    return df.select(
        key,
        col(position_col).cast("bigint").alias("position"),
        content.alias("content"),
    )


def _part_index() -> Column:
    return expr(f"coalesce(position, 0) div {POSITIONS_PER_PART}")


def _group_by_part(rows: DataFrame) -> DataFrame:
    items = sort_array(collect_set(struct("position", "content"))).alias("items")
    return rows.groupBy("key", _part_index().alias("part")).agg(items)


def _with_boundary_states(rows: DataFrame, score_matrix: Column) -> DataFrame:
    """Group rows into parts and add each part's ``before`` and ``last`` states on the best path.

    Per-part score matrices are grouped recursively until each conversation fits in a single part.
    """
    part_keys = checkpoint(rows.select("key", _part_index().alias("part")).distinct())
    multipart_chats = checkpoint(part_keys.groupBy("key").count().where("count > 1"))
    if not multipart_chats.count():
        return _group_by_part(rows).withColumns(
            {"before": lit(START_STATE), "last": lit(ANY_STATE)}
        )
    multipart_keys = part_keys.join(multipart_chats.hint("merge"), "key", "left_semi")
    parts_to_score = _group_by_part(rows).join(
        multipart_keys.hint("merge"), ["key", "part"]
    )
    part_scores = checkpoint(
        parts_to_score.select("key", "part", score_matrix).toDF(*rows.columns)
    )
    compose_udf = _row_wise_udf(
        lambda items: compose_steps(_to_score_matrices(items)).ravel(), "array<double>"
    )
    decode_udf = _row_wise_udf(
        _decode_boundary_states, "array<struct<part: bigint, before: int, last: int>>"
    )
    parent_parts = _with_boundary_states(part_scores, compose_udf("items"))
    boundary_states = parent_parts.select(
        "key", inline(decode_udf("items", "before", "last"))
    )
    parts = _group_by_part(rows).join(
        boundary_states.hint("merge"), ["key", "part"], "left"
    )
    return parts.fillna({"before": START_STATE, "last": ANY_STATE})


def _row_wise_udf(func, return_type: str):
    """Create an Arrow UDF that calls ``func`` on the Python values of each row."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        rows = ([value.as_py() for value in row] for row in zip(*columns, strict=True))
        return pa.array([func(*row) for row in rows], arrow_type)

    return arrow_udf(apply, return_type)


def _to_score_matrices(items: list[dict]) -> np.ndarray:
    return np.reshape([item["content"] for item in items], (-1, NUM_STATES, NUM_STATES))


def _decode_boundary_states(
    items: list[dict], before: int, last: int
) -> list[tuple[int, int, int]]:
    states = viterbi(_to_score_matrices(items), before, last)[:-1]
    return list(
        zip((item["position"] for item in items), [before, *states], [*states, last])
    )


def _render_chat(model: TurnModel, transcript: str, before: int, last: int) -> dict:
    transcript = transcript.lstrip() if before == START_STATE else transcript
    if not transcript and (before, last) == (START_STATE, ANY_STATE):
        return {"roles": [], "text": "", "assistant_spans": []}
    lines = split_lines(transcript)
    # The first entry holds the continuation of the previous part's last turn.
    turns = [(before // 2, [""])]
    for line, state in zip(
        lines, viterbi(model.steps(lines), before, last), strict=True
    ):
        if state % 2:
            turns[-1][1].append(line)
        else:
            turns.append((state // 2, [strip_speaker_marker(line)]))
    rendered_turns, spans, offset = [], [], 0
    for turn_index, (role, turn_lines) in list(enumerate(turns))[
        before == START_STATE :
    ]:
        content = "\n".join(turn_lines).replace("<|im_", "<| im_")
        header = f"{TURN_START}{ROLES[role]}\n" if turn_index else ""
        content = content.lstrip() if turn_index else content
        ends_turn = turn_index < len(turns) - 1 or last == ANY_STATE
        content = content.rstrip() + TURN_END if ends_turn else content
        if ROLES[role] == "assistant":
            spans.append((offset + len(header), offset + len(header) + len(content)))
        rendered_turns.append(header + content + "\n" * ends_turn)
        offset += len(rendered_turns[-1])
    roles = [ROLES[role] for role, _ in turns[1:]]
    return {"roles": roles, "text": "".join(rendered_turns), "assistant_spans": spans}


def _split_count_tables(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split the combined count array into transition and emission views."""
    return counts[:NUM_STATES], counts[NUM_STATES:].reshape(
        FEATURES, FEATURE_VALUES, NUM_STATES
    )


def _count(parts: pa.RecordBatch) -> np.ndarray:
    counts = np.zeros((NUM_STATES + FEATURES * FEATURE_VALUES, NUM_STATES))
    transitions, emissions = _split_count_tables(counts)
    for is_first_part, turns in zip(
        parts["opens"].to_pylist(), parts["turns"], strict=True
    ):
        prev_state = START_STATE if is_first_part else None
        for turn in turns.as_py():
            if turn["role"] not in SPEAKER_TO_ROLE_INDEX:
                prev_state = None
                continue
            for line_index, line in enumerate(split_lines(turn["text"])):
                state = 2 * SPEAKER_TO_ROLE_INDEX[turn["role"]] + (line_index > 0)
                for feature, value in enumerate(line_features(line)):
                    emissions[feature, value, state] += 1
                if prev_state is not None:
                    transitions[prev_state, state] += 1
                prev_state = state
    return counts
