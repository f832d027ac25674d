"""Chat formatting: a state machine over roles checks turn order and emits segments with loss flags.

A `ChatTemplate` defines the markers, state transitions and loss mask. Each role leads to exactly
one state, so the state before a turn depends only on the previous role. This allows a conversation
to be split into chunks that are formatted in parallel, and lets the state machine recover after an
out-of-order turn.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetpulse.llm.corpus import null_to_empty

START_STATE = "start"
CHUNK_TURNS = 4096

_CHUNK_KEY = ["conv_id", "chunk"]
_AUDITS_PER_BATCH = 1024
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "valid": pa.bool_(),
        "complete": pa.bool_(),
    }
)


@dataclass(frozen=True)
class Role:
    """A role's allowed source states, its target state, and whether its text is in the loss.

    If `may_end` is set, the state machine accepts a conversation that ends with this role's turn.
    """

    speaks_in: tuple[str, ...]
    leads_to: str
    learnt: bool = False
    may_end: bool = False


def _default_roles() -> dict[str, Role]:
    return {
        "system": Role(speaks_in=(START_STATE,), leads_to="instructed"),
        "user": Role(
            speaks_in=(START_STATE, "instructed", "answered"), leads_to="asked"
        ),
        "assistant": Role(
            speaks_in=("asked",), leads_to="answered", learnt=True, may_end=True
        ),
        "tool": Role(speaks_in=("answered",), leads_to="asked"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    r"""The format of a turn: `opening`, the role, a newline, the text and `closing`.

    Both markers begin with `control`. In roles and texts, it is escaped with a backslash after its
    first character, so `<|` becomes `<\|`, and existing backslashes are doubled. This prevents
    marker injection and is fully reversible.
    """

    roles: Mapping[str, Role] = field(default_factory=_default_roles)
    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>\n"
    control: str = "<|"
    learn_closing: bool = False

    def __post_init__(self) -> None:
        first, rest = self.control[:1], self.control[1:]
        if not re.fullmatch(r"[^\w\s\\]{2,}", self.control) or first in rest:
            raise ValueError(
                "control must be two or more symbols, of which the first is unique"
            )
        if not (
            self.opening.startswith(self.control)
            and self.closing.startswith(self.control)
        ):
            raise ValueError("both markers must begin with the control string")


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Apply the chat template to rows of `conv_id`, `turn`, `role` and `text`.

    Returns `conv_id`, `position`, `valid` and `segments` for each row. `segments` holds the header,
    the escaped text and the closing marker, each with its `text` and `loss` flag. Concatenating
    them by zero-based `position` gives the formatted conversation. `valid` indicates whether the
    role is allowed in the state left by the previous turn.

    No rows are dropped. A null text or role is treated as empty, and an unknown role is invalid and
    leaves the state undefined. A null `turn` sorts last, ties are broken by role and then text, and
    duplicate rows count as separate turns. Rows with a null `conv_id` form one conversation. Other
    columns are ignored, long texts are not split, and empty input gives empty output.
    """
    turn_order = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    chunked_df = turns.select(
        F.col("conv_id").cast("long"),
        F.floor(turn_order / CHUNK_TURNS).alias("chunk"),
        turn_order.alias("turn"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    # A struct join key is null-safe, and lets the join and the window share one shuffle.
    join_key = F.struct(*_CHUNK_KEY).alias("key")
    start_states_df = _get_chunk_start_states(chunked_df).select(
        join_key, "turns_before", "role_before"
    )
    chunk_window = Window.partitionBy("key").orderBy("turn", "role", "text")
    joined_df = chunked_df.select("*", join_key).join(start_states_df, "key")
    joined_df = joined_df.withColumns(
        {
            "position": F.col("turns_before") + F.row_number().over(chunk_window) - 1,
            "role_before": F.coalesce(F.lag("role").over(chunk_window), "role_before"),
        }
    )
    is_valid = _is_valid_transition(template)
    segments = _build_segments(template)
    return joined_df.select(
        "conv_id", "position", is_valid.alias("valid"), segments.alias("segments")
    )


def audit_chats(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of `format_chats` and compute counts and checksums per conversation.

    `n_turns` and `turns_sha256` cover the turns delimited by the markers: role and text, each
    followed by a newline. `loss_chars` and `loss_sha256` cover the unescaped text included in the
    loss. `valid` is true if every turn is valid, and `complete` if the last role may end a
    conversation. Checksums depend on turn order, so each conversation streams through one task,
    one turn at a time. Empty input gives empty output.
    """
    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    return sorted_df.mapInArrow(
        partial(_audit_batches, template=template), from_arrow_schema(_AUDIT_SCHEMA)
    )


def parse_turns(
    fragments: Iterable[str], template: ChatTemplate = ChatTemplate()
) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn from arbitrarily split fragments of formatted text."""
    buffer = ""
    for fragment in fragments:
        *complete_turns, buffer = (buffer + fragment).split(template.closing)
        for turn in complete_turns:
            if not turn.startswith(template.opening):
                raise ValueError("a turn lacks its opening marker")
            role, _, text = turn.removeprefix(template.opening).partition("\n")
            yield _unescape_text(role), _unescape_text(text)
    if buffer:
        raise ValueError("the last turn lacks its closing marker")


def _get_chunk_start_states(df: DataFrame) -> DataFrame:
    """Return the number of preceding turns and the previous role for each chunk."""
    chunks_df = df.groupBy(*_CHUNK_KEY).agg(
        F.count("*").alias("n_turns"), F.max(F.struct("turn", "role")).alias("last")
    )
    conversation_window = Window.partitionBy("conv_id").orderBy("chunk")
    return chunks_df.withColumns(
        {
            "turns_before": F.sum("n_turns").over(conversation_window)
            - F.col("n_turns"),
            "role_before": F.lag("last.role").over(conversation_window),
        }
    )


def _is_valid_transition(template: ChatTemplate) -> Column:
    state = F.when(F.col("role_before").isNull(), START_STATE)
    for name, role in template.roles.items():
        state = state.when(F.col("role_before") == name, role.leads_to)
    is_allowed = F.lit(False)
    for name, role in template.roles.items():
        is_allowed |= (F.col("role") == name) & state.isin(*role.speaks_in)
    return is_allowed.eqNullSafe(True)


def _build_segments(template: ChatTemplate) -> Column:
    include_in_loss = F.col("role").isin(
        [name for name, role in template.roles.items() if role.learnt]
    )
    role = F.replace(_escape_text(F.col("role"), template), F.lit("\n"), F.lit(r"\n"))
    segments = [
        (F.concat(F.lit(template.opening), role, F.lit("\n")), F.lit(False)),
        (_escape_text(F.col("text"), template), include_in_loss),
        (F.lit(template.closing), include_in_loss & F.lit(template.learn_closing)),
    ]
    return F.array(
        *[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in segments]
    )


def _escape_text(text: Column, template: ChatTemplate) -> Column:
    escaped_control = f"{template.control[0]}\\{template.control[1:]}"
    backslash_escaped = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(backslash_escaped, F.lit(template.control), F.lit(escaped_control))


def _unescape_text(text: str) -> str:
    return re.sub(r"\\(.)", lambda match: match[1].replace("n", "\n"), text)


def _audit_batches(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    conversations = groupby(rows, itemgetter("conv_id"))
    audits = (
        _audit_conversation(conv_id, turns, template)
        for conv_id, turns in conversations
    )
    while audit_batch := list(islice(audits, _AUDITS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(audit_batch, _AUDIT_SCHEMA)


def _audit_conversation(
    conv_id: int | None, turns: Iterable[dict], template: ChatTemplate
) -> dict:
    audit = {
        "conv_id": conv_id,
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "valid": True,
    }
    turns_hasher, loss_hasher = sha256(), sha256()

    def audit_and_yield_segments() -> Iterator[str]:
        for turn in turns:
            audit["valid"] &= turn["valid"]
            for segment in turn["segments"]:
                audit["formatted_chars"] += len(segment["text"])
                if segment["loss"]:
                    loss_text = _unescape_text(segment["text"])
                    audit["loss_chars"] += len(loss_text)
                    loss_hasher.update(loss_text.encode())
                yield segment["text"]

    for role, text in parse_turns(audit_and_yield_segments(), template):
        audit["n_turns"] += 1
        audit["complete"] = role in template.roles and template.roles[role].may_end
        turns_hasher.update(f"{role}\n{text}\n".encode())
    return {
        **audit,
        "turns_sha256": turns_hasher.hexdigest(),
        "loss_sha256": loss_hasher.hexdigest(),
    }
