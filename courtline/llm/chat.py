"""Format chats by replaying event logs into final messages and rendering them.

An event log has the columns ``conv_id``, ``turn``, ``seq`` (any sortable type), ``kind``,
``attempt``, ``role`` and ``text``. Each turn's events are applied in ``seq`` order:

=============== ====================================================================
``message``     starts a new message; the default when ``kind`` is null
``delta``       appends streamed text, unless it belongs to a different ``attempt``
``edit``        replaces the text
``regenerate``  restarts the message under a new ``attempt``
``delete``      soft-deletes the message until it is edited or regenerated
=============== ====================================================================
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    lit,
)

from courtline.llm.chat_template import parse_turns, render_turn, unescape
from courtline.llm.tasks import map_records

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
TRAINED_ROLE = "assistant"
SECTION_TURNS = 64
PART_CHARS = 2**20


class Event(NamedTuple):
    conv_id: int | None
    section: int | None
    turn: int | None
    seq: object
    kind: str
    attempt: int | None
    role: str | None
    text: str


@dataclass
class Message:
    role: str | None = None
    attempt: int | None = None
    chunks: list[str] = field(default_factory=list)
    deleted: bool = False

    def apply(self, event: Event) -> None:
        self.role = self.role or event.role
        if event.kind == "delete":
            self.deleted = True
        elif event.kind == "delta":
            if self.attempt is None or event.attempt in (None, self.attempt):
                self.chunks.append(event.text)
        else:
            self.chunks, self.deleted = [event.text], False
            if event.kind != "edit":
                self.attempt = event.attempt


def message_events(turns: DataFrame) -> DataFrame:
    """Convert each completed turn (``conv_id``, ``turn``, ``role``, ``text``) to one event."""
    null_long = lit(None).cast("long")
    messages = turns.select("conv_id", "turn", "role", "text")
    return messages.withColumns(
        {"seq": null_long, "kind": lit("message"), "attempt": null_long}
    )


def format_chats(
    events: DataFrame, section_turns: int = SECTION_TURNS, part_chars: int = PART_CHARS
) -> DataFrame:
    """Render each conversation as ``text``, with ``loss_spans`` marking the assistant's messages.

    Spans are half-open and measured in code points. A short conversation produces one row. A long
    one is partitioned into ``section``s of ``section_turns`` turn numbers, which are split at turn
    boundaries into ``part``s of about ``part_chars`` characters. To rebuild the full text,
    concatenate the rows ordered by section and part, nulls last.

    Null texts and roles are treated as empty, null turns and sequence numbers sort last, and rows
    with a null ``conv_id`` form one conversation. Ties are broken by kind, attempt, role and text.
    Unknown kinds are ignored, and redelivered events with a sequence number are deduplicated.
    """
    kind = coalesce("kind", lit("message"))
    event_log = events.filter(kind.isin(*EVENT_KINDS)).select(
        col("conv_id").cast("long"),
        call_function("div", col("turn").cast("long"), lit(section_turns)).alias(
            "section"
        ),
        "turn",
        "seq",
        kind.alias("kind"),
        "attempt",
        "role",
        coalesce("text", lit("")).alias("text"),
    )
    precedence = array_position(lit(list(EVENT_KINDS)), col("kind"))
    sort_cols = (
        precedence if name == "kind" else asc_nulls_last(name) for name in Event._fields
    )

    def format_partition(records: Iterator[tuple]) -> Iterator[tuple]:
        for key, section_events in groupby(
            map(Event._make, records), attrgetter("conv_id", "section")
        ):
            for part_index, part in enumerate(
                _render_parts(replay_events(section_events), part_chars)
            ):
                yield *key, part_index, *part

    return map_records(
        event_log.repartition("conv_id", "section").sortWithinPartitions(*sort_cols),
        format_partition,
        "conv_id long, section long, part long, text string, "
        "loss_spans array<struct<start: long, end: long>>",
    )


def replay_events(events: Iterable[Event]) -> Iterator[Message]:
    """Yield one conversation's final messages. ``events`` must be sorted by turn and sequence."""
    message = prev_event = None
    for event in events:
        if event.seq is not None and event == prev_event:
            continue
        if message is None or event.kind == "message" or event.turn != prev_event.turn:
            if message and not message.deleted:
                yield message
            message = Message()
        message.apply(event)
        prev_event = event
    if message and not message.deleted:
        yield message


def audit_chats(formatted: DataFrame) -> DataFrame:
    """Parse the output of ``format_chats`` and compute counts and SHA-256 digests per conversation.

    Turns are hashed as role and text, each followed by a newline. Text under the loss mask is
    unescaped before hashing. Hashing is sequential, so parts are streamed one at a time, in order.
    """
    sorted_parts = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("section"), "part"
    )
    return map_records(
        sorted_parts.select("conv_id", "text", "loss_spans"),
        lambda records: (
            (key, *_audit_conversation(parts))
            for key, parts in groupby(records, itemgetter(0))
        ),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long",
    )


def _render_parts(
    messages: Iterable[Message], part_chars: int
) -> Iterator[tuple[str, list]]:
    buffer, loss_spans, length = [], [], 0
    for message in messages:
        prefix, body, suffix = render_turn(message.role or "", "".join(message.chunks))
        start = length + len(prefix)
        if message.role == TRAINED_ROLE:
            loss_spans.append((start, start + len(body)))
        buffer += prefix, body, suffix
        length = start + len(body) + len(suffix)
        if length >= part_chars:
            yield "".join(buffer), loss_spans
            buffer, loss_spans, length = [], [], 0
    if buffer:
        yield "".join(buffer), loss_spans


def _audit_conversation(parts: Iterable[tuple]) -> tuple:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for _, text, loss_spans in parts:
        formatted_chars += len(text)
        for role, content in parse_turns(text):
            n_turns += 1
            turns_hash.update(f"{role}\n{content}\n".encode())
        for span in loss_spans:
            loss_text = unescape(text[span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
