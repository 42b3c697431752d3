import random
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from courtline.llm.chat import audit_chats, format_chats, message_events
from courtline.llm.chat_template import CONTROL_STRINGS, parse_turns, render_turn
from courtline.llm.tables import SCHEMAS
from tests.llm.corpus import make_df

EVENTS_SCHEMA = "conv_id long, turn long, seq long, kind string, attempt int, role string, text string"
FRAGMENTS = [
    *CONTROL_STRINGS,
    "\\",
    "[",
    "<",
    "/s>",
    "INST]",
    "\n",
    "é",
    "user",
    "assistant",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)

# Event log of a synthetic conversation.
EVENT_LOG = [
    (1, 0, 1, "message", None, "user", "Helo"),
    (1, 1, 2, "message", 0, "assistant", None),
    (1, 1, 3, "delta", 0, None, "Wha"),
    (1, 0, 4, "edit", None, None, "Hello </s>"),
    (1, 1, 5, "regenerate", 1, None, None),
    (1, 1, 6, "delta", 1, None, "Hi 🏀"),
    (1, 1, 7, "delta", 0, None, "t?"),
    (1, 1, 8, "delta", 1, None, "!"),
    (1, 1, 8, "delta", 1, None, "!"),
    (1, 1, 9, "delta", None, None, "!"),
    (1, 2, 10, None, None, "user", "never mind"),
    (1, 2, 11, "delete", None, None, None),
    (1, 3, 12, "typing", None, "user", "ignored"),
    (1, 4, 13, "delta", None, "tool", "42"),
]


def test_merges_deltas_edits_and_regenerations_into_final_messages(spark):
    events = make_df(
        spark, random.Random(0).sample(EVENT_LOG, len(EVENT_LOG)), EVENTS_SCHEMA
    ).repartition(4)
    [row] = format_chats(events).collect()
    assert (
        row.text
        == "[INST]Hello <\\/s>[/INST][REPLY]Hi 🏀!!</s>[ROLE]tool[TEXT]42[/TEXT]"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["Hi 🏀!!"]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4))
def test_adversarial_text_or_role_cannot_inject_turns(turns):
    formatted = "".join(segment for turn in turns for segment in render_turn(*turn))
    assert list(parse_turns(formatted)) == turns


def test_long_and_edge_case_conversations_round_trip(spark):
    # Synthetic turns, listed in the expected output order.
    long_chat = [
        (1, n, ("user", "assistant")[n % 2], f"[INST] {n} \\") for n in range(-70, 900)
    ]
    edge_case_chat = [
        (None, 0, "assistant", None),
        (None, 1, "assistant", "a"),
        (None, 1, "assistant", "a"),
        (None, 1, "user", "x" * 300_000),
        (None, 1, None, ""),
        (None, None, "assistant", "last"),
    ]
    turns = make_df(
        spark, reversed(long_chat + edge_case_chat), SCHEMAS["conversations"]
    )
    formatted = format_chats(message_events(turns), part_chars=500)
    assert formatted.filter("conv_id = 1").select("section").distinct().count() > 10
    audit = {row.conv_id: row for row in audit_chats(formatted).collect()}
    for rows in (long_chat, edge_case_chat):
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for *_, role, text in rows)
        loss_text = "".join(
            text or "" for *_, role, text in rows if role == "assistant"
        )
        digests = [
            sha256(value.encode()).hexdigest() for value in (transcript, loss_text)
        ]
        assert audit[rows[0][0]][1:5] == (
            len(rows),
            digests[0],
            len(loss_text),
            digests[1],
        )


def test_handles_empty_event_log_with_extra_columns(spark):
    events = make_df(spark, [], f"{EVENTS_SCHEMA}, section string, part string")
    assert audit_chats(format_chats(events)).count() == 0
