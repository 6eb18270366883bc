"""Round-trip tests for chat formatting. All conversation turns in this file are synthetic."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    read_fixture_rows,
    collect_rows,
    with_conflicting_columns,
)
from wardlight.llm import chat, vocabulary

TEXT_FRAGMENTS = [
    *chat.MARKS,
    "<",
    "\\",
    "|im_end|>",
    "\n",
    "%0A",
    "%",
    " ",
    "é😀",
    "ok",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)


@pytest.fixture(scope="module")
def ranks():
    return vocabulary.read_ranks(vocabulary.default_path(chat.VOCABULARY_FILE))


@pytest.fixture(scope="module")
def codec(ranks):
    return chat.ChatCodec(ranks, chat.ChatFormat())


def test_token_ids_and_loss_mask_match_expected_values(ranks, codec):
    start_id = len(ranks) + 1
    end_id = len(ranks) + 2
    newline_id = ranks[b"\n"]
    turns = [("a", "b"), ("assistant", "c")]
    ids, loss_mask = codec.assemble(turns)
    assert ids[:7].tolist() == [
        start_id,
        ranks[b"a"],
        newline_id,
        ranks[b"b"],
        end_id,
        newline_id,
        start_id,
    ]
    assert ids[loss_mask].tolist() == [ranks[b"c"]]
    assert (
        codec.read(ids, loss_mask)[0]
        == "<|im_start|>a\nb<|im_end|>\n<|im_start|>assistant\nc<|im_end|>\n"
    )
    ids, loss_mask = chat.ChatCodec(
        ranks, chat.ChatFormat(learn_turn_end=True)
    ).assemble(turns)
    assert ids[loss_mask].tolist() == [ranks[b"c"], end_id]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.one_of(st.just("assistant"), TEXT_STRATEGY), TEXT_STRATEGY),
        min_size=1,
    )
)
def test_content_cannot_inject_special_tokens(codec, turns):
    formatted, decoded_turns, loss_text = codec.read(*codec.assemble(turns))
    assert decoded_turns == turns
    assert loss_text == "".join(text for role, text in turns if role == "assistant")
    assert [formatted.count(token) for token in chat.MARKS] == [
        0,
        len(turns),
        len(turns),
    ]


def test_fixture_edge_case_and_long_conversations_round_trip(spark):
    rows = [tuple(row.values()) for row in read_fixture_rows("conversations")]
    rows += [(-2, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (-3, None, "user", "last"),
        (-3, 1, "user", "b"),
        (-3, 1, "user", "a"),
        (-3, 1, "user", "a"),
    ]
    rows += [(-3, -70, None, "no role"), (None, 0, "assistant", "no id")]
    rows += [(-4, turn, "assistant", f"turn {turn}") for turn in range(500, 0, -1)]
    chat_format = chat.ChatFormat(section_turns=64, part_chars=20_000)
    sequences = chat.format_conversations(
        with_conflicting_columns(create_df(spark, "conversations", rows)), chat_format
    )
    assert sequences.where("conv_id = -4").count() == 8

    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    actual = collect_rows(chat.conversation_checksums(sequences, chat_format))
    assert len(actual) == len(conversations)
    for row in actual:
        turns = [turn[2:] for turn in sorted(conversations[row["conv_id"]])]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert row == {
            "conv_id": row["conv_id"],
            "n_turns": len(turns),
            "turns_sha256": sha256(
                "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            ).hexdigest(),
            "loss_chars": len(loss_text),
            "loss_sha256": sha256(loss_text.encode()).hexdigest(),
            "formatted_chars": sum(
                len(f"<|im_start|>{role}\n{text}<|im_end|>\n") for role, text in turns
            ),
        }


def test_only_single_row_conversations_are_flagged_whole(spark):
    turn_numbers = {1: [0, 3], 2: [0, 4], 3: [0, None], 4: [5, 9], None: [-9, 0]}
    rows = [
        (conv_id, turn, "user", "hi")
        for conv_id, turns in turn_numbers.items()
        for turn in turns
    ]
    rows += [(5, turn, "user", "long " * 20) for turn in (0, 1)] + [
        (6, 0, None, "long " * 20)
    ]
    chat_format = chat.ChatFormat(section_turns=4, part_chars=50)
    whole_flags = defaultdict(list)
    for row in collect_rows(
        chat.format_conversations(create_df(spark, "conversations", rows), chat_format)
    ):
        whole_flags[row["conv_id"]].append(row["whole"])
    assert whole_flags == {
        1: [True],
        6: [True],
        **dict.fromkeys([2, 3, 4, 5, None], [False, False]),
    }


def test_empty_input_returns_no_sequences(spark):
    assert (
        chat.conversation_checksums(
            chat.format_conversations(create_df(spark, "conversations"))
        ).collect()
        == []
    )
