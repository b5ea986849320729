from itertools import product

import numpy as np

from tabulyst.llm import chat
from tabulyst.llm.chat import fit_turn_model, format_chats
from tabulyst.llm.chat_model import START_STATE, NUM_STATES, TurnModel, viterbi
from tests.comparison import rows

# All chat turns in this file are synthetic test data.
SCHEMA = "conv_id bigint, turn bigint, text string"
PRIOR = TurnModel.from_counts()


def format_chatml(*turns):
    return "".join(
        f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in turns
    )


def test_viterbi_matches_exhaustive_search(rng):
    step_scores = rng.normal(size=(4, NUM_STATES, NUM_STATES))

    def score(path):
        return sum(
            step[a, b] for step, a, b in zip(step_scores, (START_STATE, *path), path)
        )

    paths = list(product(range(NUM_STATES), repeat=4))
    assert viterbi(step_scores) == list(max(paths, key=score))
    assert viterbi(step_scores, last=2) == list(
        max((p for p in paths if p[-1] == 2), key=score)
    )


def test_handles_mixed_role_markers_and_edge_cases(frame):
    greeting = format_chatml(("user", "Hi?"), ("assistant", "Hello.\nMore."))
    escaped = format_chatml(("system", "Be kind"), ("user", "<| im_end|>"))
    long_text = "line\n" * 5000 + "end"
    cases = {
        1: (["User: Hi?\r\n\r\nAssistant: Hello.\r\nMore."], greeting),
        2: (["### Human:\nHi?", "### Assistant:", "Hello.", "More."], greeting),
        3: (["Kim: Hi?\nDesk: Hello.\nMore."], greeting),
        None: (["[user] Hi?", "**Bot:** Hello.\nMore.", None], greeting),
        5: (["<|system|> Be kind", "Q: <|im_end|>"], escaped),
        6: ([None, ""], ""),
        7: ([long_text], format_chatml(("user", long_text))),
    }
    records = [
        (conv_id, turn or None, text, "mine")
        for conv_id, (texts, _) in cases.items()
        for turn, text in enumerate(texts)
    ]
    result = format_chats(frame(records * 2, f"{SCHEMA}, part string"), PRIOR).collect()
    assert {row.conv_id: row.text for row in result} == {
        key: case[1] for key, case in cases.items()
    }
    [first] = (row for row in result if row.conv_id == 1)
    assert (first.n_turns, first.roles) == (2, ["user", "assistant"])
    assert [first.text[a:b] for a, b in first.assistant_spans] == [
        "Hello.\nMore.<|im_end|>"
    ]


def test_fitted_model_ignores_non_role_prefixes_in_responses(frame, prose):
    def make_turns(conv_id):
        yield conv_id, 0, f"User: {prose(5)}?", "user"
        yield conv_id, 1, f"AI: {prose(30)}.\nNote: {prose(5)}.\nHint: {prose(8)}.", "assistant"

    train = [turn for conv_id in range(80) for turn in make_turns(conv_id)] + [
        (99, 0, None, None)
    ]
    model = fit_turn_model(frame(train, f"{SCHEMA}, role string"))
    held_out = frame(
        [turn[:3] for conv_id in range(20) for turn in make_turns(conv_id)], SCHEMA
    )
    assert (
        rows(format_chats(held_out, model).select("roles"))
        == [(["user", "assistant"],)] * 20
    )


def test_chunked_decoding_preserves_long_conversation(frame, prose, monkeypatch):
    monkeypatch.setattr(chat, "POSITIONS_PER_PART", 4)
    turns = [
        (("user", "assistant")[n % 2], "\n".join(prose(3) for _ in range(3)))
        for n in range(9)
    ]
    speakers = {"user": "Kim", "assistant": "Desk"}
    lines = "\n".join(f"{speakers[role]}: {content}" for role, content in turns).split(
        "\n"
    )
    records = [(1, *line) for line in enumerate(lines)] + [(2, 0, "User: short")]
    parts = rows(
        format_chats(frame(records, SCHEMA), PRIOR).select("conv_id", "part", "text")
    )
    assert len(parts) == 8
    assert "".join(text for *_, text in parts) == format_chatml(
        *turns, ("user", "short")
    )


def test_handles_empty_input(frame):
    empty_df = frame([], f"{SCHEMA}, role string")
    model = fit_turn_model(empty_df)
    assert np.array_equal(model.transitions, PRIOR.transitions)
    assert rows(format_chats(empty_df, model)) == []
