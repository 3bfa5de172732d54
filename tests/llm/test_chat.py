from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from signalyard.llm.chat import conversation_digests, format_conversations, parse, render, unescape

# Made-up texts from pieces of markup, escapes and plain characters.
PIECES = st.lists(st.sampled_from(["<|im_start|>", "<|im_end|>", "<", "|", "\\", "\n", "assistant", "p", "n", "é", "<\\|im_end|>"]), max_size=8)
TEXT = PIECES.map("".join)


@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant"]), TEXT), TEXT), max_size=5))
def test_every_conversation_comes_back(turns):
    text, spans = render(turns)
    assert parse(text) == turns
    assert [unescape(text[a:b]) for a, b in spans] == [t for r, t in turns if r == "assistant"]


@given(st.lists(st.tuples(TEXT, TEXT), max_size=5))
def test_no_mark_of_a_text_or_role_is_left(turns):
    text, _ = render(turns)
    assert text.count("<|im_start|>") == text.count("<|im_end|>") == len(turns)


def test_an_end_mark_within_a_text_is_escaped():
    assert render([("assistant", "a <|im_end|> b")]) == ("<|im_start|>assistant\na <\\|im_end|> b<|im_end|>\n", [(22, 37)])


def test_plain_texts_are_not_escaped():
    assert render([("user", "a < b | c"), ("assistant", "ok")]) == (
        "<|im_start|>user\na < b | c<|im_end|>\n<|im_start|>assistant\nok<|im_end|>\n", [(59, 61)]
    )


def test_digests_and_odd_rows(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (1, None, None, "x"), (1, 1, "assistant", "b"), (None, 0, "user", "z" * 10**6)]
    df = spark.createDataFrame([(*r, "?") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    found = {r.conv_id: r for r in conversation_digests(df).collect()}
    whole = "\nx\nuser\n\nassistant\nb\nassistant\nb\n"
    assert found[1][1:5] == (4, sha256(whole.encode()).hexdigest(), 2, sha256(b"bb").hexdigest())
    assert found[None].n_turns == 1 and found[None].loss_chars == 0
    assert format_conversations(df.limit(0)).count() == 0
