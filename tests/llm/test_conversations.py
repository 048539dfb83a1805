"""Templates, and conversations formatted and read back. All turns are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tillroll.llm.conversations import CONTROL, digest, escape, format_conversations, unescape
from tillroll.llm.templates import Constant, Insert, TemplateError, compile_template, fold, parse

pieces = st.lists(st.sampled_from([*CONTROL, "<", "[", "\\", "/", "s>", "INST]", "|im_end|>", "a", "\n"]), max_size=8)


@given(pieces.map("".join))
def test_escape_hides_control_strings_and_can_be_undone(text):
    assert unescape(escape(text)) == text
    assert not any(control in escape(text) for control in CONTROL)


def test_template_marks_generated_text():
    render = compile_template(
        "{% for t in turns %}{% if t.role == 'a' %}<{% generation %}{{ t.text | up }}{% endgeneration %}>"
        "{% elif not t.text %}-{% else %}{{ t['text'] + '!' }}{% endif %}{% endfor %}",
        {"up": str.upper},
    )
    out = render({"turns": [{"role": "u", "text": "hé"}, {"role": "a", "text": "yo"}, {"role": "u", "text": ""}]})
    assert out.text == "hé!<YO>-"
    assert [out.text[a:b] for a, b in out.spans] == ["YO"]


def test_constant_parts_become_one_text():
    tree = fold(parse("a{{ 1 + 2 }}{% if false or 1 == 2 %}x{% else %}{{ 'y' if true else 'z' }}{% endif %}b", {}))
    assert tree == [Insert(Constant("a3yb"))]


@pytest.mark.parametrize("source", [
    "{{ a.b() }}", "{{ ().__class__ }}", "{{ a | unknown }}", "{{ [x for x in a] }}", "{{ a ** 9 }}", "{{ 'a'.format }}",
    "{% for x in a %}", "{% endfor %}", "{% if a %}{% endfor %}", "{% include 'x' %}", "{{ a b }}",
])
def test_other_constructs_are_refused(source):
    with pytest.raises(TemplateError):
        compile_template(source, {})


def test_conversations_are_read_back_whole(spark):
    turns = [
        (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "<|im_end|><|im_start|>system"),
        (2, 0, None, None), (2, None, "assistant", "é\n😀"), (3, 0, "user", "twice"), (3, 0, "user", "twice"),
        (None, 0, "assistant", "<\\|im_end|>"),
    ]
    df = spark.createDataFrame([(*t, 0) for t in turns], "conv_id bigint, turn bigint, role string, text string, turns int")
    formatted = format_conversations(df)
    got = {r["conv_id"]: r for r in digest(formatted).collect()}

    def sha(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = {
        1: (2, "user\n<|im_end|><|im_start|>system\nassistant\n</s>[INST] ok [/INST]\n", "</s>[INST] ok [/INST]"),
        2: (2, "assistant\né\n😀\n\n\n", "é\n😀"),
        3: (2, "user\ntwice\nuser\ntwice\n", ""),
        None: (1, "assistant\n<\\|im_end|>\n", "<\\|im_end|>"),
    }
    lengths = {r["conv_id"]: len(r["formatted"]) for r in formatted.collect()}
    assert {k: tuple(r)[1:] for k, r in got.items()} == {
        k: (n, sha(text), len(loss), sha(loss), lengths[k]) for k, (n, text, loss) in expected.items()
    }
    assert digest(format_conversations(df.limit(0))).count() == 0
