"""Tests for the chat template compiler and conversation formatting. All turns are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from batchbook.llm.chat import (
    TAGS,
    format_conversations,
    parse_tagged_text,
    build_tagged_template,
)
from batchbook.llm.template_compiler import ChatTemplate, unescape
from batchbook.llm.template_syntax import (
    Constant,
    Loop,
    Output,
    TemplateError,
    Variable,
)
from tests.llm.corpus import table
from tests.support import collect_records

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*TAGS, *"\\<>/;\n😀", "3c", "</tu", "rn>"])
).map("".join)


def wrap_in_message_loop(body: str) -> str:
    return f"{{% for m in messages %}}{body}{{% endfor %}}"


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ("{{ loop.index }}/{{ loop.length }} ", "1/2 2/2 "),
        (
            "{{ m['role'] | capitalize + ': ' + m.content | trim }}\n",
            "User: Hi\nBot: Yo\n",
        ),
        (
            "{{ 'even' if loop.index0 % 2 == 0 else 'odd' }}{{ ',' if not loop.last }}",
            "even,odd",
        ),
        (
            "{% if m.role == 'x' %}A{% elif 'H' in m.text %}B{% else %}C{% endif %}",
            "BC",
        ),
        ("  {{- loop.index + 1 - (2 - 1) -}}  {# a {{ note }} #}", "12"),
        ("{{ '}}' ~ (loop.first or loop.last and false) }}", "}}True}}False"),
    ],
)
def test_renders_supported_syntax(body, expected):
    assert (
        ChatTemplate(wrap_in_message_loop(body)).render(
            [("user", " Hi "), ("bot", "Yo")]
        )[0]
        == expected
    )


def test_compiler_folds_constants():
    source = (
        "{{ bos | upper }}{% if 1 + 1 == 2 and not prompt %}!{% else %}?{% endif %}"
    )
    template = ChatTemplate(
        source + wrap_in_message_loop("[{{ bos ~ m.text }}"), bos="<s>", prompt=False
    )
    assert template.statements == (
        Output(Constant("<S>!")),
        Loop("m", (Output(Constant("[<s>")), Output(Variable("m.text")))),
    )


@pytest.mark.parametrize(
    "source",
    [
        wrap_in_message_loop("{{ m.__class__ }}"),
        wrap_in_message_loop("{{ m.text.upper() }}"),
        wrap_in_message_loop("{{ open }}"),
        wrap_in_message_loop("{{ m.text | eval }}"),
        wrap_in_message_loop("{{ 'a' * 99 }}"),
        wrap_in_message_loop("{{ '%99s' % 'a' }}"),
        wrap_in_message_loop("{{ m.text"),
        wrap_in_message_loop("{% if loop.first %}"),
        wrap_in_message_loop(wrap_in_message_loop("")),
        "{{ m.text }}" + wrap_in_message_loop(""),
        "no loop",
    ],
)
def test_rejects_unsafe_or_invalid_templates(source):
    with pytest.raises(TemplateError):
        ChatTemplate(source)


def test_filters_and_concatenation_cannot_inject_control_strings():
    template = ChatTemplate(
        wrap_in_message_loop("{{ m.role }}{{ m.text | lower }}"), ["<end>"]
    )
    assert "<end>" not in template.render([("<en", "D> <END>")])[0]


@given(st.lists(st.tuples(st.just("assistant") | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT)))
def test_round_trip_and_loss_mask(messages):
    text, spans = build_tagged_template().render(messages)
    assert parse_tagged_text(text) == messages
    assistant_texts = [
        content for role, content in messages if role == "assistant" and content
    ]
    assert [unescape(text[start:end]) for start, end in spans] == assistant_texts


def test_handles_edge_case_rows(spark):
    long_text = "😀<turn>" * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "a"),
    ]
    rows += [
        (1, 0, None, None),
        *[(None, 0, "user", "")] * 2,
        (2, 0, "assistant", long_text),
    ]
    turns = table(spark, rows, TURNS_SCHEMA).withColumns(
        {"part": lit(9), "messages": lit("x")}
    )
    actual = {
        row["conv_id"]: row
        for row in collect_records(format_conversations(turns, build_tagged_template()))
    }
    assert {
        conv_id: parse_tagged_text(row["text"]) for conv_id, row in actual.items()
    } == {
        1: [("", ""), ("assistant", "a"), ("assistant", "b"), ("user", "last")],
        None: [("user", ""), ("user", "")],
        2: [("assistant", long_text)],
    }
    assert actual[1]["loss_spans"] == [
        {"start": 41, "end": 42},
        {"start": 71, "end": 72},
    ]
    assert (
        format_conversations(
            table(spark, [], TURNS_SCHEMA), build_tagged_template()
        ).collect()
        == []
    )


def test_long_conversation_parts_concatenate_to_full_text(spark, as_if_large):
    messages = [(["user", "assistant"][turn % 2], f"text {turn}") for turn in range(95)]
    rows = [(1, turn, *message) for turn, message in enumerate(messages)] + [
        (2, 0, "user", "hi")
    ]
    template = ChatTemplate(
        "<s>" + wrap_in_message_loop("{{ loop.index }} {{ m.text }};") + "</s>"
    )
    parts = format_conversations(
        table(spark, rows, TURNS_SCHEMA), template, turns_per_part=10
    )
    *long_parts, short_part = collect_records(parts.orderBy("conv_id", "part"))
    assert [(row["part"], row["n_parts"]) for row in long_parts] == [
        (part, 10) for part in range(10)
    ]
    assert "".join(row["text"] for row in long_parts) == template.render(messages)[0]
    assert short_part["text"] == "<s>1 hi;</s>"
