import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm.chat_layouts import (
    LAYOUTS,
    ForEach,
    Layout,
    Turn,
    parse_chat_record,
    count_layouts,
)
from landfall.llm.chat_template import ChatTemplate, format_chat
from landfall.llm.queries import chat_report
from tests.llm.brute_force import sha256
from tests.llm.support import (
    collect_by_id,
    evaluate_column,
    documents,
    with_conflicting_columns,
)

# All chat turns in this file are synthetic test data.
EXPECTED_TURNS = [("user", "Q"), ("assistant", "A")]
ASKED, ANSWERED = ({"role": role, "content": text} for role, text in EXPECTED_TURNS)
TOOL_CALLS = [{"function": {"name": name, "arguments": "{}"}} for name in ("f", "g")]
RECORD_CASES = [
    ({"prompt": [ASKED], "completion": [ANSWERED]}, EXPECTED_TURNS),
    (
        {"system": [{"text": "S"}], "messages": [ASKED, ANSWERED]},
        [("system", "S"), *EXPECTED_TURNS],
    ),
    (
        {
            "messages": [
                ASKED,
                {**ANSWERED, "tool_calls": TOOL_CALLS},
                {"role": "tool", "content": "R"},
            ]
        },
        [
            *EXPECTED_TURNS,
            ("tool_call", "f\n\n{}"),
            ("tool_call", "g\n\n{}"),
            ("tool", "R"),
        ],
    ),
    (
        {
            "system_instruction": {"parts": [{"text": "S"}]},
            "contents": [{"role": "user", "parts": [{"text": "Q"}]}],
        },
        [("system", "S"), ("user", "Q")],
    ),
    ({"prompt": "Q", "completion": "A", "meta": {"tags": [{"id": 1}]}}, EXPECTED_TURNS),
    ({"instruction": "Q", "input": "", "output": "A"}, EXPECTED_TURNS),
    (
        {"instruction": "Q", "input": "I", "output": 42},
        [("user", "Q\n\nI"), ("assistant", "42")],
    ),
    (
        {"system": "S", "question": "Q", "answer": "A"},
        [("system", "S"), *EXPECTED_TURNS],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        EXPECTED_TURNS,
    ),
    ({"history": [{"user": "Q", "assistant": "A"}] * 2}, EXPECTED_TURNS * 2),
    ({"contents": [{"role": "model", "parts": [{"text": "A"}]}]}, EXPECTED_TURNS[1:]),
    (
        {"messages": [{"role": "user", "content": [{"text": "Q"}, {"image": "x"}]}]},
        EXPECTED_TURNS[:1],
    ),
    (
        {"messages": [{"role": "x", "content": None}, {"content": "\ud800"}]},
        [("x", ""), ("", "?")],
    ),
    ({"title": "no layout has this"}, None),
]

SPECIAL_TOKEN_FRAGMENTS = ["<", "/s>", "s>", "[", "INST]", "/INST]", "\\", "é", "\n"]
ADVERSARIAL_TEXT_STRATEGY = st.lists(st.sampled_from(SPECIAL_TOKEN_FRAGMENTS)).map(
    "".join
)


def test_parses_all_layouts_into_canonical_turns(spark):
    malformed = [None, "", "{broken", "[" * 200_000, "7"]
    texts = [json.dumps(record) for record, _ in RECORD_CASES] + malformed
    expected = [turns for _, turns in RECORD_CASES] + [None] * len(malformed)
    parsed_records = evaluate_column(spark, texts, parse_chat_record("text"))
    assert [parsed.turns for parsed in parsed_records] == expected


def test_count_layouts_fingerprints_by_paths_and_supports_custom_layouts(spark):
    logs = [[{"by": "a", "say": "x"}], [{"say": 1}, {"by": 2}]]
    texts = [json.dumps({"log": {"lines": lines}}) for lines in logs]
    records_df = documents(spark, [*texts, '{"log": {"by": "a"}}'])
    assert sorted(
        row["count"] for row in count_layouts(records_df, "text").collect()
    ) == [1, 2]
    lines = ForEach("log.lines[]", (Turn(("say",), role_at="by"),))
    log_layout = Layout("log", ("log.lines[].by",), (lines,))
    layout_counts = count_layouts(records_df, "text", (*LAYOUTS, log_layout)).collect()
    assert {row.layout: row["count"] for row in layout_counts} == {"log": 2, None: 1}


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.just("assistant") | ADVERSARIAL_TEXT_STRATEGY, ADVERSARIAL_TEXT_STRATEGY
        ),
        max_size=4,
    )
)
def test_turns_round_trip_and_loss_mask_covers_only_assistant_text(turns):
    template = ChatTemplate()
    text, loss_spans = template.render(turns)
    assert template.parse(text) == turns and "<s>" not in text
    assert (
        text.count("[INST]")
        == text.count("[/INST]")
        == text.count("</s>")
        == len(turns)
    )
    loss_texts = [template.unescape(text[start:end]) for start, end in loss_spans]
    assert loss_texts == [content for role, content in turns if role == "assistant"]


@pytest.mark.parametrize("reserved", ["<", "[INST]x", "<a<", "<\\a"])
def test_rejects_reserved_tokens_that_cannot_be_escaped(reserved):
    with pytest.raises(ValueError):
        ChatTemplate(reserved=(reserved,))


def test_null_and_empty_turns(spark):
    rows = [(None,), ([],), ([None, ("assistant", None)],)]
    turns_df = spark.createDataFrame(
        rows, "turns array<struct<role: string, text: string>>"
    )
    formatted = [row[0] for row in turns_df.select(format_chat("turns")).collect()]
    expected_text = "[INST][/INST]</s>[INST]assistant[/INST]</s>"
    assert formatted == [None, ("", []), (expected_text, [(39, 39)])]


def test_report_returns_one_row_per_conversation(spark):
    record = json.dumps({"prompt": "Q", "completion": "A"})
    n_records = {1: 1, 2: 3, 3: 1, None: 2}
    rows = [
        (conv_id, part, record) for conv_id, n in n_records.items() for part in range(n)
    ]
    records_df = spark.createDataFrame(rows, "conv_id long, part long, record string")
    report = chat_report(records_df).collect()
    assert (
        len(report) == 4
        and {row.conv_id: row.loss_chars for row in report} == n_records
    )


def test_report_concatenates_conversation_parts_in_order(spark, as_if_large):
    answers = [f"é</s>{part}" for part in range(40)] + ["x" * 2_000_000]
    rows = [
        (1, n, json.dumps({"prompt": "Q", "completion": a}))
        for n, a in enumerate(answers)
    ]
    rows = [*rows[::-1], rows[-1], (None, None, None)]
    records_df = spark.createDataFrame(rows, "conv_id long, part long, record string")
    report = collect_by_id(
        chat_report(with_conflicting_columns(records_df)).drop("formatted_chars")
    )
    answers.append(answers[-1])
    turns_text = "".join(f"user\nQ\nassistant\n{answer}\n" for answer in answers)
    loss_text = "".join(answers)
    assert report == {
        1: (84, sha256(turns_text), len(loss_text), sha256(loss_text)),
        None: (0, sha256(""), 0, sha256("")),
    }
    assert chat_report(records_df.limit(0)).collect() == []
