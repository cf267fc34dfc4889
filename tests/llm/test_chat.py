"""All conversations in this module are synthetic test data."""

import hashlib
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from regulars.errors import DataCheckError
from regulars.llm import jobs
from regulars.llm.chat_format import ChatTemplate, audit_chats, format_chats
from regulars.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    TurnSpec,
    normalise_turns,
    summarise_layouts,
)
from regulars.sources.local import local_frame
from regulars.sources.outputs import Output
from tests.llm.samples import EDGE_CASE_TEXTS, sorted_rows, with_clashing_columns

RECORDS_SCHEMA = "conv_id bigint, turn bigint, record string"
TURNS_SCHEMA = "conv_id bigint, turn bigint, step int, role string, text string"
EXCHANGE = [("user", "hi"), ("assistant", "ho")]
FRAGMENTS = [
    "</s>",
    "[INST]",
    "[/INST]",
    "[SAYS]",
    "[ROLE]",
    "[",
    "<",
    "\\",
    "INST]",
    "/s>",
    "é",
    "\n",
]
edge_case_texts = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def convert_records(spark, records, layouts=LAYOUTS):
    rows = [(n, 0, json.dumps(record)) for n, record in enumerate(records)]
    turns = normalise_turns(
        with_clashing_columns(local_frame(spark, rows, RECORDS_SCHEMA)), layouts
    )
    ordered = turns.orderBy("conv_id", "step").collect()
    return [[row for row in ordered if row.conv_id == n] for n in range(len(records))]


def compute_digests(conv_id, turns):
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    transcript_digest, loss_digest = (
        hashlib.sha256(x.encode()).hexdigest() for x in (transcript, loss_text)
    )
    return conv_id, len(turns), transcript_digest, len(loss_text), loss_digest


def test_all_layouts_normalise_to_same_turns(spark):
    records = [
        {"prompt": "hi", "completion": "ho"},
        {"response": "ho", "prompt": "hi", "meta": {"tags": [{"name": "x"}]}},
        {"question": "hi", "answer": "ho", "system": ""},
        {"instruction": "hi", "input": None, "output": "ho"},
        {"instruction": "hi", "response": "ho"},
        {"messages": [{"role": role, "content": text} for role, text in EXCHANGE]},
        {
            "messages": [
                {"role": role, "content": [{"text": text}]} for role, text in EXCHANGE
            ]
        },
        {
            "conversations": [
                {"from": "human", "value": "hi"},
                {"from": "gpt", "value": "ho"},
            ]
        },
    ]
    results = convert_records(spark, records)
    assert all([(row.role, row.text) for row in turns] == EXCHANGE for turns in results)
    assert len({turns[0].fingerprint for turns in results}) == len(records)


def test_fingerprints_depend_only_on_paths_and_select_most_specific_layout(spark):
    nested_layout = Layout(
        "graded",
        (
            TurnSpec(("prompt",), "user"),
            TurnSpec(("say.text",), role_at="by", each="log.all[]"),
        ),
    )
    first, second, third = convert_records(
        spark,
        [
            {"system": "be brief", "instruction": "add", "input": "1 2", "output": 3},
            {"output": "\ud800", "input": "", "instruction": "x", "system": None},
            {
                "prompt": "hi",
                "response": "",
                "log": {"all": [{"by": "critic", "say": {"text": "no"}}]},
            },
        ],
        (*LAYOUTS, nested_layout),
    )
    assert first[0].fingerprint == second[0].fingerprint
    assert [row.text for row in first + second] == [
        "be brief",
        "add\n\n1 2",
        "3",
        "x",
        "?",
    ]
    assert [(row.layout, row.role) for row in third] == [
        ("graded", "user"),
        ("graded", "critic"),
    ]


def test_invalid_records_are_retained_with_null_layout(spark):
    invalid_records = [None, "", "{broken", "[1]", '{"foo": 1}', "[" * 100_000]
    turns = normalise_turns(
        local_frame(
            spark, [(1, None, record) for record in invalid_records], RECORDS_SCHEMA
        )
    )
    assert sorted_rows(turns.select("layout", "text")) == sorted_rows(
        (None, record or "") for record in invalid_records
    )
    assert sorted(row.records for row in summarise_layouts(turns).collect()) == [1, 5]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | edge_case_texts,
            edge_case_texts,
        )
    )
)
def test_render_and_parse_round_trip(turns):
    template = ChatTemplate()
    formatted = "".join(segment for turn in turns for segment in template.render(*turn))
    assert list(template.parse(formatted)) == turns


def test_only_control_strings_are_escaped():
    assert ChatTemplate().escape(r"a[0] \n </s> <\/s>") == r"a[0] \n <\/s> <\\/s>"
    with pytest.raises(ValueError):
        ChatTemplate({"user": ("<u>", "<u>end")})


def test_loss_mask_covers_only_assistant_text(spark):
    turns = local_frame(
        spark, [(1, n, 0, *turn) for n, turn in enumerate(EXCHANGE)], TURNS_SCHEMA
    )
    (row,) = format_chats(turns).collect()
    assert row.formatted == "[INST]hi[/INST][ANSWER]ho</s>"
    assert [row.formatted[start:stop] for start, stop in row.loss_spans] == ["ho"]


def test_edge_case_and_long_conversations_round_trip(spark):
    roles = ["user", "assistant", None, "tool"]
    chats = {
        1: [(n, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)],
        2: [
            (0, "assistant", "b"),
            (0, "user", "a"),
            (0, "user", "a"),
            (None, "assistant", "</s>"),
        ],
        3: [(n, roles[n % 4], f"[INST] {n}") for n in range(-200, 800)],
        None: [(5, None, None)],
    }
    rows = [
        (conv_id, turn, 0, *message)
        for conv_id, chat in chats.items()
        for turn, *message in reversed(chat)
    ]
    formatted = format_chats(
        with_clashing_columns(local_frame(spark, rows, TURNS_SCHEMA)), part_chars=500
    )
    assert formatted.filter("conv_id = 3").select("stretch").distinct().count() > 10
    audit = audit_chats(formatted).collect()
    expected = [
        compute_digests(conv_id, [message for _, *message in chat])
        for conv_id, chat in chats.items()
    ]
    assert sorted_rows(row[:5] for row in audit) == sorted_rows(expected)
    total_chars = sum(len(row.formatted) for row in formatted.collect())
    assert sum(row.formatted_chars for row in audit) == total_chars


def test_unmatched_records_are_quarantined_and_block_publishing(spark, tmp_path):
    unmatched = [
        (1, 1, '{"says": "ho"}'),
        (2, 0, '{"says": "hi"}'),
        (None, 0, "{broken"),
    ]
    records = local_frame(
        spark, [(1, 0, '{"role": "user", "text": "hi"}'), *unmatched], RECORDS_SCHEMA
    )
    with pytest.raises(DataCheckError, match="3 chat records"):
        jobs.publish_chats(records, str(tmp_path))
    quarantined_df = Output(spark, f"{tmp_path}/unmatched_chats").load_table()
    assert sorted_rows(
        quarantined_df.select("conv_id", "turn", "record")
    ) == sorted_rows(unmatched)
    summary_df = Output(spark, f"{tmp_path}/unmatched_chat_census").load_table()
    assert sorted_rows(summary_df.select("records", "example_conv_id")) == [
        (1, None),
        (2, 1),
    ]
    assert Output(spark, f"{tmp_path}/formatted_chats").latest() is None


def test_publishing_writes_and_audits_turns_table(spark, corpus_dir, tmp_path):
    turns = jobs.read(spark, corpus_dir, "conversations")
    chats = {}
    for row in turns.orderBy("turn").collect():
        chats.setdefault(row.conv_id, []).append((row.role, row.text))
    audit = jobs.formatted_chats(spark, corpus_dir, str(tmp_path)).drop(
        "formatted_chars"
    )
    assert sorted_rows(audit) == sorted_rows(
        compute_digests(*chat) for chat in chats.items()
    )
    assert (
        jobs.publish_chats(
            local_frame(spark, [], RECORDS_SCHEMA), str(tmp_path)
        ).count()
        == 0
    )
