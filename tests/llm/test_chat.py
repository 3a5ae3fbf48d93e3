"""Tests for chat normalization and formatting. All turns in this file are synthetic."""

import hashlib
import json
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, size

from loadbay.llm.chat_format import (
    ChatTemplate,
    describe_formatted,
    format_conversations,
    parse_turns,
)
from loadbay.llm.chat_layouts import (
    ForEach,
    Layout,
    Turn,
    normalize_turns,
    fingerprint,
    build_layout_report,
    table_to_records,
)
from loadbay.llm.chat_pieces import format_records
from loadbay.llm.digests import compute_concat_digests
from loadbay.llm.tables import read_table
from tests.build import frame
from tests.llm.corpus import row_multiset, sample_rows, very_long_text

DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]

RECORD_CASES = [
    ({"role": "user", "text": None}, "single_turn", [("user", "")]),
    ({"content": 5, "role": None}, "single_turn", [("", "5")]),
    (
        {"messages": [{"role": role, "content": text} for role, text in EXCHANGE]},
        "messages",
        EXCHANGE,
    ),
    (
        {
            "id": 1,
            "messages": [
                {"content": text, "role": role, "meta": {"a": [1]}}
                for role, text in EXCHANGE
            ],
        },
        "messages",
        EXCHANGE,
    ),
    (
        {
            "system": "Be brief",
            "messages": [
                {
                    "role": "user",
                    "content": [{"text": "A"}, {"image": "x"}, {"text": "B"}],
                },
                {"role": "tool"},
            ],
        },
        "messages",
        [("system", "Be brief"), ("user", "A\n\nB"), ("tool", "")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        "speakers",
        EXCHANGE,
    ),
    (
        {"contents": [{"role": "model", "parts": [{"text": "Hello"}]}]},
        "parts",
        EXCHANGE[1:],
    ),
    (
        {"prompt": "Hi", "completion": "Hello", "system": None, "history": []},
        "prompt",
        EXCHANGE,
    ),
    (
        {"history": [{"prompt": "Hi", "response": "Hello"}], "prompt": ""},
        "prompt",
        [*EXCHANGE, ("user", "")],
    ),
    ({"instruction": "Hi", "input": "", "output": "Hello"}, "instruction", EXCHANGE),
    (
        {"instruction": "A", "context": "B", "response": "C"},
        "instruction",
        [("user", "A\n\nB"), ("assistant", "C")],
    ),
    ({"question": "Hi", "answer": {"text": "Hello"}}, None, None),
    ({"prompt": "Hi", "instruction": "Hi"}, None, None),
    ({"messages": [{"speaker": "user", "content": "Hi"}]}, None, None),
    ([{"role": "user", "text": "Hi"}], None, None),
    ({}, None, None),
]


def records(spark, json_records):
    return frame(
        spark,
        [(conv_id, 0, text) for conv_id, text in enumerate(json_records)],
        "conv_id long, position long, record string",
    )


def formatted(turns_df, *args, **kwargs):
    return format_conversations(
        normalize_turns(table_to_records(turns_df, "turn")), *args, **kwargs
    )


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        messages = [turn[2:] for turn in sorted(turns)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        yield conv_id, len(messages), digests[0], len(loss_text), digests[1]


def test_detects_layout_from_json_paths_and_normalizes_turns(spark):
    json_records = [json.dumps(record) for record, *_ in RECORD_CASES] + [
        None,
        '{"prompt": "cut off',
    ]
    actual = normalize_turns(records(spark, json_records)).orderBy("conv_id").collect()
    assert [(row.layout, row.turns) for row in actual] == [
        case[1:] for case in RECORD_CASES
    ] + [(None, None)] * 2
    assert (
        actual[2].fingerprint
        == actual[3].fingerprint
        == fingerprint(["messages[].role", "messages[].content"])
    )


def test_reports_unknown_layout_and_accepts_custom_layout(spark):
    record = json.dumps(
        {"thread": {"posts": [{"ask": "Hi", "reply": {"body": "Hello"}}]}, "votes": 3}
    )
    records_df = records(spark, [record, record])
    (row,) = build_layout_report(records_df).collect()
    assert (row.layout, row.records, row.example_conv_id) == (None, 2, 0)
    assert row.paths == ["thread.posts[].ask", "thread.posts[].reply.body", "votes"]
    forum_layout = Layout(
        "forum",
        (
            ForEach(
                "thread.posts",
                (Turn(("ask",), "user"), Turn(("reply.body",), "assistant")),
            ),
        ),
    )
    assert [
        row.turns for row in normalize_turns(records_df, [forum_layout]).collect()
    ] == [EXCHANGE] * 2
    with pytest.raises(Exception, match="has no known layout"):
        format_conversations(normalize_turns(records_df)).collect()


def test_turns_are_delimited_and_loss_mask_covers_assistant_text(spark):
    messages = [
        ("system", "é"),
        ("user", "a </s> \\"),
        ("assistant", "[INST]🙂"),
        ("[TEXT]", "x"),
        ("assistant", ""),
    ]
    record = json.dumps(
        {"messages": [{"role": role, "content": text} for role, text in messages]}
    )
    result_df = format_conversations(normalize_turns(records(spark, [record])))
    (row,) = result_df.withColumn("turns", parse_turns(col("formatted"))).collect()
    assert (
        row.formatted
        == r"<<SYS>>é<</SYS>>[INST]a <\/s> \\[/INST]<s>[\INST]🙂</s>[ROLE][\TEXT][TEXT]x[/ROLE]<s></s>"
    )
    assert [
        row.formatted.encode()[start:end].decode() for start, end in row.loss_spans
    ] == [r"[\INST]🙂", ""]
    assert row.turns == messages


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate(
            {r: (f"<|{r}|>", "<|end|>") for r in ("user", "assistant")},
            reserved=("$eot",),
        ),
    ],
    ids=["default", "shared closer"],
)
def test_escaping_prevents_control_token_injection(spark, template):
    rng = random.Random(0)
    fragments = [
        part for c in template.controls for part in (c, c[:1], c[1:], c[:-1], c[-1:])
    ] + ["\\", "\n", "é", "$1"]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    rows = [
        (
            n // 4,
            n % 4,
            rng.choice(["user", "assistant", "system", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for n in range(1200)
    ]
    result_df = formatted(frame(spark, rows, TURN_SCHEMA), template)
    assert row_multiset(
        describe_formatted(result_df, template), *DIGEST_COLUMNS
    ) == Counter(reference_digests(rows))
    closing_token_pattern = "|".join(map(re.escape, template.closers))
    assert {
        len(re.findall(closing_token_pattern, text))
        for (text,) in row_multiset(result_df, "formatted")
    } == {4}


def test_handles_nulls_ties_duplicates_long_texts_and_column_name_collisions(spark):
    rows = [
        (1, 1, "assistant", very_long_text() * 8),
        (1, 0, "user", None),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "assistant", "c"),
        (2, None, "user", "last"),
        (3, -5, None, '\x00 "quoted" \u2028'),
        *[(4, 0, "assistant", "again")] * 2,
        (None, None, None, None),
        (None, 7, "assistant", ""),
    ]
    conflicting_columns = {
        name: lit("mine")
        for name in ("record", "position", "layout", "turns", "formatted", "piece")
    }
    result_df = describe_formatted(
        formatted(frame(spark, rows, TURN_SCHEMA).withColumns(conflicting_columns))
    )
    assert row_multiset(result_df, *DIGEST_COLUMNS) == Counter(reference_digests(rows))


def test_skewed_conversation_is_formatted_in_chunks(spark):
    skewed_df = spark.range(3000).selectExpr(
        "1 AS conv_id", "id AS turn", "'assistant' AS role", "concat('t', id) AS text"
    )
    chunks = formatted(skewed_df, positions_per_piece=500).orderBy("piece").collect()
    assert [len(chunk.loss_spans) for chunk in chunks] == [500] * 6
    assert (
        "".join(chunk.formatted for chunk in chunks)
        == formatted(skewed_df).first().formatted
    )


def test_long_conversations_are_chunked_evenly_regardless_of_position_values(spark):
    # After escaping, the first value would sort before the second.
    tied_texts = ["<s>", "<a", "\\", None, "é"]
    rows = [
        (1, n % 3 - 1 or None, ("user", "assistant")[n % 2], tied_texts[n % 5])
        for n in range(200)
    ]
    rows += [(None, 0, "assistant", "again")] * 90 + [
        (2, n * 10**12, "assistant", str(n)) for n in range(21)
    ]
    rows += [(3, 0, "assistant", text) for text in tied_texts] + [(4, None, None, None)]
    records_df = table_to_records(frame(spark, rows, TURN_SCHEMA), "turn").withColumns(
        {"key": lit(1), "count": lit(1)}
    )
    chats = format_records(records_df, piece_records=20)
    chunks = chats.pieces.select(
        "conv_id", size(parse_turns(col("formatted"))).alias("turns")
    ).collect()
    assert max(chunk.turns for chunk in chunks) == 20
    assert Counter(chunk.conv_id for chunk in chunks) == {
        None: 5,
        1: 11,
        2: 2,
        3: 1,
        4: 1,
    }
    summary_df = chats.describe()
    assert not re.search(
        "InArrow|Pandas|EvalPython",
        summary_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert row_multiset(summary_df, *DIGEST_COLUMNS) == Counter(reference_digests(rows))


@pytest.mark.parametrize("joined_bytes", [0, 1000], ids=["streamed", "joined"])
def test_digests_cover_concatenated_chunks(spark, joined_bytes):
    rows = [
        (1, 2, "c"),
        (None, 0, "é"),
        (1, 0, "ab"),
        (1, 1, None),
        (2, 0, None),
        (None, 5, "🙂"),
    ]
    chunks_df = frame(spark, rows, "id long, piece long, text string")
    digests_df = compute_concat_digests(
        chunks_df, "id", "piece", {"digest": "text"}, joined_bytes
    )
    expected_texts = {1: "abc", 2: "", None: "é🙂"}
    assert dict(digests_df.collect()) == {
        key: hashlib.sha256(text.encode()).hexdigest()
        for key, text in expected_texts.items()
    }


def test_empty_table(spark):
    assert describe_formatted(formatted(frame(spark, [], TURN_SCHEMA))).count() == 0
    assert format_records(records(spark, [])).describe().count() == 0


def test_sample_round_trips_with_one_shuffle_and_no_python_udfs(spark, sample_dir):
    result_df = describe_formatted(
        formatted(read_table(spark, sample_dir, "conversations"))
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and not re.search("Arrow|Pandas|BatchEval", plan)
    rows = sample_rows(sample_dir, "conversations", ("conv_id", "turn", "role", "text"))
    assert row_multiset(result_df, *DIGEST_COLUMNS) == Counter(reference_digests(rows))
