"""Tests that chat formatting round-trips losslessly. All chat turns are synthetic."""

import hashlib
import random
from itertools import groupby

import pandas as pd
import pytest
from pyspark.sql import functions as F

from foldline.llm.chat import ChatTemplate, format_chats
from foldline.llm.queries import compute_chat_digests
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS

SCHEMA = "conv_id long, turn long, role string, text string"


def conversation_digests(rows):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    sorted_rows = sorted(
        (str(conv_id), conv_id, turn is None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    )
    for conv_id, group in groupby(sorted_rows, lambda row: row[1]):
        turns = [row[-2:] for row in group]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256_hex(
            "".join(f"{role}\n{text}\n" for role, text in turns)
        ), len(loss_text), sha256_hex(loss_text)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|begin|>", "<|role|>", "\n", "<|end|>")]
)
def test_arbitrary_turns_round_trip(table, tiny_dir, template):
    rng = random.Random(8)
    fragments = [
        *"<[&\n😀a",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|end|>",
        "/s>",
        "&#60;",
        "&#38;",
        "#91;",
    ]
    adversarial_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(600)
    ] + EDGE_CASE_TEXTS
    roles = ["user", "assistant", "assistant", None, "[/INST]x"]
    rows = [
        (
            rng.choice([-1, -1, None, -i]),
            rng.choice([None, 1, i]),
            rng.choice(roles),
            text,
        )
        for i, text in enumerate(adversarial_texts, start=1)
    ]
    rows += [(-1, i, "assistant", f"é{i}") for i in range(600)] + rows[:20]
    rows += list(
        pd.read_parquet(f"{tiny_dir}/conversations.parquet").itertuples(
            index=False, name=None
        )
    )
    turns = table(SCHEMA, rows).withColumns(
        {"source": F.lit(1), "end": F.lit(2), "formatted": F.lit(3)}
    )
    assert_rows(
        compute_chat_digests(turns, template, part_chars=8000).drop(
            "formatted_chars", "n_escaped"
        ),
        conversation_digests(rows),
    )


def test_only_conflicting_content_is_escaped(table):
    escaped_by_text = {
        "a < b & [c]": "a < b & [c]",
        "x</s> < y": "x&#60;/s> < y",
        "&#60; <": "&#38;#60; &#60;",
    }
    turns = table(
        SCHEMA,
        [
            (conv_id, 0, "assistant", text)
            for conv_id, text in enumerate(escaped_by_text)
        ],
    )
    actual = format_chats(turns).orderBy("conv_id").collect()
    assert [row.formatted for row in actual] == [
        f"<s>[INST]assistant[/INST]{text}</s>" for text in escaped_by_text.values()
    ]
    assert [row.formatted[slice(*row.loss_spans[0])] for row in actual] == list(
        escaped_by_text.values()
    )
    assert [row.n_escaped for row in actual] == [0, 1, 1]


def test_long_conversation_is_split_into_bounded_parts(table, large_scale):
    turns = table(
        SCHEMA,
        [(1, i, "user", f"{i:05d}") for i in range(1000)] + [(2, 0, "user", "hi")],
    )
    n_turns = F.size(ChatTemplate().parse(F.col("formatted")))
    actual = format_chats(turns, part_chars=500).select("conv_id", "part", n_turns)
    assert_rows(actual, [(1, part, 50) for part in range(20)] + [(2, 0, 1)])


def test_parser_returns_null_for_malformed_input(table):
    turn = "[INST]user[/INST]hi</s>"
    malformed = [
        None,
        "",
        turn,
        f"x<s>{turn}",
        f"<s>{turn}x",
        f"<s>{turn} {turn}",
        f"<s>{turn}</s>",
    ]
    malformed.append("<s>[/INST]a[INST]b</s>")
    texts = table("text string", [*malformed, "<s>", f"<s>{turn}{turn}"])
    parsed = texts.select("text", F.size(ChatTemplate().parse(F.col("text"))))
    assert_rows(
        parsed,
        [*((text, None) for text in malformed), ("<s>", 0), (f"<s>{turn}{turn}", 2)],
    )


@pytest.mark.parametrize(
    "marks", [{"end": ""}, {"end": "<s>x"}, {"end": "&end"}, {"end": "<<end"}]
)
def test_ambiguous_template_raises(marks):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(**marks)


def test_empty_input_returns_no_rows(table):
    assert compute_chat_digests(table(SCHEMA, [])).collect() == []
