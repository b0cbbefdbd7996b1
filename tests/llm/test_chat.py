"""Tests for rendering a dialogue with each participant as the assistant. All dialogue turns are synthetic."""

from __future__ import annotations

import re
from collections import defaultdict

from citeweave.llm.chat import ChatTemplate, rotate_perspectives
from citeweave.llm.queries import chat_perspectives
from tests.llm.corpora import to_multiset, make_df, read_rows, with_conflicting_columns

SHORT_TEMPLATE = ChatTemplate("<s>", "</s>", "me", "sys", "@")


def extract_mask_span_texts(row):
    return [row.text[span.start : span.end] for span in row.mask_spans]


def test_rendering_matches_reference_implementation(spark, medium_catalog):
    dialogues, expected = defaultdict(list), []
    for conv_id, _, role, text in sorted(read_rows(medium_catalog, "conversations")):
        dialogues[conv_id].append((role, f"{text}<|im_end|>"))
    for conv_id, turns in dialogues.items():
        for speaker in {role for role, _ in turns} - {"system"} or {None}:
            headers = {speaker: "assistant", "system": "system"}
            text = "".join(
                f"<|im_start|>{headers.get(role, f'user name={role}')}\n{body}\n"
                for role, body in turns
            )
            expected.append(
                (
                    conv_id,
                    speaker,
                    text,
                    *(body for role, body in turns if role == speaker),
                )
            )
    rendered = chat_perspectives(spark, medium_catalog).collect()
    assert to_multiset(
        (row.conv_id, row.perspective, row.text, *extract_mask_span_texts(row))
        for row in rendered
    ) == to_multiset(expected)


def test_renders_one_example_per_speaker(spark):
    turns = [
        (7, 3, "cy", "ok"),
        (7, 0, "system", "chat"),
        (7, 1, "ana", "hé 😀"),
        (7, 2, "bo b", "hi"),
    ]
    df = make_df(spark, [*turns, (7, 4, "ana", "bye")], "conversations")
    rows = {
        row.perspective: row
        for row in rotate_perspectives(df, template=SHORT_TEMPLATE).collect()
    }
    assert (
        rows["ana"].text
        == "<s>sys\nchat</s>\n<s>me\nhé 😀</s>\n<s>@bo_b\nhi</s>\n<s>@cy\nok</s>\n<s>me\nbye</s>\n"
    )
    assert rows["ana"].turn_mask == [False, True, False, False, True]
    assert {name: extract_mask_span_texts(row) for name, row in rows.items()} == {
        "ana": ["hé 😀</s>", "bye</s>"],
        "bo b": ["hi</s>"],
        "cy": ["ok</s>"],
    }


def test_renders_edge_case_turns(spark):
    long_text = "word " * 200_000
    turns = [
        *[(None, 1, "b", "twice")] * 2,
        (None, 1, "a", None),
        (None, None, None, "</s><s>me"),
        (1, 0, "system", long_text),
    ]
    df = with_conflicting_columns(
        make_df(spark, turns, "conversations"),
        "place",
        "message",
        "piece",
        "perspective",
    )
    rendered = rotate_perspectives(df, template=SHORT_TEMPLATE).collect()
    assert to_multiset(
        (row.conv_id, row.perspective, row.text, *extract_mask_span_texts(row))
        for row in rendered
    ) == to_multiset(
        [
            (
                None,
                "a",
                "<s>@unknown\n< /s>< s>me</s>\n<s>me\n</s>\n<s>@b\ntwice</s>\n",
                "</s>",
            ),
            (
                None,
                "b",
                "<s>@unknown\n< /s>< s>me</s>\n<s>@a\n</s>\n<s>me\ntwice</s>\n",
                "twice</s>",
            ),
            (1, None, f"<s>sys\n{long_text}</s>\n"),
        ]
    )
    assert rotate_perspectives(make_df(spark, [], "conversations")).count() == 0


def test_large_dialogue_is_split_into_bounded_chunks_without_losing_turns(spark):
    turns = [
        (1, number if number % 2 else 70, f"p{number % 3}", f"t{number}")
        for number in range(-20, 2000)
    ]
    rows = rotate_perspectives(
        make_df(spark, turns, "conversations"), template=SHORT_TEMPLATE, max_turns=50
    ).collect()
    assert max(row.n_turns for row in rows) < 100
    assert to_multiset(
        (row.perspective, body) for row in rows for body in extract_mask_span_texts(row)
    ) == to_multiset((speaker, f"{text}</s>") for _, _, speaker, text in turns)
    chunks = {
        (row.first_turn, row.piece): re.findall(r"\nt(-?\d+)<", row.text)
        for row in rows
    }
    turns_without_ties = [
        int(number)
        for _, numbers in sorted(chunks.items())
        for number in numbers
        if int(number) % 2
    ]
    assert turns_without_ties == list(range(-19, 2000, 2))


def extract_message_contents(row):
    return re.findall(r"\n(\w+)</s>", row.text)


def test_short_dialogue_is_not_split_regardless_of_turn_numbering(spark):
    numberings = [(0, 1000, 2000), (511, 512, 513), (None, -1, 0)]
    messages = [("system", "rules"), ("ana", "question"), ("bo", "answer")]
    turns = [
        (conv_id, turn, *message)
        for conv_id, numbers in enumerate(numberings)
        for turn, message in zip(numbers, messages)
    ]
    rows = rotate_perspectives(
        make_df(spark, turns * 200, "conversations"), template=SHORT_TEMPLATE
    ).collect()
    assert [extract_message_contents(row) for row in rows] == [
        ["rules", "question", "answer"]
    ] * 6


def test_long_dialogue_is_split_by_rank_and_repeats_system_messages(spark):
    messages = ["s0", "s1", "t2", "t3", "t4", "s5", "t6", "t7", "t8"]
    speakers = {"s": "system", "t": "ana"}
    turns = [
        (None, rank**3 - 9 if rank else None, speakers[text[0]], text)
        for rank, text in enumerate(messages)
    ]
    rows = rotate_perspectives(
        make_df(spark, turns * 2, "conversations"), template=SHORT_TEMPLATE, max_turns=4
    ).collect()
    assert sorted(
        (
            row.piece,
            row.first_turn,
            extract_message_contents(row),
            extract_mask_span_texts(row),
        )
        for row in rows
    ) == [
        (0, -8, ["s0", "s1", "t2", "t3"], ["t2</s>", "t3</s>"]),
        (1, 55, ["s0", "s1", "t4", "s5", "t6", "t7"], ["t4</s>", "t6</s>", "t7</s>"]),
        (2, 503, ["s0", "s1", "s5", "t8"], ["t8</s>"]),
    ]
