from __future__ import annotations

from itertools import compress

import pytest
from tokenizers import Tokenizer

from riskloom.frames import create_local_dataframe
from riskloom.llm.preferences import SECTIONS, format_preferences
from riskloom.llm.tables import resolve_tokenizer_path
from tests.llm.support import ZipfTextGenerator, collect_by_id, with_conflicting_columns

VOCABULARY_FILE = "byte_bpe_50k.json"
EOS_TOKEN = "<|endoftext|>"

# All conversations in this module are synthetic.
PROMPT_TURNS = [
    ("system", "Be brief."),
    ("user", "Hi"),
    ("assistant", "Hello"),
    ("user", "2+2?"),
]


def make_turn_rows(conv_id, turns):
    return [
        (conv_id, turn_index, role, text)
        for turn_index, (role, text) in enumerate(turns)
    ]


def run_format_preferences(spark, chosen, rejected, **options):
    schema = "conv_id bigint, turn bigint, role string, text string"
    turn_dfs = (
        with_conflicting_columns(create_local_dataframe(spark, rows[::-1], schema))
        for rows in (chosen, rejected)
    )
    return format_preferences(
        *turn_dfs, resolve_tokenizer_path(VOCABULARY_FILE), **options
    )


@pytest.fixture(scope="module")
def spelled():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(VOCABULARY_FILE)))
    return lambda ids: tokenizer.decode(list(ids), skip_special_tokens=False)


def test_extracts_shared_prompt_and_limits_loss_mask_to_assistant_replies(
    spark, spelled
):
    follow_up_turns = [("user", "Sure?"), ("assistant", "Yes")]
    chosen = make_turn_rows(1, [*PROMPT_TURNS, ("assistant", "4"), *follow_up_turns])
    rejected = make_turn_rows(1, [*PROMPT_TURNS, ("assistant", "5")])
    (row,) = run_format_preferences(spark, chosen, rejected).collect()
    assert row.n_prompt_turns == 4 and row.usable
    assert (
        row.prompt
        == f"<|system|>\nBe brief.{EOS_TOKEN}<|user|>\nHi{EOS_TOKEN}<|assistant|>\nHello{EOS_TOKEN}<|user|>\n2+2?{EOS_TOKEN}"
    )
    assert (
        row.chosen
        == f"<|assistant|>\n4{EOS_TOKEN}<|user|>\nSure?{EOS_TOKEN}<|assistant|>\nYes{EOS_TOKEN}"
    )
    assert all(spelled(row[f"{section}_ids"]) == row[section] for section in SECTIONS)
    assert (
        spelled(compress(row.chosen_ids, row.chosen_mask))
        == f"4{EOS_TOKEN}Yes{EOS_TOKEN}"
    )
    assert spelled(compress(row.rejected_ids, row.rejected_mask)) == f"5{EOS_TOKEN}"


def test_concatenated_parts_match_unsplit_conversation(spark):
    turns = [(("user", "assistant")[n % 2], f"turn {n}") for n in range(100)]
    chosen = make_turn_rows(1, turns)
    rejected = make_turn_rows(1, [*turns[:37], ("assistant", "no"), *turns[38:90]])
    (unsplit,) = (
        run_format_preferences(spark, chosen, rejected)
        .drop("conv_id", "part_no", "usable")
        .collect()
    )
    parts = (
        run_format_preferences(spark, chosen, rejected, turns_per_part=8)
        .orderBy("part_no")
        .collect()
    )
    assert (
        len(parts) == 13
        and unsplit.n_prompt_turns == sum(part.n_prompt_turns for part in parts) == 37
    )
    for column in set(unsplit.asDict()) - {"n_prompt_turns"}:
        assert [value for part in parts for value in part[column]] == list(
            unsplit[column]
        )


def test_handles_edge_case_rows_and_conflicting_columns(spark, spelled):
    long_text = ZipfTextGenerator(1).text(100_000)
    chosen = [
        *make_turn_rows(1, PROMPT_TURNS) * 2,
        *make_turn_rows(2, PROMPT_TURNS),
        (None, 0, "user", "x"),
        (1, None, "user", "x"),
    ]
    rejected = make_turn_rows(1, PROMPT_TURNS)
    chosen += make_turn_rows(
        3, [(None, None), ("assistant", long_text)]
    ) + make_turn_rows(4, [("assistant", EOS_TOKEN)])
    rejected += make_turn_rows(3, [("", ""), ("assistant", None)]) + [
        (4, 0, "user", EOS_TOKEN),
        (4, 0, "assistant", "b"),
    ]
    actual = collect_by_id(run_format_preferences(spark, chosen, rejected), "conv_id")
    outcomes = {
        conv_id: (row.n_prompt_turns, row.usable) for conv_id, row in actual.items()
    }
    assert outcomes == {1: (4, False), 2: (0, False), 3: (1, True), 4: (0, True)}
    assert (
        actual[1].chosen == actual[2].rejected == ""
        and actual[3].rejected == f"<|assistant|>\n{EOS_TOKEN}"
    )
    assert (
        spelled(compress(actual[3].chosen_ids, actual[3].chosen_mask))
        == long_text + EOS_TOKEN
    )
    assert (
        actual[4].chosen_ids.count(50256) == 1
        and actual[4].rejected_ids.count(50256) == 2
    )
    assert run_format_preferences(spark, [], []).count() == 0
