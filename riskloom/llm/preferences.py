"""Format preference pairs for training as one shared prompt and two completions with loss masks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.frames import (
    aggregate,
    with_columns,
    with_columns_no_inline,
    look_up,
    project,
    union,
)
from riskloom.functions.literals import literal
from riskloom.llm.tasks import TEXT_SQL, with_arrow_columns
from riskloom.llm.texts import RaggedArray, lengths_to_offsets
from riskloom.llm.tokenizing import TextEncoder
from riskloom.shipping import broadcast_fitted
from riskloom.workspace import materialize

SIDES = ("chosen", "rejected")
SECTIONS = ("prompt", *SIDES)
TURNS_PER_CHUNK = 512

_ENCODED_SCHEMA = """prompt_ids array<int>, chosen_ids array<int>, chosen_mask array<boolean>,
    rejected_ids array<int>, rejected_mask array<boolean>"""


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: a delimited role header, the text, and a special end token that input text cannot produce."""

    before_role: str = "<|"
    after_role: str = "|>\n"
    end_token: str = "<|endoftext|>"
    trained_role: str = "assistant"

    def render(self, turns: str) -> str:
        """Return SQL that renders an array of turns as a single string."""
        prefix, suffix, end = map(
            literal, (self.before_role, self.after_role, self.end_token)
        )
        return f"array_join(transform({turns}, turn -> concat({prefix}, turn.role, {suffix}, turn.text, {end})), '')"

    def encode(
        self, turns: pa.StructArray, encoder: TextEncoder
    ) -> tuple[RaggedArray, np.ndarray]:
        """Return each turn's token ids and a loss mask selecting the text and end token of `trained_role` turns."""
        roles, texts = turns.flatten()
        encoded_roles = roles.dictionary_encode()
        bodies = encoder.encode(texts)
        body_indices = np.arange(len(turns))
        headers = [
            f"{self.before_role}{role}{self.after_role}"
            for role in encoded_roles.dictionary.to_pylist()
        ]
        headers = encoder.encode(pa.array(headers, pa.string()))
        segments = RaggedArray(
            np.concatenate(
                [bodies.values, headers.values, [encoder.id_of(self.end_token)]]
            ),
            lengths_to_offsets(np.concatenate([bodies.lengths, headers.lengths, [1]])),
        )
        segment_indices = (
            len(turns) + encoded_roles.indices.to_numpy(),
            body_indices,
            np.full(len(turns), len(segments) - 1),
        )
        ids = segments.take(np.column_stack(segment_indices).ravel())
        loss_mask = np.outer(
            pc.equal(roles, self.trained_role).to_numpy(zero_copy_only=False),
            [False, True, True],
        )
        return RaggedArray(ids.values, ids.bounds[::3]), np.repeat(
            loss_mask.ravel(), ids.lengths
        )


def _collect_turns_by_side(turns: DataFrame, content_sql: str) -> DataFrame:
    """Collect each side's distinct turns in order, grouped by conversation and part."""
    turns = with_columns(turns, entry=f"struct(turn, digest, {content_sql} AS content)")
    agg_exprs = {
        side: f"sort_array(collect_set(if(side = '{side}', entry, NULL))).content"
        for side in SIDES
    }
    return aggregate(turns, ["conv_id", "part_no"], **agg_exprs)


def _split_prompt_and_completions(turns: DataFrame) -> DataFrame:
    # Compare digests to find the first part where the sides diverge, so the texts are shuffled only once.
    parts = materialize(
        project(
            _collect_turns_by_side(turns, "digest"),
            "conv_id",
            "part_no",
            differs="chosen != rejected",
        )
    )
    first_diffs = aggregate(
        parts.where("differs"), ["conv_id"], fork_part="min(part_no)"
    )
    parts_after_diff = look_up(parts, first_diffs, ["conv_id"], "part_no").where(
        "part_no > fork_part"
    )
    pairs = _collect_turns_by_side(turns, "struct(role, text)").join(
        parts_after_diff, ["conv_id", "part_no"], "left"
    )
    turn_matches = (
        "array_append(zip_with(chosen, rejected, (one, other) -> one <=> other), false)"
    )
    pairs = with_columns_no_inline(
        pairs,
        n_prompt_turns=f"if(fork_part IS NULL, int(array_position({turn_matches}, false)) - 1, 0)",
    )
    completions = {
        side: f"slice({side}, n_prompt_turns + 1, size({side}))" for side in SIDES
    }
    prompt = "slice(chosen, 1, n_prompt_turns)"
    return project(
        pairs, "conv_id", "part_no", "n_prompt_turns", prompt=prompt, **completions
    )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    tokenizer_file: str | Path,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Pair two DataFrames of turns (`conv_id`, `turn`, `role`, `text`) by conversation, and format each pair.

    The `prompt` is the longest common prefix of turns, compared by role and text. The remaining turns form the
    `chosen` and `rejected` completions. All three are returned as text and as token ids, and each completion has a
    mask that is true where the loss applies. A pair is `usable` if both masks contain a true value. Conversations are
    split into one row per `turns_per_part` turn numbers; concatenate the rows in `part_no` order to reassemble them.

    Identical conversations have only a prompt, and a conversation missing from one side has only a completion;
    neither is usable. Null texts and roles are treated as empty. Rows with a null `conv_id` or `turn` are dropped.
    Duplicate rows are removed, while distinct rows that share a turn number are all kept, ordered by hash. Other
    columns are ignored. Empty inputs return an empty DataFrame.
    """
    encoder = broadcast_fitted(TextEncoder(tokenizer_file, special_as_text=True))

    def encode(turns: pa.Array, section_sizes: pa.Array) -> Sequence:
        ids, mask = template.encode(turns.flatten(), encoder.value)
        bounds = ids.bounds[lengths_to_offsets(section_sizes.flatten().to_numpy())]
        outputs = [
            (ids.values, 0),
            (ids.values, 1),
            (mask, 1),
            (ids.values, 2),
            (mask, 2),
        ]
        return [
            RaggedArray(values, bounds)
            .take(3 * np.arange(len(turns)) + section_idx)
            .to_arrow()
            for values, section_idx in outputs
        ]

    role = "make_valid_utf8(coalesce(role, ''))"
    turns = union(
        project(
            df.dropna(subset=["conv_id", "turn"]),
            "conv_id",
            "turn",
            role=role,
            text=TEXT_SQL,
            side=literal(side),
        )
        for side, df in zip(SIDES, (chosen, rejected))
    )
    part_no = f"(turn - pmod(turn, {turns_per_part})) div {turns_per_part}"
    pairs = _split_prompt_and_completions(
        with_columns(turns, part_no=part_no, digest="xxhash64(role, text)")
    )
    inputs = [
        f"concat({', '.join(SECTIONS)})",
        f"transform(array({', '.join(SECTIONS)}), section -> size(section))",
    ]
    pairs = with_arrow_columns(pairs, inputs, encode, _ENCODED_SCHEMA, TURNS_PER_CHUNK)
    usable = " AND ".join(f"array_contains({side}_mask, true)" for side in SIDES)
    return with_columns(
        pairs,
        **{section: template.render(section) for section in SECTIONS},
        usable=usable,
    )
