from __future__ import annotations

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.jobs import repeated_span_report
from riskloom.llm.repeated_spans import remove_repeated_spans
from riskloom.llm.suffix_array import suffix_arrays
from riskloom.llm.texts import to_utf8_bytes
from tests.llm.support import ZipfTextGenerator, collect_by_id, documents


def brute_force_span_removal(
    texts: dict[int, str | None], min_length: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes for each document."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                removal_mask[start : start + min_length] = b"\1" * min_length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        result[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return result


def assert_matches_brute_force(spark, texts, min_length):
    actual = collect_by_id(remove_repeated_spans(documents(spark, texts), min_length))
    assert {
        doc_id: (row.removed_spans, row.kept_bytes) for doc_id, row in actual.items()
    } == brute_force_span_removal(texts, min_length)


@settings(max_examples=300)
@given(
    st.lists(
        st.binary(max_size=20)
        | st.lists(st.sampled_from([0, 1, 255]), max_size=60).map(bytes),
        min_size=1,
    )
)
def test_suffix_arrays_match_naive_suffix_sort(strings):
    data = to_utf8_bytes(pa.array(strings, pa.binary()))
    expected = [
        start + offset
        for string, start in zip(strings, data.bounds)
        for _, offset in sorted(
            (string[offset:], offset) for offset in range(len(string))
        )
    ]
    assert suffix_arrays(data).tolist() == expected


def test_removes_spans_from_duplicates_near_duplicates_and_shared_passages(spark):
    generator = ZipfTextGenerator(1)
    base = generator.text(300)
    passage = generator.text(40)
    short_line = generator.text(40)[:80]
    texts = [base, base, *(generator.edited(base, 6) for _ in range(60))]
    texts += [
        f"{generator.text(30)} {(passage, short_line, '')[n % 3]} {generator.text(30)}"
        for n in range(450)
    ]
    generator.random.shuffle(texts)
    assert_matches_brute_force(spark, dict(enumerate(texts, -100)), 100)


@pytest.mark.parametrize("length", [8, 14])
def test_handles_overlapping_spans_with_two_letter_alphabet(spark, length):
    rng = ZipfTextGenerator(2).random
    assert_matches_brute_force(
        spark,
        {n: "".join(rng.choices("ab", k=rng.randrange(80))) for n in range(150)},
        length,
    )


def test_handles_long_periodic_and_boundary_length_texts(spark):
    generator = ZipfTextGenerator(3)
    long_text = generator.text(90_000)
    word = "".join(generator.random.choices("abcdefgh", k=100))
    texts = [
        long_text + long_text[5000:9000],
        "a" * 70_000,
        "abc" * 500,
        word[:50],
        word[50:],
        word,
        f"<{word[:99]}>",
        word,
    ]
    assert_matches_brute_force(
        spark,
        {**dict(enumerate(texts)), 2**63 - 1: word, -(2**63): long_text[-300:]},
        100,
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    shared = "0123456789"
    rows = [
        (1, f"é{shared}é"),
        (2, f"a©{shared}èz"),
        (3, None),
        (4, ""),
        (None, shared),
        (1, f"é{shared}é"),
        (2, "A"),
    ]
    actual = collect_by_id(
        remove_repeated_spans(documents(spark, rows, clashing=True), 10)
    )
    assert {doc_id: row.text for doc_id, row in actual.items()} == {
        1: f"é{shared}é",
        2: "az",
        3: None,
        4: "",
    }
    assert actual[2].kept_bytes == b"a\xc2\xa8z" and actual[2].removed_spans == [
        (2, 14)
    ]
    assert (
        actual[3].n_bytes == 0
        and actual[3].kept_bytes == b""
        and actual[3].core == "extra"
    )
    assert remove_repeated_spans(documents(spark, [])).count() == 0


def test_sample_corpus_report_matches_brute_force(spark, small):
    texts = {row["doc_id"]: row["text"] for row in small.rows("documents")}
    actual = collect_by_id(repeated_span_report(spark, small.path))
    for doc_id, (spans, kept_bytes) in brute_force_span_removal(texts, 100).items():
        n_bytes = len(texts[doc_id].encode())
        assert actual[doc_id] == (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
