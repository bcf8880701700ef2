import re
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.chunking import Chunker, remove_repeated_passages
from tests.llm.corpora import documents, generate_text, with_extra_columns, words


def split_chunks(text):
    return Chunker().split([text.encode()])[2]


def short_words(seed, count):
    return " ".join(word[:3] for word in words(seed, count, letters="abcdefghijklmnop"))


def is_phrase(run):
    return len(run) < 128 and len(re.findall(rb"\S\s", run)) < 20


def deduplicate_chunks(texts):
    """Sequential reference implementation: drop runs of previously seen chunks, except for short phrases."""
    seen = set()
    for text in texts:
        flagged = []
        for chunk in split_chunks(text):
            flagged.append((chunk in seen, chunk))
            seen.add(chunk)
        runs = [
            (is_duplicate, b"".join(chunk for _, chunk in run))
            for is_duplicate, run in groupby(flagged, lambda pair: pair[0])
        ]
        yield b"".join(
            run for is_duplicate, run in runs if not is_duplicate or is_phrase(run)
        ).decode()


def test_gear_hashes_match_sequential_rolling_hash():
    chunker = Chunker()
    data = np.frombuffer(generate_text(0, 50).encode(), np.uint8)
    expected = [0]
    for offset in range(len(data)):
        expected.append(
            (
                (expected[-1] << 1)
                + int(chunker.gear_hashes(data[offset : offset + 1])[0])
            )
            & 0xFFFF
        )
    assert chunker.gear_hashes(data).tolist() == expected[1:]


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.builds(lambda text, repeats: text * repeats, st.text(), st.integers(1, 80)),
        min_size=1,
        max_size=4,
    )
)
def test_chunks_are_bounded_valid_utf8_and_independent_of_batch(texts):
    text_indices, _, chunks = Chunker().split([text.encode() for text in texts])
    for i, text in enumerate(texts):
        assert [
            chunk for text_index, chunk in zip(text_indices, chunks) if text_index == i
        ] == split_chunks(text)
        assert "".join(chunk.decode() for chunk in split_chunks(text)) == text
    assert all(0 < len(chunk) <= Chunker().max_bytes for chunk in chunks)


def test_insertion_changes_only_adjacent_chunks():
    text = generate_text(1, 2_000)
    assert (
        len(
            set(split_chunks(f"{text[:500]}inserted{text[500:]}"))
            - set(split_chunks(text))
        )
        <= 3
    )


@pytest.mark.parametrize("route", ["spark", "as_if_large"])
def test_removes_duplicate_passages_and_preserves_clean_texts(spark, request, route):
    request.getfixturevalue(route)
    passages = [generate_text(seed, 51) for seed in range(60)]
    clean = [
        f"{generate_text(seed, 40)} a phrase that many texts have in common {generate_text(-seed, 9)}"
        for seed in range(100, 130)
    ]
    with_duplicates = [
        f"{generate_text(200 + n, n % 30)}\n{passages[n % 60]} {generate_text(900 + n, n % 7)}"
        for n in range(180)
    ]
    long_text = generate_text(7_000, 100_000)
    texts = [
        *clean,
        *with_duplicates,
        long_text,
        f"x{long_text}",
        "漢字かな" * 400,
        "",
        f"{generate_text(7_001, 70)} and {generate_text(7_001, 70)}",
    ]
    shuffled_df = documents(spark, reversed(list(enumerate(texts)))).repartition(3)
    actual = [
        row.text
        for row in remove_repeated_passages(shuffled_df).orderBy("doc_id").collect()
    ]

    assert actual == list(deduplicate_chunks(texts))
    assert actual[:90] == texts[:90]
    assert all(
        len(after) <= len(before) - 120
        for before, after in zip(texts[90:210], actual[90:210])
    )
    assert len(actual[211]) < 200


def test_removes_duplicate_passages_of_short_or_repeated_words(spark):
    passages = [short_words(seed, 51) for seed in range(150)]
    passages += [
        " ".join([word] * 51) for word in sorted(set(words(0, 50))) if len(word) > 3
    ]
    texts = [
        f"{generate_text(n, 15)} {passage} {generate_text(5_000 + n, 15)}"
        for n, passage in enumerate(passages * 2)
    ]
    cleaned_df = remove_repeated_passages(documents(spark, enumerate(texts)))
    actual = [row.text for row in cleaned_df.orderBy("doc_id").collect()]
    assert actual == list(deduplicate_chunks(texts)) and actual[:150] == texts[:150]
    assert all(
        len(after) <= len(before) - 70
        for before, after in list(zip(texts, actual))[len(passages) :]
    )


def test_preserves_short_phrase_in_duplicate_rows(spark, as_if_large):
    phrase = generate_text(1, 17)
    rows = [(1, phrase), *[(2, f"{phrase} {generate_text(2, 30)}")] * 200]
    cleaned_df = remove_repeated_passages(documents(spark, rows).repartition(4))
    assert sorted(map(tuple, cleaned_df.collect())) == rows


def test_handles_nulls_duplicate_ids_and_column_name_collisions(spark):
    text = generate_text(1, 80)
    other_text = generate_text(2, 80)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (2, text),
        (2, other_text),
        (None, text),
        (3, None),
        (4, ""),
    ]
    input_df = with_extra_columns(
        documents(spark, rows), "id", "version", "spans", "others", "a.b"
    ).repartition(3)
    cleaned_df = remove_repeated_passages(input_df, spans_column="removed")
    assert cleaned_df.columns == [*input_df.columns, "removed"]
    actual = cleaned_df.collect()
    expected = [*rows[:2], (2, ""), (2, ""), *rows[4:]]
    assert sorted((row[:2] for row in actual), key=str) == sorted(expected, key=str)
    assert {row.spans for row in actual} == {"spans"}
    assert [tuple(span) for row in actual for span in row.removed] == [
        (0, len(text.encode()))
    ] * 2


@pytest.mark.parametrize("rows", [[], [(1, "")]])
def test_input_without_text_is_unchanged(spark, rows):
    assert remove_repeated_passages(documents(spark, rows)).collect() == rows
