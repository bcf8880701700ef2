"""Test every report on synthetic tables with nulls, blanks, ties, extreme values and column name collisions."""

import hashlib
import zlib
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.llm import queries
from riskloom.session import run_concurrently
from riskloom.statements import load_statement
from tests.compare import assert_same_rows, run_query, records
from tests.llm.corpora import generate_text

LEAST, GREATEST = -(1 << 63), (1 << 63) - 1
TEXTS = {
    LEAST: generate_text(1, 90),
    -7: generate_text(1, 90).upper(),
    0: None,
    1: "",
    2: " \t\r\n\x0b\x0c",
    3: " " * 70_000,
    4: "\x00",
    5: "one\x00two three",
    6: "ab" * 40_000,
    7: "\u00a0\u2003\x1c\x85",
    8: "İstanbul ΟΔΟΣ ǅ e\u0301 \U0001f600 <|endoftext|>x<|startoftext|>",
    9: "word " * 2_047,
    10: "word " * 2_048,
    11: "Two words",
    12: "two\n\nWORDS",
    GREATEST: generate_text(1, 90),
}
VECTORS = [
    (0, [1.0, 0.0, 0.0], 1),
    (-50, [1.0, 0.0, -0.0], 1),
    (1, [1e-30, 1e-32, 0.0], 1),
    (2, [1.0, 0.0, 0.0], None),
    (3, [1.0, 0.0, 0.0], None),
    (4, [-1.0, -0.001, 0.0], 1),
    (5, [1.0, None, 0.0], 1),
    (6, [float("inf"), 0.0, 0.0], 1),
    (50, [0.0, 0.0, 0.0], 1),
    (100, None, 1),
    (150, [float("nan"), 0.0, 0.0], 1),
    (GREATEST, [900.0, 1.0, 0.0], 1),
]
URLS = [
    None,
    "",
    "://",
    "example.net/en/",
    "HTTP://A.Example.NET/en/1",
    "x://net",
    "x://net/",
    "x://a.net?/en/",
]
URLS += [
    "x://notnet/",
    "x://org/fr/" + "9" * 30,
    "x://É.org/fr/#://b",
    "x://u:p@example.com:80/de/",
    "x://a\n.net/\r",
]
CONFLICTING_COLUMNS = (
    "id",
    "version",
    "digest",
    "kept",
    "language",
    "length",
    "host",
    "rule",
    "score",
    "shard",
    "vector",
    "a.b",
)
QUERIES_WITH_SQL = (
    queries.near_duplicate_documents,
    queries.near_duplicate_embeddings,
    queries.nearest_vectors,
    queries.archived_pages,
)
QUERIES_WITHOUT_SQL = (
    queries.repeated_passages,
    queries.token_round_trip,
    queries.document_languages,
    queries.packed_pieces,
    queries.url_verdicts,
    queries.shuffled_shards,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    ids, vectors, labels = zip(*VECTORS)
    tables = {
        "documents": {
            "doc_id": [*TEXTS],
            "text": [*TEXTS.values()],
            "lang": ["aa", "bb", None, "aa"] * 4,
        },
        "embeddings": {
            "vec_id": ids,
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
            "label": labels,
        },
        "pages": {
            "page_id": [*TEXTS],
            "url": (URLS * 2)[: len(TEXTS)],
            "html": [*TEXTS.values()],
        },
        "labels": {
            "doc_id": [1, 1, None, 2],
            "quality": [0, None, 1, None],
            "toxic": [None, 0, 1, None],
        },
    }
    path = tmp_path_factory.mktemp("odd")
    for name, columns in tables.items():
        num_rows = len(next(iter(columns.values())))
        pq.write_table(
            pa.table(
                columns
                | {column: [column] * num_rows for column in CONFLICTING_COLUMNS}
            ),
            path / f"{name}.parquet",
        )
    return str(path)


@pytest.fixture(scope="module")
def reports(spark, folder, tokenizer_dir):
    def collect_report(report):
        return report, records(report(spark, folder))

    return dict(
        run_concurrently(
            spark,
            [
                partial(collect_report, report)
                for report in (*QUERIES_WITH_SQL, *QUERIES_WITHOUT_SQL)
            ],
        )
    )


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("report", QUERIES_WITH_SQL)
def test_report_matches_reference_sql(reports, folder, report):
    assert_same_rows(
        reports[report], run_query(folder, load_statement(report.__name__))
    )


def test_every_url_has_expected_rule_and_a_verdict(reports, folder):
    rows = reports[queries.url_verdicts]
    parsed = [
        {name: row[name] for name in ("page_id", "host", "path", "rule")}
        | {"verdict": row["rule"] and row["verdict"]}
        for row in rows
    ]
    assert_same_rows(parsed, run_query(folder, load_statement("fitting_url_rules")))
    assert {row["verdict"] for row in rows} == {"allow", "block"}


def test_tokens_and_decoded_texts_match_reference_tokenizer(reports, tokenizer):
    encoded = {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids
        for doc_id, text in TEXTS.items()
    }
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(as_bytes(ids)).hexdigest(),
            "decoded_sha256": hashlib.sha256(
                tokenizer.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        }
        for doc_id, ids in encoded.items()
    ]
    assert_same_rows(reports[queries.token_round_trip], expected)


def test_sequence_packing_preserves_all_tokens(reports, tokenizer):
    expected, size = set(), queries.SEQUENCE_TOKENS
    for doc_id, text in TEXTS.items():
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            queries.END_OF_DOCUMENT,
        ]
        expected |= {
            (doc_id, start, zlib.crc32(as_bytes(ids[start : start + size])))
            for start in range(0, len(ids), size)
        }
    actual = [
        (row["doc_id"], row["start"], row["ids_crc32"])
        for row in reports[queries.packed_pieces]
    ]
    assert sorted(actual) == sorted(expected)


def test_language_is_undetermined_only_for_texts_without_letters(reports):
    rows = reports[queries.document_languages]
    has_letter = {
        doc_id: any(map(str.isalpha, text or "")) for doc_id, text in TEXTS.items()
    }
    assert {row["doc_id"]: row["lang_pred"] != "und" for row in rows} == has_letter
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_removes_passages_only_from_duplicate_and_repetitive_texts(reports):
    cleaned_texts = {
        row["doc_id"]: row["text"] for row in reports[queries.repeated_passages]
    }
    assert {
        doc_id for doc_id, text in TEXTS.items() if cleaned_texts[doc_id] != text
    } == {3, 6, 9, 10, GREATEST}


def test_shards_contain_each_document_exactly_once(reports):
    rows = reports[queries.shuffled_shards]
    checksums = [
        (doc_id, zlib.crc32((text or "").encode())) for doc_id, text in TEXTS.items()
    ]
    assert sorted((row["doc_id"], row["text_crc32"]) for row in rows) == checksums
    assert Counter(row["slot"] for row in rows) == {0: 8, 1: 8}
