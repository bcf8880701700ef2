import hashlib
import json
import struct
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm import bpe
from riskloom.llm.batches import to_list_array
from riskloom.llm.queries import read_table, token_round_trip
from riskloom.llm.vocabulary import WORD_TOKENIZER, Vocabulary, get_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, generate_text, with_extra_columns

EDGE_CASE_TEXTS = [
    "",
    " \n\t ",
    "It's Héllo, wor<|endoftext|>ld <|ENDOFTEXT|> <|startoftext|><|startoftext|> 123 😀 ΟΔΟΣ İx é a\xa0b x\x1cy\x00z",
    "a" * 20_001,
    "ab" * 3_000 + "!" * 999,
    generate_text(0, 8_000).replace(" ", ""),
    "漢字かな" * 700,
    " ".join(
        f"a{chr(code)}b {chr(code)} '{chr(code)} 1{chr(code)}."
        for code in range(1, 0x400)
    ),
]
fragments = st.sampled_from(
    [
        "the",
        "ing",
        "aa",
        "a",
        " ",
        "'s",
        "'",
        "É",
        "́",
        "<|endoftext|>",
        "1",
        "...",
        "\n",
    ]
)
any_text = st.lists(fragments | st.text(max_size=3), max_size=60).map("".join)
parametrize_tokenizers = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, "byte_bpe_50k.json"]
)


@cache
def loaded(folder, name):
    return Vocabulary(get_tokenizer_path(folder, name)), Tokenizer.from_file(
        get_tokenizer_path(folder, name)
    )


@parametrize_tokenizers
def test_encode_and_decode_match_reference_tokenizer_on_edge_cases(tokenizer_dir, name):
    vocabulary, tokenizer = loaded(tokenizer_dir, name)
    ids = bpe.encode_texts(vocabulary, pa.array(EDGE_CASE_TEXTS))
    assert ids.to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in EDGE_CASE_TEXTS
    ]
    assert vocabulary.decode(ids).to_pylist() == tokenizer.decode_batch(
        ids.to_pylist(), skip_special_tokens=False
    )


@parametrize_tokenizers
@settings(max_examples=120, deadline=None)
@given(text=any_text, leaf_symbols=st.integers(2, 9))
def test_merged_leaves_match_full_encoding_for_any_leaf_size(
    tokenizer_dir, name, text, leaf_symbols
):
    vocabulary, tokenizer = loaded(tokenizer_dir, name)
    leaves = bpe.split_into_leaves(
        vocabulary.spell(pa.array([text])).flatten().to_numpy(), leaf_symbols
    )
    (root,) = bpe.merge_encoded_leaves(
        vocabulary,
        [[leaf.values.to_numpy() for leaf in vocabulary.merge(to_list_array(leaves))]],
    )
    assert (root >> 1).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_distributed_encoding_preserves_all_rows(
    spark, as_if_large, vocabulary, tokenizer
):
    long_text = generate_text(1, 500)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, None),
        (21, long_text),
        (21, long_text),
        (21, generate_text(2, 500)),
        (None, long_text),
        (None, "short"),
    ]
    input_df = with_extra_columns(documents(spark, rows), "id", "ids", "tree", "count")
    encoded_df = bpe.encode(input_df, vocabulary, leaf_bytes=200).withColumn(
        "decoded", bpe.decode("ids", vocabulary)
    )
    ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    expected = [
        (row[0], token_ids, tokenizer.decode(token_ids, skip_special_tokens=False))
        for row, token_ids in zip(rows, ids)
    ]
    assert sorted(map(tuple, encoded_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_decode_skips_null_and_unknown_ids(vocabulary, tokenizer):
    ids = pa.array([None, [], [320, None, 99_999, -4, 321]], pa.list_(pa.int32()))
    assert vocabulary.decode(ids).to_pylist() == [
        "",
        "",
        tokenizer.decode([320, 99_999, 321]),
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.encode(documents(spark, []), vocabulary)
        .select(bpe.decode("ids", vocabulary))
        .collect()
        == []
    )


def test_rejects_unsupported_tokenizer_config(tokenizer_dir, tmp_path):
    config = json.loads(
        Path(get_tokenizer_path(tokenizer_dir)).read_text(encoding="utf-8")
    )
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        Vocabulary(str(tmp_path / "random.json"))


def test_round_trip_digests_match_reference_tokenizer(spark, small_dir, tokenizer):
    expected = []
    for row in read_table(spark, small_dir, "documents").collect():
        ids = tokenizer.encode(row.text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        ids_hash, text_hash = (
            hashlib.sha256(payload).hexdigest() for payload in payloads
        )
        expected.append(
            {
                "doc_id": row.doc_id,
                "n_tokens": len(ids),
                "ids_sha256": ids_hash,
                "decoded_sha256": text_hash,
            }
        )
    assert_same_rows(token_round_trip(spark, small_dir), expected)
