from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from tokenizers import Tokenizer

from riskloom.llm.vocabulary import Vocabulary, get_tokenizer_path
from riskloom.operators.skew import BROADCAST_SETTING
from tests.settings import settings


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip(
        "Set TOKENIZER_DIR to the folder of the tokenizer files"
    )


@pytest.fixture(scope="session")
def vocabulary(tokenizer_dir) -> Vocabulary:
    return Vocabulary(get_tokenizer_path(tokenizer_dir))


@pytest.fixture(scope="session")
def tokenizer(tokenizer_dir) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(tokenizer_dir))


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force the large-input code paths: disable broadcasts and make groups span Arrow batches and partitions."""
    overrides = {
        BROADCAST_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "23",
    }
    with settings(spark, overrides):
        yield
