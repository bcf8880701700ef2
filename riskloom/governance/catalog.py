"""Semantic hashes of documentation files, ignoring key order, whitespace, escaping and statistics.

The files contain arbitrarily nested JSON that Spark expressions cannot serialize canonically, so these
functions run in Python on batches of files.
"""

from __future__ import annotations

import hashlib
import json
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CATALOG_SECTIONS = ("nodes", "sources")
SEMANTIC_SECTIONS = ("metrics", "entities", "dimensions", "measures")
# Column descriptions that are treated as blank.
_BLANK_VALUES = (None, "", " ")
# Exceptions raised when a file is missing, is not valid JSON, or has an unexpected structure.
_PARSE_ERRORS = (TypeError, ValueError, AttributeError, RecursionError)


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_sections(text: str | None, section_names: tuple[str, ...]) -> dict:
    document = json.loads(text, parse_constant=_reject_json_constant)
    return {name: document.get(name, {}) for name in section_names}


def _normalize_entry(entry: dict) -> dict:
    descriptions = {
        key: column.get("description")
        for key, column in entry.get("columns", {}).items()
    }
    columns = {
        key: {"name": key, "description": text}
        for key, text in descriptions.items()
        if text not in _BLANK_VALUES
    }
    return {
        "name": entry.get("name"),
        "description": entry.get("description"),
        "columns": columns,
    }


def _parse_catalog_entries(catalog: str | None) -> dict[str, dict]:
    sections = _parse_sections(catalog, CATALOG_SECTIONS)
    return {
        name: {key: _normalize_entry(entry) for key, entry in section.items()}
        for name, section in sections.items()
    }


def _hash_json(value: dict) -> str:
    return hashlib.sha256(
        json.dumps(value, sort_keys=True, separators=(",", ":")).encode()
    ).hexdigest()


def documentation_hash(
    catalog: str | None, semantic_manifest: str | None
) -> str | None:
    """Return a combined hash of both files, or ``None`` if either cannot be parsed."""
    try:
        return _hash_json(
            {
                "catalog": _parse_catalog_entries(catalog),
                "semantic": _parse_sections(semantic_manifest, SEMANTIC_SECTIONS),
            }
        )
    except _PARSE_ERRORS:
        return None


def entry_hashes(catalog: str | None) -> list[dict[str, str]]:
    """Return the section, id and hash of each catalog entry, or an empty list if the file cannot be parsed."""
    try:
        return [
            # JSON escapes can encode unpaired surrogates, which are invalid in a string column.
            {
                "section": name,
                "entry_id": key.encode(errors="replace").decode(),
                "hash": _hash_json(entry),
            }
            for name, section in _parse_catalog_entries(catalog).items()
            for key, entry in section.items()
        ]
    except _PARSE_ERRORS:
        return []


def make_batch_parser(
    parse_fn: Callable, result_ddl: str
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that keeps the first column and parses the rest into the ``result_ddl`` field."""
    (field,) = to_arrow_schema(StructType.fromDDL(result_ddl))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = [
                parse_fn(*(text.as_py() for text in row))
                for row in zip(*batch.columns[1:])
            ]
            yield batch.select([0]).append_column(field, pa.array(parsed, field.type))

    return parse_batches
