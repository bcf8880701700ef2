"""Strict parsing of individual CSV lines.

``from_csv`` requires the same column order for all rows and silently repairs unclosed quotes and malformed numbers.
Each approved extract has its own header, and malformed lines must be detected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    when,
)

# Matches one field and its trailing comma. Possessive quantifiers avoid a stack overflow on very long fields.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",][^,]*+|),'
_INTEGER_PATTERN = r"\A-?[0-9]++(\.0)?\z"
_DOUBLE_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Splitting stops at the first unterminated quoted field."""
    regex_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), regex_fields).otherwise(split(line, ","))


def is_fully_split(line: Column, fields: Column) -> Column:
    """Return whether the line is non-empty and ``split_fields`` consumed all of it."""
    return (line != "") & (~line.contains('"') | (array_join(fields, ",") == line))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Empty fields become null."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def cast_or_null(text: Column, data_type: str) -> Column:
    """Cast ``text`` to ``data_type``, returning null if it is not a valid literal of that type."""
    if data_type in ("int", "bigint"):
        return when(
            text.rlike(_INTEGER_PATTERN),
            substring_index(text, ".", 1).try_cast(data_type),
        )
    if data_type == "double":
        number = text.try_cast("double")
        return when(
            text.rlike(_DOUBLE_PATTERN) & (F.abs(number) < float("inf")), number
        )
    if data_type == "date":
        return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))
    return text
