"""Map numbers and codes to labels. Rules are evaluated in order, and a null matches no rule."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, when

Label = Column | str | float | None


def first_match(rules: Iterable[tuple[Column, Label]], default: Label = None) -> Column:
    first_rule, *remaining_rules = rules
    case_expr = when(*first_rule)
    for condition, label in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def label_by_upper_bound(
    value: Column, bands: Mapping[float, Label], default: Label
) -> Column:
    """Return the label of the lowest threshold that is greater than or equal to ``value``."""
    return first_match(
        [(value <= threshold, bands[threshold]) for threshold in sorted(bands)], default
    )


def above(value: Column, bands: Mapping[float, Label], default: Label) -> Column:
    """Return the label of the highest threshold that ``value`` exceeds."""
    return first_match(
        [
            (value > threshold, bands[threshold])
            for threshold in sorted(bands, reverse=True)
        ],
        default,
    )


def translate(
    code: Column, labels: Mapping[str, Label], default: Label = None
) -> Column:
    return first_match([(code == key, label) for key, label in labels.items()], default)


def yes_no_flag(condition: Column) -> Column:
    return when(condition, "Y").otherwise("N")


def binary_flag(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted array of the names whose condition is true."""
    return array_compact(
        array(*[when(conditions[name], name) for name in sorted(conditions)])
    )
