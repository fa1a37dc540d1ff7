"""Derived passenger features as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The title is the text between the first comma (and any white space after
# it) and the next full stop.
TITLE_PATTERN = r",\s*([^\.]+)\."


def family_size(siblings_spouses: Column, parents_children: Column) -> Column:
    """Relatives aboard plus the passenger; null if either count is null or
    the sum is no 32-bit number (then a count was junk)."""
    return (siblings_spouses.cast("long") + parents_children + F.lit(1)).try_cast("int")


def is_alone(size: Column) -> Column:
    """1 when the family size is 1, otherwise 0 (null counts as not alone)."""
    return F.when(size == 1, F.lit(1)).otherwise(F.lit(0))


def extract_title(name: Column) -> Column:
    """The title in ``Surname, Title. Given``, trimmed of spaces.

    Empty text when the name has no title, null for a null name; case and
    multi-word titles are kept.
    """
    return F.trim(F.regexp_extract(name, TITLE_PATTERN, 1))


def bucket(value: Column, edges: list[float], labels: list[str],
           null_label: str | None = None) -> Column:
    """Label of the half-open interval ``value`` falls in.

    ``labels[i]`` covers ``[edges[i-1], edges[i])``; the first label is open
    below, the last open above. A null value gets ``null_label`` or, when
    that is None, the last label.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need exactly one label more than edges")
    expr = None
    for edge, label in zip(edges, labels):
        cond = value < F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if null_label is not None:
        expr = expr.when(value.isNull(), F.lit(null_label))
    return expr.otherwise(F.lit(labels[-1]))


def cabin_deck(cabin: Column, unknown: str = "Unknown") -> Column:
    """First character of the cabin, or ``unknown`` for a missing cabin."""
    return (F.when(cabin.isNull() | (cabin == F.lit(unknown)), F.lit(unknown))
            .otherwise(F.substring(cabin, 1, 1)))
