"""Column helpers that several operators use."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    Inside a higher-order function an expression from outside would be computed
    again for every element.
    """
    return F.element_at(F.transform(F.array(value), use), 1)


def fold_case(text: Column) -> Column:
    """A-Z in lower case, everything else unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def wide_hash(value: Column) -> Column:
    """A 128-bit hash as two numbers from differently seeded functions."""
    return F.struct(F.xxhash64(value).alias("a"), F.xxhash64(F.lit(1), value).alias("b"))


def free_name(name: str, taken: list[str]) -> str:
    """``name``, lengthened until no column in ``taken`` has it; Spark ignores case in names."""
    lower = {column.lower() for column in taken}
    while name in lower:
        name += "_"
    return name
