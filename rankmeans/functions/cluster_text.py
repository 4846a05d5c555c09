"""Text formats for clusters. Each line contains a centroid followed by all of its members.

* scalar: ``2.0,1.0,2.0,3.0``
* vector: ``"(0.5,0.5)","(0.0,1.0)","(1.0,0.0)"``, quotes included
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankmeans.functions.numbers import number_text, parse_numbers

SEPARATOR = ","
TUPLE_OPEN = '"('
TUPLE_CLOSE = ')"'


def format_vector(vector: Column) -> Column:
    """Format a vector as comma-separated coordinates, such as ``0.5,4.0``."""
    return F.array_join(F.transform(vector, number_text), SEPARATOR)


def tuple_text(vector: Column) -> Column:
    """Format a vector as a quoted tuple, such as ``"(0.5,4.0)"``."""
    return F.concat(F.lit(TUPLE_OPEN), format_vector(vector), F.lit(TUPLE_CLOSE))


class ClusterLineFormat(NamedTuple):
    """Serialization format for the items (centroid and members) of a cluster line."""

    item: Callable[[Column], Column]
    """Function that formats a vector as text."""
    item_end: str = ""
    """Suffix of every item. Combined with the separator, it distinguishes commas between items from those within."""

    @property
    def boundary(self) -> str:
        return self.item_end + SEPARATOR

    def head(self, line: Column) -> Column:
        """Extract the centroid text from a line."""
        return F.concat(F.substring_index(line, self.boundary, 1), F.lit(self.item_end))

    def n_members(self, line: Column) -> Column:
        return F.regexp_count(line, F.lit(rf"\Q{self.boundary}\E")).cast("bigint")


SCALAR_LINE_FORMAT = ClusterLineFormat(lambda vector: number_text(vector[0]))
FLOAT32_LINE_FORMAT = ClusterLineFormat(
    lambda vector: vector[0].cast("float").cast("string")
)
VECTOR_LINE_FORMAT = ClusterLineFormat(tuple_text, TUPLE_CLOSE)


def is_tuple_list(line: Column) -> Column:
    """Check whether a line's delimiters match the vector format. Numbers are checked by :func:`parse_tuples`."""
    is_enclosed = line.startswith(TUPLE_OPEN) & line.endswith(TUPLE_CLOSE)
    return is_enclosed & ~line.contains(" ") & ~line.contains(SEPARATOR + TUPLE_CLOSE)


def parse_tuples(line: Column) -> Column:
    """Parse the tuples of a vector line into numeric arrays, with NaN for each field that is not a valid decimal."""
    inner_text = F.substring(
        line, len(TUPLE_OPEN) + 1, F.length(line) - len(TUPLE_OPEN + TUPLE_CLOSE)
    )
    tuples = F.split(inner_text, rf"\Q{TUPLE_CLOSE}{SEPARATOR}{TUPLE_OPEN}\E")
    return F.transform(tuples, lambda fields: parse_numbers(fields))
