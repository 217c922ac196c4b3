"""Records as JSON text, and a form of nested values that can be compared.

Spark's own writer gives the text that search engines load: no white space,
null fields left out, null list entries and null map values written, characters
as they are, and only quotation marks, backslashes and control characters
escaped.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def json_text(record: Column) -> Column:
    """A struct as one JSON object; null stays null."""
    return F.to_json(record)


def row_text(df: DataFrame) -> Column:
    """The whole row of ``df`` as one JSON object."""
    return json_text(F.struct(*[F.col(f"`{c}`") for c in df.columns]))


def by_key(value: Column) -> Column:
    """A map with its entries in the order of their keys."""
    return F.map_from_entries(F.array_sort(F.map_entries(value)))


def _holds(kind: T.DataType, unordered: Collection[str]) -> bool:
    """Whether values of this type hold a map or a list in which order says nothing."""
    if isinstance(kind, T.ArrayType):
        return _holds(kind.elementType, unordered)
    if isinstance(kind, T.StructType):
        return any(f.name in unordered or _holds(f.dataType, unordered) for f in kind.fields)
    return isinstance(kind, T.MapType)


def comparable(value: Column, kind: T.DataType, unordered: Collection[str] = (), name: str = "") -> Column:
    """``value`` in a form that is equal for equal values, whatever the order of map entries.

    Neither does order count in the lists, at any depth, whose field name is in
    ``unordered``; repeated entries do.
    """
    if isinstance(kind, T.MapType):
        return F.array_sort(F.map_entries(value))
    if isinstance(kind, T.ArrayType):
        entry = kind.elementType
        entries = F.transform(value, lambda x: comparable(x, entry, unordered)) if _holds(entry, unordered) else value
        if name not in unordered:
            return entries
        return F.array_sort(F.transform(entries, lambda x: json_text(x) if isinstance(entry, T.StructType) else x))
    if isinstance(kind, T.StructType) and _holds(kind, unordered):
        fields = [comparable(value[f.name], f.dataType, unordered, f.name).alias(f.name) for f in kind.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value
