"""Nest joins: fold child rows into their parent row.

A nest join is a left join regrouped on the parent id. Written naively (join
whole rows, then group the growing parent row) it pushes every parent row
through an aggregate and, for list membership, plans a nested-loop join. Here
the child side is aggregated by its key **before** the join, so only the
children cross the aggregation and the parent meets one pre-built list per key
through an equi-join. Membership conditions are turned into equi-joins by
exploding the (de-duplicated) id list.

Child order inside each list is fixed by the caller's ``order_by`` columns,
so results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Larger inputs are left to a
    shuffle join, where adaptive execution can still split skewed keys.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def _child_struct(child: DataFrame) -> Column:
    return F.struct(*[F.col(c) for c in child.columns])


def _element_type(child: DataFrame) -> T.DataType:
    return child.select(_child_struct(child)).schema[0].dataType


def _sort_key(order_by: Sequence[str | Column]) -> Column:
    return F.struct(*[(F.col(c) if isinstance(c, str) else c).alias(f"k{i}") for i, c in enumerate(order_by)])


def _compare(left: Column, right: Column) -> Column:
    return F.when(left < right, F.lit(-1)).when(left > right, F.lit(1)).otherwise(F.lit(0))


def sorted_children(entries: Column) -> Column:
    """Sort a collected ``array<struct<k, v>>`` by ``k`` and keep the ``v`` values."""
    ordered = F.array_sort(entries, lambda a, b: _compare(a["k"], b["k"]))
    return F.transform(ordered, lambda e: e["v"])


def collect_children(
    child: DataFrame,
    key: str | Column,
    name: str,
    order_by: Sequence[str | Column],
    key_name: str = "_nest_key",
) -> DataFrame:
    """``(key_name, name)``: the child rows grouped by ``key`` into ordered lists.

    Rows with a null key are left out. ``collect_list`` is combined partially
    before the shuffle, so each key's children travel once.
    """
    k = F.col(key) if isinstance(key, str) else key
    entries = F.struct(_sort_key(order_by).alias("k"), _child_struct(child).alias("v"))
    return (
        child.where(k.isNotNull())
        .groupBy(k.alias(key_name))
        .agg(F.collect_list(entries).alias("_entries"))
        .select(F.col(key_name), sorted_children(F.col("_entries")).alias(name))
    )


def _attach_list(parent: DataFrame, parent_key: str | Column, lists: DataFrame, name: str, element: T.DataType) -> DataFrame:
    pk = F.col(parent_key) if isinstance(parent_key, str) else parent_key
    keyed = parent.withColumn("_parent_key", pk)
    joined = keyed.join(lists, keyed["_parent_key"] == lists["_nest_key"], "left")
    empty = F.array().cast(T.ArrayType(element, True))
    return joined.select(*[keyed[c] for c in parent.columns], F.coalesce(lists[name], empty).alias(name))


def nest_many(
    parent: DataFrame,
    child: DataFrame,
    parent_key: str | Column,
    child_key: str | Column,
    name: str,
    order_by: Sequence[str | Column],
) -> DataFrame:
    """Parent rows, each with ``name``: the list of whole child rows whose key equals its own.

    A parent without matches gets ``[]``, never null. Children with a null or
    unknown key appear nowhere. One output row per input parent row: the
    parents are expected to be unique on their key, as every projection of
    this library is.
    """
    lists = collect_children(child, child_key, name, order_by)
    return _attach_list(parent, parent_key, lists, name, _element_type(child))


def nest_by_membership(
    parent: DataFrame,
    child: DataFrame,
    parent_key: str,
    id_list: str | Column,
    child_key: str,
    name: str,
    order_by: Sequence[str | Column],
    broadcast_child_rows: int | None = None,
) -> DataFrame:
    """Parent rows with the list of child rows whose key is listed in ``id_list``.

    This is ``array_contains(id_list, child_key)`` as an equi-join: the list is
    de-duplicated and exploded into ``(parent, id)`` edges, the edges are
    joined to the children on the id, and the matches are grouped back by the
    parent key. An id listed twice matches once; a null or empty list gives
    ``[]``. When ``broadcast_child_rows`` is given, the child side is
    broadcast if it is no larger than that many rows.
    """
    ids = F.col(id_list) if isinstance(id_list, str) else id_list
    edges = parent.select(F.col(parent_key).alias("_nest_key"), F.explode(F.array_distinct(ids)).alias("_member_id"))
    side = child if broadcast_child_rows is None else broadcast_if_small(child, broadcast_child_rows)
    matched = edges.join(side, edges["_member_id"] == side[child_key], "inner")
    entries = F.struct(_sort_key(order_by).alias("k"), _child_struct(child).alias("v"))
    lists = (
        matched.groupBy("_nest_key")
        .agg(F.collect_list(entries).alias("_entries"))
        .select("_nest_key", sorted_children(F.col("_entries")).alias(name))
    )
    return _attach_list(parent, parent_key, lists, name, _element_type(child))


def nest_one(
    parent: DataFrame,
    child: DataFrame,
    parent_key: str | Column,
    child_key: str,
    name: str,
    order_by: Sequence[str | Column] | None = None,
) -> DataFrame:
    """Parent rows with ``name``: one matching child row as a struct, or null.

    When several children share a key the one with the smallest ``order_by``
    (default: the key, then the child's JSON text) is taken, so the choice is
    deterministic.
    """
    order = list(order_by) if order_by else [child_key, F.to_json(_child_struct(child))]
    one = (
        child.where(F.col(child_key).isNotNull())
        .groupBy(F.col(child_key).alias("_nest_key"))
        .agg(F.min_by(_child_struct(child), _sort_key(order)).alias(name))
    )
    pk = F.col(parent_key) if isinstance(parent_key, str) else parent_key
    keyed = parent.withColumn("_parent_key", pk)
    joined = keyed.join(one, keyed["_parent_key"] == one["_nest_key"], "left")
    return joined.select(*[keyed[c] for c in parent.columns], one[name])


def nest_many_where(
    parent: DataFrame,
    child: DataFrame,
    condition: Column,
    parent_key: str,
    name: str,
    order_by: Sequence[str | Column],
) -> DataFrame:
    """General form of :func:`nest_many` for any boolean join ``condition``.

    The child is packed into one struct column, left-joined to the parents
    under ``condition`` and regrouped by ``parent_key``. A condition without an
    equality plans a nested-loop join, so prefer the equi-key operators for
    large inputs. ``condition`` may refer to parent columns and to the packed
    child as ``_child.<field>``.
    """
    packed = child.select(F.struct(_sort_key(order_by).alias("k"), _child_struct(child).alias("v")).alias("_child"))
    joined = parent.join(packed, condition, "left")
    element = _element_type(child)
    grouped = joined.groupBy(F.col(parent_key).alias("_nest_key")).agg(
        F.first(F.struct(*[F.col(c) for c in parent.columns])).alias("_parent"),
        F.collect_list("_child").alias("_entries"),
    )
    return grouped.select(
        *[F.col("_parent")[c].alias(c) for c in parent.columns],
        F.coalesce(sorted_children(F.col("_entries")), F.array().cast(T.ArrayType(element, True))).alias(name),
    )


def nest_one_where(
    parent: DataFrame,
    child: DataFrame,
    condition: Column,
    parent_key: str,
    name: str,
    order_by: Sequence[str | Column],
) -> DataFrame:
    """General form of :func:`nest_one` for any boolean join ``condition``.

    Of several matching children the one with the smallest ``order_by`` is
    taken; a parent without any gets null. ``condition`` is read as by
    :func:`nest_many_where`, at the same cost.
    """
    nested = nest_many_where(parent, child, condition, parent_key, name, order_by)
    return nested.withColumn(name, F.get(name, F.lit(0)))


def _has_path(dtype: T.DataType, parts: Sequence[str]) -> bool:
    while isinstance(dtype, T.ArrayType):
        dtype = dtype.elementType
    if not parts:
        return True
    if not isinstance(dtype, T.StructType) or parts[0] not in dtype.names:
        return False
    return _has_path(dtype[parts[0]].dataType, parts[1:])


def _drop_in(col: Column, dtype: T.DataType, parts: Sequence[str]) -> Column:
    if isinstance(dtype, T.ArrayType):
        inner = dtype.elementType
        return F.transform(col, lambda x: _drop_in(x, inner, parts))
    assert isinstance(dtype, T.StructType)
    head = parts[0]
    if len(parts) == 1:
        if len(dtype.fields) == 1:
            raise ValueError(f"cannot drop '{head}': it is the only field of its struct")
        return col.dropFields(head)
    return col.withField(head, _drop_in(col.getField(head), dtype[head].dataType, parts[1:]))


def drop_nested_column(df: DataFrame, path: str) -> DataFrame:
    """Drop a column or a dotted field path at any depth, through structs and lists of structs.

    Shapes and nulls are kept: a list of structs stays a list, null structs and
    null or empty lists stay as they were. A path that names no field removes
    nothing; a top-level name drops that column.
    """
    parts = path.split(".")
    if len(parts) == 1:
        return df.drop(path)
    top = parts[0]
    if top not in df.columns or not _has_path(df.schema[top].dataType, parts[1:]):
        return df
    new = _drop_in(F.col(top), df.schema[top].dataType, parts[1:])
    return df.select(*[new.alias(c) if c == top else F.col(c) for c in df.columns])
