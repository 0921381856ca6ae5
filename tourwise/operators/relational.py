"""Relational building blocks: prefixed projections, skew-safe parent-child joins, slot and
interval expansion and NULL-skipping arg-max."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def prefixed(df: DataFrame, prefix: str, keep_prefixed: bool = False,
             exclude: Iterable[str] = ("load_id",)) -> DataFrame:
    """Rename every column to ``prefix + name``; with ``keep_prefixed``, names already starting
    with the prefix are kept. Columns in ``exclude`` are dropped."""
    skip = set(exclude)
    kept = [name for name in df.columns if name not in skip]
    renamed = [name if keep_prefixed and name.startswith(prefix) else prefix + name for name in kept]
    # One rename of the whole frame: a select of aliased columns costs a JVM call per column.
    return df.drop(*[name for name in df.columns if name in skip]).toDF(*renamed)


def left_join_children(parent: DataFrame, child: DataFrame, parent_key: str, child_key: str) -> DataFrame:
    """``parent LEFT JOIN child ON parent_key = child_key``, safe when one parent owns a large
    share of the children.

    A plain left join cannot split a hot key on its child side (adaptive skew handling only
    splits the side whose rows are all kept). The join is therefore written as an inner join,
    whose skewed partitions adaptive execution splits, plus the parents with no child at all,
    found against the distinct child keys (a map-side reduced aggregate, so the hot key is one
    row by the time it is shuffled). The result is the same bag of rows as the left join.
    """
    matched = parent.join(child, F.col(parent_key) == F.col(child_key), "inner")
    child_keys = (child.select(F.col(child_key).alias("_child_key"))
                  .where(F.col("_child_key").isNotNull()).distinct())
    childless = parent.join(child_keys, F.col(parent_key) == F.col("_child_key"), "left_anti")
    child_nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in child.schema.fields]
    return matched.unionByName(childless.select("*", *child_nulls))


def default_filled(df: DataFrame, cols: Iterable[str], unmatched: Column) -> DataFrame:
    """Where ``unmatched`` holds, the columns ``cols`` read the default of their type: 0, ``''`` or 1970-01-01.

    After an outer join with ``unmatched`` telling the rows without a partner, NULLs of a partner's own stay.
    """
    defaults = {"string": F.lit(""), "date": F.lit("1970-01-01"), "timestamp": F.lit("1970-01-01")}
    types = dict(df.dtypes)
    default = lambda c: defaults.get(types[c], F.lit(0)).cast(types[c])
    return df.withColumns({c: F.when(unmatched, default(c)).otherwise(F.col(c)) for c in cols})


def nonzero_slots(cols: Iterable[str]) -> Column:
    """Array of the slot values that are neither NULL nor 0, repeats kept."""
    return F.filter(F.array(*[F.col(c) for c in cols]), lambda x: x.isNotNull() & (x != 0))


def explode_slots(df: DataFrame, cols: Iterable[str], alias: str) -> DataFrame:
    """One row per slot value that is neither NULL nor 0; a row with none disappears."""
    return df.select("*", F.explode(nonzero_slots(cols)).alias(alias))


def arg_max(value: Column, *order: Column) -> Column:
    """Value at the greatest ``order`` among rows where the value is not NULL.

    Unlike a bare ``max_by``, a NULL value never wins; ``order`` is compared as a struct, so
    extra columns break ties deterministically.
    """
    key = F.struct(*order) if len(order) > 1 else order[0]
    return F.max_by(value, F.when(value.isNotNull(), key))
