"""Schema-driven assembly of a wide table from a base table and feature tables."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matricula.functions.names import quoted
from matricula.operators.joins import left_join_hot_keys, left_join_light, skew_join


class AssemblyError(ValueError):
    """Raised when the schemas are incompatible with the requested joins."""


@dataclass(frozen=True)
class JoinKey:
    """An equi-join key: a base column and a feature table column, each optionally transformed."""

    base: str
    table: str
    of_base: Callable[[str], Column] = F.col
    of_table: Callable[[str], Column] = F.col

    @property
    def name(self) -> str:
        """The column name used for this key during the join."""
        return (
            self.base if self.of_base is F.col else f"_derived_{self.base}_{self.table}"
        )


@dataclass(frozen=True)
class FeatureTable:
    """A named feature table. ``rule`` overrides the join keys inferred from its schema.

    Unless ``is_unique`` marks those keys as unique, it uses a join that can split its hot keys.
    An ``is_light`` table has few rows per entity and needs no skew handling with an unskewed base.
    """

    name: str
    rows: DataFrame
    rule: Sequence[JoinKey] = ()
    is_unique: bool = False
    is_light: bool = False


@dataclass(frozen=True)
class Conventions:
    """Column naming conventions for an assembly. Names are lowercase and match case-insensitively.

    ``keys``
        Columns used as join keys whenever a table has them. The first is the entity key that
        tables are bucketed by.
    ``identifiers``, ``excluded``
        Columns that are never features, matched by exact name and by regex search respectively.
    ``aliases``
        Maps a join key to the column to use when the base lacks that key.
    """

    keys: Sequence[str]
    identifiers: Sequence[str] = ()
    excluded: str | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)

    def feature_columns(self, columns: Iterable[str]) -> list[str]:
        """Return the feature columns, preserving input order."""
        return [
            column
            for column in columns
            if column.lower() not in self.identifiers
            and not (self.excluded and re.search(self.excluded, column.lower()))
        ]

    def join_keys(self, base_df: DataFrame, table: FeatureTable) -> list[JoinKey]:
        """Resolve the keys for joining ``table`` to ``base_df``."""
        base_cols = _get_lowercase_columns(base_df)
        table_cols = _get_lowercase_columns(table.rows)
        required_keys = table.rule or [
            JoinKey(key, key) for key in self.keys if key in table_cols
        ]
        if not required_keys:
            raise AssemblyError(
                f"{table.name} has none of the key columns {', '.join(self.keys)}"
            )
        resolved_keys = []
        for key in required_keys:
            base_col = key.base if key.base in base_cols else self.aliases.get(key.base)
            if base_col not in base_cols:
                raise AssemblyError(
                    f"{table.name} is keyed by {key.base}, which the base lacks"
                )
            if key.table not in table_cols:
                raise AssemblyError(
                    f"{table.name} lacks the column {key.table} of its join rule"
                )
            resolved_keys.append(
                JoinKey(base_col, key.table, key.of_base, key.of_table)
            )
        return resolved_keys


def assemble(
    base_df: DataFrame,
    tables: Iterable[FeatureTable],
    conventions: Conventions,
    even: bool = False,
) -> DataFrame:
    """Left-join the features of each table onto ``base_df``, in order, as one lazy plan.

    Every base row is preserved, and repeated if it has multiple matches. Missing join keys, missing
    features or duplicate column names raise :class:`AssemblyError` during schema validation,
    before any data is read.

    Every join with the base supports splitting hot keys. Consecutive unique tables with the same
    keys are first joined to each other using their existing partitioning, so the base is shuffled
    only once for all of them. Set ``even`` if the base is not skewed by entity: unique and light
    tables keyed by the entity then use bucketed joins and are not shuffled.
    """
    used_names = _get_lowercase_columns(base_df)
    join_specs = [
        _prepare_join(base_df, table, conventions, used_names) for table in tables
    ]
    wide_df, entity_key = base_df, conventions.keys[0]
    strategy_key = attrgetter("keys", "is_unique", "is_light")
    for (keys, is_unique, is_light), spec_group in groupby(join_specs, strategy_key):
        key_cols, dfs = [key.name for key in keys], [spec.rows for spec in spec_group]
        derived_keys = {
            key.name: key.of_base(key.base) for key in keys if key.name != key.base
        }
        wide_df = wide_df.withColumns(derived_keys)
        if even and is_light and JoinKey(entity_key, entity_key) in keys:
            wide_df = reduce(
                partial(left_join_light, keys=key_cols, by=entity_key), dfs, wide_df
            )
        elif not is_unique:
            wide_df = reduce(
                lambda acc, df: left_join_hot_keys(acc, df, key_cols), dfs, wide_df
            )
        elif even and key_cols == [entity_key]:
            wide_df = reduce(
                lambda acc, df: skew_join(acc, df, key_cols, even=True), dfs, wide_df
            )
        else:
            wide_df = skew_join(
                wide_df, reduce(lambda a, b: a.join(b, key_cols, "full"), dfs), key_cols
            )
        wide_df = wide_df.drop(*derived_keys)
    return wide_df


class _JoinSpec(NamedTuple):
    rows: DataFrame
    keys: list[JoinKey]
    is_unique: bool
    is_light: bool


def _prepare_join(
    base_df: DataFrame,
    table: FeatureTable,
    conventions: Conventions,
    used_names: set[str],
) -> _JoinSpec:
    """Project a table to its join keys and features, adding the feature names to ``used_names``."""
    keys = conventions.join_keys(base_df, table)
    shared_keys = {key.table for key in keys if key.table == key.base}
    features = [
        c
        for c in conventions.feature_columns(table.rows.columns)
        if c.lower() not in shared_keys
    ]
    if not features:
        raise AssemblyError(f"{table.name} has no feature column")
    for feature in map(str.lower, features):
        if feature in used_names:
            raise AssemblyError(f"{table.name} repeats the column name {feature}")
        used_names.add(feature)
    key_exprs = (key.of_table(key.table).alias(key.name) for key in keys)
    projected_df = table.rows.select(*key_exprs, *map(quoted, features))
    return _JoinSpec(projected_df, keys, table.is_unique, table.is_light)


def _get_lowercase_columns(df: DataFrame) -> set[str]:
    return {column.lower() for column in df.columns}
