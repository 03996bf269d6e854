"""Schema inference for undeclared tick fields.

Bronze stores undeclared fields as a map of variants, so ingestion needs no schema. This module scans every
value and merges the types of each field: integers and decimals widen to doubles, objects become a struct of
all their fields, and arrays stay arrays. Where merging would be lossy, as with strings mixed with numbers,
that part of the type stays a variant, which preserves any JSON value.
"""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    is_variant_null,
    length,
    lit,
    lower,
    map_entries,
    regexp_replace,
    schema_of_variant,
    struct,
    to_json,
    translate,
    try_element_at,
    upper,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    NullType,
    StructField,
    StructType,
    VariantType,
)

from ticklake.functions.names import named
from ticklake.functions.reuse import bind
from ticklake.schemas import LONG, EMPTY_SCHEMA, NUMBER
from ticklake.sources.scratch import cached

VARIANT_TYPE = VariantType()
MAX_FIELDS = 1000
# An object used as a map has an unbounded set of keys. A field that exceeds these limits on schema count, length
# or nesting depth stays a variant, which also bounds the data collected to the driver.
MOST_SHAPES = 32
LONGEST_SHAPE = 2000
DEEPEST_SHAPE = 8
# A double represents every integer of up to this many digits exactly.
MAX_EXACT_DOUBLE_DIGITS = 15
QUOTED_NAME_PATTERN = "`[^`]*`"


@dataclass(frozen=True)
class DiscoveredField:
    """An inferred field with its most frequent spelling, tick count and target column.

    ``key`` is the case-folded name shared by all its spellings.
    """

    name: str
    ticks: int
    column: str
    data_type: DataType
    key: str

    def __str__(self) -> str:
        return f"{self.name} in {self.ticks} ticks, as column {self.column} of type {self.data_type.simpleString()}"


def discover_fields(
    ticks: DataFrame,
    reserved: Collection[str],
    stored_schema: StructType = EMPTY_SCHEMA,
    most_fields: int = MAX_FIELDS,
) -> tuple[DiscoveredField, ...]:
    """Infer the fields in the ``undeclared`` maps of all ticks, excluding ``reserved`` column names.

    Column names are case-insensitive, so spellings that differ only in case are one field. A field keeps its
    column in ``stored_schema`` if existing files remain readable. Otherwise it moves to ``<name>_2`` and so on,
    because a type change would require a table rewrite. Raises ``ValueError`` above ``most_fields`` fields.
    """
    entries = ticks.select(explode("undeclared").alias("name", "value")).withColumn(
        "key", _casefold_column(col("name"))
    )
    value_schema = regexp_replace(
        schema_of_variant("value"),
        rf"({QUOTED_NAME_PATTERN})|(DECIMAL)\(\d+,[1-9]\d*\)",
        "$1$2",
    )
    bounded_schema = bind(
        value_schema,
        lambda ddl: when(length(ddl) <= LONGEST_SHAPE, ddl).otherwise("VARIANT"),
    )
    has_long_integer = to_json("value").rlike(
        rf"(?<![\d.])\d{{{MAX_EXACT_DOUBLE_DIGITS + 1}}}"
    )
    grouped = entries.filter(
        ~col("key").isin([_casefold_name(name) for name in reserved])
    ).groupBy("key", "name", bounded_schema.alias("shape"))
    with cached(
        grouped.agg(
            F.count("key").alias("ticks"), bool_or(has_long_integer).alias("is_long")
        )
    ) as schema_stats:
        aggregates = F.sum("ticks").alias("ticks"), bool_or("is_long").alias("is_long")
        name_stats = schema_stats.groupBy("key", "name").agg(*aggregates)
        most_frequent_name = F.min(struct((-col("ticks")).alias("rank"), "name"))[
            "name"
        ]
        fields = (
            name_stats.groupBy("key")
            .agg(most_frequent_name, *aggregates)
            .take(most_fields + 1)
        )
        if len(fields) > most_fields:
            raise ValueError(
                f"The ticks have more than {most_fields} undeclared fields; declare the wanted ones"
            )
        schemas = schema_stats.select("key", "shape").distinct()
        keys_within_limit = (
            schemas.groupBy("key").count().filter(col("count") <= MOST_SHAPES)
        )
        schema_lists = (
            schemas.join(broadcast(keys_within_limit), "key", "left_semi")
            .groupBy("key")
            .agg(collect_list("shape"))
        )
        schemas_by_key = dict(schema_lists.collect())

    discovered = []
    used_names = {*map(_casefold_name, reserved), *(row.key for row in fields)}
    for key, name, tick_count, is_long in sorted(fields):
        data_types = [
            _parse_variant_schema(ddl)
            for ddl in sorted(schemas_by_key.get(key, ["VARIANT"]))
        ]
        column = _resolve_column(
            name, data_types, is_long, stored_schema, used_names - {key}
        )
        used_names.add(_casefold_name(column.name))
        discovered.append(
            DiscoveredField(name, tick_count, column.name, column.dataType, key)
        )
    return tuple(discovered)


def with_discovered_fields(
    ticks: DataFrame, fields: Sequence[DiscoveredField]
) -> DataFrame:
    """Replace the ``undeclared`` map with a typed column for each field.

    If a tick has several spellings of a field, use the most frequent one overall, falling back to the last entry.
    """

    def extract_field(field: DiscoveredField) -> Column:
        entries = map_entries("undeclared")
        casefold_matches = F.filter(
            entries, lambda entry: _casefold_column(entry["key"]) == field.key
        )
        exact_matches = F.filter(entries, lambda entry: entry["key"] == field.name)
        selected = try_element_at(concat(casefold_matches, exact_matches), lit(-1))[
            "value"
        ]
        return bind(
            selected,
            lambda value: when(~is_variant_null(value), value.cast(field.data_type)),
        )

    declared = [named(name) for name in ticks.columns if name != "undeclared"]
    return ticks.select(
        *declared, *[extract_field(field).alias(field.column) for field in fields]
    )


def _resolve_column(
    name: str,
    data_types: list[DataType],
    has_long_integer: bool,
    stored_schema: StructType,
    used_names: set[str],
) -> StructField:
    stored_by_key = {_casefold_name(field.name): field for field in stored_schema}
    for suffix in count(1):
        candidate = name if suffix == 1 and name else f"{name}_{suffix}"
        if _casefold_name(candidate) not in used_names:
            existing = stored_by_key.get(
                _casefold_name(candidate), StructField(candidate, NullType())
            )
            merged = _to_storable_type(
                reduce(
                    lambda acc, data_type: _merge_types(
                        acc, data_type, has_long_integer
                    ),
                    data_types,
                    existing.dataType,
                )
            )
            if existing.dataType == NullType() or _is_additive_change(
                existing.dataType, merged
            ):
                return StructField(existing.name, merged)


def _parse_variant_schema(ddl: str) -> DataType:
    return DataType.fromDDL(
        re.sub(
            f"({QUOTED_NAME_PATTERN})|OBJECT<", lambda match: match[1] or "STRUCT<", ddl
        )
    )


def _merge_types(existing: DataType, new: DataType, has_long_integer: bool) -> DataType:
    """Return a common supertype. ``has_long_integer`` means that widening to double could lose precision."""
    if isinstance(new, DecimalType):
        new = NUMBER if new.precision <= MAX_EXACT_DOUBLE_DIGITS else VARIANT_TYPE
    if isinstance(new, ArrayType) and isinstance(existing, ArrayType | NullType):
        return ArrayType(
            _merge_types(
                getattr(existing, "elementType", existing),
                new.elementType,
                has_long_integer,
            )
        )
    if isinstance(new, StructType) and isinstance(existing, StructType | NullType):
        field_types = {
            field.name: field.dataType for field in getattr(existing, "fields", [])
        }
        for field in new:
            field_types[field.name] = _merge_types(
                field_types.get(field.name, NullType()),
                field.dataType,
                has_long_integer,
            )
        return StructType(
            [StructField(name, data_type) for name, data_type in field_types.items()]
        )
    if len(data_types := {existing, new} - {NullType()}) < 2:
        return next(iter(data_types), existing)
    return (
        NUMBER
        if data_types == {LONG, NUMBER} and not has_long_integer
        else VARIANT_TYPE
    )


def _to_storable_type(data_type: DataType, depth: int = 0) -> DataType:
    """Fall back to variant wherever a type is nested too deeply or is invalid for Parquet or Spark column names."""
    if depth > DEEPEST_SHAPE or data_type == NullType():
        return VARIANT_TYPE
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_storable_type(data_type.elementType, depth + 1))
    if not isinstance(data_type, StructType):
        return data_type
    if not data_type.names or len(
        {_casefold_name(name) for name in data_type.names if name}
    ) < len(data_type.names):
        return VARIANT_TYPE
    return StructType(
        [
            StructField(field.name, _to_storable_type(field.dataType, depth + 1))
            for field in data_type
        ]
    )


def _is_additive_change(old: DataType, new: DataType) -> bool:
    if isinstance(old, ArrayType) and isinstance(new, ArrayType):
        return _is_additive_change(old.elementType, new.elementType)
    if isinstance(old, StructType) and isinstance(new, StructType):
        return all(
            _is_additive_change(field.dataType, new[field.name].dataType)
            for field in old
        )
    return old == new


def _casefold_column(name: Column) -> Column:
    """Case-fold a name. Spark also treats a dotted capital I as i, and a long s as s."""
    return lower(translate(upper(name), "İ", "I"))


def _casefold_name(name: str) -> str:
    return name.upper().replace("İ", "I").lower()
