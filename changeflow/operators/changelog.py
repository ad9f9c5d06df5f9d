"""Typed changelogs for a single table with a primary key.

*Typed changes* have an ``op`` (``c``, ``u`` or ``d``) and the structs ``before`` and ``after``,
which are null when the row image is absent or has a null key.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    ShortType,
    StructField,
    StructType,
)

from changeflow.functions.json_values import extract_typed_field
from changeflow.plans.frames import (
    as_schema,
    with_columns_computed_once,
    make_unique_name,
)

# Metadata columns stored alongside a table's data columns in changelogs, topics and mirrors.
RESERVED_NAMES = frozenset(
    "seq op step row_kind before after is_tombstone is_usable proc_time batch "
    "msg_key msg_value msg_offset partition_no sent_at log_file log_pos log_row "
    "applied_seq to_seq valid_from valid_to".split()
)
# Decimal precision needed to hold any value of each integer type.
_INTEGER_PRECISION = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}


class KeyedSchema:
    """A table's ``declared`` schema and its primary key.

    Any column name is allowed, and topics use the declared names. DataFrames and stored tables use
    the sanitized names in ``schema``, where a reserved name such as ``seq`` becomes ``seq_``.
    """

    def __init__(self, schema: StructType | str, keys: Sequence[str]):
        self.declared = as_schema(schema).toNullable()
        if not keys or not set(keys) <= set(self.declared.names):
            raise ValueError(
                f"the key {keys} must be among the columns {self.declared.names}"
            )
        internal_names: dict[str, str] = {}
        for name in self.declared.names:
            sanitized = re.sub(r"\W", "_", name, flags=re.ASCII)
            internal_names[name] = make_unique_name(
                sanitized, [*RESERVED_NAMES, *internal_names.values()]
            )
        self.schema = StructType(
            [StructField(internal_names[f.name], f.dataType) for f in self.declared]
        )
        self.keys = [internal_names[key] for key in keys]
        self.values = [name for name in self.schema.names if name not in self.keys]

    def as_declared(self, names: Sequence[str] | None = None) -> list[Column]:
        """Return the given ``schema`` columns (all by default) aliased to their declared names."""
        declared_names = dict(zip(self.schema.names, self.declared.names, strict=True))
        return [
            col(name).alias(declared_names[name]) for name in names or self.schema.names
        ]

    def extended(self, extra_ddl: str, keys_only: bool = False) -> StructType:
        """Return the schema, or only its key fields, with the fields of ``extra_ddl`` appended."""
        base_fields = (
            [self.schema[key] for key in self.keys] if keys_only else self.schema.fields
        )
        return StructType([*base_fields, *as_schema(extra_ddl)])


def validate_column_mapping(source: StructType, target: StructType) -> None:
    """Raise ``ValueError`` if the column counts differ or a cast by position could lose data."""
    if len(source) != len(target):
        raise ValueError(
            f"the source has {len(source)} columns, but the target has {len(target)}"
        )
    for source_field, target_field in zip(source, target, strict=True):
        if not _is_lossless_cast(source_field.dataType, target_field.dataType):
            raise ValueError(
                f"cannot copy {source_field.simpleString()} into {target_field.simpleString()}"
            )


def _is_lossless_cast(from_type: DataType, to_type: DataType) -> bool:
    match from_type, to_type:
        case IntegralType(), IntegralType():
            return _INTEGER_PRECISION[from_type] <= _INTEGER_PRECISION[to_type]
        case IntegralType(), DecimalType():
            return _INTEGER_PRECISION[from_type] <= to_type.precision - to_type.scale
        case DecimalType(), DecimalType():
            return (
                0
                <= to_type.scale - from_type.scale
                <= to_type.precision - from_type.precision
            )
        case FloatType(), DoubleType():
            return True
    return from_type == to_type


def _cast_by_position(
    source: StructType, target: StructType, prefix: str = ""
) -> list[Column]:
    validate_column_mapping(source, target)
    return [
        col(prefix + source_field.name)
        .cast(target_field.dataType)
        .alias(target_field.name)
        for source_field, target_field in zip(source, target, strict=True)
    ]


def insert_select(df: DataFrame, target: StructType | str) -> DataFrame:
    """Cast all columns to a target schema by position, like ``INSERT INTO t SELECT *``."""
    return df.select(*_cast_by_position(df.schema, as_schema(target)))


def build_log_schema(source: StructType | str) -> StructType:
    """Build a table's log schema: ``seq``, ``op``, and a before and after field per source column."""
    image_fields = [
        StructField(f"{side}_{field.name}", field.dataType)
        for side in ("before", "after")
        for field in as_schema(source)
    ]
    return StructType([*as_schema("seq BIGINT, op STRING"), *image_fields])


def to_typed_changes(
    log: DataFrame, source: StructType | str, target: KeyedSchema
) -> DataFrame:
    """Map ``before_<column>`` and ``after_<column>`` by position into structs of the target schema."""
    source = as_schema(source)
    images = {
        side: struct(*_cast_by_position(source, target.schema, f"{side}_"))
        for side in ("before", "after")
    }
    flat_columns = [f"{side}_{name}" for side in images for name in source.names]
    return _drop_keyless_images(
        log.withColumns(images).drop(*flat_columns), target.keys
    )


def typed_changes_from_json(
    changes: DataFrame, target: KeyedSchema, source: StructType | str | None = None
) -> DataFrame:
    """Convert parsed standard envelopes to typed changes, treating snapshot rows as creates.

    If the images use different field names, ``source`` lists them in the target's column order.
    """
    source = as_schema(source or target.declared)
    validate_column_mapping(source, target.schema)
    images = {
        f"_{side}": struct(
            *[extract_typed_field(side, field) for field in source]
        ).cast(target.schema)
        for side in ("before", "after")
    }
    typed = with_columns_computed_once(changes, **images).drop("before", "after")
    typed = typed.withColumnsRenamed({"_before": "before", "_after": "after"})
    return _drop_keyless_images(
        typed.withColumn("op", expr("if(op = 'r', 'c', op)")), target.keys
    )


def _drop_keyless_images(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    def nullify_if_keyless(side: str) -> Column:
        has_key = " AND ".join(f"{side}.`{key}` IS NOT NULL" for key in keys)
        return expr(f"if({has_key}, {side}, NULL)")

    return changes.withColumns(
        {side: nullify_if_keyless(side) for side in ("before", "after")}
    )


def _key_changed_sql(keys: Sequence[str]) -> str:
    """Build a SQL predicate that is true if both images are non-null and their keys differ."""
    return (
        f"({' OR '.join(f'before.`{key}` <> after.`{key}`' for key in keys)}) IS TRUE"
    )


def build_keyed_changelog(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Expand typed changes into rows with a ``row_kind``, ordered within a change by ``step``.

    A create emits ``+I`` and a delete ``-D``. An update emits ``-U`` with the old row and ``+U``
    with the new one, or ``-D`` and ``+I`` if it changes the primary key.
    """
    key_changed = _key_changed_sql(keys)
    rows = changes.selectExpr(
        "* EXCEPT (op, before, after)",
        f"""stack(2,
              0, CASE op WHEN 'd' THEN '-D' WHEN 'u' THEN if({key_changed}, '-D', '-U') END, before,
              1, CASE op WHEN 'c' THEN '+I' WHEN 'u' THEN if({key_changed}, '+I', '+U') END, after
            ) AS (step, row_kind, _row)""",
    )
    return rows.filter("row_kind IS NOT NULL AND _row IS NOT NULL").selectExpr(
        "* EXCEPT (_row)", "_row.*"
    )


def changes_to_upserts(
    changes: DataFrame, table: KeyedSchema, keep: Sequence[str] = ("seq",)
) -> DataFrame:
    """Convert typed changes to per-key upserts and tombstones (``is_tombstone``).

    A change emits at most one row per key, so an update that keeps its key is a single upsert.
    Tombstones have null value columns. The columns listed in ``keep`` are passed through.
    """
    deletes_old_key = (
        f"op = 'd' OR op = 'u' AND (after IS NULL OR {_key_changed_sql(table.keys)})"
    )
    rows = changes.selectExpr(
        *keep,
        f"""stack(2,
              true, if({deletes_old_key}, before, NULL),
              false, if(op IN ('c', 'u'), after, NULL)
            ) AS (is_tombstone, _row)""",
    )
    return rows.filter("_row IS NOT NULL").selectExpr(
        "* EXCEPT (_row)",
        *[f"_row.`{key}`" for key in table.keys],
        *[
            f"if(is_tombstone, NULL, _row.`{name}`) AS `{name}`"
            for name in table.values
        ],
    )
