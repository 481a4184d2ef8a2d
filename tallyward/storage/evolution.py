"""Lossless schema evolution for stored tables.

Columns are matched by name, ignoring order and case. Columns are never dropped; rows that lack one are filled with
null. Numeric types are widened to a common type. A type inferred from text is overridden by the first declared type
received. Any other mismatch is a type conflict. Column renames are never inferred, but can be requested explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from tallyward.functions.cells import quoted
from tallyward.functions.printing import format_csv_value

# Column metadata that marks a type as inferred.
INFERRED_METADATA = {"inferred": True}

_INTEGRAL_TYPES = [ByteType(), ShortType(), IntegerType(), LongType()]
_NUMERIC_TYPES = [*_INTEGRAL_TYPES, FloatType(), DoubleType()]
_MAX_DECIMAL_PRECISION = 38


class TypeClashError(TypeError):
    """Raised when the stored and incoming types of ``column`` have no lossless common type."""

    def __init__(self, column: str, one: DataType, other: DataType, reason: str):
        super().__init__(
            f"column {column!r} is both {one.simpleString()} and {other.simpleString()}: {reason}"
        )
        self.column = column


class RenameError(ValueError):
    """Raised when a column can't be renamed as requested."""


def _find_common_type(stored: DataType, incoming: DataType) -> DataType | None:
    if stored == incoming:
        return stored
    if stored in _INTEGRAL_TYPES and incoming in _INTEGRAL_TYPES:
        return max(stored, incoming, key=_INTEGRAL_TYPES.index)
    if stored in _NUMERIC_TYPES and incoming in _NUMERIC_TYPES:
        return DoubleType()
    if isinstance(stored, DecimalType) and isinstance(incoming, DecimalType):
        scale = max(stored.scale, incoming.scale)
        precision = scale + max(
            stored.precision - stored.scale, incoming.precision - incoming.scale
        )
        return (
            DecimalType(precision, scale)
            if precision <= _MAX_DECIMAL_PRECISION
            else None
        )
    return None


def _index_fields_by_name(schema: StructType) -> dict[str, StructField]:
    fields = {field.name.lower(): field for field in schema.toNullable()}
    if len(fields) < len(schema):
        raise ValueError(f"two of the columns {schema.names} have the same name")
    return fields


def evolve_schema(stored: StructType, incoming: StructType) -> StructType:
    """Return the stored schema, widened as needed, with new columns appended. May raise :class:`TypeClashError`."""
    fields = _index_fields_by_name(stored)
    for key, new in _index_fields_by_name(incoming).items():
        old = fields.get(key)
        if new.dataType == NullType():
            fields[key] = old or StructField(
                new.name, StringType(), metadata=INFERRED_METADATA
            )
        elif old is None or (
            old.metadata == INFERRED_METADATA and new.metadata != INFERRED_METADATA
        ):
            fields[key] = StructField(
                (old or new).name, new.dataType, metadata=new.metadata
            )
        elif new.metadata == INFERRED_METADATA:
            # If both types are inferred and incompatible, fall back to string, which can represent any value.
            if old.metadata == INFERRED_METADATA:
                inferred_type = (
                    _find_common_type(old.dataType, new.dataType) or StringType()
                )
                fields[key] = StructField(
                    old.name, inferred_type, metadata=INFERRED_METADATA
                )
        elif common_type := _find_common_type(old.dataType, new.dataType):
            fields[key] = StructField(old.name, common_type)
        else:
            raise TypeClashError(
                old.name,
                old.dataType,
                new.dataType,
                "the first is stored, the second delivered",
            )
    return StructType(list(fields.values()))


def _cast_field(field: StructField, target: DataType) -> Column:
    """Cast a column to ``target``. Inferred columns are cast from their original string representation."""
    value = col(quoted(field.name))
    if field.dataType == target:
        return value
    return (
        format_csv_value(value, field.dataType)
        if field.metadata == INFERRED_METADATA
        else value
    ).try_cast(target)


def _is_lossy_cast(field: StructField, target: DataType) -> Column:
    """Check whether a cast changes a value's string representation, e.g. ``007`` cast to a number."""
    return ~format_csv_value(_cast_field(field, target), target).eqNullSafe(
        format_csv_value(quoted(field.name), field.dataType)
    )


def check_lossless(df: DataFrame, schema: StructType) -> None:
    """Raise :class:`TypeClashError` if casting to ``schema`` would change any value.

    For example, a double can't represent every 17-digit id. The data is scanned only if a cast could be lossy.
    """
    targets = _index_fields_by_name(schema)
    risky_casts = []
    for key, field in _index_fields_by_name(df.schema).items():
        if field.dataType != targets[key].dataType and (
            field.metadata == INFERRED_METADATA or field.dataType == LongType()
        ):
            risky_casts.append((field, targets[key].dataType))
    if risky_casts:
        counts = df.agg(
            *[count_if(_is_lossy_cast(*cast)) for cast in risky_casts]
        ).first()
        for (field, target), n_lossy in zip(risky_casts, counts):
            if n_lossy:
                raise TypeClashError(
                    field.name,
                    field.dataType,
                    target,
                    f"{n_lossy} of its values would change",
                )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match a schema from :func:`evolve_schema`, filling missing columns with null."""
    fields = _index_fields_by_name(df.schema)
    columns = []
    if list(fields.values()) == schema.fields:
        return df
    for key, target in _index_fields_by_name(schema).items():
        value = (
            _cast_field(fields[key], target.dataType) if key in fields else lit(None)
        )
        columns.append(
            value.cast(target.dataType).alias(target.name, metadata=target.metadata)
        )
    return df.select(columns)


def rename_column(df: DataFrame, old_name: str, new_name: str) -> DataFrame:
    """Rename the column ``old_name`` to ``new_name``, coalescing the two if ``new_name`` already exists.

    The merged type follows the schema evolution rules, which may raise :class:`TypeClashError`. Raises
    :class:`RenameError` if a row has conflicting values in the two columns, since one would be lost.
    """
    fields = _index_fields_by_name(df.schema)
    source = fields.get(old_name.lower())
    target = fields.get(new_name.lower())
    if source is None:
        raise RenameError(f"there is no column {old_name!r} among {df.columns}")
    if target in (None, source):
        return df.withColumnRenamed(source.name, new_name)

    renamed_field = StructField(new_name, source.dataType, metadata=source.metadata)
    merged_field = evolve_schema(StructType([renamed_field]), StructType([target]))[0]
    cast_schema = StructType(
        [StructField(field.name, merged_field.dataType) for field in (source, target)]
    )
    check_lossless(df.select(*map(quoted, cast_schema.names)), cast_schema)
    source_col, target_col = (
        _cast_field(field, merged_field.dataType) for field in (source, target)
    )
    if n_conflicts := df.filter(source_col != target_col).count():
        raise RenameError(
            f"{source.name!r} and {target.name!r} differ in {n_conflicts} of the rows that have both"
        )
    merged_col = coalesce(source_col, target_col).alias(
        new_name, metadata=merged_field.metadata
    )
    remaining = [field for field in fields.values() if field is not target]
    return df.select(
        [merged_col if field is source else quoted(field.name) for field in remaining]
    )


def merge_matching_rows(
    old_df: DataFrame,
    old_names: Sequence[str],
    new_df: DataFrame,
    new_names: Sequence[str],
) -> DataFrame:
    """Merge two DataFrames aligned by :func:`conform_to_schema`, given the original column names of each.

    Rows that match on all shared columns, using null-safe equality, are coalesced into one. Unmatched rows are kept.
    The result may contain duplicates.
    """
    old_cols, new_cols = (
        {name.lower() for name in names} for names in (old_names, new_names)
    )
    if old_cols == new_cols:
        return old_df.union(new_df)
    col_pairs = {
        name: [col(f"{side}.{quoted(name)}") for side in ("old", "new")]
        for name in old_df.columns
    }
    conditions = [
        old.eqNullSafe(new)
        for name, (old, new) in col_pairs.items()
        if name.lower() in old_cols & new_cols
    ]
    joined_df = (
        old_df.distinct()
        .alias("old")
        .join(new_df.distinct().alias("new"), conditions, "full")
    )
    return joined_df.select(
        [coalesce(*values).alias(name) for name, values in col_pairs.items()]
    )
