"""Read CSV files that have no schema, using lossless type inference.

Sample-based inference turns the id ``007`` into 7, and ``2018.10`` (October) into 2018.1 (the first quarter). Here a
column is cast to a type only if every value round-trips to exactly the same string.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    get,
    posexplode_outer,
    size,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
)

from tallyward.functions.printing import format_csv_value
from tallyward.sources.csv_rows import CsvFiles, unreadable
from tallyward.sources.printed_tables import naming_unreadable_files, refuse
from tallyward.storage.evolution import INFERRED_METADATA
from tallyward.storage.scratch import materialise

NULL_MARKER = "NA"
# Candidate types in priority order, each with a regex pre-filter that skips the cast for most other values.
_TYPE_PATTERNS = {
    BooleanType(): "TRUE|FALSE",
    DateType(): "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    LongType(): "-?[0-9]{1,19}",
    DoubleType(): r"-?[0-9]+(\.[0-9]+)?",
}


def _is_round_trip_safe(cell: Column, data_type: DataType) -> Column:
    round_trips = format_csv_value(cell.try_cast(data_type), data_type).eqNullSafe(cell)
    return when(
        cell.rlike(rf"\A(?:{_TYPE_PATTERNS[data_type]})\z"), round_trips
    ).otherwise(False)


def infer_types(df: DataFrame, n_columns: int) -> list[DataType]:
    """Infer the type of each position in the ``cells`` arrays in one full pass. All-null columns are strings."""
    # The round-trip check is slow and most values repeat, so deduplicate first.
    cells = (
        df.select(posexplode_outer("cells").alias("place", "cell")).dropna().distinct()
    )
    # Count failures instead of using bool_and, because Spark optimises away a distinct before bool_and.
    type_checks = cells.groupBy("place").agg(
        *[
            count_if(~_is_round_trip_safe(col("cell"), dtype)) == 0
            for dtype in _TYPE_PATTERNS
        ]
    )
    types: list[DataType] = [StringType()] * n_columns
    for index, *safe_flags in type_checks.collect():
        types[index] = next(
            (dtype for dtype, is_safe in zip(_TYPE_PATTERNS, safe_flags) if is_safe),
            StringType(),
        )
    return types


def _read_header(source: CsvFiles, path: str) -> list[str]:
    """Return the column names from the header, which must match in all files. Unnamed columns are named by position."""
    headers = {file: row.cells for file, row in source.heading_rows(1).items()}
    refuse([] if headers else [path], "there is no heading line")
    expected = headers[min(headers)]
    refuse(
        (file for file, cells in headers.items() if cells != expected),
        f"the headings differ from {min(headers)}",
    )
    names = [name or f"column_{position}" for position, name in enumerate(expected, 1)]
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    refuse(headers if duplicates else [], f"the headings {duplicates} are repeated")
    return names


def read_untyped_csv(
    spark: SparkSession, path: str, text_columns: Sequence[str] = ()
) -> DataFrame:
    """Read a CSV file, or a directory of them, with a header row. Empty cells and ``NA`` are read as null.

    Each column gets the first lossless type of boolean, date, bigint and double, falling back to string.
    ``text_columns`` are always strings. All other columns are marked as inferred, so a declared type can override them
    in a history table. A row whose column count differs from the header raises an error that names the file.

    Lines are parsed once into a scratch table that is reused for type inference and for the result.
    """
    with naming_unreadable_files():
        source = CsvFiles(spark, path)
        names = _read_header(source, path)
        refuse(
            [path] if set(text_columns) - set(names) else [],
            f"the headings lack {list(text_columns)}",
        )
        malformed_row_error = unreadable(
            "row ", col("line_no"), f" doesn't have {len(names)} cells"
        )
        validated_cells = when(size("cells") == len(names), col("cells")).otherwise(
            malformed_row_error
        )
        parsed_df = (
            source.rows(len(names))
            .filter(col("line_no") > 1)
            .select(validated_cells.alias("cells"))
        )
        cells = {f"c{index}": get("cells", index) for index in range(len(names))}
        string_df = materialise(
            parsed_df.select(
                [
                    when(cell != NULL_MARKER, cell).alias(key)
                    for key, cell in cells.items()
                ]
            )
        )
    types = infer_types(string_df.select(array(*cells).alias("cells")), len(names))

    def cast_column(cell: Column, name: str, data_type: DataType) -> Column:
        return (
            cell.alias(name)
            if name in text_columns
            else cell.cast(data_type).alias(name, metadata=INFERRED_METADATA)
        )

    return string_df.select(*map(cast_column, map(col, cells), names, types))
