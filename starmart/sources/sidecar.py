"""Sidecar files: JSON column lists that define the schema of a CSV extract.

A sidecar is an array of ``{"column_name", "data_type", "is_nullable"}`` in column order, using the
type names and ``YES``/``NO`` values of the SQL information schema.
"""

import json
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Maps SQL type names to Spark types. Unlisted types are treated as strings.
SPARK_TYPES = {
    "smallint": ShortType(),
    "integer": IntegerType(),
    "bigint": LongType(),
    "numeric": DecimalType(38, 18),
    "real": FloatType(),
    "double precision": DoubleType(),
    "boolean": BooleanType(),
    "bytea": BinaryType(),
    "date": DateType(),
    "timestamp without time zone": TimestampNTZType(),
    "timestamp with time zone": TimestampType(),
}

_SQL_TYPES = {type(spark_type): name for name, spark_type in SPARK_TYPES.items()}


def schema_to_sidecar(
    schema: StructType, required_columns: Collection[str] = ()
) -> list[dict[str, str]]:
    """Convert a Spark schema to sidecar entries, marking ``required_columns`` as non-nullable."""
    return [
        {
            "column_name": field.name,
            "data_type": _SQL_TYPES.get(type(field.dataType), "text"),
            "is_nullable": "NO" if field.name in required_columns else "YES",
        }
        for field in schema
    ]


def sidecar_to_schema(sidecar: str) -> StructType:
    """Convert sidecar JSON to a Spark schema."""
    return StructType(
        [
            StructField(
                entry["column_name"].lower(),
                SPARK_TYPES.get(entry["data_type"].lower(), StringType()),
                entry["is_nullable"] == "YES",
            )
            for entry in json.loads(sidecar)
        ]
    )


def parse_sidecar_entries(sidecar: Column) -> Column:
    """Parse a column of sidecar JSON into an array of structs; see ``is_valid_sidecar``."""
    entries_ddl = (
        "array<struct<column_name: string, data_type: string, is_nullable: string>>"
    )
    # The parser ignores anything after the first JSON value. To detect trailing content, parse
    # [<text>, "<hash>"] and check that the second element is the hash, which the text cannot contain.
    checksum = F.sha2(sidecar, 256)
    wrapped_json = F.try_parse_json(
        F.concat(F.lit("["), sidecar, F.lit(',"'), checksum, F.lit('"]'))
    )

    def extract_entries(pair: Column) -> Column:
        is_fully_parsed = F.try_variant_get(pair, "$[1]", "string") == checksum
        document = F.try_variant_get(pair, "$[0]", "variant")
        # Check the types first, because the cast would coerce a numeric name to a string.
        has_string_fields = ~F.schema_of_variant(document).rlike(
            r"\b(?:column_name|data_type): (?!STRING)"
        )
        return F.when(
            is_fully_parsed & has_string_fields,
            F.try_variant_get(document, "$", entries_ddl),
        )

    # Transform a single-element array so that the JSON is parsed only once.
    return F.get(F.transform(F.array(wrapped_json), extract_entries), 0)


def is_valid_sidecar(entries: Column) -> Column:
    """Check that parsed ``entries`` is non-null and each has a column name, type and nullability."""

    def is_valid_entry(entry: Column) -> Column:
        has_name_and_type = (
            entry["column_name"].isNotNull() & entry["data_type"].isNotNull()
        )
        return has_name_and_type & entry["is_nullable"].isin("YES", "NO")

    return F.coalesce(F.forall(entries, is_valid_entry), F.lit(False))


def spark_type_name(data_type: Column) -> Column:
    """Map a SQL type name (case-insensitive) to the corresponding Spark type name."""
    type_map = F.map_from_arrays(
        F.lit(list(SPARK_TYPES)),
        F.lit([spark_type.simpleString() for spark_type in SPARK_TYPES.values()]),
    )
    return F.coalesce(F.try_element_at(type_map, F.lower(data_type)), F.lit("string"))
