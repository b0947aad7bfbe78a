"""Strict JSON parsing and type-checked variant accessors."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    inline,
    is_variant_null,
    isnull,
    lit,
    schema_of_variant,
    size,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unparsed",
}


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column | str, schema: str
) -> DataFrame:
    """Parse `text` into a struct column with `schema`; null unless it is exactly one well-formed JSON object.

    Unknown fields are ignored, but a known field that does not match its declared type makes the record malformed.
    Declare a field as `variant` to accept any value.

    On its own, `from_json` ignores anything after the first value and returns partial results for truncated
    input. To detect both, the text is parsed as an array element between two random sentinels, which must both be
    present. The result goes through `inline` so that predicate pushdown does not duplicate the parsing.
    """
    sentinel = uuid.uuid4().hex
    wrapped = concat(
        lit(f'{{"_values":[{{"_mark":"{sentinel}"}},'),
        text,
        lit(f',{{"_mark":"{sentinel}"}}]}}'),
    )
    element_schema = StructType.fromDDL(schema).add("_mark", StringType())
    wrapper_schema = (
        StructType()
        .add("_values", ArrayType(element_schema))
        .add("_unparsed", StringType())
    )
    parsed = from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)
    first, value, last = (get("_values", index) for index in range(3))
    is_valid = (
        isnull("_unparsed")
        & (size("_values") == 3)
        & (first["_mark"] == sentinel)
        & (last["_mark"] == sentinel)
    )
    return (
        df.select("*", inline(array(parsed)))
        .withColumn(output_col, when(is_valid, value.dropFields("_mark")))
        .drop("_values", "_unparsed")
    )


def member(value: Column, field_name: str) -> Column:
    """Extract a field from a variant; null if the field is missing or the variant is not an object."""
    return try_variant_get(value, f'$["{field_name}"]', "variant")


def is_present(value: Column) -> Column:
    """Check that a variant is neither SQL null nor JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def as_object(value: Column) -> Column:
    """Return an empty struct if the variant is an object, otherwise null."""
    return value.try_cast("struct<>")


def as_list(value: Column) -> Column:
    """Return the variant's elements if it is an array, otherwise null."""
    return value.try_cast("array<variant>")


def as_text(value: Column) -> Column:
    """Return the variant's value if it is a string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column) -> Column:
    """Return the variant's value if it is a 64-bit integer, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))
