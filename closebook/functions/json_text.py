"""Validation and value extraction for JSON text with an unknown schema."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    struct,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, IntegralType, StringType, StructType

# Disable the non-standard JSON extensions that Spark accepts by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_OR_BOOLEAN_PATTERN = r"-?[0-9][0-9.eE+-]*+|true|false"


def _is_valid_json(prefix: str, text: Column, suffix: str) -> Column:
    document = concat(lit(prefix), text, lit(suffix))
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "broken"}
    return from_json(document, "broken string", options)["broken"].isNull()


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one valid JSON value; false for null.

    Spark's parser ignores anything after the first value. Trailing text that parses inside an object
    fails inside an array and vice versa, so the text is validated in both wrappers.
    """
    return (
        text.isNotNull()
        & _is_valid_json('{"v":', text, "}")
        & _is_valid_json('{"v":[', text, "]}")
    )


def is_json_object(text: Column) -> Column:
    """Return whether the text is exactly one valid JSON object; false for null."""
    return is_json(text) & text.rlike(r"\A\s*\{")


def json_numbers(text: Column) -> Column:
    """Extract all numbers at any depth, with booleans as 1 and 0. Invalid JSON yields an empty array."""
    literals = regexp_extract_all(
        regexp_replace(text, _STRING_PATTERN, ""), lit(_NUMBER_OR_BOOLEAN_PATTERN), 0
    )
    values = transform(
        literals,
        lambda token: when(token == "true", 1.0)
        .when(token == "false", 0.0)
        .otherwise(token.cast("double")),
    )
    return when(is_json(text), values).otherwise(array())


def typed_value(variant: Column, data_type: DataType) -> Column:
    """Cast a JSON variant to `data_type`. A type mismatch nulls only the affected field or element.

    Strings are not coerced to numbers or vice versa. Integral types accept forms such as `12.0` or `1e3`.
    """
    source_type = schema_of_variant(variant)
    if isinstance(data_type, StructType):
        fields = (
            typed_value(
                try_variant_get(variant, f"$.{field.name}", "variant"), field.dataType
            ).alias(field.name)
            for field in data_type
        )
        return when(source_type.startswith("OBJECT"), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            variant.try_cast("array<variant>"),
            lambda item: typed_value(item, data_type.elementType),
        )
    if isinstance(data_type, StringType):
        return when(source_type == "STRING", variant.cast("string"))
    is_number = source_type.rlike("^(BIGINT|DECIMAL|DOUBLE)")
    if isinstance(data_type, IntegralType):
        is_number &= variant.try_cast("decimal(38,18)") % 1 == 0
    return when(is_number, variant.try_cast(data_type))
