"""Strictly typed field accessors for JSON strings.

``from_json`` coerces the number 5 to the string '5' and accepts duplicate keys. This module parses each string once
into a variant, and the accessors return null unless the field has the expected JSON type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from replygate.functions.evaluation import evaluate_once

PARSED_JSON_COLUMN = "_document"


def with_parsed_json(df: DataFrame, json_col: str) -> DataFrame:
    """Parse ``json_col`` for the accessors below. Only a single, complete object with no duplicate keys is valid."""
    # The parser ignores trailing content after the first value. Parse [json,hash] with the hash as a sentinel:
    # finding it at index 1 proves there was no trailing content.
    parsed_df = df.withColumn(
        PARSED_JSON_COLUMN,
        expr(
            f"try_parse_json(concat('[', {json_col}, ',', xxhash64({json_col}), ']'))"
        ),
    )
    is_single_object = rf"try_variant_get({PARSED_JSON_COLUMN}, '$[1]', 'bigint') = xxhash64({json_col}) AND {json_col} RLIKE '^\\s*[{{]'"
    return parsed_df.withColumn(
        PARSED_JSON_COLUMN,
        evaluate_once(when(expr(is_single_object), col(PARSED_JSON_COLUMN))),
    )


def _variant_get_sql(path: str, sql_type: str) -> str:
    return f"try_variant_get({PARSED_JSON_COLUMN}, '$[0].{path}', '{sql_type}')"


def _variant_type_sql(path: str) -> str:
    return f"schema_of_variant({_variant_get_sql(path, 'variant')})"


def _get_string_sql(path: str) -> str:
    """Build SQL that extracts a string via binary: any JSON value casts to string, but only strings cast to binary."""
    return f"string({_variant_get_sql(path, 'binary')})"


def is_valid_json() -> Column:
    return col(PARSED_JSON_COLUMN).isNotNull()


def is_present(path: str) -> Column:
    """Return whether the path exists and is not JSON null."""
    return expr(f"coalesce({_variant_type_sql(path)} != 'VOID', false)")


def get_string(path: str) -> Column:
    return expr(_get_string_sql(path))


def get_int(path: str) -> Column:
    """Extract a 32-bit integer written without a fractional part or exponent."""
    return expr(
        f"if({_variant_type_sql(path)} = 'BIGINT', {_variant_get_sql(path, 'int')}, NULL)"
    )


def get_number(path: str, sql_type: str = "double") -> Column:
    return expr(
        f"if({_variant_type_sql(path)} IN ('STRING', 'BOOLEAN'), NULL, {_variant_get_sql(path, sql_type)})"
    )


def get_id(path: str, json_col: str) -> Column:
    """Extract an id: either a non-empty string, or a non-zero integer of any size as a decimal string.

    Variants do not distinguish integers wider than 64 bits from fractional numbers, so those rare values are read
    from the raw JSON.
    """
    large_int_sql = (
        f"regexp_substr(get_json_object({json_col}, '$.{path}'), '^-?[0-9]+$')"
    )
    integer_sql = f"""CASE WHEN {_variant_type_sql(path)} = 'BIGINT' THEN nullif({_variant_get_sql(path, "string")}, '0')
        WHEN {_variant_get_sql(path, "double")} IS NOT NULL THEN {large_int_sql} END"""
    return expr(f"nullif(coalesce({_get_string_sql(path)}, {integer_sql}), '')")
