"""Strict parsing of landed text, where each line is a JSON object or an array of objects.

Spark's parser would convert a number such as 1.50 to a double and lose its original text, so
numbers and booleans are first quoted and prefixed with a marker. Every value then parses as a
*token*: a string that preserves both its JSON type and its exact text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType

JSON_OBJECT_TYPE = MapType(StringType(), StringType())

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A code point that Unicode reserves for internal use.
_LITERAL_MARKER = "\ufdd0"
# Captures the text before the next unquoted number or boolean, then the literal itself.
_UNQUOTED_LITERAL_PATTERN = (
    r'\G((?:[^"\-0-9tf]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(true|false|-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)


def is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


def split_non_blank_lines(content: Column | str) -> Column:
    """Split file content into non-blank lines, using the same separators as Spark's text source."""
    return F.filter(F.split(content, r"[\r\n]+"), lambda line: ~is_blank(line))


def parse_json_objects(line: Column, object_type: DataType) -> Column:
    """Parse a line's JSON objects into an array of `object_type`; return null for other input.

    `object_type` is a struct or map whose values are string tokens.

    `from_json` stops after the first complete value. To detect trailing content, the line is
    wrapped in an array ending with a `[null]` sentinel, reached only if nothing follows the value.
    """
    is_object = line.rlike(r"^\s*\{")
    array_json = F.when(is_object, F.concat(F.lit("["), line, F.lit("]"))).otherwise(
        line
    )
    quoted_json = F.regexp_replace(
        array_json, _UNQUOTED_LITERAL_PATTERN, f'$1"{_LITERAL_MARKER}$2"'
    )
    wrapped_json = F.concat(F.lit("["), quoted_json, F.lit(",[null]]"))
    parsed = F.from_json(
        wrapped_json, ArrayType(ArrayType(object_type)), _STRICT_JSON_OPTIONS
    )

    def validate_objects(arrays: Column) -> Column:
        objects = F.get(arrays, 0)
        sentinel = F.get(arrays, 1)
        is_complete = (
            (F.size(arrays) == 2)
            & (F.size(sentinel) == 1)
            & F.get(sentinel, 0).isNull()
        )
        only_objects = F.forall(objects, lambda element: element.isNotNull())
        return F.when(
            is_complete & only_objects & (~is_object | (F.size(objects) == 1)), objects
        )

    # Binding the result to a lambda variable makes Spark parse once, not once per reference.
    return F.get(F.transform(F.array(parsed), validate_objects), 0)


def infer_token_type(token: Column) -> Column:
    """Infer a token's type: 'null', 'bigint', 'double', 'boolean', or otherwise 'string'."""
    is_integer = (
        ~token.contains(".") & _strip_marker(token).try_cast("bigint").isNotNull()
    )
    return (
        F.when(token.isNull(), "null")
        .when(~token.startswith(_LITERAL_MARKER), "string")
        .when(_is_boolean(token), "boolean")
        .when(is_integer, "bigint")
        .otherwise("double")
    )


def cast_json_token(token: Column, sql_type: str = "string") -> Column:
    """Cast a token to 'double', 'bigint' or 'boolean'; a type mismatch such as "12" returns null.

    Casting to 'string' returns strings unchanged and any other value as JSON text.
    """
    is_literal = token.startswith(_LITERAL_MARKER)
    if sql_type == "string":
        nested_json = F.regexp_replace(token, f'"{_LITERAL_MARKER}([^"]*)"', "$1")
        return (
            F.when(is_literal, _strip_marker(token))
            .when(token.contains(_LITERAL_MARKER), nested_json)
            .otherwise(token)
        )
    matches_type = (
        is_literal & ~_is_boolean(token)
        if sql_type == "double"
        else infer_token_type(token) == sql_type
    )
    return F.when(matches_type, _strip_marker(token).try_cast(sql_type))


def infer_common_type(token_type: Column) -> Column:
    """Aggregate a group's token types into their narrowest common type."""

    def all_types_in(*allowed_types: str) -> Column:
        return F.every(token_type.isin("null", *allowed_types))

    return (
        F.when(all_types_in(), "string")
        .when(all_types_in("bigint"), "bigint")
        .when(all_types_in("bigint", "double"), "double")
        .when(all_types_in("boolean"), "boolean")
        .otherwise("string")
    )


def deduplicate_fields(fields: Column) -> Column:
    """Return the map entries of a parsed object, keeping the last occurrence of each key."""
    keys = F.map_keys(fields)
    entries = F.map_entries(fields)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    has_unique_keys = F.size(F.array_distinct(keys)) == F.size(keys)
    return F.when(has_unique_keys, entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )


def _strip_marker(token: Column) -> Column:
    return F.substr(token, F.lit(2))


def _is_boolean(token: Column) -> Column:
    return token.isin(f"{_LITERAL_MARKER}true", f"{_LITERAL_MARKER}false")
