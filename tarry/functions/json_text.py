"""Strict JSON parsing: anything other than exactly one well-formed object parses to null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    concat,
    from_json,
    get,
    left,
    lit,
    map_entries,
    regexp_replace,
    replace,
    reverse,
    size,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from tarry.functions.binding import let

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_WELL_FORMED_CONTENT = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
# Matches a field name, string value or run of digits; the groups capture what `outline` keeps.
_TOKEN = rf'("{_WELL_FORMED_CONTENT}"\s*+:)|("){_WELL_FORMED_CONTENT}(")|([1-9])[0-9]++'
_END_OF_VALUE = r"\s*+[,}\]]"
# Matches candidate numbers that a parser could reformat: anything but a plain integer.
_LOSSY_NUMBER = rf"[:,\[]\s*+(?:-0|-?\d++[.eE][-+.\deE]*+){_END_OF_VALUE}"
# Captures the text before the next number outside a string literal, then the number itself.
_NEXT_NUMBER = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    rf"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+)(?={_END_OF_VALUE})"
)


def _parse_single_value(text: Column, data_type: str, sentinel_field: str) -> Column:
    """Parse `text` as `data_type`, working around two limitations of `from_json`.

    `from_json` ignores trailing content, so the text is wrapped in an array ending in a sentinel
    that holds its hash. The sentinel is the second of two elements only if the text is exactly one
    value. `from_json` also continues after errors inside a field, which only a top-level struct
    can report.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(
        lit('{"both":['), text, lit(f',{{"{sentinel_field}":"'), sentinel, lit('"}]}')
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        elements = parsed["both"]
        is_single_value = (size(elements) == 2) & (
            get(elements, 1)[sentinel_field] == sentinel
        )
        return when(parsed["corrupt"].isNull() & is_single_value, get(elements, 0))

    schema = f"both array<{data_type}>, corrupt string"
    return let(from_json(wrapped, schema, _STRICT_JSON), unwrap_if_valid)


def parse_string_fields(text: Column, names: Sequence[str]) -> Column:
    """Return the named top-level fields of a JSON object as a struct of strings.

    Names are case-sensitive, and the last occurrence of a duplicate key is used. Non-string
    values are returned as JSON text, with numbers in their original format.

    `from_json` would convert `1.10` or `1e3` to a double. If a text contains such a number, all
    of its numbers are quoted before parsing and wrapped in markers derived from the text's hash.
    """
    fields_ddl = ", ".join(f"`{name}`: string" for name in names)
    text_hash = xxhash64(text).cast("string")
    start_marker = concat(lit("<"), text_hash)
    end_marker = concat(lit(">"), text_hash)
    quote = lit('"')

    def parse(json: Column) -> Column:
        return _parse_single_value(json, f"struct<{fields_ddl}>", names[0])

    def strip_markers(value: Column) -> Column:
        for marker in (
            concat(quote, start_marker),
            concat(end_marker, quote),
            start_marker,
            end_marker,
        ):
            value = replace(value, marker)
        return value

    replacement = concat(lit('$1"'), start_marker, lit("$2"), end_marker, quote)
    lossless_record = let(
        parse(regexp_replace(text, _NEXT_NUMBER, replacement)),
        lambda record: when(
            record.isNotNull(),
            struct(*(strip_markers(record[name]).alias(name) for name in names)),
        ),
    )
    return when(text.rlike(_LOSSY_NUMBER), lossless_record).otherwise(parse(text))


def outline(text: Column) -> Column:
    """Empty the string values of JSON text and truncate its numbers, without parsing it.

    Field names, value types and syntax errors are preserved, and most inputs normalize to the
    same string.
    """
    return regexp_replace(text, _TOKEN, "$1$2$3$4")


def infer_field_types(text: Column) -> Column:
    """List a JSON object's top-level fields as structs of `field_name` and `json_type`.

    `"1"` and `1` are indistinguishable when parsed as strings, so every string literal is first
    prefixed with `s`. A value's first character then identifies its type.
    """

    def describe_field(name: Column, value: Column) -> Column:
        first_char = left(value, lit(1))
        json_type = (
            when(value.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return struct(
            substr(name, lit(2)).alias("field_name"), json_type.alias("json_type")
        )

    def describe_distinct_fields(entries: Column) -> Column:
        names = entries["key"]
        return transform(
            array_distinct(names),
            lambda name: describe_field(
                name, entries[array_position(names, name) - 1]["value"]
            ),
        )

    fields = _parse_single_value(
        regexp_replace(text, _STRING_LITERAL, '"s$1"'), "map<string, string>", ""
    )
    return let(reverse(map_entries(fields)), describe_distinct_fields)
