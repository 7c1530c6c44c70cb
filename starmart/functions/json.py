"""Strict JSON parsing with Spark's built-in parser.

Spark stops after the first JSON value, so it accepts ``{"a": 1} junk``. To validate the whole input, it
is parsed as the first element of an array whose second element is a hash of the input. This sentinel
is parsed as the second element only if the input is exactly one value.

The logic is written as SQL strings so that DataFrame jobs and SQL users share one definition. Arguments
are column names or SQL expressions: ``text`` is unvalidated input, and ``value`` is compact JSON text.

Spark's parser also rounds numbers and loses whether a scalar was a string, and its VARIANT type rejects
duplicate keys. Before parsing, every scalar is therefore encoded as a type-tagged string:
``"a"`` becomes ``":a"``, and ``1e400`` becomes ``"1e400:"``. For duplicate keys, the last value is used.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.logic import any_of

_STANDARD_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"

# Fast path: most inputs are flat objects of simple values without escapes, which a regex can validate.
_SIMPLE_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_SIMPLE_MEMBER_PATTERN = rf"{_SIMPLE_STRING_PATTERN}: ?+(?:{_SIMPLE_STRING_PATTERN}|[1-9][0-9]*+|0|true|false|null)"
_SIMPLE_OBJECT_PATTERN = (
    rf"\A\{{{_SIMPLE_MEMBER_PATTERN}(?:, ?+{_SIMPLE_MEMBER_PATTERN})*+\}}\z"
)

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_SCALAR_PATTERN = rf'"({_STRING_BODY_PATTERN})"|([-+.\w]++)'
_TAGGED_SCALAR_PATTERN = rf'"([^":]++):"|("):({_STRING_BODY_PATTERN}")'
_STRING_OR_UNQUOTED_PATTERN = rf'"{_STRING_BODY_PATTERN}"|[^"]++'

# One JSON path segment: .name, ."name", ["name"] with single or double quotes, or [0].
_PATH_STEP_PATTERN = r'\."[^"]*"|\.[^.\[]+|\[[^\]]+\]'
_PATH_DELIMITER_PATTERN = r'^\."?|^\[.|.\]$|"$'


def is_json(text: str) -> Column:
    """Check whether ``text`` is exactly one standard JSON value. Null input returns false."""
    return F.expr(_is_json_sql(text))


def json_at(text: str, path: str) -> Column:
    """Extract the value at a path such as ``$.a[0].b``, or null if it is missing or the JSON is invalid."""
    return F.expr(_value_at_sql(text, _string_literal_sql(path)))


def with_json_fields(df: DataFrame, text: str, *field_names: str) -> DataFrame:
    """Add the given top-level fields of a JSON object as columns of compact JSON text.

    A column is null if the field is missing or the input is not a valid object, and the string ``null``
    for a JSON null. Unlike `json_at`, this parses each input only once, however often the fields are
    referenced, and skips inputs that cannot contain any of the fields.
    """
    may_contain_fields = any_of(
        F.expr(text).contains(substring) for substring in (*field_names, "\\")
    )
    schema = ", ".join(f"`:{name}` string" for name in field_names)
    parsed = f"from_json({_tagged_sql(text)}, '{schema}')"
    projection = ", ".join(
        f"{_untagged_sql(f'members.`:{name}`')} AS `{name}`" for name in field_names
    )
    fields = F.expr(f"transform(array({parsed}), members -> struct({projection}))")
    # The generator blocks predicate pushdown, so downstream filters do not repeat the parse.
    return df.select("*", F.inline_outer(F.when(may_contain_fields, fields)))


def json_length(value: str) -> Column:
    """Return the number of array elements or object keys, 1 for a scalar, or null for a missing value."""
    return F.expr(_length_sql(value))


def json_string(value: str) -> Column:
    """Decode a JSON string, returning null for any other type."""
    return F.expr(_string_sql(value))


def json_strings(value: str) -> Column:
    """Return the string elements of a JSON array, treating any other value as a one-element array."""
    return F.array_compact(
        F.expr(f"transform({_items_sql(value)}, item -> {_string_sql('item')})")
    )


def json_contains(value: str, target: str | float | bool | None) -> Column:
    """Check whether a value equals the scalar ``target`` or is an array containing it."""
    return F.expr(_contains_sql(value, _string_literal_sql(json.dumps(target))))


def json_object(struct_col: Column) -> Column:
    """Serialize a struct to JSON, keeping null fields."""
    return F.to_json(struct_col, {"ignoreNullFields": "false", "timeZone": "UTC"})


def register_json_functions(spark: SparkSession) -> None:
    """Register ``json_extract(doc, path)``, ``json_length(doc, path)`` and ``json_contains(doc, scalar, path)``."""
    value = _value_at_sql("doc", "path")
    definitions = {
        "json_extract(doc string, path string)": value,
        "json_length(doc string, path string DEFAULT '$')": _let_sql(
            "found", value, _length_sql("found")
        ),
        "json_contains(doc string, scalar string, path string DEFAULT '$')": (
            _let_sql("found", value, _contains_sql("found", "scalar"))
        ),
    }
    for signature, body in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def _is_json_sql(text: str) -> str:
    sentinel = f"string(xxhash64({text}))"
    parsed = f"from_json(concat('[', {text}, ',', {sentinel}, ']'), 'array<string>', {_STANDARD_JSON})"
    return f"({text} IS NOT NULL AND ({text} RLIKE r'{_SIMPLE_OBJECT_PATTERN}' OR get({parsed}, 1) <=> {sentinel}))"


def _string_literal_sql(text: str) -> str:
    return f"string(X'{text.encode().hex()}')"


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _tagged_sql(text: str) -> str:
    """Build SQL that type-tags every scalar in ``text``, or returns null for invalid JSON."""
    return f"""regexp_replace(if({_is_json_sql(text)}, {text}, NULL), r'{_SCALAR_PATTERN}', '"$2:$1"')"""


def _untagged_sql(fragment: str) -> str:
    """Build SQL that untags a parsed fragment. The parser returns strings decoded and other types as JSON."""
    quoted = f"regexp_replace(to_json(array(substr({fragment}, 2))), r'^.|.$', '')"
    untagged = f"regexp_replace({fragment}, r'{_TAGGED_SCALAR_PATTERN}', '$1$2$3')"
    # The parser escapes more characters than JSON requires.
    normalized_token = (
        """if(startswith(token, '"'), to_json(parse_json(token)), token)"""
    )
    tokens = f"regexp_extract_all({untagged}, r'{_STRING_OR_UNQUOTED_PATTERN}', 0)"
    unescaped = f"array_join(transform({tokens}, token -> {normalized_token}), '')"
    return (
        f"CASE WHEN startswith({fragment}, ':') THEN {quoted} WHEN endswith({fragment}, ':') THEN replace({fragment}, ':')"
        f" WHEN contains({fragment}, chr(92)) THEN {unescaped} ELSE {untagged} END"
    )


def _value_at_sql(text: str, path: str) -> str:
    tagged_key = f"concat(':', regexp_replace(step, r'{_PATH_DELIMITER_PATTERN}', ''))"
    entries = f"filter(map_entries(from_json(part, 'map<string, string>')), member -> member.key = {tagged_key})"
    element = (
        "get(from_json(part, 'array<string>'), try_cast(btrim(step, '[]') AS int))"
    )
    child = (
        f"if(step RLIKE r'^\\[[0-9]', {element}, try_element_at({entries}, -1).value)"
    )
    steps = f"regexp_extract_all({path}, r'{_PATH_STEP_PATTERN}', 0)"
    return f"aggregate({steps}, {_tagged_sql(text)}, (part, step) -> {child}, part -> {_untagged_sql('part')})"


def _items_sql(value: str) -> str:
    """Build SQL that returns a JSON array's elements, or wraps any other value in a one-element array."""
    elements = f"transform(from_json({_tagged_sql(value)}, 'array<string>'), element -> {_untagged_sql('element')})"
    return f"if(startswith({value}, '['), {elements}, array({value}))"


def _contains_sql(value: str, scalar: str) -> str:
    """Build the SQL containment predicate. Numbers are compared by value, regardless of formatting."""
    normalized = "coalesce(if(try_cast(item AS decimal(38,0)) IS NULL, NULL, to_json(try_parse_json(item))), item)"
    return f"exists({_items_sql(value)}, item -> {normalized} = to_json(parse_json({scalar})))"


def _length_sql(value: str) -> str:
    return (
        f"CASE WHEN startswith({value}, '[') THEN json_array_length({value})"
        f" WHEN startswith({value}, '{{') THEN array_size(array_distinct(json_object_keys({value})))"
        f" WHEN {value} IS NOT NULL THEN 1 END"
    )


def _string_sql(value: str) -> str:
    return f"""if(startswith({value}, '"'), string(try_parse_json({value})), NULL)"""
