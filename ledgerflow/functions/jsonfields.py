"""JSON decoding of feed responses with Spark's built-in JSON functions.

Records stay JSON text until a field is needed, so one page is parsed once
into its data array and each record once into a key -> text map. Text for a
JSON string is the string itself; for booleans, arrays and objects it is compact
JSON. Numbers keep the digits they were written with: a parser would turn them
into doubles, so they are put in quotes before parsing, behind a mark that tells
them from strings afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Envelope of one page: {"data": [record, ...], "meta": {"hasNextPage": bool}}.
# meta is read as VARIANT so a non-boolean hasNextPage is seen for what it is;
# the corrupt-record column marks bodies that are not a decodable object.
ENVELOPE_DDL = "data array<string>, meta variant, _corrupt_record string"
_ENVELOPE_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt_record", "mode": "PERMISSIVE"}

RECORD_TEXT_DDL = "map<string,string>"
RECORD_TYPE_DDL = "map<string,variant>"


# A code point that Unicode reserves for use inside a program.
_NUMBER_MARK = "\ufdd0"
_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def _with_quoted_numbers(text: Column) -> Column:
    return F.regexp_replace(text, _NUMBER, f'$1"{_NUMBER_MARK}$2"')


def _with_plain_numbers(text: Column) -> Column:
    return F.regexp_replace(text, f'^{_NUMBER_MARK}|"{_NUMBER_MARK}([^"]*+)"', "$1")


def envelope(body: Column) -> Column:
    """Decode a page body into struct<data, meta, _corrupt_record>."""
    return F.from_json(body, ENVELOPE_DDL, _ENVELOPE_OPTIONS)


def envelope_facts(body: Column) -> dict[str, Column]:
    """Per-page facts the poll cutoff needs, from one decode of the body.

    is_object: the body is a JSON object. n_records: length of its data array,
    NULL when data is missing, null or not an array. has_next: meta.hasNextPage
    is JSON true (a string "true" does not count).
    """
    env = envelope(body)
    bad = env["_corrupt_record"]
    # The parser stops where an object ends. As the only item of an array, nothing can follow it.
    alone = F.size(F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<struct<data: boolean>>", {"mode": "PERMISSIVE"})) == 1
    is_object = F.ltrim(body, F.lit(" \t\r\n")).startswith("{") & alone & (
        bad.isNull() | F.json_object_keys(bad).isNotNull())
    data = F.when(bad.isNull(), env["data"])
    hn = F.variant_get(env["meta"], "$.hasNextPage", "variant")
    has_next = F.coalesce(
        (F.schema_of_variant(hn) == "BOOLEAN") & F.try_variant_get(hn, "$", "boolean"),
        F.lit(False))
    return {
        "is_object": F.coalesce(is_object, F.lit(False)),
        "n_records": F.when(data.isNotNull(), F.size(data)),
        "has_next": F.when(bad.isNull(), has_next).otherwise(F.lit(False)),
    }


def page_records(body: Column) -> Column:
    """The data array of a page body as an array of record JSON texts."""
    env = envelope(_with_quoted_numbers(body))
    return F.when(env["_corrupt_record"].isNull(), F.transform(env["data"], _with_plain_numbers))


def is_array(body: Column) -> Column:
    """True when a body is one JSON array and nothing else."""
    alone = F.size(F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<array<string>>")) == 1
    return F.coalesce(F.ltrim(body, F.lit(" \t\r\n")).startswith("[") & alone, F.lit(False))


def array_items(body: Column) -> Column:
    """The items of a body that is a JSON array, as compact JSON texts (strings without quotes)."""
    return F.transform(F.from_json(_with_quoted_numbers(body), "array<string>"), _with_plain_numbers)


def record_text_map(record: Column) -> Column:
    """Top-level keys of a record mapped to value text (JSON null -> NULL value)."""
    fields = F.from_json(_with_quoted_numbers(record), RECORD_TEXT_DDL)
    return F.transform_values(fields, lambda _, value: _with_plain_numbers(value))


def record_type_map(record: Column) -> Column:
    """Top-level keys of a record mapped to VARIANT values, for JSON types."""
    return F.from_json(record, RECORD_TYPE_DDL)


def json_type(value: Column) -> Column:
    """JSON type name of a VARIANT: OBJECT, ARRAY, STRING, NUMBER, BOOLEAN or NULL."""
    s = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None))
        .when(s.startswith("OBJECT"), F.lit("OBJECT"))
        .when(s.startswith("ARRAY"), F.lit("ARRAY"))
        .when(s == "STRING", F.lit("STRING"))
        .when(s == "BOOLEAN", F.lit("BOOLEAN"))
        .when(s == "VOID", F.lit("NULL"))
        .otherwise(F.lit("NUMBER"))
    )


def string_value(texts: Column, types: Column, key: str) -> Column:
    """A key's value when it is a JSON string; NULL when absent, null or another type."""
    return F.when(F.schema_of_variant(types[key]) == "STRING", texts[key])


def nested_text(texts: Column, path: str) -> Column:
    """Value text at a dotted path below the top level (NULL if absent or null).

    Nested objects are small, so each level is decoded from its own text.
    """
    head, *rest = path.split(".")
    value = texts[head]
    for key in rest:
        value = F.from_json(value, RECORD_TEXT_DDL)[key]
    return value


def string_array(text: Column) -> Column:
    """A JSON array of strings as ARRAY<STRING> (NULL when absent or null)."""
    return F.from_json(text, "array<string>")


def object_depth_bound(record: Column) -> Column:
    """An upper bound on the object nesting depth of a record: its deepest open braces outside strings."""
    braces = F.regexp_replace(record, r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^{}"]++', "")
    deepest = F.aggregate(
        F.split(braces, ""), F.struct(F.lit(0).alias("now"), F.lit(0).alias("most")),
        lambda d, b: F.struct(
            (d["now"] + F.when(b == "{", 1).when(b == "}", -1).otherwise(0)).alias("now"),
            F.greatest(d["most"], d["now"] + F.when(b == "{", 1).otherwise(0)).alias("most")),
        lambda d: d["most"])
    return F.coalesce(deepest, F.lit(0))


def leaves(record: Column, depth: int) -> Column:
    """The leaves of a nested JSON record as an array of (path, value).

    Each object is opened in place, one level at a time up to ``depth`` levels;
    the path joins keys with dots. A leaf is any non-object value: strings keep
    their text, numbers and booleans their JSON text, arrays their compact JSON,
    and a JSON null gives a NULL value. Empty objects yield nothing.
    """
    def opened(prefix: Column, text: Column) -> Column:
        """The fields of one object: path, value text and whether it is an object itself."""
        both = F.map_zip_with(record_text_map(text), record_type_map(text),
                              lambda _, value, kind: F.struct(value.alias("value"), json_type(kind).alias("type")))
        return F.transform(F.map_entries(both), lambda e: F.struct(
            F.concat(prefix, e["key"]).alias("path"),
            F.when(e["value"]["type"] != "NULL", e["value"]["value"]).alias("value"),
            (e["value"]["type"] == "OBJECT").alias("is_object")))

    fields = opened(F.lit(""), record)
    for _ in range(depth - 1):
        fields = F.flatten(F.transform(fields, lambda e: F.when(
            e["is_object"], opened(F.concat(e["path"], F.lit(".")), e["value"])).otherwise(F.array(e))))
    return F.transform(F.filter(fields, lambda e: ~e["is_object"]),
                       lambda e: F.struct(e["path"].alias("path"), e["value"].alias("value")))


def flatten(records: DataFrame, keys: list[str], record_col: str, depth: int) -> DataFrame:
    """Long-form leaves of nested JSON records: one row per record and leaf path."""
    return records.select(*keys, F.inline(leaves(F.col(record_col), depth)))
