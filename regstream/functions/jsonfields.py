"""Parsing and inspecting JSON message text.

Parse rules for registration messages: fields are taken by exact key; a missing
key or JSON null gives null; a non-string value gives its JSON text; a repeated
key keeps its last value; null, empty, truncated or non-object text gives all
fields null, and so does text around or behind the object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, VariantType

from regstream.schemas import RECORD_FIELDS, record_schema


#: Key of the object that marks where a text has to end.
END = "_end"


def message_text(value: Column) -> Column:
    """Message bytes as UTF-8 text."""
    return value.cast("string")


def whole_object(text: Column, schema: StructType) -> Column:
    """The text as a struct; null unless it is exactly one valid JSON object.

    ``from_json`` stops after the first value and so accepts whatever follows it.  Here an
    object of our own follows in an array around both, which is only found as the second
    and last element if the text before it is one whole value.
    """
    guarded = StructType([*schema.fields, StructField(END, StringType())])
    both = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{END}":"1"}}]')), ArrayType(guarded),
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.when((F.size(both) == 2) & (F.get(both, F.lit(1))[END] == "1"), F.get(both, F.lit(0)))


def parse_record(text: Column, fields: list[str] = RECORD_FIELDS) -> Column:
    """Struct of the given string fields; null unless the text is exactly one JSON object."""
    return whole_object(text, record_schema(fields))


def object_keys(text: Column) -> Column:
    """Top-level keys of a JSON object; null when the text is not a parseable object."""
    return F.json_object_keys(text)


def value_types(text: Column, fields: list[str] = RECORD_FIELDS) -> Column:
    """Struct of the JSON type name of each field.

    Each field becomes 'STRING', 'VOID' (JSON null), a number, boolean, object
    or array type name, or null when the key is absent or the text does not parse.
    """
    schema = StructType([StructField(f, VariantType()) for f in fields])
    parsed = F.from_json(text, schema)
    return F.struct(*[F.schema_of_variant(parsed[f]).alias(f) for f in fields])


# A JSON value that is not a string follows a key's closing quote and colon
# with something other than an opening quote.  Text matching this may contain
# a non-string value; text not matching it certainly holds only strings.
NON_STRING_VALUE_PATTERN = r'"\s*:\s*[^"\s]'


def maybe_non_string(text: Column) -> Column:
    """True when the text may hold a non-string value (null, number, boolean, object, array)."""
    return text.rlike(NON_STRING_VALUE_PATTERN)


def names_where(conditions: dict[str, Column]) -> Column:
    """Sorted array of the names whose condition is true (null counts as false).

    Built by concatenating one-element arrays, which stays inside generated
    code, unlike a lambda filter.
    """
    empty = F.array().cast("array<string>")
    parts = [F.when(cond, F.array(F.lit(name))).otherwise(empty) for name, cond in conditions.items()]
    return F.sort_array(F.concat(*parts))


def wrong_type_fields(types: Column, fields: list[str] = RECORD_FIELDS) -> Column:
    """Sorted names of fields whose JSON value is present but not a string or null."""
    return names_where({f: ~types[f].isin("STRING", "VOID") for f in fields})


def null_valued_fields(types: Column, fields: list[str] = RECORD_FIELDS) -> Column:
    """Sorted names of fields present with a JSON null."""
    return names_where({f: types[f] == "VOID" for f in fields})


def record_json(fields: list[str] = RECORD_FIELDS) -> Column:
    """JSON text of the record's fields, writing nulls as JSON null instead of omitting them."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
