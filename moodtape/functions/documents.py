"""Strict parsing of JSON documents and CSV lines in string columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    crc32,
    forall,
    from_json,
    get,
    length,
    lit,
    replace,
    size,
    substr,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from moodtape.functions.columns import ColumnLike, to_column
from moodtape.functions.text import matches
from moodtape.schemas import LONG, STRING, record

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "flaw",
}
_CSV_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def _null_unless(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the value if the predicate holds, else null. Unlike ``when``, evaluate it only once."""
    return get(F.filter(array(value), predicate), 0)


def _parse_strict_json(text: Column, schema: DataType) -> Column:
    """Parse ``text`` with ``schema``, returning null unless it is exactly one JSON value.

    ``from_json`` ignores content after the first value. To detect it, the text is wrapped in an
    envelope ending with its checksum, which the parser reaches only if there is no such content.

    ``from_json`` also continues past both type mismatches and malformed fields. For the few records
    flagged as corrupt, a second parse that reads only the checksum distinguishes the two cases.
    """
    checksum = crc32(text)
    envelope_json = concat(
        lit('{"values":['), text, lit('],"seal":'), checksum, lit("}")
    )
    checksum_schema = record(seal=LONG)
    envelope_schema = record(values=ArrayType(schema), seal=LONG, flaw=STRING)
    is_well_formed = (
        from_json(envelope_json, checksum_schema, _STRICT_JSON_OPTIONS)["seal"]
        == checksum
    )

    def is_valid_envelope(parsed: Column) -> Column:
        is_single_value = (parsed["seal"] == checksum) & (size(parsed["values"]) == 1)
        return is_single_value & (parsed["flaw"].isNull() | is_well_formed)

    envelope = _null_unless(
        from_json(envelope_json, envelope_schema, _STRICT_JSON_OPTIONS),
        is_valid_envelope,
    )
    return get(envelope["values"], 0)


def _starts_with_json_object(text: Column) -> Column:
    return text.rlike(r"\A[ \t\r\n]*\{")


def parse_json_object(text: ColumnLike, schema: StructType | MapType) -> Column:
    """Parse a single JSON object, or return null. A type mismatch nulls only the affected field."""
    return _parse_strict_json(to_column(text), schema)


def parse_json_records(text: ColumnLike, schema: StructType | MapType) -> Column:
    """Parse a JSON object or array of objects into an array of records; otherwise return null."""
    text = to_column(text)
    array_json = when(
        _starts_with_json_object(text), concat(lit("["), text, lit("]"))
    ).otherwise(text)

    def is_record_array(items: Column) -> Column:
        is_single_value = (size(items) == 1) | ~_starts_with_json_object(text)
        return forall(items, lambda item: item.isNotNull()) & is_single_value

    return _null_unless(
        _parse_strict_json(array_json, ArrayType(schema)), is_record_array
    )


def csv_fields(line: ColumnLike) -> Column:
    """Split a CSV line into any number of unquoted fields. Empty fields become null."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
        return (
            when(field.isin("", '""'), None).when(is_quoted, unescaped).otherwise(field)
        )

    return transform(matches(concat(to_column(line), lit(",")), _CSV_FIELD, 1), unquote)
