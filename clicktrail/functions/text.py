"""Expressions for parsing ids, lists, CSV fields and JSON fields from raw text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The quantifiers are possessive, so matching stays linear on lines of any length.
_DIGITS = r"\A([0-9]++)\z"
_PADDED_DIGITS = r"\A *+([0-9]++) *+\z"
_LIST_TOKEN = r"(?:\A|,)\s*+([0-9]++)\s*+(?=,|\z)"
_PLAIN_DECIMAL = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_id(text: Column | str, padded: bool = False) -> Column:
    """Parse ASCII digits as a bigint, returning null if invalid. ``padded`` allows surrounding spaces."""
    return F.regexp_extract(text, _PADDED_DIGITS if padded else _DIGITS, 1).try_cast(
        "long"
    )


def parse_decimal(text: Column) -> Column:
    """Parse a plain, optionally negative decimal number as a double, returning null if invalid."""
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))


def parse_id_list(text: Column | str) -> Column:
    """Parse a comma-separated list of ids, preserving order and duplicates.

    Whitespace around a token is ignored. Tokens that are not ASCII digits or that overflow a bigint are dropped.
    """
    tokens = F.regexp_extract_all(text, F.lit(_LIST_TOKEN), 1)
    return F.array_compact(tokens.try_cast("array<long>"))


def join_ids(ids: Column | str) -> Column:
    """Format ids as a comma-separated string. A null or empty array yields an empty string."""
    ids = F.col(ids) if isinstance(ids, str) else ids
    return F.concat_ws(",", ids.cast("array<string>"))


def csv_fields(line: Column | str) -> Column:
    """Split a CSV line into an array of unquoted fields, with null for empty fields.

    Unlike ``from_csv``, this needs no schema and preserves the line's field count.
    """

    def unquote(field: Column) -> Column:
        is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
        unquoted = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(
            ~field.isin("", '""'), F.when(is_quoted, unquoted).otherwise(field)
        )

    return F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_FIELD), 1), unquote
    )


def json_integer(document: Column | str, field: str) -> Column:
    """Extract a top-level integer field from a JSON object, or null for non-integer values and malformed JSON."""
    # Spark stops parsing after the first value. Wrapping the document makes trailing text a syntax error, unless it
    # happens to close the wrapper. No text can close both an array and an object, so both wrappers are checked.
    array_wrapped = F.concat(F.lit('{"body":['), document, F.lit('],"whole":true}'))
    object_wrapped = F.concat(F.lit('{"body":'), document, F.lit(',"whole":true}'))
    parsed = F.from_json(
        array_wrapped,
        f"body array<struct<`{field}`: long>>, whole boolean",
        _STRICT_JSON,
    )
    validated = F.filter(
        F.array(parsed), lambda value: value["whole"] & (F.size(value["body"]) == 1)
    )
    is_single_value = F.from_json(object_wrapped, "whole boolean", _STRICT_JSON)[
        "whole"
    ]
    return F.when(is_single_value, F.get(F.get(validated, 0)["body"], 0)[field])
