"""Values inside JSON messages: in their own type, and as they were written."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _of_type(v: Column, json_type: str, sql_type: str) -> Column:
    return F.when(F.schema_of_variant(v) == json_type, F.try_variant_get(v, "$", sql_type))


def words_of(v: Column) -> Column:
    """A JSON string; null for a value of another type."""
    return _of_type(v, "STRING", "string")


def integer(v: Column) -> Column:
    """A JSON integer of at most 64 bits; null for any other value."""
    return _of_type(v, "BIGINT", "bigint")


def truth(v: Column) -> Column:
    """A JSON true or false; null for any other value."""
    return _of_type(v, "BOOLEAN", "boolean")


def _text_pattern(depth: int = 12) -> str:
    """A pattern whose first group is the value of a message's own ``text`` key.

    Objects and arrays are followed ``depth`` levels down. All repeats are
    possessive, so matching takes time linear in the message and no stack.
    """
    string = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
    inside = rf'(?:[^\[\]{{}}"]|{string})*+'
    for _ in range(depth):
        inside = rf'(?:[^\[\]{{}}"]|{string}|[\[{{]{inside}[\]}}])*+'
    value = rf'(?:{string}|[\[{{]{inside}[\]}}]|[^\[\]{{}}",\s]++)'
    return rf'(?s)^\s*+\{{(?:\s*+(?!"text"){string}\s*+:\s*+{value}\s*+,)*+\s*+"text"\s*+:\s*+({value})'


_TEXT = _text_pattern()
#: How a parsed text begins or looks if it was an object, an array or a number.
_NO_STRING = r"^(?:[\[{]|-?[0-9][-+.0-9eE]*\z)"


def text_before_parsing(text: Column, message: Column) -> Column:
    """``text`` as parsed, but a value that was no JSON string exactly as ``message`` has it.

    The parser rewrites numbers, blanks and characters of such values. They are
    rare, and only texts that could be one are looked up in the message.
    """
    written = F.regexp_extract(message, _TEXT, 1)
    return F.when(text.rlike(_NO_STRING), F.when(written.rlike(r'^[^"]'), written).otherwise(text)).otherwise(text)
