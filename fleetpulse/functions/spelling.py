"""Preserve the original formatting of JSON literals through Spark's parser and serializer.

Spark reformats values it returns as text: `0.0005` becomes `5.0E-4`, `1e400` becomes `"Infinity"`,
and an emoji becomes an escaped surrogate pair. `escape_literals` wraps such values in marked
strings before parsing, and `unescape_literals` removes the markers. Input must be valid JSON.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpulse.functions.evaluation import bind_once

# Randomly generated per process to avoid collisions with document content.
MARKER = f"m{uuid.uuid4().hex[:16]}"

STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

_SMALL_INTEGER = r"(?:0|-?[1-9]\d{0,17}+)(?![\d.eE])"
_NEXT_LOSSY_NUMBER = (
    rf'\G((?:[^"\d-]++|{STRING_PATTERN}|{_SMALL_INTEGER})*+)([\d.eE+-]++)'
)
_NEXT_STRING_VALUE = rf'\G((?:[^"]++|{STRING_PATTERN}\s*+:)*+")((?:[^"\\]++|\\.)*+")'
_ESCAPED_BACKSLASH = r"\\\\|\\u005[cC]"
_SURROGATE_ESCAPES = r"\\uD[89AB][0-9A-F]{2}\\uD[C-F][0-9A-F]{2}"
_WRITTEN_FLOAT = r'(?:-?\d++\.\d++(?:E-?\d++)?|"-?Infinity")'
_REWRITTEN = (
    rf"^(?:{_WRITTEN_FLOAT}\z|(?=[\[{{])(?s:.*?)(?:[\[:,]{_WRITTEN_FLOAT}[\]}},]|\\uD))"
)


def may_be_rewritten(shown: Column) -> Column:
    """Return whether Spark's serialization of a JSON value may differ from the source text."""
    return shown.rlike(_REWRITTEN)


def escape_numbers(text: Column) -> Column:
    """Replace every JSON number except small integers with a marked string."""
    return F.regexp_replace(text, _NEXT_LOSSY_NUMBER, f'$1"{MARKER}#$2"')


def escape_literals(text: Column) -> Column:
    """Escape numbers, and add a marker before each string value and after each escaped backslash.

    The markers distinguish a string from an object with the same text, and an escape sequence
    from the same literal characters.
    """
    marked = F.regexp_replace(text, _NEXT_STRING_VALUE, f"$1{MARKER};$2")
    return escape_numbers(F.regexp_replace(marked, _ESCAPED_BACKSLASH, f"$0{MARKER};"))


def with_numbers_unshielded(text: Column) -> Column:
    """Restore each escaped number in `text` to its original literal."""
    restored = F.regexp_replace(text, rf'"?{MARKER}#([^"]++)"?', "$1")
    return F.when(text.contains(MARKER), restored).otherwise(text)


def unescape_literals(shown: Column) -> Column:
    """Undo `escape_literals` on a value serialized by Spark, restoring the source formatting."""

    def decode_surrogate_pair(acc: Column, pair: Column) -> Column:
        character = F.decode(F.unhex(F.replace(pair, F.lit("\\u"))), "UTF-16BE")
        return F.replace(acc, pair, character)

    surrogate_pairs = F.array_distinct(
        F.regexp_extract_all(shown, F.lit(_SURROGATE_ESCAPES), 0)
    )
    unmarked = F.replace(
        F.aggregate(surrogate_pairs, shown, decode_surrogate_pair), F.lit(f"{MARKER};")
    )
    return bind_once(unmarked, with_numbers_unshielded)
