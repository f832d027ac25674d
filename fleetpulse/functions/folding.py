"""Work around the nesting depth and key length limits of Spark's JSON parser and writer.

*Folding* extracts deeply nested values and long keys from a JSON string and replaces each with a
short numbered placeholder. The result can be parsed by any method, and `unfold_json` restores the
extracted parts in JSON derived from it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpulse.functions.evaluation import bind_once
from fleetpulse.functions.spelling import MARKER, STRING_PATTERN

# Spark writes up to 1,000 levels and reads keys up to 50,000 characters. Escaping may lengthen keys.
MAX_INLINE_DEPTH = 500
LONG_KEY_CHARACTERS = 2000

_VALID_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_LONG_KEY = rf'"{_VALID_CHARACTER}{{{LONG_KEY_CHARACTERS},}}+"\s*+:'
_NEXT_LONG_KEY = rf'\G((?:[^"]++|(?!{_LONG_KEY}){STRING_PATTERN})*+){_LONG_KEY}'

# Matches a bracket, a long key, or all the text between them.
_TOKEN = rf'[\[\]{{}}]|{_LONG_KEY}|(?:[^"\[\]{{}}]++|(?!{_LONG_KEY}){STRING_PATTERN})++'

_OPENING, _CLOSING = f"{MARKER}<", f">{MARKER}"


def blank_long_keys(text: Column) -> Column:
    """Replace each long key with an empty key. The result is valid JSON if and only if `text` is."""
    shortened = F.regexp_replace(text, _NEXT_LONG_KEY, '$1"":')
    return F.when(F.octet_length(text) > LONG_KEY_CHARACTERS, shortened).otherwise(text)


def fold_json(text: Column) -> Column:
    """Split valid JSON into a struct of the `text` with placeholders and the extracted `parts`."""

    def fold_fragments(fragments: Column) -> Column:
        def substitute_placeholder(fragment: Column, index: Column) -> Column:
            # Duplicate keys must remain duplicates, so use the position of the first occurrence.
            key_placeholder = F.format_string(
                f'"{_OPENING}%d{_CLOSING}":', F.array_position(fragments, fragment)
            )
            value_placeholder = F.format_string(f'"{_OPENING}%d{_CLOSING}"', index + 1)
            passthrough = F.when(index % 2 == 0, fragment)
            return passthrough.when(
                fragment.startswith('"'), key_placeholder
            ).otherwise(value_placeholder)

        folded_text = F.array_join(F.transform(fragments, substitute_placeholder), "")
        parts = F.transform(
            fragments, lambda fragment, index: F.when(index % 2 == 1, fragment)
        )
        return F.struct(folded_text.alias("text"), parts.alias("parts"))

    split_text = bind_once(
        F.regexp_extract_all(text, F.lit(_TOKEN), 0), _join_tokens_into_fragments
    )
    return bind_once(
        F.when(F.octet_length(text) > 2 * MAX_INLINE_DEPTH, split_text).otherwise(
            F.array(text)
        ),
        fold_fragments,
    )


def unfold_json(folded_text: Column, parts: Column) -> Column:
    """Replace the placeholders in JSON derived from folded text with the extracted `parts`."""

    def restore(fragment: Column, index: Column) -> Column:
        return F.when(
            index % 2 == 1, F.element_at(parts, fragment.cast("int"))
        ).otherwise(fragment)

    return F.array_join(
        F.transform(F.split(folded_text, f'"{_OPENING}|{_CLOSING}"'), restore), ""
    )


def unfold_key(key: Column, parts: Column) -> Column:
    """Return the original key for a key read from folded text."""
    part = F.element_at(parts, F.regexp_extract(key, r"<(\d+)", 1).cast("int"))
    return F.when(key.startswith(_OPENING), _parse_as_string_array(part)[0]).otherwise(
        key
    )


def _join_tokens_into_fragments(tokens: Column) -> Column:
    """Join tokens into fragments. Odd indices hold the parts to extract, as minified JSON."""

    def make_state(position: Column, depth: Column, starts: Column) -> Column:
        return F.struct(
            position.alias("place"), depth.alias("depth"), starts.alias("starts")
        )

    def consume_token(state: Column, token: Column) -> Column:
        position, starts = state["place"], state["starts"]
        depth = (
            state["depth"]
            + token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int")
        )
        was_too_deep = state["depth"] > MAX_INLINE_DEPTH
        is_too_deep = depth > MAX_INLINE_DEPTH
        return make_state(
            position + 1,
            depth,
            F.when(
                was_too_deep != is_too_deep,
                F.array_append(starts, position + was_too_deep.cast("int")),
            )
            .when(is_too_deep | ~token.rlike(f"^{_LONG_KEY}"), starts)
            .otherwise(F.concat(starts, F.array(position, position + 1))),
        )

    def build_fragments(final_state: Column) -> Column:
        def slice_fragment(start: Column, index: Column) -> Column:
            length = (
                F.coalesce(
                    F.get(final_state["starts"], index + 1), final_state["place"]
                )
                - start
            )
            return F.array_join(F.slice(tokens, start, length), "")

        return F.transform(final_state["starts"], slice_fragment)

    def minify(fragment: Column, index: Column) -> Column:
        key = F.btrim(
            F.to_json(_parse_as_string_array(F.rtrim(fragment, F.lit(":")))),
            F.lit("[]"),
        )
        value = F.regexp_replace(fragment, rf"({STRING_PATTERN})|\s++", "$1")
        return (
            F.when(index % 2 == 0, fragment)
            .when(fragment.endswith(":"), key)
            .otherwise(value)
        )

    initial_state = make_state(F.lit(1), F.lit(0), F.array(F.lit(1)))
    return F.transform(
        F.aggregate(tokens, initial_state, consume_token, build_fragments), minify
    )


def _parse_as_string_array(json_string: Column) -> Column:
    options = {"maxStringLen": str(2**31 - 1)}
    return F.from_json(
        F.concat(F.lit("["), json_string, F.lit("]")), "array<string>", options
    )
