"""Format and parse the quoted, backslash-escaped strings in list payloads and tuple lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    format_string,
    from_json,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    shiftright,
    split,
    substring,
    transform,
    when,
)

from beatbook.functions.values import empty_to_null

_OUTPUT_ESCAPES = (("\\", r"\\"), ("\t", r"\t"), ("\n", r"\n"), ("\r", r"\r"))

_HEX = "[0-9a-fA-F]"
_JSON_ESCAPE = rf"""\\(?:[\\'"bfnrt]|u{_HEX}{{4}})"""
_BYTE_ESCAPE = rf"\\x{_HEX}{{2}}"
_WIDE_ESCAPE = rf"\\U00(?:0{_HEX}|10){_HEX}{{4}}"
_TOKEN = rf"[^\\]++|{_JSON_ESCAPE}|{_BYTE_ESCAPE}|{_WIDE_ESCAPE}|\\"
_SIMPLE_SEPARATOR = "', '"
_SIMPLE_LIST = rf"^\['([^'\\]*+(?:{_SIMPLE_SEPARATOR}[^'\\]*+)*+)'\]\z"
_LIST_OPTIONS = {"allowSingleQuotes": "true", "allowUnquotedControlChars": "true"}


def quote_text(text: Column) -> Column:
    """Escape and single-quote a string, using double quotes if that avoids escaping a quote."""
    escaped = text
    for character, escape in _OUTPUT_ESCAPES:
        escaped = replace(escaped, lit(character), lit(escape))
    double_quoted = concat(lit('"'), escaped, lit('"'))
    single_quoted = concat(lit("'"), replace(escaped, lit("'"), lit(r"\'")), lit("'"))
    return when(text.contains("'") & ~text.contains('"'), double_quoted).otherwise(
        single_quoted
    )


def list_items(text: Column) -> Column:
    """Parse a list literal like ``['a', "b's"]`` into unescaped strings; null if malformed.

    Most lists have no apostrophes or escapes in their items, so a plain split serves as the fast
    path. The rest go through Spark's JSON parser after non-JSON escapes are rewritten.
    """
    split_items = split(
        empty_to_null(regexp_extract(text, _SIMPLE_LIST, 1)), _SIMPLE_SEPARATOR
    )
    json_text = (
        when(text.startswith("{"), None)
        .when(text.rlike(_build_list_regex(_JSON_ESCAPE)), text)
        .when(text.rlike(_build_list_regex(r"\\(?s:.)")), _to_json_escapes(text))
    )
    return coalesce(split_items, from_json(json_text, "array<string>", _LIST_OPTIONS))


def _build_list_regex(escape_regex: str) -> str:
    item_regex = "|".join(
        rf"{q}(?>[^{q}\\]*(?:{escape_regex}[^{q}\\]*)*+){q}" for q in "'\""
    )
    return (
        rf"^\s*+\[\s*+(?:(?:{item_regex})\s*+(?:,\s*+(?:{item_regex})\s*+)*+)?+\]\s*+\z"
    )


def _to_json_escapes(text: Column) -> Column:
    def rewrite(token: Column) -> Column:
        code = conv(substring(token, 3, 8), 16, 10).cast("int")
        surrogates = format_string(
            r"\u%04x\u%04x",
            shiftright(code - 0x10000, 10) + 0xD800,
            code % 0x400 + 0xDC00,
        )
        escaped = when(code > 0xFFFF, surrogates).otherwise(
            format_string(r"\u%04x", code)
        )
        # Treat a backslash as a literal unless it starts a known escape sequence.
        return (
            when(token.rlike(r"^\\[xU]"), escaped)
            .when(token == "\\", r"\\")
            .otherwise(token)
        )

    return array_join(transform(regexp_extract_all(text, lit(_TOKEN), 0), rewrite), "")
