"""Parse JSON with an unknown schema using ``from_json``, one nesting level at a time.

The variant type is unsuitable because it accepts trailing text, rejects duplicate keys and does not
preserve field order. Parsing each level as strings avoids these problems, but cannot distinguish
``1`` from ``"1"``, loses numeric precision and rejects very long keys. Documents are therefore first
*marked* with type information: every string is prefixed with a quote, every number is converted to a
string of its digits, and every key is moved into a value. The first character of a marked value then
identifies its type, as it does in plain JSON.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from series_lake.functions.arrays import combine_pairs, let

_UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **_UNLIMITED_PARSER_OPTIONS,
}
# Spark can validate JSON of any depth, but cannot return a value nested more than 1,000 levels deep.
_MAX_PARSE_DEPTH = 500
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_STRING_PATTERN = rf'"{_STRING_CONTENT_PATTERN}"'
_VALID_CHAR_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})'
_UNICODE_LINE_BREAKS = "\u0085\u2028\u2029"


def is_valid_json(text: Column) -> Column:
    """Return whether ``text`` is exactly one standard JSON value, of any size or depth. Never null.

    Comma-separated values would parse inside an array, and a value followed by extra members would
    parse inside an object. Only a single value parses in both.
    """
    return _is_parseable(text, ("%s", "[%s]"))


def to_single_line(document: Column) -> Column:
    """Convert a valid JSON document to a single line, preserving numeric literals exactly."""
    text = F.regexp_replace(document, r"[\r\n][ \t\r\n]*", "")
    for character in _UNICODE_LINE_BREAKS:
        text = F.replace(text, F.lit(character), F.lit(f"\\u{ord(character):04x}"))
    return text


def add_markers(document: Column) -> Column:
    """Add the type markers that the functions below expect. ``document`` must be valid JSON or null."""
    within_depth_limit = _is_parseable(
        document, ("%s",), maxNestingDepth=str(_MAX_PARSE_DEPTH)
    )
    depth_limited = F.when(within_depth_limit, document).otherwise(
        _truncate_deep_values(document)
    )
    text = F.regexp_replace(
        F.btrim(depth_limited, F.lit(" \t\r\n")),
        rf'"({_STRING_CONTENT_PATTERN})"',
        r'"\\"$1"',
    )
    text = F.regexp_replace(
        text, rf'\G((?:[^"\d-]++|{_STRING_PATTERN})*+)([-+.\deE]++)', '$1"$2"'
    )
    return F.regexp_replace(
        text,
        rf'\G((?:[^"]++|{_STRING_PATTERN}(?!\s*+:))*+)({_STRING_PATTERN})',
        '$1"":$2,""',
    )


def strip_marker(value: Column) -> Column:
    """Return the text of a marked key or scalar without its type marker."""
    return F.when(value.startswith('"'), F.substr(value, F.lit(2))).otherwise(value)


def elements(value: Column) -> Column:
    """Return the marked elements of a JSON array, or null for any other type."""
    return F.from_json(
        F.when(value.startswith("["), value), "array<string>", _STRICT_JSON_OPTIONS
    )


def members(value: Column) -> Column:
    """Return a JSON object's marked ``key``/``value`` pairs in order, or null for any other type."""
    parsed = F.from_json(
        F.when(value.startswith("{"), value), "map<string,string>", _STRICT_JSON_OPTIONS
    )
    return combine_pairs(
        F.map_values(parsed), lambda k, v: F.struct(k.alias("key"), v.alias("value"))
    )


def find_member(pairs: Column | str, name: str, ignore_case: bool = False) -> Column:
    """Return the first pair from :func:`members` whose key matches ``name``, or null if none does."""
    flags = "(?i)" if ignore_case else ""
    return F.get(
        F.filter(pairs, lambda pair: pair["key"].rlike(rf'{flags}^"\Q{name}\E\z')), 0
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a marked value."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith('"'), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def _is_parseable(
    text: Column, templates: Sequence[str], **parser_limits: str
) -> Column:
    """Return whether ``text`` parses in every template, by checking that a trailing sentinel is read back.

    The sentinel is a hash of the text, so the text cannot contain it. Very long valid strings are
    emptied first because the parser's key length limit cannot be raised.
    """

    def parses_in_template(content: Column, template: str) -> Column:
        digest = F.md5(content)
        wrapped = F.format_string(
            f'{{"skipped":{template},"digest":"%s"}}', content, digest
        )
        return (
            F.from_json(wrapped, "digest string", _STRICT_JSON_OPTIONS | parser_limits)[
                "digest"
            ]
            == digest
        )

    shortened = F.regexp_replace(
        text,
        rf'"(?:{_VALID_CHAR_PATTERN}{{10000,}}+(?=")|({_STRING_CONTENT_PATTERN}))("?)',
        '"$1$2',
    )
    is_valid = let(
        shortened,
        lambda content: reduce(
            and_, (parses_in_template(content, template) for template in templates)
        ),
    )
    return is_valid.eqNullSafe(True)


def _truncate_deep_values(document: Column) -> Column:
    """Empty the arrays and objects at depth ``_MAX_PARSE_DEPTH`` in a valid JSON document."""

    def scan_token(acc: Column, token: Column) -> Column:
        is_open, is_close = (
            token.isin(*brackets).cast("int") for brackets in ("[{", "]}")
        )
        depth = acc["depth"] + is_open
        is_cut_point = (depth == _MAX_PARSE_DEPTH) & (is_open + is_close > 0)
        cut_points = F.when(
            is_cut_point, F.array_append(acc["cuts"], acc["at"] + is_open)
        ).otherwise(acc["cuts"])
        return F.struct(
            (depth - is_close).alias("depth"),
            (acc["at"] + 1).alias("at"),
            cut_points.alias("cuts"),
        )

    def drop_deep_tokens(tokens: Column) -> Column:
        cut_points = F.aggregate(
            tokens,
            F.expr("named_struct('depth', 0, 'at', 0, 'cuts', array(0))"),
            scan_token,
        )["cuts"]
        bounds = F.array_append(cut_points, F.size(tokens))
        retained_slices = combine_pairs(
            bounds, lambda start, end: F.slice(tokens, start + 1, end - start)
        )
        return F.array_join(F.flatten(retained_slices), "")

    return let(
        F.regexp_extract_all(
            document, F.lit(rf'[\[\]{{}}]|(?:[^"\[\]{{}}]++|{_STRING_PATTERN})++'), 0
        ),
        drop_deep_tokens,
    )
