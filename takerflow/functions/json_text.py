"""Helpers that split JSON text without parsing its values, preserving their original formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Matches an array or object; ``%s`` is the pattern for its nested containers.
CONTAINER_TEMPLATE = rf'[\[{{](?:[^"\[\]{{}}]++|{STRING_PATTERN}|%s)*+[\]}}]'
NESTED_CONTAINER_PATTERN = (
    CONTAINER_TEMPLATE
    % CONTAINER_TEMPLATE
    % CONTAINER_TEMPLATE
    % CONTAINER_TEMPLATE
    % "(?!)"
)
# Matches up to and including the next bracket or comma outside a string. After the opening
# bracket, values nested up to four levels deep are consumed whole.
UP_TO_DELIMITER_PATTERN = rf'\A\s*+[\[{{]|(?:{STRING_PATTERN}|[^"\[\]{{}},]++|{NESTED_CONTAINER_PATTERN})*+[\[\]{{}},]'
WHITESPACE = " \t\n\r"

# Valid JSON string contents and number literals.
VALID_CHARACTERS_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
VALID_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
VALUE_MASK = " 0 "


def mask_values(text: Column) -> Column:
    """Replace every JSON number and the contents of every string value with ``VALUE_MASK``.

    Keys, types and nesting are preserved, so records with the same format become identical.
    Malformed JSON stays malformed: matches are contiguous and stop at the first invalid value.
    """
    prefix_pattern = rf'\G((?:[^"\d-]++|{STRING_PATTERN}\s*+:)*+)'
    value_pattern = f'(?:("){VALID_CHARACTERS_PATTERN}"|{VALID_NUMBER_PATTERN})'
    return F.regexp_replace(text, prefix_pattern + value_pattern, f"$1$2{VALUE_MASK}$2")


def split_top_level(container: Column) -> Column:
    """Split a valid JSON array or object into the raw text of its top-level elements or members.

    Each item is normally a single regex match. Items nested too deeply for the pattern span several
    tokens, which are merged by tracking bracket depth.
    """

    def strip_delimiter(token: Column) -> Column:
        return F.trim(F.left(token, F.length(token) - 1), F.lit(WHITESPACE))

    def merge_token(acc: Column, token: Column) -> Column:
        delim = F.right(token, F.lit(1))
        depth = acc.depth + F.when(delim.isin("[", "{"), 1).when(
            delim == ",", 0
        ).otherwise(-1)
        is_nested = F.greatest(acc.depth, depth) > 1
        text = strip_delimiter(F.concat(acc.begun, token))
        return F.struct(
            depth.alias("depth"),
            F.when(is_nested, F.concat(acc.begun, token)).otherwise("").alias("begun"),
            F.when(is_nested | (text == ""), acc.texts)
            .otherwise(F.array_append(acc.texts, text))
            .alias("texts"),
        )

    initial = F.struct(
        F.lit(0).alias("depth"),
        F.lit("").alias("begun"),
        F.array().cast("array<string>").alias("texts"),
    )

    def assemble_items(tokens: Column) -> Column:
        rest = F.filter(tokens, lambda _, index: index > 0)
        needs_merge = F.exists(
            rest, lambda token: token.endswith("[") | token.endswith("{")
        )
        items = F.array_remove(F.transform(rest, strip_delimiter), "")
        return F.when(
            needs_merge, F.aggregate(tokens, initial, merge_token).texts
        ).otherwise(items)

    # Bind the tokens to a lambda argument so the regex runs once, not once per reference.
    return F.transform(
        F.array(F.regexp_extract_all(container, F.lit(UP_TO_DELIMITER_PATTERN), 0)),
        assemble_items,
    )[0]


def extract_member_text(json_object: Column, key: str) -> Column:
    """Extract the raw value of ``key`` from a valid JSON object, using its last occurrence."""

    def matches_key(member: Column) -> Column:
        return F.json_object_keys(F.concat(F.lit("{"), member, F.lit("}")))[0] == key

    member = F.try_element_at(
        F.filter(split_top_level(json_object), matches_key), F.lit(-1)
    )
    return F.regexp_replace(member, rf"^{STRING_PATTERN}\s*:\s*", "")


def has_bare_infinity(text: Column) -> Column:
    """Check for an unquoted ``Infinity`` or ``INF``, which is invalid JSON that Spark accepts."""
    is_candidate = text.contains("Infinity") | text.contains("INF")
    return is_candidate & text.rlike(rf'^(?:[^"I]++|{STRING_PATTERN})*+I')
