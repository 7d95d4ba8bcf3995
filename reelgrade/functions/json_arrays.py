"""Parse columns containing JSON arrays of objects, such as cast lists. Input is never evaluated."""

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_JSON_STRING_PATTERN = r"""r'"(?:[^"\\]++|\\.)*+"'"""


def parse_json_records(column: str, *fields: str) -> str:
    """Parse a JSON array into structs with ``fields``, or null if it is not a valid JSON array.

    Only the given fields are decoded. Fields of the wrong type become null, and non-object elements
    keep their position. A non-object element makes the typed parse fail for the whole array, so the
    few values that fail fall back to element-wise parsing.
    """
    record_schema = f"struct<{','.join([*fields, '_seal:string'])}>"
    typed_records = _parse_strict_array(
        column, record_schema, '{"_seal":"%s"}', "._seal"
    )
    # Parsing unquotes string elements, so blank out all strings to avoid mistaking one for an object.
    masked_items = f"""from_json(regexp_replace({column}, {_JSON_STRING_PATTERN}, '""'), 'array<string>')"""
    parsed_item = (
        f"from_json(if(startswith(outline, '{{'), item, NULL), '{record_schema}')"
    )
    items = _parse_strict_array(column, "string", '"%s"')
    return f"coalesce({typed_records}, zip_with({items}, {masked_items}, (item, outline) -> {parsed_item}))"


def _parse_strict_array(
    column: str, element_type: str, sentinel_template: str, sentinel_field: str = ""
) -> str:
    """Parse exactly one JSON array, returning null if there is trailing content.

    ``from_json`` ignores anything after the first complete value. To detect trailing content, the
    input is parsed as the first of two arrays. The second must contain a sentinel, the hash of the
    input, which the input itself cannot forge.
    """
    sentinel = f"string(xxhash64({column}))"
    prefix, suffix = sentinel_template.split("%s")
    wrapped_json = f"concat('[', {column}, ',[{prefix}', {sentinel}, '{suffix}]]')"
    parsed = f"from_json({wrapped_json}, 'array<array<{element_type}>>', {_STRICT_JSON_OPTIONS})"
    is_valid = f"size(pair) = 2 AND get(get(pair, 1), 0){sentinel_field} = {sentinel}"
    return f"transform(array({parsed}), pair -> if({is_valid}, get(pair, 0), NULL))[0]"


def json_length(column: str) -> str:
    """Return the number of elements in a JSON array, including empty records."""
    return f"array_size({parse_json_records(column)})"


def json_names(column: str) -> str:
    """Extract the decoded ``name`` of each record in order, with null where it is missing."""
    return f"{parse_json_records(column, 'name:string')}.name"


def json_genders(column: str) -> str:
    """Extract the integer ``gender`` of each record in order, with null where it is missing."""
    return f"{parse_json_records(column, 'gender:int')}.gender"


def known_code_at(codes: str, position: int, unknown_code: int = 0) -> str:
    """Return the code at a zero-based position, or null if missing or equal to ``unknown_code``."""
    code = f"get({codes}, {position})"
    return f"CASE WHEN {code} != {unknown_code} THEN {code} END"
