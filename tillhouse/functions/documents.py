"""SQL expressions that parse JSON documents and flatten their arrays into rows.

Spark's JSON parser reformats numbers that are read as strings, and cannot distinguish the string
`"{}"` from an object. Values are therefore tagged with their type before parsing: the string `"a"`
becomes `":a"`, and the number `1.50` becomes `"1.50:"`. Parsed fields hold tagged values, which the
`as_*` functions decode. Parsing is independent of session configuration. For duplicate keys, the
last value is used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Union

# The schema to parse: `RAW_VALUE` for any JSON value, a list for an array, a mapping for an object.
Shape = Union[None, list["Shape"], Mapping[str, "Shape"]]
RAW_VALUE = None

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'misshapen')"
)
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
# Keys and plain strings such as dates and names are left untagged because they are unambiguous.
_PLAIN_STRING_PATTERN = r'[0-9A-Z][^"\\:]*+'
_UNTAGGED_PATTERN = rf'"{_PLAIN_STRING_PATTERN}"|"{_STRING_BODY_PATTERN}"\s*+:'
_NUMBER_PATTERN = (
    r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?=\s*+(?:[,\]}]|\z))"
)
_NEXT_VALUE_PATTERN = rf'\G((?:[^"\d-]++|{_UNTAGGED_PATTERN})*+)(?:({_NUMBER_PATTERN})|"({_STRING_BODY_PATTERN})")'
_NEXT_TAGGED_PATTERN = rf'\G((?:[^"]++|{_UNTAGGED_PATTERN})*+)(?:("):({_STRING_BODY_PATTERN}")|"([^:]++):")'


def build_parse_projections(
    json_col: str, shape: Mapping[str, Shape], keep: Sequence[str], strict: bool = False
) -> list[list[str]]:
    """Build projections that parse `json_col` into an `is_valid` flag and a `document` struct.

    Columns in `keep` are passed through. Invalid JSON yields a null document, or raises if
    `strict`. Any nested value that does not match `shape` becomes null. Spark would discard the
    entire enclosing array, so such documents are reparsed element by element with the same parser.

    The parser stops after the first value, so the input is wrapped in start and end sentinels. They
    end up at indexes 0 and 2 only if the input is exactly one JSON value. Sentinels are untagged,
    so the input cannot spoof them.
    """
    tagged_json = (
        f"""regexp_replace({json_col}, r'{_NEXT_VALUE_PATTERN}', '$1"$2:$3"')"""
    )
    wrapped_json = f"""concat('{{"values":[{{"mark":"start"}},', {tagged_json}, ',{{"mark":"end"}}]}}')"""
    wrapper_shape = {"values": [{**shape, "mark": RAW_VALUE}]}
    direct_parse = _from_json("framed", {**wrapper_shape, "misshapen": RAW_VALUE})
    fallback_parse = _parse_by_element("framed", wrapper_shape)
    is_valid = "(get(parsed, 0).mark = 'start' AND get(parsed, 2).mark = 'end') IS TRUE"
    error_expr = "IF(is_present, raise_error('Unreadable JSON document'), NULL)"
    on_invalid = error_expr if strict else "NULL"
    parsed = f"IF(shaped.misshapen IS NULL, shaped.values, {fallback_parse}.values)"
    return [
        [f"{wrapped_json} AS framed", f"{json_col} IS NOT NULL AS is_present", *keep],
        [f"{direct_parse} AS shaped", "*"],
        [f"{parsed} AS parsed", "is_present", *keep],
        [
            f"{is_valid} AS is_valid",
            f"IF({is_valid}, parsed[1], {on_invalid}) AS document",
            *keep,
        ],
    ]


def as_text(value: str) -> str:
    """Decode a tagged value to text: strings unquoted, numbers verbatim, anything else as JSON."""
    return (
        f"CASE WHEN startswith({value}, ':') THEN substr({value}, 2) "
        f"WHEN endswith({value}, ':') THEN substring_index({value}, ':', 1) "
        f"WHEN NOT contains({value}, ':') THEN {value} "
        f"ELSE regexp_replace({value}, r'{_NEXT_TAGGED_PATTERN}', '$1$2$3$4') END"
    )


def as_string(value: str) -> str:
    """Decode a JSON string to unquoted text. Other types yield null."""
    return rf"IF({value} RLIKE r'^(?::|{_PLAIN_STRING_PATTERN}\z)', {as_text(value)}, NULL)"


def as_array(value: str) -> str:
    """Parse a JSON array into its elements. Other types yield null."""
    return f"IF(startswith({value}, '['), {_from_json(value, [RAW_VALUE])}, NULL)"


def as_members(value: str) -> str:
    """Parse a JSON object into ordered `key`/`value` entries. Other types yield null."""
    members = f"map_entries(from_json({value}, 'map<string, string>'))"
    return f"IF(startswith({value}, '{{'), {members}, NULL)"


def flatten_records(records: str) -> str:
    """Explode an array of structs into one row per element. Null or empty arrays yield no rows.

    Given a bare column, Catalyst would infer a filter on empty arrays that reparses the document.
    """
    return f"inline(coalesce({records}, array()))"


def flatten_parallel_arrays(
    struct_col: str, primary_field: str, other_fields: Sequence[str]
) -> str:
    """Zip and explode the parallel arrays of a struct, producing one column per array.

    The length of `primary_field` determines the row count. Shorter arrays are padded with nulls and
    longer ones are truncated.
    """
    field_names = [primary_field, *other_fields]
    arrays = [f"coalesce({struct_col}.{name}, array())" for name in field_names]
    zipped = f"slice(arrays_zip({', '.join(arrays)}), 1, size({arrays[0]}))"
    return f"inline({zipped}) AS ({', '.join(field_names)})"


def _parse_by_element(value: str, shape: Shape, depth: int = 0) -> str:
    lambda_var = f"part{depth}"
    if shape is RAW_VALUE:
        return value
    if isinstance(shape, list):
        element = _parse_by_element(lambda_var, shape[0], depth + 1)
        return f"transform({as_array(value)}, {lambda_var} -> {element})"
    fields = ", ".join(
        f"'{key}', {_parse_by_element(f'{lambda_var}.{key}', field_shape, depth + 1)}"
        for key, field_shape in shape.items()
    )
    members = _from_json(value, dict.fromkeys(shape, RAW_VALUE))
    # Bind the members to a lambda variable via a single-element array so they are parsed only once.
    struct_expr = (
        f"transform(array({members}), {lambda_var} -> named_struct({fields}))[0]"
    )
    return f"IF(startswith({value}, '{{'), {struct_expr}, NULL)"


def _from_json(value: str, shape: Shape) -> str:
    return f"from_json({value}, '{_shape_to_ddl(shape)}', {_STRICT_JSON_OPTIONS})"


def _shape_to_ddl(shape: Shape) -> str:
    if shape is RAW_VALUE:
        return "string"
    if isinstance(shape, list):
        return f"array<{_shape_to_ddl(shape[0])}>"
    return f"struct<{', '.join(f'{key}: {_shape_to_ddl(field_shape)}' for key, field_shape in shape.items())}>"
