"""Parse a single config file. This is the only per-row step of the config jobs, as Spark has no YAML reader."""

import re
from collections.abc import Iterable
from itertools import count
from typing import Any, NamedTuple

from lockstep.errors import InputError

try:
    import yaml
except ImportError:
    yaml = None

# Maps each setting to its section, its key and the expected YAML type of its per-environment value.
SETTING_SPECS = {
    "workspace_id": ("core", "workspace_id", "str"),
    "repository_directory": ("core", "repository_directory", "str"),
    "item_types_in_scope": ("core", "item_types_in_scope", "seq"),
    "publish_skip": ("publish", "skip", "bool"),
    "unpublish_skip": ("unpublish", "skip", "bool"),
}

# Patterns for non-string plain scalars in the YAML 1.2 core schema. PyYAML's resolver follows YAML 1.1,
# where `no` and `off` are booleans and could unintentionally enable deletion.
_CORE_SCHEMA = {
    "null": r"~|null|Null|NULL|",
    "bool": r"true|True|TRUE|false|False|FALSE",
    "int": r"[-+]?[0-9]+|0o[0-7]+|0x[0-9a-fA-F]+",
    "float": r"[-+]?(\.[0-9]+|[0-9]+(\.[0-9]*)?)([eE][-+]?[0-9]+)?|[-+]?\.(inf|Inf|INF)|\.(nan|NaN|NAN)",
}
_PLAIN_SCALAR = re.compile(
    "|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _CORE_SCHEMA.items())
)
_TAG_PREFIX = "tag:yaml.org,2002:"

# The parser treats these as line breaks, following YAML 1.1. In YAML 1.2 they are ordinary characters.
_LEGACY_LINE_BREAKS = "\x85\u2028\u2029"
_PRIVATE_USE_START = 0xF0000

# Parse time is quadratic in the nesting depth. A config only needs four levels.
MAX_NESTING = 1_000


class _Node(NamedTuple):
    """A YAML node. A scalar's value is its text; a mapping's is a flat list of alternating keys and values."""

    kind: str
    value: str | list["_Node"]


_NULL_NODE = _Node("null", "")


def require_libyaml() -> None:
    """Fail fast unless PyYAML is available with libyaml. The pure-Python parser handles tabs differently."""
    if not hasattr(yaml, "CBaseLoader"):
        raise InputError(
            "reading config files needs PyYAML, built with libyaml, on every machine of the cluster"
        )


def parse_config(text: str | None) -> dict[str, Any]:
    """Parse a config into per-environment `entries`, an `error` ('unreadable', 'bad_value' or None) and its `detail`.

    A value of the wrong type is omitted from its entry and reported in that entry's `fault`.
    """
    require_libyaml()
    try:
        root = _parse(text or "")
    except (yaml.YAMLError, ValueError) as error:
        return _make_unreadable_result(getattr(error, "problem", None) or "not YAML")
    if root.kind != "map":
        return _make_unreadable_result("not a mapping")

    entries, errors = {}, []
    for column, (section, key, kind) in SETTING_SPECS.items():
        setting = _parse_mapping(
            _parse_mapping(root, "the file", []).get(section, _NULL_NODE),
            section,
            errors,
        ).get(key, _NULL_NODE)
        for environment, node in _parse_mapping(
            setting, f"{section}.{key}", errors
        ).items():
            if environment is None:
                errors.append(f"{section}.{key} has a key that is no environment name")
                continue
            entry = entries.setdefault(environment, {"environment": environment})
            key_path = f"{section}.{key}.{environment}"
            if node.kind == kind:
                entry[column] = _parse_value(node, key_path, errors)
            elif node.kind != "null":
                errors.append(f"{key_path} has the wrong type")
                entry.setdefault("fault", errors[-1])
    detail = "; ".join(dict.fromkeys(errors)) or None
    return {
        "error": detail and "bad_value",
        "detail": detail,
        "entries": list(entries.values()),
    }


def _parse(text: str) -> _Node:
    """Parse YAML, masking legacy line breaks with placeholders that do not occur in the text, even as escapes."""
    unused_chars = (
        chr(n)
        for n in count(_PRIVATE_USE_START)
        if chr(n) not in text and f"{n:x}" not in text.lower()
    )
    line_breaks = [character for character in _LEGACY_LINE_BREAKS if character in text]
    placeholders = dict(zip(line_breaks, unused_chars))
    events = yaml.parse(text.translate(str.maketrans(placeholders)), yaml.CBaseLoader)
    return _compose(
        events,
        {
            ord(placeholder): character
            for character, placeholder in placeholders.items()
        },
    )


def _compose(events: Iterable, original_chars: dict[int, str]) -> _Node:
    """Build a single document's node tree iteratively, so that deep nesting cannot overflow the call stack."""
    stack, anchors = [_Node("seq", [])], {}
    for event in events:
        if isinstance(event, yaml.AliasEvent):
            _require(event.anchor in anchors, "an alias names no anchor")
            stack[-1].value.append(anchors[event.anchor])
        elif isinstance(event, yaml.ScalarEvent):
            anchors[event.anchor] = node = _Node(
                _resolve_scalar_kind(event), event.value.translate(original_chars)
            )
            stack[-1].value.append(node)
        elif isinstance(event, yaml.CollectionStartEvent):
            _require(len(stack) <= MAX_NESTING, "nested too deeply")
            anchors[event.anchor] = node = _Node(
                "map" if isinstance(event, yaml.MappingStartEvent) else "seq", []
            )
            stack[-1].value.append(node)
            stack.append(node)
        elif (
            isinstance(event, yaml.CollectionEndEvent)
            and (closed_node := stack.pop()).kind == "map"
        ):
            keys = [key for key in closed_node.value[::2] if isinstance(key.value, str)]
            _require(len(set(keys)) == len(keys), "a mapping repeats a key")
    documents = stack[0].value or [_NULL_NODE]
    _require(len(documents) == 1, "more than one document")
    return documents[0]


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise yaml.MarkedYAMLError(problem=message)


def _resolve_scalar_kind(event) -> str:
    if event.tag is None:
        plain_match = None if event.style else _PLAIN_SCALAR.fullmatch(event.value)
        return plain_match.lastgroup if plain_match else "str"
    kind = "str" if event.tag == "!" else event.tag.removeprefix(_TAG_PREFIX)
    well_formed = kind == "str" or (
        kind in _CORE_SCHEMA and re.fullmatch(_CORE_SCHEMA[kind], event.value)
    )
    return kind if well_formed else "other"


def _make_unreadable_result(detail: str) -> dict[str, Any]:
    return {"error": "unreadable", "detail": detail, "entries": []}


def _parse_mapping(
    node: _Node, key_path: str, errors: list[str]
) -> dict[str | None, _Node]:
    """Convert a mapping node to a dict. Null and non-scalar keys become None; a null node gives an empty dict."""
    if node.kind == "map":
        names = (
            None if key.kind in ("null", "map", "seq") else key.value
            for key in node.value[::2]
        )
        return dict(zip(names, node.value[1::2]))
    if node.kind != "null":
        errors.append(f"{key_path} is not a mapping")
    return {}


def _parse_value(
    node: _Node, key_path: str, errors: list[str]
) -> str | bool | list[str | None]:
    if node.kind == "bool":
        return node.value.lower() == "true"
    if node.kind == "str":
        return node.value
    if any(element.kind not in ("str", "null") for element in node.value):
        errors.append(f"{key_path} lists something that is not a string")
    return [element.value if element.kind == "str" else None for element in node.value]
