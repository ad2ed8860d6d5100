"""Normalize JSON records in various prompt, instruction and message layouts to canonical turns.

A record's *fingerprint* is a hash of its nested field paths, such as ``messages[].role``. The
fingerprint selects a layout, which declaratively maps field paths to each turn's role and text.
Supporting a new source only requires a new entry in ``LAYOUTS``.
"""

import hashlib
import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from landfall.llm.texts import map_texts


@dataclass(frozen=True)
class Turn:
    """Mapping for one turn. The values at the ``text`` paths are joined with blank lines.

    The role is read from the path ``role_at`` if set, and is ``role`` otherwise. An ``optional``
    turn is skipped when none of its text fields has a value.
    """

    text: tuple[str, ...]
    role: str = ""
    role_at: str | None = None
    optional: bool = False


@dataclass(frozen=True)
class ForEach:
    """Turn mappings applied to each element at ``path``, with paths relative to that element."""

    path: str
    turns: tuple["Turn | Each", ...]


@dataclass(frozen=True)
class Layout:
    """Mapping for records that have all ``required`` paths. ``roles`` renames source roles."""

    name: str
    required: tuple[str, ...]
    turns: tuple[Turn | ForEach, ...]
    roles: Mapping[str, str] = field(default_factory=dict)


_SYSTEM_TURN = Turn(
    ("system", "system[].text", "system_prompt"), "system", optional=True
)
_SYSTEM_PARTS_TURN = Turn(
    ("system_instruction.parts[].text", "systemInstruction.parts[].text"),
    "system",
    optional=True,
)
_MESSAGE_MAPPINGS = (
    Turn(("content", "content[].text"), role_at="role"),
    ForEach("tool_calls[].function", (Turn(("name", "arguments"), "tool_call"),)),
)


def _build_prompt_response_layout(
    prompt_path: str, response_path: str, *context_paths: str
) -> Layout:
    turns = (
        _SYSTEM_TURN,
        Turn((prompt_path, *context_paths), "user"),
        Turn((response_path,), "assistant"),
    )
    return Layout(f"{prompt_path}_{response_path}", (prompt_path, response_path), turns)


LAYOUTS = (
    Layout(
        "messages",
        ("messages[].role",),
        (_SYSTEM_TURN, ForEach("messages[]", _MESSAGE_MAPPINGS)),
    ),
    Layout(
        "prompt_messages",
        ("prompt[].role", "completion[].role"),
        (
            _SYSTEM_TURN,
            ForEach("prompt[]", _MESSAGE_MAPPINGS),
            ForEach("completion[]", _MESSAGE_MAPPINGS),
        ),
    ),
    Layout(
        "contents",
        ("contents[].role", "contents[].parts"),
        (
            _SYSTEM_PARTS_TURN,
            ForEach("contents[]", (Turn(("parts[].text",), role_at="role"),)),
        ),
        {"model": "assistant"},
    ),
    Layout(
        "conversations",
        ("conversations[].from",),
        (_SYSTEM_TURN, ForEach("conversations[]", (Turn(("value",), role_at="from"),))),
        {"human": "user", "gpt": "assistant"},
    ),
    Layout(
        "history",
        ("history[].user", "history[].assistant"),
        (
            _SYSTEM_TURN,
            ForEach(
                "history[]",
                (Turn(("user",), "user"), Turn(("assistant",), "assistant")),
            ),
        ),
    ),
    _build_prompt_response_layout("instruction", "output", "input"),
    _build_prompt_response_layout("instruction", "response", "context"),
    _build_prompt_response_layout("prompt", "completion"),
    _build_prompt_response_layout("prompt", "response"),
    _build_prompt_response_layout("question", "answer", "context"),
)

_PARSED_CHAT_SCHEMA = (
    "fingerprint string, paths array<string>, layout string, "
    "turns array<struct<role: string, text: string>>"
)
_PARSED_CHAT_ARROW_TYPE = pa.struct(
    {
        "fingerprint": pa.string(),
        "paths": pa.list_(pa.string()),
        "layout": pa.string(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
    }
)


def parse_chat_record(
    record: Column | str, layouts: Sequence[Layout] = LAYOUTS
) -> Column:
    """Parse a JSON string into a struct of ``fingerprint``, ``paths``, ``layout`` and ``turns``.

    The matching layout with the most required paths is used, with ties broken by list order. Extra
    fields are allowed. A null or missing role or text becomes an empty string. If no layout
    matches, ``layout`` and ``turns`` are null; null, empty or invalid JSON records also have no
    paths. Each row is parsed independently, regardless of its length.

    A message's tool calls follow it as ``tool_call`` turns containing the name and arguments.
    """
    return map_texts(record, partial(_parse_block, tuple(layouts)), _PARSED_CHAT_SCHEMA)


def count_layouts(
    records: DataFrame, record: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Count records per fingerprint. A null ``layout`` indicates a missing mapping."""
    parsed_df = records.select(parse_chat_record(record, layouts).alias("reading"))
    return parsed_df.groupBy(
        "reading.fingerprint", "reading.paths", "reading.layout"
    ).count()


def _parse_block(layouts: Sequence[Layout], records: pa.Array) -> pa.Array:
    layout_cache: dict[str, Layout | None] = {}
    parsed_records = []
    for value in map(_parse_json, records.to_pylist()):
        paths = sorted(set(map(_replace_lone_surrogates, _iter_paths(value))))
        fingerprint = hashlib.blake2b(
            json.dumps(paths).encode(), digest_size=8
        ).hexdigest()
        if fingerprint not in layout_cache:
            matches = [
                layout for layout in layouts if set(layout.required).issubset(paths)
            ]
            layout_cache[fingerprint] = max(
                matches, key=lambda match: len(match.required), default=None
            )
        layout = layout_cache[fingerprint]
        turns = layout and list(_extract_turns(value, layout.turns, layout.roles))
        parsed_records.append((fingerprint, paths, layout and layout.name, turns))
    return pa.array(parsed_records, _PARSED_CHAT_ARROW_TYPE)


def _parse_json(record: str) -> Any:
    """Parse JSON, or return None on failure. Numbers stay strings because the output is text."""
    try:
        return json.loads(record, parse_int=str, parse_float=str)
    except (ValueError, RecursionError):
        return None


def _iter_paths(record: Any) -> Iterator[str]:
    stack = [("", record)]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            children = [
                (f"{path}.{key}" if path else key, child)
                for key, child in value.items()
            ]
            yield from (child_path for child_path, _ in children)
            stack += children
        elif isinstance(value, list):
            stack += [(f"{path}[]", element) for element in value]


def _extract_values(value: Any, path: str) -> list[Any]:
    values = [value]
    for segment in path.split("."):
        values = [
            node.get(segment.removesuffix("[]"))
            for node in values
            if isinstance(node, dict)
        ]
        if segment.endswith("[]"):
            values = [
                element for node in values if isinstance(node, list) for element in node
            ]
    return values


def _extract_strings(value: Any, *paths: str) -> list[str]:
    leaves = (leaf for path in paths for leaf in _extract_values(value, path))
    return [_replace_lone_surrogates(leaf) for leaf in leaves if isinstance(leaf, str)]


def _extract_turns(
    value: Any, mappings: Sequence[Turn | ForEach], role_map: Mapping[str, str]
) -> Iterator[tuple[str, str]]:
    for mapping in mappings:
        if isinstance(mapping, ForEach):
            for element in _extract_values(value, mapping.path):
                yield from _extract_turns(element, mapping.turns, role_map)
        elif (parts := _extract_strings(value, *mapping.text)) or not mapping.optional:
            role = (
                "".join(_extract_strings(value, mapping.role_at))
                if mapping.role_at
                else mapping.role
            )
            yield role_map.get(role, role), "\n\n".join(filter(None, parts))


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with ``?``. JSON allows them, but UTF-8 cannot encode them."""
    return text.encode(errors="replace").decode()
