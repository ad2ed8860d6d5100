"""Losslessly serialize chat turns into a single training text with a loss mask."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FORMATTED_SCHEMA = "text string, loss_spans array<struct<start: long, end: long>>"
_SPAN_ARROW_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_FORMATTED_ARROW_TYPE = pa.struct(
    {"text": pa.string(), "loss_spans": pa.list_(_SPAN_ARROW_TYPE)}
)
_AUDIT_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, "
    "loss_chars long, loss_sha256 string, formatted_chars long"
)
_AUDITS_PER_BATCH = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``role_start``, the role, ``role_end``, the text and ``turn_end``.

    Within a role or text, these markers and the ``reserved`` strings are escaped by inserting a
    backslash after their first character; already escaped occurrences get an additional one. This
    prevents turn injection and leaves all other text unchanged. Removing one backslash restores
    the original.
    """

    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "<unk>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        controls = self._controls()
        head_chars = {c[:1] for c in controls}
        tail_chars = set("".join(c[1:] for c in controls))
        n_prefixes = sum(
            control.startswith(prefix) for control in controls for prefix in controls
        )
        if min(map(len, controls)) < 2 or n_prefixes > len(controls):
            raise ValueError(
                "control strings need two characters, and none may begin another"
            )
        if head_chars & tail_chars or "\\" in head_chars | tail_chars:
            raise ValueError(
                "no control string may hold a backslash, or another's start inside it"
            )

    def escape(self, text: str) -> str:
        """Escape all control strings in the text."""
        return re.sub(self._control_starts(), r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Restore the original text. Inverse of :meth:`escape`."""
        return re.sub(rf"({self._control_starts()})\\", r"\1", text)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted text and the code point spans of the trained roles' content."""
        parts, loss_spans, offset = [], [], 0
        for role, text in turns:
            header = self.role_start + self.escape(role) + self.role_end
            body = self.escape(text)
            if role in self.trained_roles:
                loss_spans.append(
                    (offset + len(header), offset + len(header) + len(body))
                )
            parts.append(header + body + self.turn_end)
            offset += len(parts[-1])
        return "".join(parts), loss_spans

    def parse(self, formatted_text: str) -> list[tuple[str, str]]:
        """Parse formatted text into (role, text) turns. Inverse of :meth:`render`."""
        turns = [
            turn.removeprefix(self.role_start)
            for turn in formatted_text.split(self.turn_end)[:-1]
        ]
        return [tuple(map(self.unescape, turn.split(self.role_end))) for turn in turns]

    def _controls(self) -> tuple[str, ...]:
        return self.role_start, self.role_end, self.turn_end, *self.reserved

    def _control_starts(self) -> str:
        parts = (
            (re.escape(control[0]), re.escape(control[1:]))
            for control in self._controls()
        )
        return "|".join(rf"{head}(?=\\*+{tail})" for head, tail in parts)


def format_chat(turns: Column | str, template: ChatTemplate = ChatTemplate()) -> Column:
    """Render an array of (role, text) turns as a struct of ``text`` and ``loss_spans``.

    A null role or text is treated as empty. An empty array returns empty text, and a null array
    returns null.
    """

    def render(conversation: list[dict]) -> tuple[str, list[tuple[int, int]]]:
        turns = (turn or {} for turn in conversation)
        return template.render(
            (turn.get("role") or "", turn.get("text") or "") for turn in turns
        )

    def apply(rows: pa.Array) -> pa.Array:
        return pa.array(
            [render(r.as_py()) if r.is_valid else None for r in rows],
            _FORMATTED_ARROW_TYPE,
        )

    return F.arrow_udf(apply, _FORMATTED_SCHEMA)(turns)


def audit_conversations(
    formatted_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    in_parts: bool = True,
) -> DataFrame:
    """Parse formatted conversations and compute counts and checksums of their training content.

    ``formatted_df`` has a ``conv_id``, a ``part`` that orders its rows, and the ``text`` and
    ``loss_spans`` from :func:`format_chat`. Parts are streamed, so conversations can be of any
    length. Null ids are grouped into one conversation, and null text is treated as empty. If every
    id has a single row, set ``in_parts=False`` to avoid the shuffle.

    The result has ``n_turns``, ``turns_sha256`` (over role and text, each followed by a newline),
    ``loss_chars`` and ``loss_sha256`` (over the unescaped text in the loss spans) and
    ``formatted_chars``.
    """

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        conversations = groupby(parts, itemgetter("conv_id"))
        audits = (
            (conv_id, _audit_conversation(group, template))
            for conv_id, group in conversations
        )
        for chunk in batched(audits, _AUDITS_PER_BATCH):
            conv_ids, metrics = zip(*chunk)
            batch = pa.RecordBatch.from_pylist(list(metrics))
            yield batch.add_column(0, "conv_id", pa.array(conv_ids, pa.int64()))

    parts_df = formatted_df.select("conv_id", "part", "text", "loss_spans")
    if in_parts:
        parts_df = parts_df.repartition("conv_id").sortWithinPartitions(
            "conv_id", "part", "text"
        )
    return parts_df.mapInArrow(audit_partition, _AUDIT_SCHEMA)


def _audit_conversation(parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_text = part["text"] or ""
        formatted_chars += len(formatted_text)
        for role, text in template.parse(formatted_text):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"] or ():
            loss_text = template.unescape(formatted_text[span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
