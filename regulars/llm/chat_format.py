"""Format canonical chat turns as training text with a loss mask, and parse that text back.

Each conversation produces one row unless it is very long. Long conversations are split at turn
boundaries into parts that can be formatted by different tasks and concatenate to the full text.

Turns are ordered by `turn` (nulls last), then `step`, with ties broken by role and text. Duplicate
rows are kept. Null roles and texts are treated as empty strings. Turns with a null `conv_id` form
a single conversation. Empty input produces no rows.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby, permutations
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from regulars.llm import corpus
from regulars.llm.batches import CHUNK_BYTES, Batches, iter_text_chunks

TURNS_PER_SEGMENT = 64
PART_CHARS = 1 << 20
_ROWS_PER_BATCH = 2_000
_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "stretch": pa.int64(),
        "part": pa.int32(),
        "formatted": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()})),
    }
)
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)

Record = dict[str, Any]


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the control strings that delimit each role's text. Other roles are written by name.

    A control string inside a message is escaped by inserting a backslash after its first character,
    even if it already has backslashes there. Escaping is reversible and leaves other text unchanged.
    """

    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYSTEM]", "[/SYSTEM]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[ANSWER]", "</s>"),
        }
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    learned_role: str = "assistant"

    def __post_init__(self) -> None:
        controls = self._controls
        tail_chars = "".join(control[1:] for control in controls)
        if (
            any(
                len(control) < 2 or "\\" in control or control[0] in tail_chars
                for control in controls
            )
            or any(
                control.startswith(other)
                for control, other in permutations(controls, 2)
            )
            or len({self.other_role[0], *self._role_of}) <= len(self.markers)
        ):
            raise ValueError(
                "control strings must not overlap, and each role needs its own opening"
            )

    def escape(self, text: str) -> str:
        """Escape all control strings in the text."""
        return self._escapable.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Reverse the escaping applied by `escape`."""
        return self._escaped.sub(lambda match: match[0][0], text)

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Return the opening marker, escaped text and closing marker for one turn."""
        if role in self.markers:
            opening, closing = self.markers[role]
        else:
            role_prefix, role_suffix, closing = self.other_role
            opening = role_prefix + self.escape(role) + role_suffix
        return opening, self.escape(text), closing

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn in a formatted chat."""
        tokens = self._control.split(formatted)[1:]
        custom_role = ""
        for control, text in zip(tokens[::2], map(self.unescape, tokens[1::2])):
            if control in self._role_of:
                yield self._role_of[control], text
            elif control == self.other_role[0]:
                custom_role = text
            elif control == self.other_role[1]:
                yield custom_role, text

    @cached_property
    def _controls(self) -> list[str]:
        return sorted(
            {
                *self.other_role,
                *(marker for pair in self.markers.values() for marker in pair),
            }
        )

    @cached_property
    def _role_of(self) -> dict[str, str]:
        return {opening: role for role, (opening, _) in self.markers.items()}

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile(f"({'|'.join(map(re.escape, self._controls))})")

    @cached_property
    def _escapable(self) -> re.Pattern:
        return self._first_characters(followed_by="")

    @cached_property
    def _escaped(self) -> re.Pattern:
        return self._first_characters(followed_by=r"\\")

    def _first_characters(self, followed_by: str) -> re.Pattern:
        splits = (
            (re.escape(control[0]), re.escape(control[1:]))
            for control in self._controls
        )
        return re.compile(
            "|".join(rf"{first}{followed_by}(?=\\*{rest})" for first, rest in splits)
        )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Apply a chat template to rows of `conv_id`, `turn`, `step`, `role` and `text`.

    Within a conversation, output rows are ordered by `stretch` (nulls last), then `part`.
    `loss_spans` holds the code point ranges in `formatted` of the text from `learned_role` turns.
    """

    def format_partition(batches: Batches) -> Iterator[Record]:
        segments = groupby(
            _iter_rows(batches, "text"), itemgetter("conv_id", "stretch")
        )
        for (conv_id, segment_id), segment_turns in segments:
            for part_index, part in enumerate(
                _parts(segment_turns, template, part_chars)
            ):
                yield part | {
                    "conv_id": conv_id,
                    "stretch": segment_id,
                    "part": part_index,
                }

    segment_col = F.expr(f"turn div {TURNS_PER_SEGMENT} AS stretch")
    text_cols = (corpus.sanitise_text(name).alias(name) for name in ("role", "text"))
    return (
        turns.select("conv_id", segment_col, "turn", "step", *text_cols)
        .repartition("conv_id", "stretch")
        .sortWithinPartitions(
            "conv_id", F.asc_nulls_last("turn"), "step", "role", "text"
        )
        .mapInArrow(
            lambda batches: _to_record_batches(
                format_partition(batches), _FORMATTED_SCHEMA
            ),
            from_arrow_schema(_FORMATTED_SCHEMA),
        )
    )


def audit_chats(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted chats and hash each conversation's turns and the text in its loss spans.

    Hashing is sequential, so all parts of a conversation are streamed in order through one task.
    """

    def audit_partition(batches: Batches) -> Iterator[Record]:
        for conv_id, parts in groupby(
            _iter_rows(batches, "formatted"), itemgetter("conv_id")
        ):
            yield _digest_conversation(parts, template) | {"conv_id": conv_id}

    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("stretch"), "part")
        .mapInArrow(
            lambda batches: _to_record_batches(audit_partition(batches), _AUDIT_SCHEMA),
            from_arrow_schema(_AUDIT_SCHEMA),
        )
    )


def _parts(
    turns: Iterable[Record], template: ChatTemplate, part_chars: int
) -> Iterator[Record]:
    fragments, spans, size = [], [], 0
    for turn in turns:
        if size >= part_chars:
            yield {"formatted": "".join(fragments), "loss_spans": spans}
            fragments, spans, size = [], [], 0
        opening, text, closing = template.render(turn["role"], turn["text"])
        start = size + len(opening)
        if turn["role"] == template.learned_role:
            spans.append({"start": start, "stop": start + len(text)})
        fragments += opening, text, closing
        size = start + len(text) + len(closing)
    yield {"formatted": "".join(fragments), "loss_spans": spans}


def _digest_conversation(parts: Iterable[Record], template: ChatTemplate) -> Record:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["formatted"])
        for role, text in template.parse(part["formatted"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in part["loss_spans"]:
            text = template.unescape(part["formatted"][span["start"] : span["stop"]])
            loss_hash.update(text.encode())
            counts["loss_chars"] += len(text)
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _iter_rows(batches: Batches, text_column: str) -> Iterator[Record]:
    return (
        row
        for chunk in iter_text_chunks(batches, text_column)
        for row in chunk.to_pylist()
    )


def _to_record_batches(
    rows: Iterable[Record], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += len(row.get("formatted", ""))
        if size >= CHUNK_BYTES or len(buffer) == _ROWS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
