"""Normalise JSON chat records into canonical turns, detecting layouts by schema fingerprint.

A record's fingerprint is a hash of its nested field paths, such as `messages[].content`. Each new
fingerprint is matched to the most specific declared layout whose required paths are present, and
the match is cached for later records. To support another format, declare a new `Layout`.

A record that is null, invalid JSON or in an unknown layout produces one row with a null `layout`,
so it can be counted and inspected. Null roles and texts become empty strings, and other non-text
values are serialised as JSON. Records are converted independently, so null or duplicate ids and
turns pass through.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from regulars.llm import corpus
from regulars.llm.batches import Batches, iter_text_chunks

FINGERPRINT_CACHE_SIZE = 100_000
_TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "step": pa.int32(),
        "role": pa.string(),
        "text": pa.string(),
        "fingerprint": pa.string(),
        "layout": pa.string(),
    }
)


@dataclass(frozen=True)
class TurnSpec:
    """Specifies how to extract turns: one per record, or one per element of the list at `each`.

    `texts` are paths whose values are joined by a blank line; only the first is required. The role
    is either fixed or read from `role_at`. An `optional` turn has no required fields and is skipped
    if its text is empty.
    """

    texts: tuple[str, ...]
    role: str = ""
    role_at: str | None = None
    each: str | None = None
    optional: bool = False

    def required_paths(self) -> set[str]:
        """Return the field paths required for this spec to apply."""
        prefix = f"{self.each}." if self.each else ""
        required = () if self.optional else filter(None, (self.texts[0], self.role_at))
        return {prefix + path for path in required}


@dataclass(frozen=True)
class Layout:
    """A named conversation format, with a mapping from its role names to the canonical ones."""

    name: str
    turns: tuple[TurnSpec, ...]
    roles: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> set[str]:
        """Return the field paths a record must have to match this layout."""
        return set().union(*(spec.required_paths() for spec in self.turns))

    def convert(self, record: Any) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn in a record."""
        for spec in self.turns:
            for node in _values(record, spec.each) if spec.each else [record]:
                role = (
                    _extract_text(node, [spec.role_at]) if spec.role_at else spec.role
                )
                text = _extract_text(node, spec.texts)
                if text or not spec.optional:
                    yield self.roles.get(role, role), text


_SYSTEM_TURN = TurnSpec(("system",), "system", optional=True)


def _prompt_response_layout(
    name: str, prompt_paths: tuple[str, ...], response_path: str
) -> Layout:
    return Layout(
        name,
        (
            _SYSTEM_TURN,
            TurnSpec(prompt_paths, "user"),
            TurnSpec((response_path,), "assistant"),
        ),
    )


LAYOUTS = (
    Layout("single_turn", (TurnSpec(("text",), role_at="role"),)),
    Layout(
        "messages",
        (_SYSTEM_TURN, TurnSpec(("content",), role_at="role", each="messages[]")),
    ),
    Layout(
        "speakers",
        (_SYSTEM_TURN, TurnSpec(("value",), role_at="from", each="conversations[]")),
        roles={"human": "user", "gpt": "assistant"},
    ),
    _prompt_response_layout("instruction_output", ("instruction", "input"), "output"),
    _prompt_response_layout(
        "instruction_response", ("instruction", "context"), "response"
    ),
    _prompt_response_layout("prompt_completion", ("prompt",), "completion"),
    _prompt_response_layout("prompt_response", ("prompt",), "response"),
    _prompt_response_layout("question_answer", ("question",), "answer"),
)


def normalise_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Convert rows of `conv_id`, `turn` and a JSON `record` to canonical turns without a shuffle.

    A conversation may span one or more records, ordered by `turn`. `step` is the index of a turn
    within its record. Each output row also has `role`, `text`, `fingerprint` and `layout`.
    """
    layouts_by_specificity = sorted(
        layouts, key=lambda layout: -len(layout.required_paths())
    )

    def normalise_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        layout_cache: dict[str, Layout | None] = {}
        for chunk in iter_text_chunks(batches, "record"):
            rows = []
            for row in chunk.to_pylist():
                record, paths = _parse_record(row["record"])
                fingerprint = xxhash.xxh3_128_hexdigest(
                    json.dumps(sorted(paths)).encode()
                )
                if fingerprint not in layout_cache:
                    matches = (
                        candidate
                        for candidate in layouts_by_specificity
                        if candidate.required_paths() <= paths
                    )
                    layout_cache[fingerprint] = next(matches, None)
                layout = layout_cache[fingerprint]
                row |= {"fingerprint": fingerprint, "layout": layout and layout.name}
                turns = layout.convert(record) if layout else [(None, row["record"])]
                rows += (
                    row | {"step": step, "role": role, "text": text}
                    for step, (role, text) in enumerate(turns)
                )
            yield pa.RecordBatch.from_pylist(rows, _TURN_SCHEMA)
            if len(layout_cache) > FINGERPRINT_CACHE_SIZE:
                layout_cache.clear()

    id_cols = (F.col(name).cast("bigint") for name in ("conv_id", "turn"))
    df = records.select(*id_cols, corpus.sanitise_text("record").alias("record"))
    return df.mapInArrow(normalise_partition, from_arrow_schema(_TURN_SCHEMA))


def summarise_layouts(turns: DataFrame) -> DataFrame:
    """Return the layout, record count and an example conversation id for each fingerprint."""
    return turns.groupBy("fingerprint", "layout").agg(
        F.count_if(F.col("step") == 0).alias("records"),
        F.min("conv_id").alias("example_conv_id"),
    )


def field_paths(node: Any, prefix: str = "") -> set[str]:
    """Return the paths of all fields in a JSON value, ignoring order, repetition and values."""
    if isinstance(node, list):
        return set().union(*(field_paths(element, f"{prefix}[]") for element in node))
    paths = set()
    for name, value in node.items() if isinstance(node, dict) else ():
        path = f"{prefix}.{name}" if prefix else name
        paths |= {path} | field_paths(value, path)
    return paths


def _parse_record(text: str) -> tuple[Any, set[str]]:
    try:
        record = json.loads(text)
        return record, field_paths(record)
    except (ValueError, RecursionError):
        return None, set()


def _values(root: Any, path: str) -> list[Any]:
    nodes = [root]
    for name in path.split("."):
        nodes = [
            node.get(name.removesuffix("[]"))
            for node in nodes
            if isinstance(node, dict)
        ]
        if name.endswith("[]"):
            nodes = [
                element for node in nodes if isinstance(node, list) for element in node
            ]
    return nodes


def _extract_text(node: Any, paths: Sequence[str]) -> str:
    """Join the values at `paths` into one string.

    Unpaired surrogates are allowed in JSON but cannot be encoded as UTF-8, so they become `?`.
    """
    text = _as_text([value for path in paths for value in _values(node, path)])
    return text.encode(errors="replace").decode()


def _as_text(value: Any) -> str:
    """Convert a JSON value to text.

    Lists are joined with blank lines, and content parts such as `{"text": ...}` are unwrapped.
    """
    if value is None or isinstance(value, str):
        return value or ""
    if isinstance(value, list):
        return "\n\n".join(filter(None, map(_as_text, value)))
    if isinstance(value, dict) and "text" in value:
        return _as_text(value["text"])
    return json.dumps(value, ensure_ascii=False)
