"""Chat conversations as training text, assembled column by column in one byte buffer.

Each turn stands between a pair of markers of its role:

    user        [INST] text [/INST]
    assistant   [ANSWER] text </s>
    system      <<SYS>> text <</SYS>>
    any other   [ROLE name] text [/ROLE]

For a batch of turns the lengths of markers and texts are laid out in numpy, their running
sum gives every piece its place, and all bytes are scattered into one preallocated Arrow
buffer. A marker that occurs inside a text gets a backslash after its first character, and one
that has backslashes there already gets one more, so reading back restores each text exactly.

Turns follow in order of turn, then role and text where turns repeat; nulls come first. A null
text is empty, and a null role is the role named "". Turns with a null conversation id form a
conversation. The loss mask covers the texts of the assistant, without their markers.
Columns other than the four named are ignored. A conversation is one text and so lies in one
task, as long as it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambulytics.llm.tables import type_of

ROLES = {"user": ("[INST] ", " [/INST]"), "assistant": ("[ANSWER] ", " </s>"), "system": ("<<SYS>> ", " <</SYS>>")}
_CONTROL = r"/?INST\]|ANSWER\]|ROLE |/ROLE\]|/?s>|</?SYS>>"
_TO_ESCAPE = rf"([\[<])(\\*)({_CONTROL})"
_ESCAPED = re.compile(rf"([\[<])\\(\\*(?:{_CONTROL}))")
_TURN = re.compile(
    r"\[INST\] (?P<user>.*?) \[/INST\]|\[ANSWER\] (?P<assistant>.*?) </s>|<<SYS>> (?P<system>.*?) <</SYS>>"
    r"|\[ROLE (?P<name>[^\]]*)\] (?P<other>.*?) \[/ROLE\]",
    re.S,
)


def _role_name(role: str) -> str:
    """A role's name as it stands in a marker, without the character that ends it."""
    return role.replace("%", "%25").replace("]", "%5D")


def escape(texts: pa.Array) -> pa.Array:
    """Texts in which no marker of the template can be read."""
    return pc.replace_substring_regex(texts, _TO_ESCAPE, r"\1\\\2\3")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def read_turns(formatted: str) -> list[tuple[str, str, int, int]]:
    """Role, text, and start and end of the text in formatted, for each turn."""
    turns = []
    for found in _TURN.finditer(formatted):
        kind = found.lastgroup
        role = found["name"].replace("%5D", "]").replace("%25", "%") if kind == "other" else kind
        turns.append((role, unescape(found[kind]), *found.span(kind)))
    return turns


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset of each, the last one's end included."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def assemble(roles: list[str], texts: pa.Array, starts: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Formatted conversations, whose first turns are at starts, and each text's span in characters."""
    names = sorted(set(roles))
    markers = [ROLES.get(r) or (f"[ROLE {_role_name(r)}] ", " [/ROLE]") for r in names]
    kind = np.searchsorted(names, roles)
    sources = [_bytes_of(pa.array([m[side] for m in markers], pa.string())) for side in (0, 1)]
    texts = escape(texts)
    body, at = _bytes_of(texts)
    sizes = np.stack([np.diff(sources[0][1])[kind], np.diff(at), np.diff(sources[1][1])[kind]], 1)
    ends = np.cumsum(sizes.ravel()).reshape(sizes.shape)
    out = np.empty(int(ends[-1, -1]), np.uint8)
    for column, (data, first) in enumerate(((sources[0][0], sources[0][1][kind]), (body, at[:-1]), (sources[1][0], sources[1][1][kind]))):
        size = sizes[:, column]
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        out[np.repeat(ends[:, column] - size, size) + within] = data[np.repeat(first, size) + within]
    offsets = np.concatenate((ends[starts, 0] - sizes[starts, 0], [len(out)])).astype(np.int64)
    formatted = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(out)])
    # Markers of known roles are ASCII; characters are counted so that spans hold for any text.
    marks = [np.array([len(m[side]) for m in markers])[kind] for side in (0, 1)]
    chars = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    total = np.cumsum(marks[0] + chars + marks[1])
    before = total - marks[1] - chars
    conversation = np.repeat(starts, np.diff(np.append(starts, len(roles))))
    base = (total - marks[0] - chars - marks[1])[conversation]
    return formatted, before - base, before - base + chars


def _formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns arrive in order of conversation; the last one of a batch may go on in the next."""

    def made(rows: pa.Table) -> pa.RecordBatch:
        ids = rows.column("conv").combine_chunks()
        numbers = rows.column("number").to_numpy()
        starts = np.flatnonzero(np.concatenate(([True], numbers[1:] != numbers[:-1])))
        roles = rows.column("role").to_pylist()
        texts = rows.column("text").combine_chunks()
        formatted, begin, end = assemble(roles, texts, starts)
        spans, bounds = [], [*starts.tolist(), len(roles)]
        for first, last in zip(bounds, bounds[1:], strict=False):
            spans.append([{"start": int(begin[k]), "end": int(end[k])} for k in range(first, last) if roles[k] == "assistant"])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.RecordBatch.from_arrays([ids.take(pa.array(starts)), formatted.cast(pa.string()), pa.array(spans, kind)], ["conv", "formatted", "loss"])

    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        numbers = batch.column(1).to_numpy()
        if rest and rest[-1].column(1)[0].as_py() != numbers[0]:
            yield made(pa.Table.from_batches(rest))
            rest = []
        cut = int(np.flatnonzero(numbers == numbers[-1])[0])
        if cut:
            yield made(pa.Table.from_batches([*rest, batch.slice(0, cut)]))
            rest = []
        rest.append(batch.slice(cut))
    if rest:
        yield made(pa.Table.from_batches(rest))


def format_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: conv, formatted, and loss, the spans in characters to train on."""
    rows = turns.select(
        F.col(conversation).alias("conv"),
        F.coalesce(F.xxhash64(conversation), F.lit(0)).alias("number"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    return rows.repartition("number").sortWithinPartitions("number", "conv", "turn", "role", "text").mapInArrow(
        _formatted, f"conv {type_of(turns, conversation)}, formatted string, loss array<struct<start: bigint, end: bigint>>"
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import hashlib

    for batch in batches:
        rows = []
        for conv, formatted, loss in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            turns = read_turns(formatted)
            trained = "".join(unescape(formatted[s["start"] : s["end"]]) for s in loss)
            rows.append({
                "conv_id": conv,
                "n_turns": len(turns),
                "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t, _, _ in turns).encode("utf-8", "surrogatepass")).hexdigest(),
                "loss_chars": len(trained),
                "loss_sha256": hashlib.sha256(trained.encode("utf-8", "surrogatepass")).hexdigest(),
                "formatted_chars": len(formatted),
            })
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("conv_id", batch.schema.field(0).type), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
            ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
        ]))


def read_back(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say when parsed again: turns, and the text under the loss mask."""
    return formatted.mapInArrow(
        _digests,
        f"conv_id {type_of(formatted, 'conv')}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )
