"""Conversations as token ids for training, with a mask of what a model should learn to say.

Every turn is put together from segments. Its text is encoded by itself, and
reserved ids, which no text can encode to, stand before and after it:

    ### User: How are you?</turn>
    ### Assistant: Fine.</turn>
    ### Turn of weather</name>12 degrees</turn>

Here each role heading, ``</name>`` and ``</turn>`` are one id each. The
conversation reads the same as text: a control string that occurs in somebody's words gets a
backslash after its first character, or one more if it has some there
(``<\\/turn>``), which reading takes away again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.bpe import codec
from reelhouse.llm.columns import text_parts, written

#: Roles with a heading of their own; any other role is written out after OTHER.
ROLES = {"system": "### System: ", "user": "### User: ", "assistant": "### Assistant: "}
OTHER, NAME_END, TURN_END = "### Turn of ", "</name>", "</turn>"
CONTROLS = [*ROLES.values(), OTHER, NAME_END, TURN_END]
#: Ids after which a long conversation goes on in a further row.
PART = 1_000_000

FORMATTED = "conv_id {id}, part int, last boolean, ids array<int>, learned array<boolean>"
SUMMARY = ("conv_id {id}, n_turns long, turns_sha256 string, learned_chars long, learned_sha256 string, "
           "formatted_chars long")


class Template:
    """Writes and reads turns with one byte-level vocabulary, given as the text of its JSON file.

    The reserved ids follow the vocabulary's own, in the order of CONTROLS.
    Special tokens of the vocabulary are control strings too, so texts
    can't smuggle them in.
    """

    def __init__(self, vocabulary: str):
        self.codec = codec(vocabulary)
        self.first = len(self.codec.tokens)
        self.reserved = {c: self.first + i for i, c in enumerate(CONTROLS)}
        marked = lambda slashes: re.compile("|".join(f"(?<={re.escape(c[0])}){slashes}(?={re.escape(c[1:])})"
                                                     for c in [*CONTROLS, *self.codec.special] if len(c) > 1))
        self.plain, self.escaped = marked(r"\\*"), marked(r"\\+")

    def escape(self, text: str) -> str:
        return self.plain.sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self.escaped.sub(lambda m: m[0][1:], text)

    def write(self, turns: list[tuple[str, str]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and mask of each turn (role, text); the mask marks the assistant's words, without what is around them."""
        names = [self.escape(role) for role, _ in turns if role not in ROLES]
        encoded = [np.fromstring(ids, np.int32, sep=",") for ids in self.codec.encode_all(names + [self.escape(t) for _, t in turns])]
        names, texts = iter(encoded[:len(names)]), encoded[len(names):]
        out = []
        for (role, _), text in zip(turns, texts):
            if role in ROLES:
                before = [self.reserved[ROLES[role]]]
            else:
                before = [self.reserved[OTHER], *next(names), self.reserved[NAME_END]]
            ids = np.array([*before, *text, self.reserved[TURN_END]], np.int32)
            steps = np.zeros(len(ids) + 1, np.int8)
            if role == "assistant":
                steps[len(before)] += 1
                steps[len(before) + len(text)] -= 1
            out.append((ids, np.cumsum(steps[:-1], dtype=np.int8).astype(bool)))
        return out

    def read(self, ids: np.ndarray, learned: np.ndarray) -> Iterator[tuple[str, str, str | None, int]]:
        """Turns of a formatted row: role, text, the learned part of it or None, and the characters of the turn as text."""
        text_of = lambda some: self.codec.decode(some.tolist())
        start = 0
        for end in np.flatnonzero(ids == self.reserved[TURN_END]).tolist():
            heading, name, body = CONTROLS[ids[start] - self.first], "", start + 1
            role = next((r for r, h in ROLES.items() if h == heading), None)
            chars = len(heading) + len(TURN_END)
            if role is None:
                body += int(np.argmax(ids[start:end] == self.reserved[NAME_END]))
                name = text_of(ids[start + 1:body - 1])
                role, chars = self.unescape(name), chars + len(name) + len(NAME_END)
            text, inside = text_of(ids[body:end]), learned[start:end]
            said = self.unescape(text_of(ids[start:end][inside])) if inside.any() else None
            yield role, self.unescape(text), said, chars + len(text)
            start = end + 1


_templates: dict[int, Template] = {}


def template(vocabulary: str) -> Template:
    """The template of a vocabulary, kept by the Python worker from one task to the next."""
    key = hash(vocabulary)
    if key not in _templates:
        _templates.clear()
        _templates[key] = Template(vocabulary)
    return _templates[key]


def format_conversations(turns: DataFrame, vocabulary: str, part: int = PART) -> DataFrame:
    """Conversations as ids with a mask: conv_id, part, last, ids, learned.

    ``turns`` holds conv_id, turn, role and text; other columns are ignored.
    Turns stand in order of ``turn``, nulls first, equal ones by role and text; repeated rows are
    repeated turns. A null role or text is empty. Turns without a conv_id form one conversation.

    A conversation is one row, but one of more than ``part`` ids goes on in
    further rows, whole turns each; ``last`` marks its end. So no task holds more than
    one part and one batch of turns. An empty table gives an empty one.
    """
    shared = turns.sparkSession.sparkContext.broadcast(vocabulary)
    kind = turns.schema["conv_id"].dataType
    names = ["conv_id", "part", "last", "ids", "learned"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = template(shared.value)

        def row(conv, number, last, held):
            ids, learned = (np.concatenate(x) for x in zip(*held))
            whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))
            return pa.RecordBatch.from_arrays([pa.array([conv], ids_type), pa.array([number], pa.int32()), pa.array([last]),
                                               whole(ids), whole(learned)], names)

        now, number, held, size, done, ids_type = None, 0, [], 0, [], None
        for b in batches:
            ids_type = b.column(0).type
            convs, roles = b.column(0).to_pylist(), b.column(1).to_pylist()
            for i, texts in text_parts(b.column(2)):
                turns = own.write([(r or "", t) for r, t in zip(roles[i:i + len(texts)], texts)])
                for conv, turn in zip(convs[i:i + len(texts)], turns):
                    if held and (conv != now or size >= part):
                        done.append(row(now, number, conv != now, held))
                        number, held, size = (number + 1 if conv == now else 0), [], 0
                    now, size = conv, size + len(turn[0])
                    held.append(turn)
                if done:
                    yield from pa.Table.from_batches(done).combine_chunks().to_batches()
                    done = []
        if held:
            yield row(now, number, True, held)
        own.codec.cache.clear()

    rows = turns.select("conv_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), "turn")
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return rows.drop("turn").mapInArrow(run, FORMATTED.format(id=kind.simpleString()))


class Sums:
    """Running sums over the turns of one conversation."""

    def __init__(self):
        self.turns, self.learned, self.chars = 0, 0, 0
        self.all, self.said = hashlib.sha256(), hashlib.sha256()

    def add(self, role: str, text: str, said: str | None, chars: int) -> None:
        self.turns, self.chars, self.learned = self.turns + 1, self.chars + chars, self.learned + len(said or "")
        self.all.update(f"{role}\n{text}\n".encode())
        self.said.update((said or "").encode())

    def values(self) -> tuple:
        return self.turns, self.all.hexdigest(), self.learned, self.said.hexdigest(), self.chars


def summaries(formatted: DataFrame, vocabulary: str) -> DataFrame:
    """What formatted conversations hold, read from their ids and masks, one row each.

    ``n_turns``; SHA-256 of all turns (role, line break, text, line break); number of characters and
    SHA-256 of what is learned; characters of the conversation as text.
    Rows that hold a whole conversation are read where they are. Only parts of
    longer ones are brought together, and read one after another.
    """
    shared = formatted.sparkSession.sparkContext.broadcast(vocabulary)
    schema = SUMMARY.format(id=formatted.schema["conv_id"].dataType.simpleString())
    names = [c.split()[0] for c in schema.split(", ")]

    def slices(lists: pa.ListArray) -> Iterator[np.ndarray]:
        ends, values = lists.offsets.to_pylist(), lists.values
        return (values[i:j].to_numpy(zero_copy_only=False) for i, j in zip(ends, ends[1:]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, sums = template(shared.value), Sums()
        for b in batches:
            found = []
            for last, ids, learned in zip(b.column(1).to_pylist(), slices(b.column(2)), slices(b.column(3))):
                for turn in own.read(ids, learned):
                    sums.add(*turn)
                if last:
                    found.append(sums.values())
                    sums = Sums()
            if found:
                yield pa.RecordBatch.from_arrays([b.column(0).filter(b.column(1)), *map(pa.array, zip(*found))], names)

    whole = formatted.where("part = 0 and last")
    parts = formatted.where("not (part = 0 and last)").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return whole.union(parts).select("conv_id", "last", "ids", "learned").mapInArrow(run, schema)


def formatted_and_read(turns: DataFrame, vocabulary: str) -> DataFrame:
    """Format conversations, write them, and sum up what was written."""
    return summaries(written(format_conversations(turns, vocabulary), "conversations"), vocabulary)
