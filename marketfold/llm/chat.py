"""Chat formatting that is proven by reading it back.

A template marks every turn with control strings. Text that itself holds such strings could end a turn
early or open another, so each turn is rendered, read back by a deterministic parser and compared with
its source; if it differs, its control strings are escaped, and it is read again. A turn ends at its
own last control string and the next one begins there, so a conversation reads back exactly when each
of its turns does. This makes turns independent: they are rendered wherever they lie, and only their
order within a conversation needs a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame

END = "</s>"
#: Control strings around the text of a role. An assistant's turn begins where the one before it ends.
MARKS = {"system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"), "user": ("[INST]", "[/INST]"), "assistant": ("", END)}
#: Any other role is named between these, and its text ends like an assistant's.
NAME = ("[ROLE]", "[/ROLE]")
OPENS = {first: (role, last) for role, (first, last) in MARKS.items() if first}
CONTROL = re.compile(r"\[/?(?:SYSTEM_PROMPT|INST|ROLE)\]|</?s>")
#: A control string, perhaps with escapes behind its first character.
MAYBE_ESCAPED = re.compile(r"([\[<])(\\*)(/?(?:SYSTEM_PROMPT|INST|ROLE)\]|/?s>)")
ESCAPED = re.compile(r"([\[<])\\(\\*(?:/?(?:SYSTEM_PROMPT|INST|ROLE)\]|/?s>))")


def escaped(text: str) -> str:
    """One backslash more in every control string, escaped or not, so that this can be undone."""
    return MAYBE_ESCAPED.sub(r"\1\\\2\3", text)


def parsed(formatted: str) -> list[tuple[str, str, int, int]]:
    """Turns of a formatted conversation: role, text, and where the text stands before unescaping.

    The grammar has one reading: text holds no control string, so the next one ends it. Anything else
    is an error.
    """
    turns, at = [], 0

    def until(mark: str) -> tuple[int, int]:
        nonlocal at
        found = CONTROL.search(formatted, at)
        if not found or found[0] != mark:
            raise ValueError(f"{mark} expected after character {at}")
        span = at, found.start()
        at = found.end()
        return span

    while at < len(formatted):
        first = CONTROL.match(formatted, at)
        role, last = "assistant", END
        if first and first[0] == NAME[0]:
            at = first.end()
            role = ESCAPED.sub(r"\1\2", formatted[slice(*until(NAME[1]))])
        elif first and first[0] in OPENS:
            at = first.end()
            role, last = OPENS[first[0]]
        start, stop = until(last)
        turns.append((role, ESCAPED.sub(r"\1\2", formatted[start:stop]), start, stop))
    return turns


def rendered(role: str, text: str) -> tuple[str, int, int]:
    """The formatted turn and where its text stands in it."""
    for name, shown in ((role, text), (escaped(role), escaped(text))):
        first, last = MARKS.get(role, (NAME[0] + name + NAME[1], END))
        piece = first + shown + last
        try:
            turns = parsed(piece)
        except ValueError:
            continue
        if [t[:2] for t in turns] == [(role, text)]:
            return piece, *turns[0][2:]
    raise ValueError(f"a turn of {len(text)} characters does not read back")


def format_turns(conversations: DataFrame) -> DataFrame:
    """Formatted turns of ``conversations`` (conv_id, turn, role, text): their pieces, in any order.

    A conversation's text is its pieces joined by ``turn``. Returns conv_id, turn, piece, and loss_start
    and loss_end, the characters of the piece that a model learns from: an assistant's text, else none.
    A null role or text counts as empty. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            pieces, starts, ends = [], [], []
            for role, text in zip(b.column("role").to_pylist(), b.column("text").to_pylist()):
                piece, start, end = rendered(role or "", text or "")
                pieces.append(piece)
                starts.append(start)
                ends.append(end if role == "assistant" else start)
            yield pa.RecordBatch.from_arrays(
                [b.column("conv_id"), b.column("turn"), pa.array(pieces, pa.string()), pa.array(starts, pa.int32()),
                 pa.array(ends, pa.int32())], ["conv_id", "turn", "piece", "loss_start", "loss_end"])

    source = conversations.select("conv_id", "turn", "role", "text")
    types = dict(source.dtypes)
    return source.mapInArrow(run, f"conv_id {types['conv_id']}, turn {types['turn']}, piece string, loss_start int, loss_end int")


class Digest:
    """What is read back of one conversation, kept as sums and running digests."""

    def __init__(self):
        self.turns = self.loss_chars = self.chars = 0
        self.all, self.loss = sha256(), sha256()

    def add(self, piece: str, loss_start: int, loss_end: int) -> None:
        self.chars += len(piece)
        for role, text, _, _ in parsed(piece):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
        learnt = ESCAPED.sub(r"\1\2", piece[loss_start:loss_end])
        self.loss_chars += len(learnt)
        self.loss.update(learnt.encode("utf-8", "surrogatepass"))

    def row(self) -> tuple:
        return self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def read_back(pieces: DataFrame) -> DataFrame:
    """One row per conversation, read from the pieces of ``format_turns`` in order of their turns.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text and line feed of every turn),
    loss_chars and loss_sha256 (text to learn from, without escapes) and formatted_chars. Pieces of the
    same turn are ordered by their text; a null turn comes first. Sorted pieces pass by one at a time, so
    a conversation may be longer than memory. Pieces without a conv_id are one conversation.
    """
    types = dict(pieces.dtypes)
    digits = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None

        def batch(done: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array([r[0] for r in done], ids)] + [pa.array(c) for c in zip(*[r[1] for r in done])]
            return pa.RecordBatch.from_arrays(columns, ["conv_id", *[c.split()[0] for c in digits.split(", ")]])

        for b in batches:
            ids, done = b.schema.field("conv_id").type, []
            for conv, piece, start, end in zip(*[b.column(c).to_pylist() for c in ("conv_id", "piece", "loss_start", "loss_end")]):
                if digest is None or conv != current:
                    if digest:
                        done.append((current, digest.row()))
                    current, digest = conv, Digest()
                digest.add(piece, start, end)
            if done:
                yield batch(done)
        if digest:
            yield batch([(current, digest.row())])

    ordered = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "piece")
    return ordered.select("conv_id", "piece", "loss_start", "loss_end").mapInArrow(run, f"conv_id {types['conv_id']}, {digits}")


def chat_report(conversations: DataFrame) -> DataFrame:
    """All conversations formatted, and what reads back from the result."""
    return read_back(format_turns(conversations))
