"""Formatting conversations as training windows of a token budget.

A turn is written as ``<turn ROLE>``, its text and ``</turn>``, each on lines of
their own. Where a text has one of these marks itself, a backslash goes before
it, and before every backslash, so the text can be read back exactly.

Windows are cut between turns. Prefix sums of the turns' tokens say how far a
window reaches. A later window starts with the conversation's system turn and the
last turns before it, as far as these keep to a budget of their own. Only the
assistant's texts are targets of training, and repeated ones are masked, so each
is learned once.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame

from canopy.llm.packing import WordTokenizer
from canopy.session import ship_package

BUDGET_TOKENS = 2048
HISTORY_TOKENS = 256
#: Characters of formatted windows that a task passes on at once.
BATCH_CHARS = 4 << 20
END = "\n</turn>\n"
_MARK = re.compile(r"\\|<(?=/?turn)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)

SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def escape(text: str) -> str:
    return _MARK.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn in a formatted window."""
    turns = []
    for part in text.split(END)[:-1]:
        head, said = part.split("\n", 1)
        turns.append((unquote(head[len("<turn "):-1]), unescape(said)))
    return turns


def cut(ends: list[int], fresh: int, first_kept: int, room: int, history: int) -> tuple[int, int]:
    """The window whose first new turn is ``fresh``: the first turn it shows and the end.

    ``ends[i]`` is the number of tokens before turn i. Up to ``history`` tokens of
    whole earlier turns are repeated, from ``first_kept`` on at the earliest, but
    they give way to the new turn. A turn larger than ``room`` gets a window of
    its own.
    """
    first = bisect_left(ends, max(ends[fresh] - history, ends[fresh + 1] - room))
    first = min(max(first, first_kept), fresh)
    return first, max(fresh + 1, bisect_right(ends, ends[first] + room) - 1)


class _Conversation:
    """The turns of one conversation that are still needed for its next windows."""

    def __init__(self, budget: int, history: int):
        self.budget, self.history = budget, history
        self.turns: list[tuple[str, int, tuple[int, int] | None]] = []
        self.system: tuple[str, int, None] | None = None
        self.fresh = self.first_kept = self.number = self.waiting = 0

    def add(self, role: str | None, text: str | None, tokenizer: WordTokenizer) -> None:
        head, said = f"<turn {quote(role or '', safe='')}>\n", escape(text or "")
        written = head + said + END
        turn = written, len(tokenizer.ids(written)) // 4, (len(head), len(head) + len(said)) if role == "assistant" else None
        if role == "system" and not self.turns and not self.number:
            self.system, self.first_kept = turn, 1
        self.turns.append(turn)
        self.waiting += turn[1]

    def windows(self, last: bool) -> Iterator[tuple]:
        """Windows that are complete; with ``last``, all that are left."""
        ends = [0, *accumulate(t[1] for t in self.turns)]
        while self.fresh < len(self.turns):
            repeated = [self.system] if self.system and (self.number or self.fresh) else []
            room = self.budget - sum(t[1] for t in repeated)
            first, end = cut(ends, self.fresh, self.first_kept if repeated else 0, room, self.history)
            if end == len(self.turns) and not last:
                break
            at, spans = 0, []
            shown = repeated + self.turns[first:end]
            new = len(repeated) + self.fresh - first
            for i, (written, _, target) in enumerate(shown):
                if target and i >= new:
                    spans.append({"start": at + target[0], "end": at + target[1]})
                at += len(written)
            yield self.number, "".join(t[0] for t in shown), sum(t[1] for t in shown), new, spans
            self.number += 1
            self.fresh = end
        done = min(bisect_left(ends, ends[self.fresh] - self.history), self.fresh)
        if done:
            del self.turns[:done]
            self.fresh -= done
            self.first_kept = max(0, self.first_kept - done)
        self.waiting = ends[-1] - ends[done]


WINDOW_COLUMNS = "window int, text string, n_tokens int, n_repeated int, targets array<struct<start: long, end: long>>"


def format_windows(conversations: DataFrame, tokenizer_path: str, budget: int = BUDGET_TOKENS, history: int = HISTORY_TOKENS) -> DataFrame:
    """Every conversation (conv_id, turn, role, text) as one window or more.

    Returns conv_id, window (from 0), text, n_tokens, n_repeated (turns at the
    start that an earlier window has too, or the system turn) and targets (start
    and end of each text to learn, in code points). A window has more than
    ``budget`` tokens only where a single new turn leaves no other way.

    Turns are in the order of ``turn``, null first, then of role and text; repeated
    rows are repeated turns. Null roles and texts count as empty, and rows without
    conv_id as one conversation. An empty table gives no windows.

    A task reads its conversations turn by turn and holds only what the next
    windows need, so a very long conversation takes time but no memory. Its
    windows are next to each other and in order.
    """
    ship_package(conversations.sparkSession)
    kind = conversations.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "window", "text", "n_tokens", "n_repeated", "targets"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, made, size = WordTokenizer(tokenizer_path), [], 0
        key, current, key_type = None, None, None

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            types = [key_type, pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.list_(SPAN)]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), types)], names=names)

        for batch in batches:
            key_type = batch.column(0).type
            for conv, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                ready = []
                if current is None or conv != key:
                    ready = [(key, *w) for w in current.windows(True)] if current else []
                    key, current = conv, _Conversation(budget, history)
                current.add(role, text, tokenizer)
                if current.waiting > 16 * budget:
                    ready += [(key, *w) for w in current.windows(False)]
                made += ready
                size += sum(len(w[2]) for w in ready)
                if size > BATCH_CHARS:
                    yield batch_of(made)
                    made, size = [], 0
        if current:
            made += [(key, *w) for w in current.windows(True)]
        if made:
            yield batch_of(made)

    return (conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
            .mapInArrow(run, f"conv_id {kind}, {WINDOW_COLUMNS}"))


def read_back(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation say, read from their text alone.

    Takes the result of ``format_windows`` and returns conv_id, n_turns and
    turns_sha256 (role, line break, text and line break of each turn), loss_chars
    and loss_sha256 (all targets in a row) and formatted_chars.
    """
    ship_package(windows.sparkSession)
    kind = windows.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state, key_type = None, None, None

        def finished(done: list[tuple]) -> pa.RecordBatch:
            types = [key_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            rows = [(k, n, turns.hexdigest(), chars, loss.hexdigest(), size) for k, (n, turns, chars, loss, size) in done]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), types)], names=names)

        for batch in batches:
            done, key_type = [], batch.column(0).type
            for conv, window, text, repeated, targets in zip(*(c.to_pylist() for c in batch.columns)):
                if window == 0:
                    if state:
                        done.append((key, state))
                    key, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in read_turns(text)[repeated:]:
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                for span in targets:
                    said = unescape(text[span["start"]:span["end"]])
                    state[2] += len(said)
                    state[3].update(said.encode())
                state[4] += len(text)
            if done:
                yield finished(done)
        if state:
            yield finished([(key, state)])

    return windows.select("conv_id", "window", "text", "n_repeated", "targets").mapInArrow(
        run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
