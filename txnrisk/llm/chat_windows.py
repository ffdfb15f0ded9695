"""Chats as training windows of limited length, with a mask of what to learn.

A chat becomes one or more windows of whole turns. Running sums of the turns' tokens say how
many turns fit. Every window begins with the chat's system turn and repeats the last turns of
the window before, as far as a part of the budget allows. The loss mask covers the texts of
assistant turns, each in the window that has it first; where a text is repeated, it isn't masked.

A turn is written as ``<turn ROLE>TEXT</turn>`` and a line break. What looks like such a mark
inside a text gets a backslash after its first character, which reading takes away again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.byte_bpe import default_tokenizer, encode_text, encoding, read_tokenizer
from txnrisk.llm.rows import map_batches
from txnrisk.llm.shingles import small_batches
from txnrisk.operators.sequences import long_sequence_cuts, with_pieces

#: Chats with more turns are cut and formatted by several tasks.
TASK_TURNS = 100_000
#: So many turns before such a cut can serve as history behind it.
_CARRIED_TURNS = 32
#: A task writes windows once so many of them may be waiting.
_HELD_WINDOWS = 16

_MARK, _HIDDEN_MARK = re.compile(r"<(\\*/?turn)"), re.compile(r"<\\(\\*/?turn)")
_TURN = re.compile(r"<turn ([^>]*)>(.*?)</turn>\n", re.DOTALL)

_WINDOW_COLUMNS = {
    "conv_id": pa.int64(), "piece": pa.int32(), "window": pa.int64(), "n_turns": pa.int32(), "n_repeated": pa.int32(),
    "n_tokens": pa.int64(), "text": pa.string(), "learnt": pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))}
_WINDOW_SCHEMA = ("conv_id long, piece int, window long, n_turns int, n_repeated int, n_tokens long, text string, "
                  "learnt array<struct<start: long, end: long>>")
_DIGEST_COLUMNS = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
                   "loss_sha256": pa.string(), "formatted_chars": pa.int64()}
_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_NEW, _HISTORY, _SYSTEM = 0, 1, 2  # why a piece of a chat has a turn


class Limits(NamedTuple):
    """Tokens of a window, of the history that it repeats, and of a system turn that is repeated."""

    window: int = 2048
    history: int = 512
    system: int = 512


class Turn(NamedTuple):
    """A turn as written: its opening mark, its text and its closing mark."""

    role: str | None
    written: tuple[str, str, str]
    tokens: int


def write_turn(role: str | None, text: str | None) -> tuple[str, str, str]:
    """The parts of a written turn; in the text, whatever looks like a mark is hidden."""
    return f"<turn {quote(role or '', safe=' ')}>", _MARK.sub(r"<\\\1", text or ""), "</turn>\n"


def read_text(written: str) -> str:
    """The original of a written text."""
    return _HIDDEN_MARK.sub(r"<\1", written)


def read_turns(window: str) -> list[tuple[str, str]]:
    """Role and original text of every turn of a window."""
    return [(unquote(role), read_text(text)) for role, text in _TURN.findall(window)]


def spans(tokens: list[int], fresh: int, system: int, limits: Limits, final: bool) -> Iterator[tuple[int, int, int]]:
    """Windows over turns: where each starts, where its new turns start and where it ends.

    The first ``fresh`` turns are in earlier windows and only serve as history; ``system`` is
    the size of the turn that every window repeats. Unless ``final``, the last turns are left
    for later, as more may fit beside them. A window exceeds its budget only if the system
    turn and a single other one don't fit together.
    """
    sums = np.concatenate([[0], np.cumsum(tokens, dtype=np.int64)])
    while fresh < len(tokens):
        history = min(limits.history, limits.window - system - tokens[fresh])
        start = min(fresh, int(np.searchsorted(sums, sums[fresh] - history)))
        after = max(fresh + 1, int(np.searchsorted(sums, sums[start] + limits.window - system, side="right")) - 1)
        if after == len(tokens) and not final:
            return
        yield start, fresh, after
        fresh = after


class _Chat:
    """The turns of one chat, or of a piece of it, whose windows aren't written yet."""

    def __init__(self, key: tuple, limits: Limits):
        self.key, self.limits = key, limits
        self.system: list[Turn] = []
        self.turns: list[Turn] = []
        self.fresh = self.fresh_tokens = self.windows = 0
        self.system_is_new = False

    def add(self, turn: Turn, why: int) -> Iterator[tuple]:
        """Take the next turn; yields windows once many wait."""
        begins = why == _SYSTEM or not (why or self.key[1] or self.turns or self.system)
        if begins and turn.role == "system" and turn.tokens <= self.limits.system:
            self.system, self.system_is_new = [turn], why == _NEW
        elif why == _HISTORY:
            self.turns.append(turn)
            self.fresh += 1
        elif why == _NEW:
            self.turns.append(turn)
            self.fresh_tokens += turn.tokens
            if self.fresh_tokens > _HELD_WINDOWS * self.limits.window:
                yield from self.write(final=False)

    def write(self, final: bool) -> Iterator[tuple]:
        """The windows that are complete, or all that is left."""
        first = 0
        system = sum(turn.tokens for turn in self.system)
        for first, fresh, after in spans([turn.tokens for turn in self.turns], self.fresh, system, self.limits, final):
            yield self._window(self.turns[first:fresh], self.turns[fresh:after])
            self.fresh = after
        if final and self.system_is_new:
            yield self._window([], [])
        self.turns, self.fresh = self.turns[first:], self.fresh - first
        self.fresh_tokens = sum(turn.tokens for turn in self.turns[self.fresh:])

    def _window(self, repeated: list[Turn], new: list[Turn]) -> tuple:
        if self.system_is_new:
            new, self.system_is_new = self.system + new, False
        else:
            repeated = self.system + repeated
        at, parts, learnt = 0, [], []
        for number, turn in enumerate(repeated + new):
            start = at + len(turn.written[0])
            if turn.role == "assistant" and number >= len(repeated):
                learnt.append({"start": start, "end": start + len(turn.written[1])})
            at += sum(map(len, turn.written))
            parts += turn.written
        self.windows += 1
        return (*self.key, self.windows - 1, len(repeated + new), len(repeated),
                sum(turn.tokens for turn in repeated + new), "".join(parts), learnt)


def _as_batch(rows: list[tuple], columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([row[n] for row in rows], kind) for n, kind in enumerate(columns.values())],
                                      names=list(columns))


def _format(tokenizer: Broadcast, limits: Limits):
    def make_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, chat = encoding(tokenizer.value), None
        for batch in small_batches(batches):
            made: list[tuple] = []
            columns = (batch.column(name).to_pylist() for name in ("conv_id", "piece", "why", "role", "text"))
            for conv_id, piece, why, role, text in zip(*columns, strict=True):
                if chat is None or chat.key != (conv_id, piece):
                    made += chat.write(final=True) if chat else ()
                    chat = _Chat((conv_id, piece), limits)
                written = write_turn(role, text)
                made += chat.add(Turn(role, written, len(encode_text("".join(written), encoder))), why)
            yield _as_batch(made, _WINDOW_COLUMNS)
        yield _as_batch(list(chat.write(final=True)) if chat else [], _WINDOW_COLUMNS)
    return make_windows


def _dealt(chats: DataFrame, task_turns: int) -> tuple[DataFrame, bool]:
    """Turns dealt to tasks by chat and in order, and whether any chat is cut into pieces."""
    order = ["turn", "role", "text"]
    turns = chats.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    cuts = long_sequence_cuts(turns.select("conv_id", "turn"), "conv_id", "turn", task_turns)
    turns = with_pieces(turns, cuts, "conv_id", "turn").withColumn("why", F.lit(_NEW))
    if cuts is not None:
        cut = turns.where("piece IS NOT NULL")
        from_end = F.row_number().over(Window.partitionBy("conv_id", "piece").orderBy(*map(F.desc, order)))
        history = (cut.withColumn("from_end", from_end).where(F.col("from_end") <= _CARRIED_TURNS).drop("from_end")
                   .where("role IS DISTINCT FROM 'system'").withColumns({"piece": F.col("piece") + 1, "why": F.lit(_HISTORY)}))
        system = (cut.where("piece = 0").groupBy("conv_id").agg(F.min(F.struct(*order)).alias("first"))
                  .select("conv_id", "first.*").where("role = 'system'")
                  .join(F.broadcast(cuts), F.col("conv_id").eqNullSafe(F.col("long_key")))
                  .withColumns({"piece": F.explode(F.sequence(F.lit(1), F.size("cuts"))), "why": F.lit(_SYSTEM)}))
        for carried in (history, system):
            turns = turns.unionByName(carried.select(*turns.columns))
    return (turns.repartition("conv_id", "piece").sortWithinPartitions("conv_id", "piece", F.desc("why"), *order),
            cuts is not None)


def format_chats(chats: DataFrame, limits: Limits = Limits(), tokenizer_path: str | None = None,
                 task_turns: int = TASK_TURNS) -> DataFrame:
    """Training windows of chats (``conv_id``, ``turn``, ``role``, ``text``).

    One row per window: ``conv_id``; ``piece`` (null unless a very long chat was cut) and
    ``window``, which order a chat's windows; ``n_turns``, of which the first ``n_repeated``
    stand in earlier windows too; ``n_tokens``; the written ``text``; and ``learnt``, the
    spans of the text under the loss mask, in characters.

    Turns are in the order of ``turn``, nulls first; equal ones by role and text, and repeated
    rows are turns of their own. A null text or role counts as empty. Rows with a null
    ``conv_id`` are one chat. A turn longer than a window stands whole in a window of its own.
    Other columns are ignored. No rows in, no rows out.
    """
    return _windows(chats, limits, tokenizer_path, task_turns)[0]


def _windows(chats: DataFrame, limits: Limits, tokenizer_path: str | None, task_turns: int) -> tuple[DataFrame, bool]:
    tokenizer = chats.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path or default_tokenizer()))
    turns, any_cut = _dealt(chats, task_turns)
    return map_batches(turns, _format(tokenizer, limits), _WINDOW_SCHEMA), any_cut


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests per chat from its windows in their order; a chat may go on in the next batch."""
    chat = None

    def row() -> tuple:
        return chat, n_turns, turns.hexdigest(), learnt_chars, learnt.hexdigest(), chars

    begun = False
    for batch in small_batches(batches):
        done = []
        columns = (batch.column(name).to_pylist() for name in ("conv_id", "n_repeated", "text", "learnt"))
        for conv_id, n_repeated, text, mask in zip(*columns, strict=True):
            if not begun or conv_id != chat:
                done += [row()] if begun else []
                begun, chat, n_turns, learnt_chars, chars, turns, learnt = True, conv_id, 0, 0, 0, sha256(), sha256()
            new = read_turns(text)[n_repeated:]
            n_turns, chars = n_turns + len(new), chars + len(text)
            turns.update("".join([f"{role}\n{said}\n" for role, said in new]).encode())
            for span in mask:
                part = read_text(text[span["start"]:span["end"]])
                learnt_chars += len(part)
                learnt.update(part.encode())
        yield _as_batch(done, _DIGEST_COLUMNS)
    yield _as_batch([row()] if begun else [], _DIGEST_COLUMNS)


def chat_digests(chats: DataFrame, limits: Limits = Limits(), tokenizer_path: str | None = None,
                 task_turns: int = TASK_TURNS) -> DataFrame:
    """What the windows of ``format_chats`` say about each chat, read back from their texts.

    Per ``conv_id``: ``n_turns`` and ``turns_sha256`` (role, line break, text, line break per
    turn), each turn once; ``loss_chars`` and ``loss_sha256`` of all text to learn; and
    ``formatted_chars``, the length of all windows.
    """
    windows, any_cut = _windows(chats, limits, tokenizer_path, task_turns)
    if any_cut:  # else a chat's windows already follow each other in one task
        windows = windows.repartition("conv_id").sortWithinPartitions("conv_id", "piece", "window")
    return map_batches(windows.select("conv_id", "n_repeated", "text", "learnt"), _read_back, _DIGEST_SCHEMA)
