"""Token counts of a unigram tokenizer, without making the tokens.

A unigram tokenizer splits each word into the pieces with the best total score. To count them,
an Aho-Corasick automaton lists all vocabulary pieces in a word in one pass, and for each place
only the best score so far and its number of pieces are kept. Ties and unknown characters
follow the rules of the tokenizers library's unigram model.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from functools import lru_cache
from math import log

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from txnrisk.llm.rows import map_batches
from txnrisk.llm.shingles import small_batches

#: Stands for a space; every word begins with it.
WORD_START = "▁"
#: An unknown character scores so much less than the worst piece.
_UNKNOWN_PENALTY = 10.0
#: Words whose counts a task remembers.
_KNOWN_WORDS = 500_000


def read_vocabulary(path: str | None = None) -> dict[str, float]:
    """Pieces and scores from a SentencePiece file (by default in the ``TOKENIZER_DIR`` folder).

    The file orders its pieces by rank and holds no probabilities. By Zipf's law, a piece's
    frequency is taken as inversely proportional to its rank.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(n) for n in range(model.get_piece_size())
              if not (model.is_control(n) or model.is_unknown(n) or model.is_byte(n) or model.is_unused(n))]
    return {piece: -log(rank + 2.0) for rank, piece in enumerate(pieces)}


class PieceCounter:
    """Counts the pieces of single words."""

    def __init__(self, vocabulary: Mapping[str, float]) -> None:
        self._pieces = ahocorasick.Automaton()
        for piece, value in vocabulary.items():
            self._pieces.add_word(piece, (len(piece), value))
        if vocabulary:
            self._pieces.make_automaton()
        self._unknown = min(vocabulary.values(), default=0.0) - _UNKNOWN_PENALTY
        self._empty = not vocabulary

    def count(self, word: str) -> tuple[int, float]:
        """Number of pieces and total score of the best split; neighbouring unknown characters are one piece."""
        length = len(word)
        # For each place: the best score, its pieces, and whether its last piece is unknown. The
        # place before the current match is settled first: an unknown character may end there.
        scores, counts, unknown = [None] * (length + 1), [0] * (length + 1), [False] * (length + 1)
        scores[0], single, end = 0.0, True, 0
        for last, (size, value) in () if self._empty else self._pieces.iter(word):
            last += 1
            if last != end:
                if not single or last != end + 1:
                    self._settle(scores, counts, unknown, end if not single else end + 1, last)
                single, end = False, last
            score = scores[last - size] + value
            if scores[last] is None or score > scores[last]:  # longer pieces come first, so they win ties
                scores[last], counts[last] = score, counts[last - size] + 1
            if size == 1:
                single = True
        self._settle(scores, counts, unknown, end if not single else end + 1, length + 1)
        return counts[length], scores[length]

    def _settle(self, scores: list, counts: list[int], unknown: list[bool], first: int, after: int) -> None:
        """Let an unknown character end at each of these places, where that scores better."""
        for place in range(first, after):
            score = scores[place - 1] + self._unknown
            if scores[place] is None or score > scores[place]:
                scores[place], unknown[place] = score, True
                counts[place] = counts[place - 1] + (not unknown[place - 1])


def words_of(text: str) -> list[str]:
    """The text's words, each beginning with the mark that stands for its space."""
    if not text:
        return []
    marked = text.replace(" ", WORD_START)
    return [WORD_START + word for word in marked.removeprefix(WORD_START).split(WORD_START)]


@lru_cache(maxsize=2)
def _counter(vocabulary: tuple[tuple[str, float], ...]) -> PieceCounter:
    return PieceCounter(dict(vocabulary))


def count_tokens(docs: DataFrame, vocabulary: Mapping[str, float]) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the best split's ``score`` for every whole ``text`` of ``docs``.

    Null and empty texts have no tokens and score 0. Repeated rows give repeated result rows;
    other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary.items()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        known: dict[str, tuple[int, float]] = {}
        for batch in small_batches(batches):
            counts, scores = [], []
            for value in batch.column("text"):
                pieces, score = 0, 0.0
                for word in words_of(value.as_py() or ""):
                    found = known.get(word)
                    if found is None:
                        found = counter.count(word)
                        if len(known) < _KNOWN_WORDS and len(word) <= 64:
                            known[word] = found
                    pieces += found[0]
                    score += found[1]
                counts.append(pieces)
                scores.append(score)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(scores, pa.float64())],
                names=["doc_id", "n_tokens", "score"])

    return map_batches(docs.select("doc_id", "text"), count, "doc_id long, n_tokens long, score double")
