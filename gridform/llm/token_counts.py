"""Counting the tokens of a unigram tokenizer without building them.

An Aho-Corasick automaton finds every vocabulary piece in a word.  Dynamic
programming over character positions keeps the best score and the number of
pieces that reach it; no path is stored.  Ties go to the piece that starts
earliest, as in the tokenizer itself.  Words repeat, so workers remember counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 1_000_000


def vocabulary(model_file: str) -> tuple[tuple[str, float], ...]:
    """Pieces and scores of a SentencePiece file, without its control pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i)))
    return tuple((model.id_to_piece(i), model.get_score(i)) for i in ids)


class UnigramCounter(dict):
    """Numbers of tokens by word."""

    def __init__(self, pieces: tuple[tuple[str, float], ...]):
        self.pieces = ahocorasick.Automaton()
        for piece, score in pieces:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        found = [[] for _ in word]
        for end, piece in self.pieces.iter(word):
            found[end].append(piece)
        scores, counts = [0.0], [0]
        for end, pieces in enumerate(found, 1):
            best, count, length = None, 0, 0
            for length, score in pieces:  # the longest first
                score += scores[end - length]
                if best is None or score > best:
                    best, count = score, counts[end - length] + 1
            if length != 1:  # an unknown character: a token for each of its bytes
                score = self.unknown + scores[end - 1]
                if best is None or score > best:
                    best, count = score, counts[end - 1] + len(word[end - 1].encode())
            scores.append(best)
            counts.append(count)
        if len(self) < CACHED_WORDS:
            self[word] = counts[-1]
        return counts[-1]

    def count(self, text: str) -> int:
        """Tokens of a text whose words begin with the space mark."""
        if not text:
            return 0
        marked = text.replace(" ", SPACE)
        words = (marked if marked.startswith(SPACE) else SPACE + marked).split(SPACE)[1:]
        return sum(map(self.__getitem__, [SPACE + word for word in words]))


@lru_cache(maxsize=1)
def unigram_counter(pieces: tuple[tuple[str, float], ...]) -> UnigramCounter:
    """The counter of a vocabulary, kept by a worker between its tasks."""
    return UnigramCounter(pieces)


def count_tokens(docs: DataFrame, pieces: tuple[tuple[str, float], ...]) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``n_chars`` of every whole text.

    ``pieces`` holds the vocabulary with its byte pieces, which stand in for
    unknown characters.  Null and empty texts have no tokens.  Repeated rows are
    counted once each.  Needs ``doc_id`` and ``text``; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = unigram_counter(pieces)
        for batch in batches:
            texts = [text.as_py() or "" for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(counter.count, texts), pa.int64()), pa.array(map(len, texts), pa.int64())],
                ["doc_id", "n_tokens", "n_chars"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_tokens long, n_chars long")
