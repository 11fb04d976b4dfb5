"""How many tokens a unigram tokenizer makes of each text, without making them.

An Aho-Corasick automaton enumerates the vocabulary pieces that end at each character.
Dynamic programming carries the best score and its number of pieces, and nothing else.
Among equal scores the longer last piece stays, as in the tokenizer itself.

No piece holds a space after another character, so words with the spaces before them are
counted on their own, and frequent ones only once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tarmac.llm.tables import with_column

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: What an unknown character costs beyond the rarest piece.
UNKNOWN_PENALTY = 10.0


def read_pieces(model_file: str) -> dict[str, float]:
    """The pieces of a SentencePiece file with their log probabilities.

    Files of merge ranks (0, -1, -2, ...) instead of probabilities get those of Zipf's
    law for the same ranks.
    """
    model = SentencePieceProcessor(model_file=model_file)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    scores = {model.id_to_piece(n): model.get_score(n) for n in range(model.get_piece_size()) if not any(test(n) for test in special)}
    if all(score == int(score) for score in scores.values()):
        scores = {piece: float(np.float32(-np.log(2 - min(score, 0)))) for piece, score in scores.items()}
    return scores


class PieceCounter(dict):
    """Number of tokens of each word; it starts afresh when full.

    Characters that no piece covers count as their UTF-8 bytes.
    """

    def __init__(self, pieces: dict[str, float], limit: int = 400_000):
        super().__init__()
        if any(len(WORD.findall(piece)) > 1 for piece in pieces):
            raise ValueError("this vocabulary has pieces that reach across words")
        self.limit, self.unknown = limit, min(pieces.values()) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()

    def __missing__(self, word: str) -> int:
        count = self.best_count(word)
        if len(word) <= 32:
            if len(self) >= self.limit:
                self.clear()
            self[word] = count
        return count

    def best_count(self, word: str) -> int:
        scores, counts = [0.0] + [-np.inf] * len(word), [0] * (len(word) + 1)
        done = 0

        def skip_to(end: int) -> None:
            """Characters without a piece of their own can also be unknown ones."""
            nonlocal done
            while done < end:
                if not single[done] and scores[done] + self.unknown > scores[done + 1]:
                    scores[done + 1] = scores[done] + self.unknown
                    counts[done + 1] = counts[done] + len(word[done].encode())
                done += 1

        single = [character in self.automaton for character in word]
        for last, (length, score) in self.automaton.iter(word):
            skip_to(last)
            start = last + 1 - length
            if scores[start] + score > scores[last + 1]:
                scores[last + 1], counts[last + 1] = scores[start] + score, counts[start] + 1
        skip_to(len(word))
        return counts[-1]

    def count(self, text: str) -> int:
        """Tokens of a whole text, which starts with a space of its own unless it is empty."""
        return sum(map(self.__getitem__, WORD.findall(SPACE + text.replace(" ", SPACE)))) if text else 0


def with_token_counts(documents: DataFrame, model_file: str) -> DataFrame:
    """The documents with a column ``n_tokens``; a null or empty text has none.

    All rows and other columns are returned as they are; a column named n_tokens is
    replaced.  ``model_file`` is a SentencePiece file that every executor can read.
    """
    rest = documents.drop("n_tokens")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(read_pieces(model_file))
        for batch in batches:
            counts = [counter.count(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())], [*batch.schema.names, "n_tokens"])

    return rest.mapInArrow(count, with_column(rest, n_tokens="bigint"))
