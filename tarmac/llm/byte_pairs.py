"""Byte-pair encoding and decoding of texts, cut where no token can reach across.

A merge only ever builds a token of the vocabulary.  Two neighbouring bytes that no
token holds side by side therefore never end up in one token, and a text can be cut
between them: the fragments are encoded on their own and their ids put one after another.

Such pairs are a letter before a punctuation mark or a digit, and anything before white
space; that the vocabulary has no token across them is checked when it is loaded.  The
fragments are then mostly single words, and frequent ones are encoded only once.  Long
ones are cut further at all other byte pairs that no token holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tarmac.llm.tables import with_column
from tarmac.llm.words import texts_of

LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
#: A word of Latin letters with the space before it, or else white space with all that follows up to the next.
FRAGMENT = re.compile(rf" ?[{LATIN}]++(?![^\x00-\x7f])|\s*\S+|\s+")
WORD = re.compile(rf" ?[{LATIN}]+")
#: Characters from which a fragment is cut further, and is not remembered.
LONG = 32


class FragmentEncoder(dict):
    """The ids of text fragments, as little-endian 32-bit integers; it starts afresh when full."""

    def __init__(self, tokenizer_file: str, limit: int = 400_000):
        super().__init__()
        self.limit = limit
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        added = self.tokenizer.get_added_tokens_decoder()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.special = {token.content: np.uint32(number).tobytes() for number, token in added.items()}
        self.at_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.joined = {token[i:i + 2] for token in vocabulary for i in range(len(token) - 1)}
        to_byte = {character: byte for byte, character in byte_characters().items()}
        self.bytes_of = {number: bytes(map(to_byte.__getitem__, token))
                         for token, number in vocabulary.items() if token not in self.special}
        self.bytes_of |= {number: token.content.encode() for number, token in added.items()}
        if any(len(FRAGMENT.findall(self.bytes_of[number].decode(errors="ignore"))) > 1 for number in vocabulary.values()):
            raise ValueError("this vocabulary has tokens that reach across words")

    def __missing__(self, fragment: str) -> bytes:
        if WORD.fullmatch(fragment):
            words = [fragment.encode().decode("latin-1").translate(byte_characters())]
        else:
            words = [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(fragment)]
        if short := len(fragment) <= LONG:
            parts = words
        else:
            parts = [part for word in words for part in self.cut(word)]
        value = np.array([token.id for part in parts for token in self.tokenizer.model.tokenize(part)], "<u4").tobytes()
        if short:
            if len(self) >= self.limit:
                self.clear()
            self[fragment] = value
        return value

    def cut(self, word: str) -> list[str]:
        """The word's parts between byte pairs that no token holds."""
        cuts = [0, *(i for i in range(1, len(word)) if word[i - 1:i + 1] not in self.joined), len(word)]
        return [word[start:end] for start, end in zip(cuts, cuts[1:])]

    def encode(self, text: str) -> bytes:
        """The ids of the text; the strings of special tokens stand for those tokens."""
        parts = self.at_special.split(text) if self.special else [text]
        return b"".join(self.special.get(part) or b"".join(map(self.__getitem__, FRAGMENT.findall(part))) for part in parts)

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", errors="replace")


@cache
def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in the vocabulary: itself if it is printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(others)}


def encoded(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """The documents with two more columns: ids, and decoded, the text that the ids stand for.

    ``ids`` holds little-endian unsigned 32-bit integers one after another, the form in
    which token files are kept.  A null or empty text has no ids and decodes to an empty
    text.  All rows and other columns are returned as they are; columns named ids or
    decoded are replaced.  ``tokenizer_file`` is a byte-level BPE file that every
    executor can read.
    """
    rest = documents.drop("ids", "decoded")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = FragmentEncoder(tokenizer_file)
        for batch in batches:
            ids = [encoder.encode(text.decode()) for text in texts_of(batch, "text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.string())],
                [*batch.schema.names, "ids", "decoded"])

    return rest.mapInArrow(encode, with_column(rest, ids="binary", decoded="string"))
