"""Documents that hold benchmark questions, also with other numbers, names or units.

Texts are brought to a template first: numbers, names and units become typed
placeholders, everything else is lower-cased.  Several words in a row for one name or number
share a placeholder, so "15 kg" may become "two hundred pounds".  A document is a candidate where a window
of its template equals one of a benchmark item.  Then the slots are checked: what stands
in for a placeholder must do so consistently, one value in the document for one value in
the item, as it does when a question was re-parameterised and does not in chance matches.
Unchanged wording is looked for as well, whatever its words are.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import stored, with_column
from tarmac.llm.words import run_hashes, texts_of

#: Words of a window.  A shorter item is one window.
WINDOW = 13
#: Template windows need this many words and placeholders, and this many words among them.
LEAST_WORDS, PLAIN_WORDS = 5, 4
#: Unchanged wording needs this many words: a single one says nothing about where it comes from.
LEAST_WORDING = 2
#: Benchmark items that are sent to the executors at once, and their bytes; more items take more passes.
BLOCK_ITEMS, BLOCK_BYTES = 20_000, 32_000_000

UNITS = frozenset("mm cm m km in ft mi mg g kg lb oz ml l s sec min h hr hours minutes seconds days weeks years "
                  "dollars euros cents miles meters metres feet inches grams pounds liters litres percent degrees".split())
CURRENCY = "".join(sign for sign in map(chr, range(0x20000)) if unicodedata.category(sign) == "Sc")
#: A number with what is written together with it: a currency sign, an ending or a unit.
NUMBER = re.compile(rf"[{CURRENCY}]?[+-]?[{CURRENCY}]?[0-9][0-9.,:/]*(?:st|nd|rd|th|{'|'.join(sorted(UNITS))})?[%{CURRENCY}]?")
NUMBER_WORDS = frozenset("zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen "
                         "seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand "
                         "million billion".split())
#: Words that begin questions, which are no names even if the benchmark never has them in lower case.
QUESTION_WORDS = frozenset("who whom whose what when where which why how if is are was were do does did can could the "
                           "quién qué cuándo dónde cuál cómo por si el la los las qui que quoi quand où quel quelle comment "
                           "pourquoi le les wer was wann wo welche welcher wie warum wenn der die das".split())
NUMBER_SLOT, UNIT_SLOT, NAME_SLOT = 1, 2, 3
#: The hash of a word that is punctuation only.
NO_WORD = np.uint64(xxhash.xxh3_64_intdigest(b""))
EDGES, QUOTES, SENTENCE_ENDS = b"\"'()[]{}.,;:!?*", b"\"')]*", (b".", b"!", b"?", b":", b"|")


class Template(dict):
    """Hash, slot type and place in a sentence of each word as it stands; it starts afresh when full.

    ``ordinary`` words are no names where they begin a sentence.
    """

    def __init__(self, ordinary: frozenset[str] = QUESTION_WORDS, limit: int = 400_000):
        super().__init__()
        self.ordinary, self.limit = ordinary, limit
        self.hashes, self.slots = np.zeros(limit, np.uint64), np.zeros(limit, np.uint8)
        self.names, self.openers, self.ends = np.zeros(limit, bool), np.zeros(limit, bool), np.zeros(limit, bool)

    def learn(self, words: list[bytes]) -> None:
        rows = slice(len(self), len(self) + len(words))
        cores = [core_of(word) for word in words]
        lowered = [core.lower() for core in cores]
        self.hashes[rows] = [xxhash.xxh3_64_intdigest(core.encode()) for core in lowered]
        self.slots[rows] = [UNIT_SLOT if core in UNITS else NUMBER_SLOT if is_number(core) else 0 for core in lowered]
        self.names[rows] = [is_capitalised(core) for core in cores]
        self.openers[rows] = [core in self.ordinary for core in lowered]
        self.ends[rows] = [word.rstrip(QUOTES).endswith(SENTENCE_ENDS) for word in words]
        self.update(zip(words, range(rows.start, rows.stop)))

    def of(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The hash of each word; then the hash and the slot type of each part of the template.

        A part is a plain word, or a run of words of one slot type within a sentence; a unit
        belongs to the number before it.
        """
        rows = np.fromiter(map(self.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(rows < 0).tolist()
        if unknown:
            missing = list({words[place] for place in unknown})
            if len(self) + len(missing) > self.limit:
                self.clear()
                missing, unknown = list(set(words)), range(len(words))
                if len(missing) > self.limit:
                    self.__init__(self.ordinary, len(missing))
            self.learn(missing)
            rows[unknown] = [self[words[place]] for place in unknown]
        values, slots = self.hashes[rows], self.slots[rows]
        begins = np.ones(len(rows), bool)
        begins[1:] = self.ends[rows[:-1]]
        slots[self.names[rows] & (slots == 0) & ~(begins & self.openers[rows])] = NAME_SLOT
        slots[1:][(slots[1:] == UNIT_SLOT) & (slots[:-1] == NUMBER_SLOT)] = NUMBER_SLOT
        begins[1:] |= (slots[1:] == 0) | (slots[1:] != slots[:-1])
        starts = np.flatnonzero(begins)
        return values, np.add.reduceat(values, starts) if len(starts) else values, slots[starts]


def core_of(word: bytes) -> str:
    return word.strip(EDGES).decode(errors="replace")


def is_number(core: str) -> bool:
    """Whether a lower-case word is a number, in digits or written out."""
    return core in NUMBER_WORDS or NUMBER.fullmatch(core) is not None or "-" in core and all(
        part in NUMBER_WORDS for part in core.split("-"))


def is_capitalised(core: str) -> bool:
    """Whether a word is written like a name; single letters and words in capitals aren't."""
    return len(core) > 1 and core[0].isupper() and not core.isupper()


class Windows(defaultdict):
    """What stands for each window hash, by the number of its words."""

    def __init__(self):
        super().__init__(lambda: defaultdict(list))

    def sort(self) -> None:
        self.sorted = {length: np.array(sorted(windows), np.uint64) for length, windows in self.items()}

    def found_in(self, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length, the places of known windows in a text and their hashes."""
        for length, windows in self.sorted.items():
            own = run_hashes(hashes, length)
            near = np.searchsorted(windows, own)
            near[near == len(windows)] = 0
            places = np.flatnonzero(windows[near] == own)
            yield length, places, own[places]


class Items:
    """Windows of benchmark items, as templates and as they stand: a text in capitals doesn't tell its names."""

    def __init__(self, items: list[tuple[int, bytes]]):
        cores = {core_of(word) for _, text in items for word in set(text.split())}
        self.ordinary = QUESTION_WORDS | {core for core in cores if core == core.lower()}
        template, self.parts, self.templates, self.wordings = Template(self.ordinary), {}, Windows(), Windows()
        for item, (item_id, text) in enumerate(items):
            words, values, slots = template.of(text.split())
            self.parts[item] = (item_id, values)
            length = min(WINDOW, len(values))
            for position, window in enumerate(run_hashes(placed(values, slots), length).tolist() if length >= LEAST_WORDS else []):
                if (slots[position:position + length] == 0).sum() >= PLAIN_WORDS:
                    self.templates[length][window].append((item, position))
            length = min(WINDOW, len(words))
            for position, window in enumerate(run_hashes(words, length).tolist() if length >= LEAST_WORDING else []):
                if (words[position:position + length] != NO_WORD).any():
                    self.wordings[length][window].append(item_id)
        self.templates.sort()
        self.wordings.sort()

    def in_text(self, text: list[bytes], template: Template) -> list[int]:
        """The ids of the items that the text holds a window of, unchanged or with consistent slots."""
        words, values, slots = template.of(text)
        found = set()
        for length, _, windows in self.wordings.found_in(words):
            for window in set(windows.tolist()):
                found.update(self.wordings[length][window])
        for length, places, windows in self.templates.found_in(placed(values, slots)) if slots.any() else []:
            for start, window in zip(places.tolist(), windows.tolist()):
                for item, position in self.templates[length][window]:
                    item_id, item_values = self.parts[item]
                    filled = np.flatnonzero(slots[start:start + length])
                    if item_id not in found and consistent(values[start + filled], item_values[position + filled]):
                        found.add(item_id)
        return sorted(found)


def placed(values: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The template's hashes with slot types in place of what fills them."""
    return np.where(slots > 0, slots, values)


def consistent(left: np.ndarray, right: np.ndarray) -> bool:
    """Whether equal values on one side always stand for equal values on the other."""
    pairs = set(zip(left.tolist(), right.tolist()))
    return len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    """The benchmark in blocks of bounded size, read one partition after another."""
    block, size = [], 0
    rows = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("bigint"), "text").distinct()
    for row in rows.toLocalIterator():
        block.append((row.item_id, row.text.encode()))
        size += len(block[-1][1])
        if len(block) >= BLOCK_ITEMS or size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def with_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents with a column ``items``: the ids of the benchmark items found in the whole text, in order.

    Null and empty texts hold no items, nor does anything match an item that is null or has
    fewer than two words.  Items whose template has fewer than five parts, or fewer than four
    besides numbers, names and units, are found in unchanged wording only.  A capitalised word
    that begins a sentence is taken for a name unless the benchmark has it in lower case too.
    Equal items are all listed.  All rows and other columns are returned as they are; a column
    named items is replaced.

    The benchmark is read in blocks of bounded size.  Where there is more than one, the result
    of each is written before the next is sent, so executors hold one block at a time.
    """
    found, sent = documents.drop("items").withColumn("items", F.array().cast("array<bigint>")), None
    for block in blocks(benchmark):
        if sent is not None:
            found = stored(found, "benchmark-items")
            sent.destroy()
        sent = documents.sparkSession.sparkContext.broadcast(block)
        found = _with_block(found, sent)
    return found


def _with_block(documents: DataFrame, shared: Broadcast) -> DataFrame:
    rest = documents.drop("items")
    names = rest.columns

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(shared.value)
        template = Template(items.ordinary)
        for batch in batches:
            found = [sorted({*before, *items.in_text(text.split(), template)})
                     for text, before in zip(texts_of(batch, "text"), batch.column("items").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(names).columns, pa.array(found, pa.list_(pa.int64()))], [*names, "items"])

    return documents.select(*names, "items").mapInArrow(match, with_column(rest, items="array<bigint>"))
