"""Toxic documents by a small convolutional text classifier, trained here with numpy.

A word's vector is the sum of the hashed embeddings of the word and of its beginnings, so
inflected forms share what was learnt.  Filters one, two and three words wide slide over
the text, the largest response of each is kept, and a linear layer turns these into a
score.  Scores are then shifted for each language, which is told from the text's most
common words, so that one threshold serves all.

The network starts with a bounded number of texts.  If there are more, it learns on from all
of them: each task learns from its own texts, and what the tasks changed is averaged.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import with_column
from tarmac.llm.words import lists, texts_of

#: Labelled documents that the classifier starts with, at most: those of each label, and their bytes altogether.
SAMPLE_ROWS, SAMPLE_BYTES = 2_000, 2**24
BUCKETS, SIZE, WIDTHS, FILTERS = 2**17, 8, (1, 2, 3), 8
EPOCHS, BATCH_ROWS, LEARNING_RATE = 12, 32, 0.1
#: One in so many texts places the thresholds and is not learnt from.
ASIDE = 5
#: Scores, before they are squeezed into 0 to 1, are counted in steps of this size to place the thresholds.
STEP = 0.01
#: Share of a text's words that a training step sees, others each time.  Only the strongest word of a filter learns, so the
#: others need their turn: without this, one insult in a long text is not learnt.
SEEN_WORDS = 0.5
#: The score from which a document counts as toxic.
THRESHOLD = 0.3
#: Words of a text that are looked at together, so that memory does not grow with its length.
PIECE = 20_000

#: Frequent words that tell the language.
COMMON_WORDS = {
    "en": "the of and to in is that for with was", "de": "der die und den das von ist nicht ein dem",
    "fr": "le les des et une est dans pour que du", "es": "el los las y una por del con para que",
}
LANGUAGES = tuple(COMMON_WORDS)
PUNCTUATION = bytes([*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)])
#: Word beginnings that have an embedding of their own, in bytes.
BEGINNINGS = (5, 7)


def plain(word: bytes) -> bytes:
    return word.strip(PUNCTUATION).decode(errors="replace").lower().encode()


def pieces(words: list[bytes]) -> np.ndarray:
    """For each word, the hash buckets of the word and of its beginnings; bucket 0 for a beginning it is too short for."""
    digest = xxhash.xxh3_64_intdigest
    columns = [[digest(word, 1) % (BUCKETS - 1) + 1 for word in words]]
    columns += [[digest(word[:n]) % (BUCKETS - 1) + 1 if len(word) >= n else 0 for word in words] for n in BEGINNINGS]
    return np.array(columns, np.int32).reshape(-1, len(words)).T


def common_words() -> dict[bytes, int]:
    return {word.encode(): n for n, words in enumerate(COMMON_WORDS.values()) for word in words.split()}


@dataclass
class Classifier:
    """Weights of the network; bucket 0 stands for no word piece and stays zero."""

    embeddings: np.ndarray = field(default_factory=lambda: np.zeros((BUCKETS, SIZE), np.float32))
    filters: list[np.ndarray] = field(default_factory=lambda: [
        np.random.default_rng(width).normal(0, 0.5, (width, SIZE, FILTERS)).astype(np.float32) for width in WIDTHS])
    weights: np.ndarray = field(default_factory=lambda: np.random.default_rng(9).normal(0, 0.5, len(WIDTHS) * FILTERS).astype(np.float32))
    bias: float = -1.0
    shifts: np.ndarray = field(default_factory=lambda: np.zeros(len(LANGUAGES)))

    def responses(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest response of each filter and the word where it starts; short texts are padded with nothing."""
        best, where = [], []
        padded = np.concatenate([vectors, np.zeros((max(WIDTHS), SIZE), np.float32)])
        for width, filters in zip(WIDTHS, self.filters):
            length = max(1, len(vectors) - width + 1)
            total = sum(padded[offset:offset + length] @ filters[offset] for offset in range(width))
            at = total.argmax(axis=0)
            best.append(total[at, np.arange(FILTERS)])
            where.append(at)
        return np.concatenate(best), np.concatenate(where)

    def strongest(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The responses to a whole text of word piece buckets, piece after piece."""
        best, where = self.responses(self.embeddings[text[:PIECE + max(WIDTHS) - 1]].sum(axis=1))
        for start in range(PIECE, len(text), PIECE):
            found, at = self.responses(self.embeddings[text[start:start + PIECE + max(WIDTHS) - 1]].sum(axis=1))
            best, where = np.maximum(best, found), np.where(found > best, at + start, where)
        return best, where

    def logit(self, responses: np.ndarray) -> np.ndarray:
        return np.maximum(responses, 0) @ self.weights + self.bias

    def rows(self) -> np.ndarray:
        """All that is learnt, as one table: the embeddings, then the filters, the weights and the bias."""
        rest = [*self.filters, self.weights, np.full(SIZE, self.bias)]
        return np.concatenate([self.embeddings, *(values.reshape(-1, SIZE) for values in rest)]).astype(np.float64)

    def with_rows(self, rows: np.ndarray) -> Classifier:
        ends = np.cumsum([BUCKETS, *(width * FILTERS for width in WIDTHS), len(self.weights) // SIZE])
        embeddings, *filters, weights, bias = np.split(rows.astype(np.float32), ends)
        return Classifier(embeddings, [values.reshape(own.shape) for values, own in zip(filters, self.filters)], weights.ravel(),
                          float(bias[0, 0]), self.shifts)


@dataclass
class Learner:
    """A classifier in training, by Adagrad, with the sums of squared slopes of its embeddings, filters and weights."""

    model: Classifier = field(default_factory=Classifier)
    sums: list[np.ndarray] = field(default_factory=lambda: [
        np.full((BUCKETS, SIZE), 0.01, np.float32), *(np.full((width, SIZE, FILTERS), 0.1, np.float32) for width in WIDTHS),
        np.full(len(WIDTHS) * FILTERS, 0.1, np.float32)])

    def step(self, texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
        """Learn from a few texts at once; returns the buckets whose embeddings changed."""
        model, sums, touched, steps = self.model, self.sums, [], []
        slopes = [np.zeros_like(f) for f in model.filters]
        weight_slope, bias_slope = np.zeros_like(model.weights), 0.0
        for text, label in zip(texts, labels):
            responses, where = model.strongest(text)
            error = float(1 / (1 + np.exp(-model.logit(responses))) - label) / len(texts)
            weight_slope += error * np.maximum(responses, 0)
            bias_slope += error
            back = np.where(responses >= 0, error * model.weights, 0).reshape(len(WIDTHS), FILTERS)
            for width, filters, slope, pull, at in zip(WIDTHS, model.filters, slopes, back, where.reshape(len(WIDTHS), FILTERS)):
                for offset in range(width):
                    inside = at + offset < len(text)
                    words = text[at[inside] + offset]
                    slope[offset][:, inside] += model.embeddings[words].sum(axis=1).T * pull[inside]
                    touched.append(words)
                    steps.append((filters[offset][:, inside] * pull[inside]).T)
        buckets = np.concatenate(touched)
        unique, place = np.unique(buckets, return_inverse=True)
        slope = np.zeros((len(unique), SIZE), np.float32)
        np.add.at(slope, place.reshape(buckets.shape), np.concatenate(steps)[:, None, :])
        slope[unique == 0] = 0
        sums[0][unique] += slope**2
        model.embeddings[unique] -= LEARNING_RATE * slope / np.sqrt(sums[0][unique])
        for value, total, slope in zip([*model.filters, model.weights], sums[1:], [*slopes, weight_slope]):
            total += slope**2
            value -= LEARNING_RATE * slope / np.sqrt(total)
        model.bias -= LEARNING_RATE * bias_slope
        return unique


def seen_words(count: int, random: np.random.Generator) -> np.ndarray:
    """Places of the words of a text that a training step sees."""
    seen = np.flatnonzero(random.random(count) < SEEN_WORDS)
    return seen if len(seen) else np.arange(count)


def train(texts: list[np.ndarray], labels: np.ndarray, languages: np.ndarray) -> Learner:
    """Fit the network to a few texts; each is a row of word piece buckets for every word.

    A fifth of the texts is kept aside to place the threshold of each language.
    """
    learner, random = Learner(), np.random.default_rng(7)
    model = learner.model
    if len(np.unique(labels)) < 2:
        model.bias = 5.0 if len(labels) and labels[0] else -5.0
        return learner
    aside = np.arange(len(texts)) % ASIDE == ASIDE - 1
    rows = np.flatnonzero(~aside)
    for _ in range(EPOCHS):
        for batch in np.array_split(random.permutation(rows), max(1, len(rows) // BATCH_ROWS)):
            learner.step([texts[row][seen_words(len(texts[row]), random)] for row in batch], labels[batch])
    logits = np.array([model.logit(model.strongest(texts[row])[0]) for row in np.flatnonzero(aside)])
    model.shifts = np.array([best_shift(logits, labels[aside], languages[aside] == n) for n in range(len(LANGUAGES))])
    return learner


def best_shift(logits: np.ndarray, labels: np.ndarray, chosen: np.ndarray, counts: np.ndarray | int = 1) -> float:
    """What to add to a language's scores so that the common threshold does the least harm.

    A threshold below a half says that a missed text is worse than a false alarm, by the odds
    against it.  The result is the middle of the best range.  Texts of other languages count
    too, for less, as a language may have few texts of its own.  ``counts`` says how many texts
    each entry stands for.
    """
    if len(np.unique(labels)) < 2:
        return 0.0
    order = np.argsort(logits)
    logits, labels, weights = logits[order], labels[order], (np.where(chosen, 4, 1) * counts)[order]
    missed = labels * weights * (1 - THRESHOLD) / THRESHOLD
    errors = np.r_[0, np.cumsum(missed)] + np.r_[np.cumsum(((1 - labels) * weights)[::-1])[::-1], 0]
    edges = np.r_[logits[0] - 1, (logits[1:] + logits[:-1]) / 2, logits[-1] + 1]
    return float(np.log(THRESHOLD / (1 - THRESHOLD)) - np.median(edges[errors <= errors.min() + 1e-9]))


class Words(dict):
    """Rows of word vectors, looked up by the word as it stands in the text; it starts afresh when full."""

    def __init__(self, embeddings: np.ndarray, limit: int = 400_000):
        super().__init__()
        self.embeddings, self.limit, self.common = embeddings, limit, common_words()
        self.vectors = np.zeros((limit, SIZE), np.float32)
        self.buckets = np.zeros((limit, 1 + len(BEGINNINGS)), np.int32)
        self.language = np.full(limit, -1, np.int8)

    def of(self, words: list[bytes]) -> np.ndarray:
        missing = [word for word in set(words) if word not in self]
        if len(self) + len(missing) > self.limit:
            self.clear()
            missing = list(set(words))
        if missing:
            rows, known = slice(len(self), len(self) + len(missing)), list(map(plain, missing))
            self.buckets[rows] = pieces(known)
            self.vectors[rows] = self.embeddings[self.buckets[rows]].sum(axis=1)
            self.language[rows] = [self.common.get(word, -1) for word in known]
            self.update(zip(missing, range(rows.start, rows.stop)))
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def buckets_of(self, words: list[bytes]) -> np.ndarray:
        """The word piece buckets of every word, looked up for so many words at a time."""
        return np.concatenate([self.buckets[self.of(words[start:start + PIECE])] for start in range(0, len(words), PIECE)])


def judged(model: Classifier, words: Words, text: bytes) -> tuple[float, int]:
    """The score of a whole text before it is shifted and squeezed into 0 to 1, and the text's language.

    Taken piece after piece; pieces overlap by the widest filter.
    """
    split, best = text.split(), np.full(len(WIDTHS) * FILTERS, -np.inf, np.float32)
    languages = np.zeros(len(LANGUAGES), np.int64)
    for start in range(0, max(1, len(split)), PIECE):
        rows = words.of(split[start:start + PIECE + max(WIDTHS) - 1])
        best = np.maximum(best, model.responses(words.vectors[rows])[0])
        found = words.language[rows]
        languages += np.bincount(found[found >= 0], minlength=len(LANGUAGES))
    return float(model.logit(best)), int(languages.argmax())


def score_of(model: Classifier, words: Words, text: bytes) -> float:
    logit, language = judged(model, words, text)
    return float(1 / (1 + np.exp(-logit - model.shifts[language])))


def bucketed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word piece buckets, language and label of each whole text."""
    common = common_words()
    for batch in batches:
        for text, label in zip(texts_of(batch, "text"), batch.column("label").to_pylist()):
            words = [plain(word) for word in text.split()]
            if words:
                languages = np.bincount([common[word] for word in words if word in common], minlength=len(LANGUAGES))
                yield pa.RecordBatch.from_arrays([
                    pa.array([label], pa.int32()), pa.array([int(languages.argmax())], pa.int32()),
                    lists([pieces(words).ravel()], pa.int32())], ["label", "language", "buckets"])


def trained(documents: DataFrame, labels: DataFrame) -> Classifier:
    """A classifier from all labelled documents; ``labels`` has doc_id and label (0 or 1).

    It starts with at most ``SAMPLE_ROWS`` whole texts of each label: the first in the order of
    a hash of doc_id, as long as those of a label have no more than ``SAMPLE_BYTES`` together
    (the first one counts whatever its length).  If that leaves any out, it learns on from all
    texts and places its thresholds by them (see ``learnt_from_all``).  Null labels and texts
    without words are left out; with one label only, every text gets the same score.
    """
    order = [F.xxhash64("doc_id"), "doc_id"]
    sample = labels.where("label = 1").orderBy(*order).limit(SAMPLE_ROWS).union(
        labels.where("label = 0").orderBy(*order).limit(SAMPLE_ROWS)).select("doc_id", "label")
    texts = documents.select("doc_id", "text")
    sizes = texts.join(F.broadcast(sample), "doc_id").select("doc_id", "label", F.octet_length("text").alias("size"))
    before = F.sum("size").over(Window.partitionBy("label").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    chosen = sizes.withColumn("total", before).where((F.col("total") <= SAMPLE_BYTES) | (F.col("total") == F.col("size")))
    rows = texts.join(F.broadcast(chosen.select("doc_id", "label").distinct()), "doc_id").select("text", "label")
    found = rows.mapInArrow(bucketed, "label int, language int, buckets array<int>").toArrow()
    buckets = [row.values.to_numpy().reshape(-1, 1 + len(BEGINNINGS)) for row in found.column("buckets")]
    order = sorted(range(len(buckets)), key=lambda row: xxhash.xxh3_64_intdigest(buckets[row]))
    marks, languages = (found.column(name).to_numpy()[order] for name in ("label", "language"))
    learner = train([buckets[row] for row in order], marks, languages)
    marked = labels.where("label IN (0, 1)").select("doc_id", "label").distinct()
    texts = texts.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    counts = [count for _, count in texts.join(marked, "doc_id").groupBy("label").count().collect()]
    return learner.model if len(counts) < 2 or sum(counts) == len(buckets) else learnt_from_all(texts, marked, learner)


def learnt_from_all(texts: DataFrame, marked: DataFrame, learner: Learner) -> Classifier:
    """Let a classifier learn on from every text (doc_id, text) that is ``marked`` (doc_id, label), and place its thresholds by every fifth.

    The texts to learn from are dealt to the tasks by doc_id, so that each gets a fair mix of
    them however the files are ordered.  Every task starts with the same classifier and learns from its own texts.  A value then
    moves by the mean of what the tasks changed, weighted by how often each used it: a word that
    one task alone has seen keeps all that was learnt about it.  Equal texts are either learnt
    from or kept aside together.  The latter are judged where they lie, and only their scores
    are joined with the labels.
    """
    aside = F.pmod(F.xxhash64("text"), F.lit(ASIDE)) == ASIDE - 1
    context, changes = texts.sparkSession.sparkContext, [f"change{n}" for n in range(SIZE)]
    start = context.broadcast(learner)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, random = copy.deepcopy(start.value), np.random.default_rng(7)
        words, before = Words(own.model.embeddings), own.model.rows()
        uses = np.zeros(len(before), np.int64)
        for batch in filter(len, batches):
            texts, labels = texts_of(batch, "text"), batch.column("label").to_numpy()
            for some in np.array_split(random.permutation(len(texts)), max(1, len(texts) // BATCH_ROWS)):
                split = [texts[row].split() for row in some]
                seen = [[text[place] for place in seen_words(len(text), random)] for text in split]
                uses[own.step([words.buckets_of(text) for text in seen], labels[some])] += 1
                uses[BUCKETS:] += 1
        used = np.flatnonzero(uses)
        moved = (own.model.rows() - before)[used] * uses[used, None]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used]), *map(pa.array, moved.T.copy())], ["place", "uses", *changes])

    dealt = texts.where(~aside).repartition("doc_id").join(marked, "doc_id").sortWithinPartitions("doc_id")
    moved = dealt.select("text", "label").mapInArrow(learn, ", ".join(["place long, uses long", *(f"{name} double" for name in changes)]))
    total = moved.groupBy("place").agg(*((F.sum(name) / F.sum("uses")).alias(name) for name in changes)).toArrow()
    rows = learner.model.rows()
    rows[total.column("place").to_numpy()] += np.stack([total.column(name).to_numpy() for name in changes], axis=1)
    model = learner.model.with_rows(rows)
    judge = context.broadcast(model)

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(judge.value.embeddings)
        for batch in filter(len, batches):
            logits, languages = zip(*(judged(judge.value, words, text) for text in texts_of(batch, "text")))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(languages, pa.int32()),
                pa.array(np.round(np.array(logits) / STEP).astype(np.int64))], ["doc_id", "language", "step"])

    places = texts.where(aside).mapInArrow(steps, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, language int, step long")
    counted = places.join(marked, "doc_id").groupBy("label", "language", "step").count()
    labels, languages, places, counts = (column.to_numpy() for column in counted.orderBy("step", "label", "language").toArrow().columns)
    model.shifts = np.array([best_shift(places * STEP, labels, languages == n, counts) for n in range(len(LANGUAGES))])
    return model


def scored(documents: DataFrame, model: Classifier) -> DataFrame:
    """The documents with a column ``score``, from 0 to 1: how likely each whole text is toxic.

    Null and empty texts are scored as texts without words.  All rows and other columns
    are returned as they are; a column named score is replaced.
    """
    rest = documents.drop("score")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(shared.value.embeddings)
        for batch in batches:
            scores = [score_of(shared.value, words, text) for text in texts_of(batch, "text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    return rest.mapInArrow(score, with_column(rest, score="double"))
