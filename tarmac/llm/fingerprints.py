"""Document fingerprints by winnowing, with built-in functions only.

A text is cut into pieces: words, parts of long words, or single characters of scripts
without spaces.  Every run of ``GRAM`` pieces has a rolling hash, and of every ``WINDOW``
runs in a row the one with the smallest hash is kept, the rightmost where hashes are equal.
Two texts that share ``GRAM + WINDOW - 1`` pieces in a row therefore share a kept hash, and
the kept positions say where.

The hash is a cyclic polynomial: rotate, then add the next piece.  The hash of a run follows
from those of its two halves, so all runs are hashed in a few passes over an array.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Pieces of a run and runs of a window; both are powers of 2.
GRAM, WINDOW = 4, 8
#: From kana to the ideographs each character is a piece; of other scripts up to 8 characters without white space.
PIECE = r"[\x{3040}-\x{9FFF}]|[^\s\x{3040}-\x{9FFF}]{1,8}"
#: Documents of a block of neighbours, on average, and the largest number of blocks.
BLOCK_ROWS, MOST_BLOCKS = 200, 100_000
LOW_BITS = 0xFFFFFFFF


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def with_shifted(values: Column, shift: int, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with the one ``shift`` places on; the last ones have no partner and go."""
    return let(values, lambda own: F.zip_with(
        F.slice(own, F.lit(1), F.greatest(F.size(own) - shift, F.lit(0))), F.slice(own, F.lit(shift + 1), F.size(own)), combine))


def joined(width: int) -> Callable[[Column, Column], Column]:
    """The hash of two runs in a row, where the right one has ``width`` pieces."""
    return lambda left, right: F.shiftleft(left, width).bitwiseOR(F.shiftrightunsigned(left, 64 - width)).bitwiseXOR(right)


def run_hashes(text: Column) -> Column:
    """The rolling hash of every run of pieces; a text with fewer pieces is one run, one without any has none."""

    def rolled(pieces: Column) -> Column:
        runs, width = pieces, 1
        while width < GRAM:
            runs = with_shifted(runs, width, joined(width))
            width *= 2
        return F.when(F.size(pieces) >= GRAM, runs).when(F.size(pieces) == 0, pieces).otherwise(F.array(F.xxhash64(pieces)))

    return let(F.transform(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), lambda piece: F.xxhash64(piece)), rolled)


def fingerprint(text: Column) -> Column:
    """The kept runs of a text in order, each as one number: see ``position`` and ``hashes``."""
    # The upper half of the hash decides, and of equal ones the largest position, as it is subtracted.
    ranked = F.transform(run_hashes(text), lambda value, place: value.bitwiseAND(F.lit(~LOW_BITS)) - place)

    def kept(runs: Column) -> Column:
        least, width = runs, 1
        while width < WINDOW:
            least = with_shifted(least, width, lambda left, right: F.least(left, right))
            width *= 2
        return F.when(F.size(runs) >= WINDOW, F.array_distinct(least)).otherwise(F.array_compact(F.array(F.array_min(runs))))

    return let(ranked, kept)


def position(kept: Column) -> Column:
    """The number of the piece at which a kept run starts, from 0."""
    return (-kept).bitwiseAND(F.lit(LOW_BITS))


def hashes(fingerprints: Column) -> Column:
    """The distinct hashes of a fingerprint."""
    return F.array_distinct(F.transform(fingerprints, lambda kept: F.shiftright(kept + position(kept), 32)))


def written(fingerprints: Column) -> Column:
    """A fingerprint as text: position and hash of each kept run."""
    return F.array_join(F.transform(fingerprints, lambda kept: F.concat(
        position(kept).cast("string"), F.lit(":"), F.lower(F.hex(F.shiftright(kept + position(kept), 32).bitwiseAND(F.lit(LOW_BITS)))))), ",")


def likeness(left: Column, right: Column) -> Column:
    """The shared part of all hashes of two fingerprints, from 0 to 1; two empty ones are alike."""
    return let(F.size(F.array_intersect(left, right)), lambda shared: F.coalesce(
        F.try_divide(shared.cast("double"), F.size(left) + F.size(right) - shared), F.lit(1.0)))


def fingerprinted(documents: DataFrame) -> DataFrame:
    """One row per document with its fingerprint, and how like it is to its neighbour's.

    Returns doc_id, text, fingerprint, next_text and near_next.  The next document is the one
    with the next larger doc_id; the first one follows the last.

    A null text counts as empty and has an empty fingerprint.  Rows without a doc_id come
    before all others, and rows that share one follow each other in the order of their
    texts.  A single document is its own neighbour.  Other columns are not looked at.
    """
    place = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-2**63))
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), place.alias("place"))
    starts = block_starts(rows)
    rows = rows.withColumn("fingerprint", fingerprint(F.col("text"))).withColumn("block", block_of(F.col("place"), starts))
    # The first document of a block also visits the block before, whose last document it follows.
    own, before = F.struct("block", F.lit(False).alias("visits")), F.struct(
        F.pmod(F.col("block") - 1, F.lit(len(starts))).alias("block"), F.lit(True).alias("visits"))
    first = F.get(long_array(starts), F.col("block")) == F.col("place")
    rows = rows.withColumn("at", F.explode(F.when(first, F.array(own, before)).otherwise(F.array(own))))
    order = Window.partitionBy("at.block").orderBy("at.visits", "place", "text")
    follower = F.lead(F.struct("text", "fingerprint")).over(order)
    return rows.withColumn("next", follower).where("NOT at.visits").select(
        "doc_id", "text", "fingerprint", F.col("next.text").alias("next_text"),
        likeness(hashes(F.col("fingerprint")), hashes(F.col("next.fingerprint"))).alias("near_next"))


def long_array(values: list[int]) -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def block_starts(rows: DataFrame) -> list[int]:
    """The places at which blocks of about equally many documents begin, the smallest place among them."""
    count, least = rows.agg(F.count("*"), F.min("place")).first()
    blocks = min(MOST_BLOCKS, count // BLOCK_ROWS)
    if blocks < 2:
        return [least or 0]
    parts = [n / blocks for n in range(1, blocks)]
    return sorted({least, *rows.agg(F.percentile_approx("place", parts, 20 * blocks)).first()[0]})


def block_of(place: Column, starts: list[int]) -> Column:
    """The number of the last start that is not after ``place``, found among some of the starts and then between two of them."""
    step = max(1, int(len(starts) ** 0.5))
    before = F.size(F.filter(long_array(starts[::step]), lambda start: start <= place)) - 1
    return let(before * step, lambda low: low + F.size(F.filter(
        F.slice(long_array(starts), low + 1, F.lit(step)), lambda start: start <= place)) - 1)
