"""What each filter of a chain removes, in every order of the chain, and its fair share of all removals.

Documents fail any of five filters.  For each part of the corpus the removals of all 32
coalitions of filters are tabulated from one row per combination of failures.  Any step of
any order is then a difference of two coalitions.

The fair share (Shapley value) of a filter is the weighted least-squares fit of one number
per filter to the removals of all coalitions, where the numbers must add up to what all
filters remove.  The normal equations don't depend on the removals, so they are solved once,
in rationals; the solution is a table of weights for the removals.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import stored
from tarmac.llm.words import texts_of

FILTERS = "ABCDE"
ORDERS = factorial(len(FILTERS))
COALITIONS = range(2 ** len(FILTERS))
LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT = 50, 65, 5
CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"


def bit(name: str) -> int:
    return 1 << FILTERS.index(name)


def text_failures(text: bytes) -> int:
    """The filters A to D that a text fails, as bits."""
    words = text.split()
    capitals, length = len(text) - len(text.translate(None, CAPITALS)), len(text.decode(errors="replace"))
    return (bit("A") * (len(words) < LEAST_WORDS)
            + bit("B") * (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words))
            + bit("C") * (100 * capitals > MOST_CAPITALS_PERCENT * length)
            + bit("D") * (len(text.translate(None, SYMBOLS)) < len(text)))


def tested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = texts_of(batch, "text")
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("part"), pa.array([text_failures(text) for text in texts], pa.int32()),
            pa.array([hashlib.sha256(text).digest() for text in texts], pa.binary())], ["doc_id", "part", "fails", "digest"])


def failures(documents: DataFrame) -> DataFrame:
    """doc_id, part and the filters each document fails, as bits.

    E needs the first document of every text.  Texts are compared by their SHA-256 digest,
    and the first ones are looked up by doc_id and digest, so that a very common text is
    spread over many tasks.
    """
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"), "text")
    rows = stored(rows.mapInArrow(tested, "doc_id bigint, part string, fails int, digest binary"), "failures")
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    repeats = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return rows.join(first, ["doc_id", "digest"], "left").select(
        "doc_id", "part", (F.col("fails") + F.when(repeats, bit("E")).otherwise(0)).alias("fails"))


def removals(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part with its documents (n), the removals of each coalition (arrays removed, good, toxic) and failures by filter."""
    marks = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    counts = failures(documents).join(marks, "doc_id", "left").groupBy("part", "fails").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))

    def removed(column: str) -> Column:
        return F.array(*(F.sum(F.when(F.col("fails").bitwiseAND(filters) != 0, F.col(column)).otherwise(0)) for filters in COALITIONS))

    return counts.groupBy("part").agg(
        F.sum("n").alias("n"), removed("n").alias("removed"), removed("good").alias("good"), removed("toxic").alias("toxic"))


def solved(matrix: list[list[Fraction]], right: list[list[Fraction]]) -> list[list[Fraction]]:
    """The solution of a regular system of linear equations for several right-hand sides."""
    rows = [[*left, *values] for left, values in zip(matrix, right)]
    for column in range(len(rows)):
        pivot = next(n for n in range(column, len(rows)) if rows[n][column])
        rows[column], rows[pivot] = rows[pivot], rows[column]
        rows[column] = [value / rows[column][column] for value in rows[column]]
        for n, row in enumerate(rows):
            if n != column and row[column]:
                rows[n] = [value - row[column] * own for value, own in zip(row, rows[column])]
    return [row[len(matrix):] for row in rows]


def share_weights() -> list[list[int]]:
    """For each filter the weight of every coalition's removals in its fair share times the number of orders.

    With z the members of a coalition and k(z) its kernel weight, the fit minimises the sum
    of k(z) (z.share - removed(z))^2 under sum(share) = removed(all): normal equations with
    one multiplier more.
    """
    count, everyone = len(FILTERS), COALITIONS[-1]
    members = [[Fraction(filters >> n & 1) for n in range(count)] for filters in COALITIONS]
    inner = range(1, everyone)
    kernel = {z: Fraction(count - 1, comb(count, z.bit_count()) * z.bit_count() * (count - z.bit_count())) for z in inner}
    normal = [[sum(kernel[z] * members[z][i] * members[z][j] for z in inner) for j in range(count)] + [Fraction(1)] for i in range(count)]
    normal.append([Fraction(1)] * count + [Fraction(0)])
    right = [[kernel.get(z, Fraction(0)) * members[z][i] for z in COALITIONS] for i in range(count)]
    right.append([Fraction(int(z == everyone)) for z in COALITIONS])
    weights = [[ORDERS * value for value in row] for row in solved(normal, right)[:count]]
    return [[int(value) for value in row] for row in weights]


def steps() -> Column:
    """All steps of all orders: their filter (its place and its bit) and the coalition of the filters before it."""
    found = []
    for order in map("".join, permutations(FILTERS)):
        before = 0
        for step, name in enumerate(order, 1):
            found.append({"filter_order": order, "step": step, "filter": FILTERS.index(name), "alone": bit(name), "before": before})
            before |= bit(name)
    return F.from_json(F.lit(json.dumps(found)), "array<struct<filter_order: string, step: int, filter: int, alone: int, before: int>>")


def audited(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, with what the step's filter does there.

    A part is a value of ``source``.  The filters are A: fewer than 50 words, B: fewer than 65%
    of the words distinct, C: more than 5% capitals A to Z, D: any of #$%&*|, E: the text of a
    document with a smaller doc_id.  Returns part, filter_order, step, kept (documents left after the
    step), removed, redundant (failing, but gone before), unique_fails (failing this filter alone),
    good_lost and toxic_lost (removed documents labelled so) and shapley (what the filter
    removes, added up over all orders).

    A null text counts as empty and a null source as ''.  Rows without a doc_id never fail E, have no
    labels and are nobody's first document; rows that share one are documents of their own.  A
    document with several labels has each of them.  Other columns are not looked at.
    """
    shares = [sum((F.col("removed")[z] * weight for z, weight in enumerate(row) if weight), F.lit(0)) for row in share_weights()]
    parts = stored(removals(documents, labels).withColumn("shares", F.array(*shares)), "removals")
    rows = parts.select("*", F.inline(steps())).withColumn("after", F.col("before") + F.col("alone"))
    everyone = F.lit(COALITIONS[-1])

    def lost(column: str) -> Column:
        return F.get(column, F.col("after")) - F.get(column, F.col("before"))

    return rows.select(
        "part", "filter_order", "step", (F.col("n") - F.get("removed", F.col("after"))).alias("kept"), lost("removed").alias("removed"),
        (F.get("removed", F.col("alone")) - lost("removed")).alias("redundant"),
        (F.get("removed", everyone) - F.get("removed", everyone - F.col("alone"))).alias("unique_fails"),
        lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost"), F.get("shares", F.col("filter")).alias("shapley"))
