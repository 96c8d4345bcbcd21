"""Spelling variants: words one edit apart, grouped under the commonest form.

Words one edit apart share half of their letters, at the front or at the back.
``near_words`` therefore sorts the vocabulary by both halves.  In each sorted
list it computes the edit matrix from word to word: rows for letters shared
with the word before are kept, and all words behind a prefix that is already
more than one edit away are skipped.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.llm.words import release_memory
from quarry.operators.joins import lookup_join

RUN = re.compile("[A-Za-zÀ-ÿ]+")
HELD_WORDS = 1 << 18      # distinct words that a task counts before it passes them on
LIST_WORDS = 20_000       # longest sorted list that one task compares with itself
BROADCAST_LIMIT = 32 << 20
AFTER_ALL = "￿"      # sorts behind every letter of a word


def count_words(documents: DataFrame, letters: int = 6, least: int = 5) -> DataFrame:
    """``word`` and ``n`` of the runs of Latin letters in ``text`` with A-Z in
    lower case, if they have enough ``letters`` and occur at ``least`` so often.
    A null text has no words."""
    def passed_on(counts: Counter) -> pa.RecordBatch:
        words = [word for word in counts if len(word) >= letters]
        return pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()),
                                           "n": pa.array([counts[word] for word in words], pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(RUN.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > HELD_WORDS:
                    yield passed_on(counts)
                    counts.clear()
            release_memory()
        yield passed_on(counts)

    found = documents.select(F.col("text").cast("string")).mapInArrow(count, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


@lru_cache(maxsize=None)
def _next_row(row: tuple[int, int, int], before: bool, same: bool, after: bool) -> tuple[int, int, int] | None:
    """The next row of the edit matrix, three cells around the diagonal, given
    whether the next letter equals the other word's letters there.  None if all
    cells exceed one edit."""
    left = min(row[1] + 1, row[0] + (not before))
    middle = min(row[1] + (not same), row[2] + 1, left + 1)
    right = min(row[2] + (not after), middle + 1)
    return None if min(left, middle, right) > 1 else (left, middle, right)


def one_edit_apart(word: str, listed: list[str], shared: list[int], start: int, known: int) -> Iterator[int]:
    """Places from ``start`` on of the words in the sorted list ``listed`` that
    are one edit from ``word``.  All begin with its first ``known`` letters;
    ``shared`` holds how many letters each shares with the one before it."""
    rows = [(1, 0, 1)]     # of the prefixes of the current word, from ``known`` letters on
    padded = word + "\0\0"
    at = start
    while at < len(listed):
        other = listed[at]
        if at > start:
            del rows[max(shared[at] - known, 0) + 1:]
        row = rows[-1]
        for place in range(known + len(rows) - 1, len(other)):
            letter = other[place]
            row = _next_row(row, letter == padded[place - 1], letter == padded[place], letter == padded[place + 1])
            if row is None:
                at = bisect_right(listed, other[:place + 1] + AFTER_ALL, at)
                break
            rows.append(row)
        else:
            if row[len(word) - len(other) + 1] == 1:
                yield at
            at += 1


def _compare(longest: int, backward: bool, first: list[tuple], second: list[tuple] | None) -> Iterator[tuple]:
    """``(word, near words, n of the commonest one, the commonest one)`` for
    the words of two sorted lists of ``(text, n)``, or of one with itself, that
    begin alike.  Only pairs whose longer word has ``longest`` letters count,
    and of backward texts only those that don't begin alike forward."""
    half = longest // 2
    others = second if second is not None else first
    listed = [text for text, _ in others]
    shared = [0] + [len(commonprefix(pair)) for pair in zip(listed, listed[1:])]
    tables: tuple[dict, dict] = ({}, {})

    def note(table: dict, place: int, near: tuple) -> None:
        number, best = table.get(place, (0, None))
        rank = (-near[1], near[0][::-1] if backward else near[0])
        table[place] = number + 1, rank if best is None else min(best, rank)

    for place, own in enumerate(first):
        word = own[0]
        for at in one_edit_apart(word, listed, shared, 0 if second is not None else place + 1, half):
            other = listed[at]
            if max(len(word), len(other)) == longest and not (backward and word[-half:] == other[-half:]):
                note(tables[0], place, others[at])
                note(tables[second is not None], at, own)
    for table, words in zip(tables, (first, others)):
        for place, (number, (n, near)) in table.items():
            word = words[place][0]
            yield word[::-1] if backward else word, number, -n, near


def near_words(words: DataFrame) -> DataFrame:
    """For each ``word`` with others one edit away: how many there are
    (``n_near``), and the commonest of them, ``near``, with its number
    ``near_n``; ties go to the first in code-point order.  ``words`` holds
    distinct ``word`` of two letters or more and ``n``.

    Lists of more than ``LIST_WORDS`` words are cut into parts, and every two
    parts meet in a task of their own.
    """
    size = F.char_length("word")
    halves = F.explode(F.array(*[F.struct(F.lit(back).alias("backward"), (size + more).alias("longest"))
                                 for back in (False, True) for more in (0, 1)]))
    texts = (words.select("word", "n", halves.alias("h"))
             .select("h.*", "n", F.when(F.col("h.backward"), F.reverse("word")).otherwise(F.col("word")).alias("text"))
             .withColumn("half", F.substring("text", F.lit(1), F.expr("int(longest div 2)"))))
    key = ["backward", "longest", "half"]
    long = stored(texts.groupBy(*key).agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > LIST_WORDS)
                  .select(*key, F.ceil(F.col("size") / LIST_WORDS).cast("int").alias("parts")), "long-lists")
    own = F.pmod(F.xxhash64("text"), F.coalesce("parts", F.lit(1))).cast("int")
    meetings = F.expr("transform(sequence(0, coalesce(parts, 1) - 1), "
                      "p -> struct(least(p, own) AS one, greatest(p, own) AS other))")
    dealt = (lookup_join(texts, long, key, "left", BROADCAST_LIMIT).withColumn("own", own)
             .select(*key, "own", "text", "n", F.explode(meetings).alias("m"))
             .select(*key, "m.one", "m.other", "own", "text", "n"))
    cell = [*key, "one", "other"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flushed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in
                 zip(zip(*found) if found else [()] * 4, (pa.string(), pa.int64(), pa.int64(), pa.string()))],
                names=["word", "n_near", "near_n", "near"])

        found: list[tuple] = []
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for (backward, longest, _, one, other), group in groupby(rows, key=lambda row: row[:5]):
            parts: dict[int, list] = {one: [], other: []}
            for row in group:
                parts[row[5]].append(row[6:])
            found.extend(_compare(longest, backward, parts[one], parts[other] if one != other else None))
            if len(found) > 50_000:
                yield flushed()
                found.clear()
        yield flushed()

    pairs = dealt.repartition(*cell).sortWithinPartitions(*cell, "text").mapInArrow(
        scan, "word string, n_near bigint, near_n bigint, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    return (pairs.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", (-F.col("best.n")).alias("near_n"), F.col("best.word").alias("near")))


def _last_forms(links: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms.  Every round
    doubles the steps taken; counts grow fivefold by step, so few are needed."""
    roots = stored(links.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(lookup_join(roots, further, ["root"], "left", BROADCAST_LIMIT), "forms")
        if step.where("next is not null").isEmpty():
            return roots
        roots = step.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(documents: DataFrame, letters: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """Every word of ``documents`` (``text``) with enough ``letters`` and
    occurrences (``n``), and its variants.

    ``n_near`` words differ by one inserted, deleted or replaced letter.  The
    commonest of them is the word's ``form`` if it occurs ``form_n`` times, at
    least ``times`` as often as the word; else both are null.  ``root`` is where
    the forms lead, the word itself without one.  No documents, or none with
    text, give no rows.
    """
    if times <= 1:
        raise ValueError("times must exceed 1, else two words can be each other's form")
    words = stored(count_words(documents, letters, least), "words")
    near = lookup_join(words, stored(near_words(words), "near-words"), ["word"], "left", BROADCAST_LIMIT)
    common = F.col("near_n") >= times * F.col("n")
    formed = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                F.when(common, F.col("near")).alias("form"),
                                F.when(common, F.col("near_n")).alias("form_n")), "word-forms")
    roots = _last_forms(formed.where("form is not null"))
    return (lookup_join(formed, roots, ["word"], "left", BROADCAST_LIMIT)
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
