"""Find benchmark passages in a corpus with a positional inverted index.

``build_index`` stores, for every segment of the corpus, each word's list of
positions.  ``phrase_matches`` and ``proximity_matches`` then search any set
of benchmark items in the stored index without reading the texts again.  A
segment holds whole documents, so a search never needs lists of two segments
together and a very frequent word is spread over all of them.

Words are the runs of digits, ASCII letters and non-ASCII characters of a
text with A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.llm.words import hashed_rows

SEGMENT_BYTES = 4 << 20   # text per segment, one document at least
BLOCK_WORDS = 2_000_000   # benchmark words searched (and broadcast) at once

INDEX_SCHEMA = ("segment string, doc_ids array<bigint>, n_words array<bigint>, "
                "terms binary, term_starts binary, positions binary, doc_starts binary")
MATCH_SCHEMA = ("segment string, row int, doc_id bigint, item_id string, item_no bigint, "
                "spans array<struct<start:bigint,end:bigint>>")


def build_index(documents: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Store the positions of all words of ``documents`` (``doc_id``,
    ``text``) and return the index table, one row per segment.

    Nulls: a null text has no words, a null ``doc_id`` stays null.  Repeated
    rows are indexed as often as they occur.  Other columns are ignored.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid
        for batch in batches:
            ids = batch.column(0)
            for first, last, hashes, bounds in hashed_rows(batch.column(1), segment_bytes):
                # A free position after each document keeps phrases inside one.
                counts = np.diff(bounds)
                starts = (bounds + np.arange(len(bounds))).astype(np.uint32)
                position = np.arange(len(hashes)) + np.repeat(np.arange(len(counts)), counts)
                order = np.argsort(hashes, kind="stable")
                terms, begin = np.unique(hashes[order], return_index=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array([uuid.uuid4().hex]),
                    pa.array([ids[first:last].to_pylist()], pa.list_(pa.int64())),
                    pa.array([counts], pa.list_(pa.int64())),
                    pa.array([terms.tobytes()], pa.binary()),
                    pa.array([np.append(begin, len(order)).astype(np.uint32).tobytes()], pa.binary()),
                    pa.array([position[order].astype(np.uint32).tobytes()], pa.binary()),
                    pa.array([starts.tobytes()], pa.binary()),
                ], names=["segment", "doc_ids", "n_words", "terms", "term_starts", "positions",
                          "doc_starts"])

    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return stored(rows.mapInArrow(segments, INDEX_SCHEMA), "word-index")


class _Segment:
    """Position lists of one stored segment, looked up for a set of terms."""

    def __init__(self, row: dict, terms: np.ndarray):
        known = np.frombuffer(row["terms"], np.uint64)
        bounds = np.frombuffer(row["term_starts"], np.uint32).astype(np.int64)
        self.positions = np.frombuffer(row["positions"], np.uint32)
        self.doc_starts = np.frombuffer(row["doc_starts"], np.uint32).astype(np.int64)
        self.doc_ids = row["doc_ids"]
        self.name = row["segment"]
        if len(known):
            at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
            found = known[at] == terms
        else:
            at, found = np.zeros(len(terms), np.int64), np.zeros(len(terms), bool)
        self.begin = np.where(found, bounds[at], 0)
        self.end = np.where(found, bounds[np.minimum(at + 1, len(bounds) - 1)], 0)
        self.counts = self.end - self.begin

    def at(self, term: int) -> np.ndarray:
        """Sorted positions of a term."""
        return self.positions[self.begin[term]:self.end[term]].astype(np.int64)

    def holds(self, term: int, places: np.ndarray) -> np.ndarray:
        """Whether the term stands at each of the places."""
        listed = self.positions[self.begin[term]:self.end[term]]
        if not len(listed):
            return np.zeros(len(places), bool)
        return listed[np.minimum(np.searchsorted(listed, places), len(listed) - 1)] == places

    def documents(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_starts, places, "right") - 1


def _runs(segment: _Segment, item: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences of any ``window`` consecutive words of ``item``: start and
    end positions of matching runs."""
    width = min(window, len(item))
    counts = segment.counts[item]
    windows = np.lib.stride_tricks.sliding_window_view(counts, width)
    possible = np.flatnonzero(windows.min(axis=1) > 0)
    if not len(possible):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Every possible window is searched from the rarest of its words.
    anchors = np.unique(possible + windows[possible].argmin(axis=1))
    starts, ends = [], []
    for anchor in anchors:
        places = segment.at(item[anchor])
        left = np.zeros(len(places), np.int64)
        right = np.zeros(len(places), np.int64)
        for step, reach in ((-1, left), (1, right)):
            alive, distance = np.arange(len(places)), 1
            while len(alive) and distance < width and 0 <= anchor + step * distance < len(item):
                there = places[alive] + step * distance
                alive = alive[(there >= 0) & segment.holds(item[anchor + step * distance], there)]
                reach[alive] = distance
                distance += 1
        full = left + right + 1 >= width
        starts.append((places - left)[full])
        ends.append((places + right + 1)[full])
    return np.concatenate(starts), np.concatenate(ends)


def _rarest(item: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """The ``terms`` rarest words of an item among those that occur in the
    corpus at all, rarest first.  None if half of that number or fewer occur:
    what is left of the item would be found everywhere."""
    distinct = np.unique(item)
    known = distinct[totals[distinct] > 0]
    rarest = known[np.argsort(totals[known], kind="stable")][:terms]
    return rarest if 2 * len(rarest) > min(terms, len(distinct)) else rarest[:0]


def _near(segment: _Segment, rarest: np.ndarray, within: int):
    """Places where the words ``rarest`` stand close together: each within
    ``within`` words of one occurrence of the first."""
    if not len(rarest) or not segment.counts[rarest].all():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places = segment.at(rarest[0])
    low, high = places.copy(), places.copy()
    near = np.ones(len(places), bool)
    home = segment.documents(places)
    for term in rarest[1:]:
        listed = segment.at(term)
        after = np.searchsorted(listed, places)
        best = np.full(len(places), -1)
        gap = np.full(len(places), within + 1)
        for choice in (after - 1, after):
            there = listed[np.clip(choice, 0, len(listed) - 1)]
            distance = np.abs(there - places)
            better = (distance < gap) & (segment.documents(there) == home)
            best[better], gap[better] = there[better], distance[better]
        near &= best >= 0
        low, high = np.where(near, np.minimum(low, best), low), np.maximum(high, best)
    return low[near], high[near] + 1


def _item_blocks(items: DataFrame, block_words: int):
    """Benchmark items as word hashes, in blocks of bounded size."""
    ids, hashes, words = [], [], 0
    for row in items.select(F.col("item_id").cast("string"), F.col("text").cast("string")
                            ).toLocalIterator():
        for *_, found, _ in hashed_rows(pa.array([row[1]], pa.string()), 1 << 40):
            if len(found):
                ids.append(row[0])
                hashes.append(found)
                words += len(found)
        if words >= block_words:
            yield ids, hashes
            ids, hashes, words = [], [], 0
    if ids:
        yield ids, hashes


def _totals(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How often each of the terms occurs in the whole index."""
    shared = index.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                total += _Segment(row, shared.value).counts
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["term", "n"])

    found = (index.select("segment", "doc_ids", "terms", "term_starts", "positions", "doc_starts")
             .mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow())
    totals = np.zeros(len(terms), np.int64)
    totals[found.column("term").to_numpy()] = found.column("n").to_numpy()
    return totals


def _search(index: DataFrame, items: DataFrame, block_words: int, find, choose=None) -> DataFrame:
    """Matches that ``find(segment, words)`` gives for each item.  ``choose``
    picks the words of an item to look for by their counts in the index."""
    spark = index.sparkSession
    found = None
    first_item = 0
    for ids, hashes in _item_blocks(items, block_words):
        terms, codes = np.unique(np.concatenate(hashes), return_inverse=True)
        cuts = np.cumsum([len(h) for h in hashes])[:-1]
        coded = np.split(codes, cuts)
        if choose:
            totals = _totals(index, terms)
            coded = [choose(item, totals) for item in coded]
        block = spark.sparkContext.broadcast((ids, terms, coded))

        def search(batches: Iterator[pa.RecordBatch], block=block, first_item=first_item
                   ) -> Iterator[pa.RecordBatch]:
            ids, terms, coded = block.value
            for batch in batches:
                for number in range(batch.num_rows):
                    segment = _Segment(batch.slice(number, 1).to_pylist()[0], terms)
                    rows = []
                    for item_no, (item_id, item) in enumerate(zip(ids, coded)):
                        starts, ends = find(segment, item)
                        homes = segment.documents(starts)
                        for doc in np.unique(homes):
                            own = homes == doc
                            spans = np.unique(np.stack([starts[own], ends[own]], 1), axis=0)
                            spans = (spans - segment.doc_starts[doc]).tolist()
                            rows.append({"segment": segment.name, "row": int(doc),
                                         "doc_id": segment.doc_ids[doc], "item_id": item_id,
                                         "item_no": first_item + item_no,
                                         "spans": [{"start": a, "end": b} for a, b in spans]})
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_MATCHES)

        part = index.select("segment", "doc_ids", "terms", "term_starts", "positions",
                            "doc_starts").mapInArrow(search, MATCH_SCHEMA)
        found = part if found is None else found.unionByName(part)
        first_item += len(ids)
    return spark.createDataFrame([], MATCH_SCHEMA) if found is None else found


_ARROW_MATCHES = pa.schema([
    ("segment", pa.string()), ("row", pa.int32()), ("doc_id", pa.int64()), ("item_id", pa.string()),
    ("item_no", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def phrase_matches(index: DataFrame, items: DataFrame, window: int = 13,
                   block_words: int = BLOCK_WORDS) -> DataFrame:
    """Exact occurrences of ``window`` consecutive words of an item
    (``item_id``, ``text``); a shorter item is one phrase.

    One row per document and item with the matching word ``spans`` (they may
    overlap).  Items without words match nothing.  ``item_no`` tells items
    with equal or null ids apart.
    """
    return _search(index, items, block_words, lambda s, item: _runs(s, item, window))


def proximity_matches(index: DataFrame, items: DataFrame, terms: int = 4, within: int = 20,
                      block_words: int = BLOCK_WORDS) -> DataFrame:
    """Places where an item's ``terms`` rarest words stand together, each
    within ``within`` words of the rarest: reworded copies that share no long
    phrase.  Rows as in ``phrase_matches``; which words are the rarest is
    decided by their counts in the whole index, where words that do not occur
    are left out."""
    return _search(index, items, block_words, lambda s, rarest: _near(s, rarest, within),
                   lambda item, totals: _rarest(item, totals, terms))


def contamination(index: DataFrame, matches: DataFrame, one_in: int = 20,
                  near: DataFrame | None = None) -> DataFrame:
    """Every indexed document with its number of words, of words inside a
    match, and the items matched.  ``contaminated`` marks documents of which
    at least one word in ``one_in`` is matched.  With proximity matches
    ``near``, ``near_items`` lists their items; they change nothing else."""
    documents = (index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "n_words")))
                 .select("segment", F.col("pos").alias("row"), F.col("col.doc_ids").alias("doc_id"),
                         F.col("col.n_words").alias("n_words")))
    together = documents.unionByName(matches, allowMissingColumns=True)
    extra = []
    if near is not None:
        together = together.unionByName(near.select("segment", "row", F.col("item_id").alias("near_id")),
                                        allowMissingColumns=True)
        extra = [F.array_sort(F.collect_set("near_id")).alias("near_items")]
    grouped = together.groupBy("segment", "row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"),
        F.array_sort(F.collect_set("item_id")).alias("items"),
        F.count("item_no").alias("n_items"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"), *extra)
    zero = F.lit(0).cast("bigint")
    covered = F.aggregate(
        "spans", F.struct(zero.alias("end"), zero.alias("hit")),
        lambda a, s: F.struct(
            F.greatest(a["end"], s["end"]).alias("end"),
            (a["hit"] + F.greatest(zero, s["end"] - F.greatest(a["end"], s["start"]))).alias("hit")))
    return (grouped.withColumn("n_hit", covered["hit"])
            .select("doc_id", "n_words", "n_hit", "n_items", "items",
                    ((F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words")))
                    .alias("contaminated"), *(["near_items"] if extra else [])))
