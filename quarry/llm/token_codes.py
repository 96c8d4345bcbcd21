"""Token files with direct access to every token.

Ids are cut into chunks of eight bits.  Level 0 holds the lowest chunk of
every token; a bitmap marks the tokens that go on in the next level, where
only those have a chunk.  A directory of running counts over each bitmap says
where, so any token is read from a few bytes without decoding its neighbours.

A token file is a sequence of code blocks in document order, followed by the
blocks' places, the documents' ids and lengths, and a footer.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import one_file_a_task, open_input, open_output, stored
from quarry.llm.words import LOWER, row_slices, text_bytes
from quarry.session import fresh_dir

MAGIC = b"DACTOK01"
RANK_BYTES = 64          # bitmap bytes per entry of the rank directory
BATCH_BYTES = 2 << 20    # text encoded, and written as one block, at a time
CACHED_WORDS = 300_000   # words whose ids a Python worker remembers


class DirectCodes:
    """Token ids as levels of bytes with continuation bitmaps."""

    def __init__(self, levels: list[np.ndarray], bitmaps: list[np.ndarray], ranks: list[np.ndarray]):
        self.levels, self.bitmaps, self.ranks = levels, bitmaps, ranks

    @classmethod
    def encode(cls, ids: np.ndarray) -> DirectCodes:
        levels, bitmaps, ranks = [], [], []
        rest = np.asarray(ids, np.uint32)
        while True:
            levels.append(rest.astype(np.uint8))
            rest = rest >> np.uint32(8)
            more = rest > 0
            if not more.any():
                return cls(levels, bitmaps, ranks)
            bitmap = np.packbits(more, bitorder="little")
            counts = np.add.reduceat(np.bitwise_count(bitmap), np.arange(0, len(bitmap), RANK_BYTES),
                                     dtype=np.uint32)
            bitmaps.append(bitmap)
            ranks.append(np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.uint32))
            rest = rest[more]

    def __len__(self) -> int:
        return len(self.levels[0])

    def __getitem__(self, place: int) -> int:
        """The token at ``place``, from one byte of each level it reaches."""
        if not 0 <= place < len(self):
            raise IndexError(place)
        value = int(self.levels[0][place])
        for level, (bitmap, ranks) in enumerate(zip(self.bitmaps, self.ranks), 1):
            byte, bit = divmod(place, 8)
            if not bitmap[byte] >> bit & 1:
                break
            first = byte - byte % RANK_BYTES
            place = (int(ranks[byte // RANK_BYTES])
                     + int(np.bitwise_count(bitmap[first:byte]).sum(dtype=np.int64))
                     + (int(bitmap[byte]) & ((1 << bit) - 1)).bit_count())
            value |= int(self.levels[level][place]) << 8 * level
        return value

    def decode(self) -> np.ndarray:
        """All tokens."""
        out = self.levels[0].astype(np.uint32)
        places = np.arange(len(out))
        for level, bitmap in enumerate(self.bitmaps, 1):
            places = places[np.unpackbits(bitmap, count=len(places), bitorder="little").view(bool)]
            out[places] |= self.levels[level].astype(np.uint32) << np.uint32(8 * level)
        return out

    def to_bytes(self) -> bytes:
        head = struct.pack("<B", len(self.levels)) + b"".join(
            struct.pack("<I", len(level)) for level in self.levels)
        body = [level.tobytes() for level in self.levels]
        for bitmap, rank in zip(self.bitmaps, self.ranks):
            body += [bitmap.tobytes(), rank.astype("<u4").tobytes()]
        return head + b"".join(body)

    @classmethod
    def from_bytes(cls, data: bytes) -> DirectCodes:
        count = data[0]
        sizes = struct.unpack_from(f"<{count}I", data, 1)
        at, levels, bitmaps, ranks = 1 + 4 * count, [], [], []
        for size in sizes:
            levels.append(np.frombuffer(data, np.uint8, size, at))
            at += size
        for size in sizes[:-1]:
            width = (size + 7) // 8
            bitmaps.append(np.frombuffer(data, np.uint8, width, at))
            at += width
            entries = -(-width // RANK_BYTES)
            ranks.append(np.frombuffer(data, "<u4", entries, at))
            at += 4 * entries
        return cls(levels, bitmaps, ranks)


class TokenWriter:
    """Writes one token file block by block."""

    def __init__(self, uri: str):
        self.file = open_output(uri)
        self.file.write(MAGIC)
        self.at, self.blocks, self.ids, self.sizes = len(MAGIC), [], [], []

    def write(self, doc_ids: list, sizes: np.ndarray, tokens: np.ndarray) -> None:
        data = DirectCodes.encode(tokens).to_bytes()
        self.file.write(data)
        self.blocks.append((self.at, len(data), len(tokens), len(doc_ids)))
        self.at += len(data)
        self.ids += doc_ids
        self.sizes.append(sizes)

    def close(self) -> None:
        known = np.array([i is not None for i in self.ids], np.uint8)
        ids = np.array([i or 0 for i in self.ids], "<i8")
        sizes = np.concatenate([np.zeros(0, "<u8"), *self.sizes]).astype("<u8")
        blocks = np.array(self.blocks, "<u8").reshape(-1, 4)
        self.file.write(blocks.tobytes() + ids.tobytes() + known.tobytes() + sizes.tobytes())
        self.file.write(struct.pack("<QQQ", self.at, len(blocks), len(ids)) + MAGIC)
        self.file.close()


class TokenReader:
    """Reads a token file: whole documents in order, or single tokens."""

    def __init__(self, uri: str):
        self.file = open_input(uri)
        size = self.file.size()
        footer = self.file.read_at(32, size - 32)
        if footer[24:] != MAGIC:
            raise ValueError(f"not a token file: {uri}")
        at, blocks, documents = struct.unpack("<QQQ", footer[:24])
        tail = self.file.read_at(size - 32 - at, at)
        self.blocks = np.frombuffer(tail, "<u8", 4 * blocks).reshape(-1, 4).astype(np.int64)
        ids = np.frombuffer(tail, "<i8", documents, 32 * blocks)
        known = np.frombuffer(tail, np.uint8, documents, 32 * blocks + 8 * documents)
        self.doc_ids = [int(i) if k else None for i, k in zip(ids, known)]
        self.sizes = np.frombuffer(tail, "<u8", documents, 32 * blocks + 9 * documents).astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.blocks[:, 2])])

    def block(self, number: int) -> DirectCodes:
        at, size = self.blocks[number, :2].tolist()
        return DirectCodes.from_bytes(self.file.read_at(size, at))

    def __getitem__(self, place: int) -> int:
        number = int(np.searchsorted(self.starts, place, "right")) - 1
        return self.block(number)[place - int(self.starts[number])]

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        first = 0
        for number, rows in enumerate(self.blocks[:, 3].tolist()):
            tokens = self.block(number).decode()
            ends = np.cumsum(self.sizes[first:first + rows])
            for row, end in enumerate(ends):
                yield self.doc_ids[first + row], tokens[end - self.sizes[first + row]:end]
            first += rows


_LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
# ASCII marks that never belong to one token with a letter; an apostrophe does
# ("don't"), and < | > delimit the names of special tokens.
_MARKS = np.isin(np.arange(256), list(b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~"))


def _pieces(text: np.ndarray) -> list[bytes]:
    """Split UTF-8 bytes at white space and between ASCII letters and marks,
    with capitals in lower case, so that few different pieces occur.

    Letters before a non-ASCII character are left alone: it may be an accent
    that composes with them.
    """
    letter, mark = _LETTERS[text], _MARKS[text]
    cuts = np.flatnonzero((letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])) + 1
    if b"<|" not in text.tobytes():
        plain = np.append(text[1:] < 128, True)
        text = np.where(plain, LOWER[text], text)
    return np.insert(text, cuts, ord(" ")).tobytes().split()


class _Encoder:
    """Encodes texts word by word, remembering each word's ids.

    For tokenizers that ignore case, drop white space and never join tokens
    over it, nor letters with other marks: the ids of a text are then those of
    its pieces, one after the other.
    """

    def __init__(self, definition: str, end_id: int):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        # Small ASCII letters need no normalising or splitting before the model.
        self.plain = Tokenizer.from_str(definition)
        self.plain.normalizer = self.plain.pre_tokenizer = None
        self.end_id = end_id
        self.reset()

    def reset(self) -> None:
        self.codes = _Codes({b"": 0})
        self.ids = np.array([self.end_id], np.uint32)
        self.first, self.count = np.zeros(1, np.int64), np.ones(1, np.int64)

    def learn(self, words: list[bytes]) -> None:
        simple = [w.isalpha() and w.islower() for w in words]  # of bytes: ASCII only
        found = [None] * len(words)
        for tokenizer, kind in ((self.plain, True), (self.tokenizer, False)):
            own = [i for i, s in enumerate(simple) if s is kind]
            texts = [words[i].decode("utf-8", "replace") for i in own]
            for i, encoded in zip(own, tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
                found[i] = encoded.ids
        count = np.fromiter(map(len, found), np.int64, len(found))
        self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(count) - count])
        self.count = np.concatenate([self.count, count])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, count.sum())])

    def encode(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with the end id, and their numbers."""
        if len(self.codes) > CACHED_WORDS:
            self.reset()
        place, coded = self.codes.__getitem__, []
        for text in texts:
            own = _pieces(text)
            own.append(b"")  # stands for the end id
            coded.append(np.fromiter(map(place, own), np.int64, len(own)))
        if self.codes.new:
            self.learn(self.codes.new)
            self.codes.new = []
        last = np.cumsum([len(own) for own in coded]) - 1
        coded = np.concatenate(coded)
        count = self.count[coded]
        ends = np.cumsum(count)
        tokens = self.ids[np.repeat(self.first[coded] - (ends - count), count) + np.arange(ends[-1])]
        return tokens, np.diff(ends[last], prepend=0)


class _Codes(dict):
    """Numbers words as they are first looked up and lists the new ones."""

    def __init__(self, known: dict[bytes, int]):
        super().__init__(known)
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        self[word] = code = len(self)
        return code


_encoders: dict[tuple[str, int], _Encoder] = {}


def _worker_encoder(name: str, end_id: int, definition: Broadcast) -> _Encoder:
    """The encoder that this Python worker keeps, with its words, from task to
    task.  Tasks must reach ``_encoders`` through this function: a nested
    function takes copies of the globals it names along."""
    if (name, end_id) not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders.clear()
        _encoders[name, end_id] = _Encoder(definition.value, end_id)
    return _encoders[name, end_id]


def write_tokens(documents: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode every text, append ``end_id`` and write token files in ascending
    ``doc_id`` order (null first).  Returns the files: ``path``,
    ``n_documents``, ``n_tokens`` and ``start``, the tokens in all files
    before it.

    A null text is empty.  Repeated rows are written as often as they occur.
    Only files of finished tasks are listed, so a task that is run again
    after its executor was lost leaves no tokens twice.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    folder = fresh_dir(spark, "tokens")
    name = f"{os.path.basename(tokenizer_file)}-{uuid.uuid4().hex}"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(name, end_id, definition)
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex[:8]}.dac"
        writer, documents, tokens = None, 0, 0
        for batch in batches:
            data, bounds = text_bytes(batch.column(1))
            for first, last in row_slices(bounds, BATCH_BYTES):
                texts = [data[a:b] for a, b in zip(bounds[first:last], bounds[first + 1:last + 1])]
                ids, sizes = encoder.encode(texts)
                writer = writer or TokenWriter(path)
                writer.write(batch.column(0)[first:last].to_pylist(), sizes, ids)
                documents, tokens = documents + last - first, tokens + len(ids)
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict(
                {"part": [part], "path": [path], "n_documents": [documents], "n_tokens": [tokens]})

    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    files = stored(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        encode, "part bigint, path string, n_documents bigint, n_tokens bigint"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_documents(files: DataFrame) -> DataFrame:
    """Per document of the token files: ``doc_id``, ``start``, ``n_tokens``
    and ``ids_crc32``, the checksum of its ids as little-endian 32-bit
    integers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, path in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                reader = TokenReader(path)
                sums = [zlib.crc32(tokens.astype("<u4")) for _, tokens in reader.documents()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(reader.doc_ids, pa.int64()),
                     pa.array(start + np.cumsum(reader.sizes) - reader.sizes),
                     pa.array(reader.sizes), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    listed = stored(files.select("start", "path"), "token-file-list")
    return one_file_a_task(listed).mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
