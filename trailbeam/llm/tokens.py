"""Write documents as one long array of token ids with Elias-Fano encoded boundaries, and read them back.

The array is cut into blocks. A block holds the ids of consecutive documents and, for each, where it ends. Those ends
rise, so their low bits are stored as they are and their high bits in unary: about two bits and the low bits for each
document instead of a 64-bit offset, and any single end is found by selecting one bit. Blocks are rows of a Parquet
table, so Spark's commit protocol covers them and any storage that Spark reads will do.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailbeam.llm.tables import stored

BLOCK_IDS = 1 << 20
SELECT_EVERY = 256
KNOWN_WORDS = 1_000_000  # words whose ids a worker remembers; more are encoded again
MARK = "\x01"  # stands between words that are encoded together
CLOSING = b".,;:!?|#$%&*"
HEADER = struct.Struct("<QQBQ")  # documents, ids, low bits, bytes of high bits


def encode_ends(ends: np.ndarray) -> bytes:
    """Elias-Fano code of a rising sequence, with the place of every 256th high bit for quick selection."""
    n, last = len(ends), int(ends[-1]) if len(ends) else 0
    low_bits = max(0, (last // max(n, 1)).bit_length() - 1)
    ends = ends.astype(np.int64)
    low = (ends[:, None] >> np.arange(low_bits) & 1).astype(np.uint8).ravel()
    places = (ends >> low_bits) + np.arange(n)
    high = np.zeros(n + (last >> low_bits) + 1, np.uint8)
    high[places] = 1
    high, low = np.packbits(high, bitorder="little"), np.packbits(low, bitorder="little")
    samples = places[::SELECT_EVERY].astype("<u4")
    return HEADER.pack(n, last, low_bits, len(high)) + samples.tobytes() + high.tobytes() + low.tobytes()


def _layout(code: bytes) -> tuple[int, int, np.ndarray, np.ndarray, np.ndarray]:
    n, _, low_bits, size = HEADER.unpack_from(code)
    samples = np.frombuffer(code, "<u4", -(-n // SELECT_EVERY), HEADER.size)
    high = np.frombuffer(code, np.uint8, size, HEADER.size + samples.nbytes)
    low = np.frombuffer(code, np.uint8, -1, HEADER.size + samples.nbytes + size)
    return n, low_bits, samples, high, low


def decode_ends(code: bytes) -> np.ndarray:
    """The whole sequence."""
    n, low_bits, _, high, low = _layout(code)
    tops = np.flatnonzero(np.unpackbits(high, bitorder="little"))[:n] - np.arange(n)
    bits = np.unpackbits(low, count=n * low_bits, bitorder="little").reshape(n, low_bits).astype(np.int64)
    return tops << low_bits | bits @ (1 << np.arange(low_bits, dtype=np.int64))


def end_of(code: bytes, index: int) -> int:
    """One element, by selecting its high bit from the nearest sample on."""
    _, low_bits, samples, high, low = _layout(code)
    place = int(samples[index // SELECT_EVERY])
    left, byte = index % SELECT_EVERY, place // 8
    bits = np.unpackbits(high[byte : byte + 1], bitorder="little")
    bits[: place % 8] = 0
    while left >= (here := int(bits.sum())):
        left, byte = left - here, byte + 1
        bits = np.unpackbits(high[byte : byte + 1], bitorder="little")
    top = byte * 8 + int(np.flatnonzero(bits)[left]) - index
    first = index * low_bits
    own = np.unpackbits(low[first // 8 : (first + low_bits + 7) // 8], bitorder="little")[first % 8 :][:low_bits]
    return top << low_bits | int(own.astype(np.int64) @ (1 << np.arange(low_bits, dtype=np.int64)))


class WordEncoder:
    """Encode texts with a tokenizer that drops white space, looking up words that were seen before.

    The tokenizer's pieces never cross white space and it ignores case, so a text's ids are those of its words in a
    row. Texts that may hold a special token's name are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.width = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.mark = self._ids(MARK)
        self.known: dict[bytes, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.width)

    def _learn(self, words: list[bytes]) -> None:
        """Encode words together, split at the marks between them."""
        for start in range(0, len(words), 4096):
            batch = words[start : start + 4096]
            ids = self._ids(f" {MARK} ".join(word.decode() for word in batch))
            cuts = np.flatnonzero(ids == self.mark[0])
            raw, size = ids.tobytes(), self.width.itemsize
            starts, ends = chain((0,), (cuts + 1).tolist()), chain(cuts.tolist(), (len(ids),))
            for word, first, end in zip(batch, starts, ends, strict=True):
                self.known[word] = raw[first * size : end * size]

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian integers of the encoder's width."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        words = [None if "<|" in text or MARK in text else text.encode().lower().split() for text in texts]
        unknown = set().union(*filter(None, words)).difference(self.known)
        # Punctuation after an ASCII letter or digit is a piece of its own, so "word," needs no encoding if "word" is
        # known. After other letters it may not be: some end in a combining mark once normalised, which it joins.
        closed = {}
        for word in unknown:
            stem = word.rstrip(CLOSING)
            if stem != word and stem[-1:].isalnum():
                closed[word] = stem
        fresh = {*closed.values(), *(word[len(stem) :] for word, stem in closed.items()), *(unknown - closed.keys())}
        self._learn(sorted(fresh - self.known.keys()))
        for word, stem in closed.items():
            self.known[word] = self.known[stem] + self.known[word[len(stem) :]]
        return [
            self._ids(text).tobytes() if found is None else b"".join(map(self.known.__getitem__, found))
            for text, found in zip(texts, words, strict=True)
        ]


@cache
def encoder(path: str) -> WordEncoder:
    """One encoder for each worker process, which keeps its known words between tasks."""
    return WordEncoder(path)


BLOCK_SCHEMA = "part int, block int, n_ids long, width int, doc_ids binary, ends binary, ids binary"


def write_tokens(documents: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode ``doc_id, text`` in ascending ``doc_id`` order into a new folder, each text followed by ``end_id``.

    Null texts count as empty and give the end id alone; null ids come first and read back as the smallest integer.
    Rows with equal ids lie side by side, ordered by text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts, part, block = encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], encode_texts.width).tobytes()
        doc_ids: list[int] = []
        ids: list[bytes] = []
        size = 0

        def flush() -> pa.RecordBatch:
            width = encode_texts.width.itemsize
            ends = np.cumsum([len(x) // width for x in ids])
            row = [part, block, size // width, width, np.array(doc_ids, "<i8").tobytes(), encode_ends(ends), b"".join(ids)]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
            arrays = [pa.array([value], kind) for value, kind in zip(row, kinds, strict=True)]
            return pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in BLOCK_SCHEMA.split(", ")])

        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = batch.slice(start, 1000)
                for doc_id, found in zip(rows["doc_id"].to_pylist(), encode_texts(rows["text"].to_pylist()), strict=True):
                    doc_ids.append(doc_id)
                    ids.append(found + end)
                    size += len(ids[-1])
                    if size >= BLOCK_IDS * encode_texts.width.itemsize:
                        yield flush()
                        doc_ids, ids, size, block = [], [], 0, block + 1
        if doc_ids:
            yield flush()

    spark = documents.sparkSession
    rows = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    )
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, BLOCK_SCHEMA).write.parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The blocks with ``start``, the number of ids before each in the whole array.

    The starts are stored before they are joined: their table is small, and the planner can see that it is.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(folder)
    before = lambda *order: Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        F.col("part").alias("of"), F.coalesce(F.sum("n").over(before("part")), F.lit(0)).alias("part_start")
    )
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        blocks.select("part", "block", "n_ids")
        .withColumn("block_start", F.coalesce(F.sum("n_ids").over(within), F.lit(0)))
        .join(parts, F.col("part") == F.col("of"))
        .select("part", "block", (F.col("part_start") + F.col("block_start")).alias("start"))
    )
    return blocks.join(stored(starts, "block-starts"), ["part", "block"])


def token_spans(blocks: DataFrame) -> DataFrame:
    """Per document, from its stored ids: ``doc_id, start, n_tokens, ids_crc32`` (of the ids as 32-bit integers)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                width, start = batch["width"][row].as_py(), batch["start"][row].as_py()
                ids = np.frombuffer(batch["ids"][row].as_buffer(), f"<u{width}").astype("<u4")
                ends = decode_ends(batch["ends"][row].as_py())
                starts = np.append(0, ends[:-1])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                doc_ids = np.frombuffer(batch["doc_ids"][row].as_buffer(), "<i8")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids), pa.array(start + starts), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    wanted = blocks.select("start", "width", "doc_ids", "ends", "ids")
    return wanted.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")
