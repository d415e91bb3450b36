"""Token-id files: concatenated ids with Elias-Fano coded document boundaries.

A shard file holds the ids of consecutive documents back to back and two
monotone sequences, the documents' boundaries and their keys, each in
Elias-Fano form: about ``2 + log2(universe / n)`` bits an entry instead of 64.
A small directory of ones per block makes ``select`` fast, so any document's
ids can be read with one seek.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicalake.llm.token_counts import load_tokenizer
from indicalake.session import materialize

MAGIC = b"EFID0001"
BLOCK_BYTES = 64


class EliasFano:
    """A non-decreasing sequence of non-negative integers in near-minimal space.

    The low bits of every value are packed; the high bits are a unary bit
    vector in which entry ``i`` is the ``i``-th one, at ``high + i``.
    """

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray, ones: np.ndarray):
        self.n, self.low_bits, self.low, self.high, self.ones = n, low_bits, low, high, ones

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        top = int(values[-1]) if n else 0
        low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        at = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(-(-(int(at[-1]) + 1 if n else 0) // (8 * BLOCK_BYTES)) * 8 * BLOCK_BYTES, np.uint8)
        bits[at] = 1
        high = np.packbits(bits, bitorder="little")
        return cls(n, low_bits, low, high, cls._directory(high))

    @staticmethod
    def _directory(high: np.ndarray) -> np.ndarray:
        """Ones before each block, as 32-bit integers."""
        per_block = np.bitwise_count(high.reshape(-1, BLOCK_BYTES)).sum(axis=1, dtype=np.uint32)
        return np.concatenate([[0], np.cumsum(per_block)]).astype(np.uint32)

    def select(self, index: np.ndarray) -> np.ndarray:
        """The values at the given positions."""
        index = np.asarray(index, np.int64)
        block = np.searchsorted(self.ones, index, side="right") - 1
        bits = np.unpackbits(self.high.reshape(-1, BLOCK_BYTES)[block], axis=1, bitorder="little")
        rank = index - self.ones[block].astype(np.int64) + 1
        at = (np.cumsum(bits, axis=1, dtype=np.int32) < rank[:, None]).sum(axis=1)
        high = (block * 8 * BLOCK_BYTES + at - index).astype(np.uint64)
        place = index[:, None] * self.low_bits + np.arange(self.low_bits)
        low = (self.low[place >> 3] >> (place & 7).astype(np.uint8)) & 1
        weights = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        return (high << np.uint64(self.low_bits)) + (low.astype(np.uint64) * weights).sum(axis=1, dtype=np.uint64)

    def dump(self) -> bytes:
        return (struct.pack("<QIQQ", self.n, self.low_bits, len(self.low), len(self.high))
                + self.low.tobytes() + self.high.tobytes() + self.ones.astype("<u4").tobytes())

    @classmethod
    def load(cls, data: bytes) -> EliasFano:
        n, low_bits, n_low, n_high = struct.unpack_from("<QIQQ", data)
        at = struct.calcsize("<QIQQ")
        return cls(n, low_bits, np.frombuffer(data, np.uint8, n_low, at),
                   np.frombuffer(data, np.uint8, n_high, at + n_low),
                   np.frombuffer(data, "<u4", n_high // BLOCK_BYTES + 1, at + n_low + n_high))


class ShardWriter:
    """Streams documents into one shard file; the index follows the ids."""

    def __init__(self, stream, id_type: str):
        self.stream, self.id_type = stream, id_type
        self.ends, self.keys, self.null_keys, self.total = [0], [], 0, 0
        stream.write(MAGIC)

    def add(self, key: int | None, ids: bytes) -> None:
        self.stream.write(ids)
        self.total += len(ids) // np.dtype(self.id_type).itemsize
        self.ends.append(self.total)
        if key is None:
            self.null_keys += 1  # null keys sort first
        else:
            self.keys.append(key)

    def close(self) -> None:
        first = self.keys[0] if self.keys else 0
        bounds = EliasFano.encode(np.array(self.ends, np.uint64)).dump()
        keys = EliasFano.encode(np.array([k - first for k in self.keys], np.uint64)).dump()
        head = json.dumps({"id_type": self.id_type, "first_key": first, "null_keys": self.null_keys,
                           "n_docs": len(self.ends) - 1, "bounds": len(bounds), "keys": len(keys)}).encode()
        self.stream.write(bounds + keys + head + struct.pack("<Q", len(head)))
        self.stream.close()


class ShardReader:
    """Random access to the documents of one shard file."""

    def __init__(self, stream):
        self.stream = stream
        size = stream.size()
        head_size, = struct.unpack("<Q", self._read(size - 8, 8))
        self.head = json.loads(self._read(size - 8 - head_size, head_size))
        at = size - 8 - head_size - self.head["keys"]
        self.key_sequence = EliasFano.load(self._read(at, self.head["keys"]))
        self.bounds = EliasFano.load(self._read(at - self.head["bounds"], self.head["bounds"]))

    def _read(self, at: int, size: int) -> bytes:
        self.stream.seek(at)
        return self.stream.read(size)

    def __len__(self) -> int:
        return self.head["n_docs"]

    def starts(self, first: int, last: int) -> np.ndarray:
        """Boundaries of the documents ``first`` to ``last`` (exclusive), end included."""
        return self.bounds.select(np.arange(first, last + 1)).astype(np.int64)

    def keys(self, first: int, last: int) -> list[int | None]:
        nulls = self.head["null_keys"]
        found = self.key_sequence.select(np.arange(max(first - nulls, 0), max(last - nulls, 0)))
        return [None] * max(0, min(last, nulls) - first) + [int(k) + self.head["first_key"] for k in found]

    def ids(self, start: int, end: int) -> np.ndarray:
        width = np.dtype(self.head["id_type"]).itemsize
        return np.frombuffer(self._read(len(MAGIC) + start * width, (end - start) * width), self.head["id_type"])


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path of a URI or an absolute path."""
    return fs.FileSystem.from_uri(path)


class WordEncoder:
    """Encodes texts word by word with a bounded memory of words.

    For tokenizers that drop white space, a text's ids are the ids of its
    words between ASCII white space, one after the other.
    """

    LIMIT = 1_000_000  # words, of about 200 bytes each
    MARK = b"\x1f"

    def __init__(self, tokenizer, id_type: str):
        self.tokenizer, self.id_type, self.known = tokenizer, id_type, {}
        self.mark = self._ids([self.MARK.decode()])[0]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: list[bytes]) -> None:
        """Remember the ids of words.  They are encoded as one text with a mark between
        any two, which takes less time than one by one."""
        joined = [w for w in words if self.MARK not in w] if len(self.mark) == 1 else []
        single = list(set(words).difference(joined))
        self.known.update((w, np.array(ids, self.id_type).tobytes()) for w, ids in zip(single, self._ids([w.decode() for w in single])))
        if joined:
            ids = np.array(self._ids([(b" " + self.MARK + b" ").join(joined).decode()])[0], self.id_type)
            marks, data, width = np.flatnonzero(ids == self.mark[0]), ids.tobytes(), ids.itemsize
            starts, ends = [0, *((marks + 1) * width).tolist()], [*(marks * width).tolist(), len(data)]
            self.known.update((w, data[a:b]) for w, a, b in zip(joined, starts, ends, strict=True))

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        split = [(t or "").encode().split() for t in texts]
        if len(self.known) > self.LIMIT:  # frequent words were met first
            self.known = dict(islice(self.known.items(), self.LIMIT // 2))
        missing = list(set().union(*split).difference(self.known))
        for at in range(0, len(missing), 200):  # the tokenizer slows down on longer texts
            self.learn(missing[at:at + 200])
        for words in split:
            yield b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def word_encoder(tokenizer_path: str, id_type: str) -> WordEncoder:
    """The encoder of a worker process, which remembers words from one task to the next."""
    return WordEncoder(load_tokenizer(tokenizer_path), id_type)


def write_id_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                   text_col: str = "text", partitions: int | None = None) -> DataFrame:
    """Tokenize ``docs`` into shard files under ``folder``, in ascending key order.

    Returns the manifest: ``shard, path, n_docs, n_ids, first_id``, the last
    being the number of ids in all earlier shards.  ``id_col`` holds integers.
    Null keys come first, repeated keys stay next to each other, and a null text
    counts as empty, leaving only the end id.  An empty table gives no shards.
    A task that runs again writes the same file, put in place by a rename.
    """
    spark = docs.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = (docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).alias("text"))
            .repartitionByRange(partitions, "key").sortWithinPartitions("key", "text")
            .select(F.spark_partition_id().alias("shard"), "key", "text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        id_type = "<u2" if max(tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        encoder, end = word_encoder(tokenizer_path, id_type), np.array([end_id], id_type).tobytes()
        writer = None
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                if writer is None:
                    shard = part.column(0)[0].as_py()
                    store, root = open_store(folder)
                    store.create_dir(root)
                    final = f"{root}/shard-{shard:06d}.ids"
                    attempt = f"{final}.{np.random.default_rng().integers(1 << 62):x}"
                    writer = ShardWriter(store.open_output_stream(attempt), id_type)
                for key, ids in zip(part.column(1).to_pylist(), encoder.encode(part.column(2).to_pylist())):
                    writer.add(key, ids + end)
        if writer is not None:
            writer.close()
            store.move(attempt, final)
            yield pa.RecordBatch.from_pylist([{"shard": shard, "name": final.rsplit("/", 1)[1],
                                               "n_docs": len(writer.ends) - 1, "n_ids": writer.total}])

    manifest = materialize(rows.mapInArrow(write, "shard long, name string, n_docs long, n_ids long"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one short row a shard
    return manifest.select("shard", F.concat(F.lit(folder + "/"), "name").alias("path"), "n_docs", "n_ids",
                           F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first_id"))


def map_documents(manifest: DataFrame, function: Callable[[np.ndarray], object], result_type: str,
                  docs_per_read: int = 512) -> DataFrame:
    """``doc_id, start, n_ids, result`` of every document in the shard files.

    ``function`` gets a document's ids; ``start`` counts the ids of all documents
    before it.  Files are read in runs of ``docs_per_read`` documents.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                store, path = open_store(shard["path"])
                with store.open_input_file(path) as stream:
                    reader = ShardReader(stream)
                    for first in range(0, len(reader), docs_per_read):
                        last = min(first + docs_per_read, len(reader))
                        bounds = reader.starts(first, last)
                        ids = reader.ids(int(bounds[0]), int(bounds[-1]))
                        inner = (bounds - bounds[0]).tolist()
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(reader.keys(first, last), pa.int64()),
                             pa.array(bounds[:-1] + shard["first_id"]), pa.array(np.diff(bounds)),
                             pa.array([function(ids[a:b]) for a, b in zip(inner, inner[1:])])],
                            ["doc_id", "start", "n_ids", "result"])

    shards = manifest.select("path", "first_id").repartition(
        int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")
    return shards.mapInArrow(read, f"doc_id long, start long, n_ids long, result {result_type}")
