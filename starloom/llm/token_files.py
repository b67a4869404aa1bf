"""Token ids in binary files that give short documents back without reading long ones.

A file holds the id arrays of consecutive documents, each compressed on its own
with a zstandard dictionary that all files share, then an index, then a footer:

    frames   one zstandard frame per document, ids as little-endian integers
    index    per document: id (int64), frame end (uint64), number of ids (uint64)
    footer   dictionary hash (32 bytes), documents (uint64), width of an id (uint64), "TOKENID1"

A file without a trained dictionary has a hash of zeros.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.config import new_run_dir
from starloom.llm.stored import documents, store
from starloom.llm.tokens import default_vocabulary, encoder, load_vocabulary

MAGIC, FOOTER = b"TOKENID1", 56
#: Documents that the dictionary is trained on, chosen by a hash of their id, and its size in bytes.
TRAINING_DOCUMENTS, DICTIONARY_BYTES = 1000, 1 << 16


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def train_dictionary(arrays: list[bytes]) -> bytes:
    """A shared dictionary, or none where there is too little to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except zstandard.ZstdError:
        return b""


def _frames(dictionary: bytes) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=3, dict_data=shared), zstandard.ZstdDecompressor(dict_data=shared)


class TokenFile:
    """Random access to one file; ``dictionary`` must be the one it was written with."""

    def __init__(self, path: str, dictionary: bytes):
        system, name = _open(path)
        self.file = system.open_input_file(name)
        size = self.file.size()
        footer = self.file.read_at(FOOTER, size - FOOTER)
        if footer[48:] != MAGIC:
            raise ValueError(f"{path} is not a token file")
        if footer[:32] != _hash(dictionary):
            raise ValueError(f"{path} was written with another dictionary")
        documents, width = np.frombuffer(footer[32:48], "<u8").astype(int)
        index = self.file.read_at(24 * documents, size - FOOTER - 24 * documents)
        self.doc_ids = np.frombuffer(index, "<i8", documents)
        self.ends = np.frombuffer(index, "<u8", documents, 8 * documents).astype(np.int64)
        self.counts = np.frombuffer(index, "<u8", documents, 16 * documents).astype(np.int64)
        self.kind, self.reader = f"<u{width}", _frames(dictionary)[1]

    def __len__(self) -> int:
        return len(self.doc_ids)

    def ids(self, k: int) -> np.ndarray:
        """Ids of the k-th document; reads only its own frame."""
        start = int(self.ends[k - 1]) if k else 0
        frame = self.file.read_at(int(self.ends[k]) - start, start)
        return np.frombuffer(self.reader.decompress(frame), self.kind).astype("<u4")


def _hash(dictionary: bytes) -> bytes:
    return hashlib.sha256(dictionary).digest() if dictionary else bytes(32)


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int = 1) -> tuple[DataFrame, bytes]:
    """Encode all documents and write them in ascending ``doc_id`` order.

    ``end_id`` follows each document's ids; a null text has no other id, and a
    document without an id is stored first, under the smallest integer.
    Returns one row per file (``part, path, documents, tokens``) and the shared
    dictionary.  Each attempt of a task writes a file of its own and only those
    of finished tasks are listed, so lost executors leave no half files in use.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "token-files")
    docs = docs.select(F.coalesce(F.col("doc_id"), F.lit(-(1 << 63))).cast("long").alias("doc_id"), "text")
    width = 2 if encoder(vocabulary).tokenizer.get_vocab_size() <= 1 << 16 > end_id else 4

    def arrays(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for ids in encoder(vocabulary).encode(batch.column("text")):
            yield np.append(ids, np.uint32(end_id)).astype(f"<u{width}")

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([a.tobytes() for a in arrays(batch)], pa.binary())], names=["ids"])

    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    sample = docs.join(F.broadcast(chosen), "doc_id").mapInArrow(serialise, "ids binary")
    dictionary = train_dictionary(sorted(bytes(r.ids) for r in sample.collect()))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        path = f"{folder}/{part:06d}-{uuid.uuid4().hex}.ids"
        system, name = _open(path)
        system.create_dir(name.rsplit("/", 1)[0], recursive=True)
        writer, doc_ids, ends, counts = _frames(dictionary)[0], [], [0], []
        with system.open_output_stream(name) as out:
            for batch in batches:
                doc_ids += batch.column("doc_id").to_pylist()
                for ids in arrays(batch):
                    ends.append(ends[-1] + out.write(writer.compress(ids.tobytes())))
                    counts.append(len(ids))
            out.write(np.array(doc_ids, "<i8").tobytes() + np.array(ends[1:], "<u8").tobytes() + np.array(counts, "<u8").tobytes())
            out.write(_hash(dictionary) + np.array([len(doc_ids), width], "<u8").tobytes() + MAGIC)
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "documents": [len(doc_ids)], "tokens": [sum(counts)]})

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return store(ordered.mapInArrow(write, "part long, path string, documents long, tokens long"), "token-file-list"), dictionary


def read_token_files(files: DataFrame, dictionary: bytes) -> DataFrame:
    """One row per stored document, read from the files.

    Returns ``doc_id, start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32``, the checksum of its ids as 32-bit integers.
    """
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    listed = files.select("path", F.coalesce(before, F.lit(0)).alias("start"))  # one row per file

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                file = TokenFile(path, dictionary)
                checks = [zlib.crc32(file.ids(k).tobytes()) for k in range(len(file))]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(file.doc_ids, mask=file.doc_ids == np.iinfo(np.int64).min),
                        pa.array(start + np.cumsum(file.counts) - file.counts), pa.array(file.counts), pa.array(checks, pa.int64()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    spread = listed.repartition(max(1, files.count()), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Write the ids of a landing folder's documents to token files and read them back."""
    return read_token_files(*write_token_files(documents(spark, folder), load_vocabulary(vocabulary_path or default_vocabulary())))
