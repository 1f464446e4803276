"""Token files: Arrow files of equal-length sequences and masks for training.

Each file holds record batches with two columns of fixed-size lists, ``ids`` and
``mask``.  A reader maps a file into memory and takes any sequence, or any range
of ids, without copying or decoding.  The documents follow each other in
ascending doc_id order, each closed by an end id; only the last sequence of a
file is padded, where its mask is false.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotecast.llm.pretokens import word_starts
from quotecast.llm.staging import Scratch
from quotecast.session import ship_code_by_value

_PLAIN = re.compile(r" ?\S+")
INDEX = "doc_id long, file string, first long, n_tokens long"


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    is_uri = "://" in path or path.startswith("file:")
    return pafs.FileSystem.from_uri(path if is_uri else f"file://{os.path.abspath(path)}")


class SequenceFile:
    """Writes ids as sequences of equal length to one new file."""

    def __init__(self, folder: str, name: str, length: int, dtype: np.dtype, rows_per_batch: int = 1024):
        self.name = f"{name}-{uuid.uuid4().hex}.arrow"
        self.length, self.dtype, self.block = length, dtype, length * rows_per_batch
        kinds = pa.from_numpy_dtype(dtype), pa.bool_()
        self.schema = pa.schema([(n, pa.list_(k, length)) for n, k in zip(("ids", "mask"), kinds)])
        system, path = _open(folder)
        system.create_dir(path, recursive=True)
        self._sink = system.open_output_stream(f"{path}/{self.name}")
        self._writer = pa.ipc.new_file(self._sink, self.schema)
        self._held: list[np.ndarray] = []
        self._count, self.written = 0, 0

    def add(self, ids: np.ndarray) -> int:
        """Append ids and return the position of the first of them."""
        first = self.written + self._count
        self._held.append(ids)
        self._count += len(ids)
        if self._count >= self.block:
            self._flush(self._count // self.block * self.block)
        return first

    def _flush(self, count: int) -> None:
        ids = np.concatenate([*self._held, np.empty(0, self.dtype)])
        self._held, self._count = [ids[count:]], len(ids) - count
        for start in range(0, count, self.block):
            some = ids[start : min(start + self.block, count)]
            padding = -len(some) % self.length
            columns = np.pad(some, (0, padding)), np.arange(len(some) + padding) < len(some)
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(c), self.length) for c in columns]
            self._writer.write_batch(pa.record_batch(lists, schema=self.schema))
        self.written += count

    def close(self) -> None:
        if self._count:
            self._flush(self._count)
        self._writer.close()
        self._sink.close()


def read_ids(path: str) -> list[np.ndarray]:
    """All ids of a file, padding included, as one array per record batch.

    Local files are mapped into memory, so only what is used is read.
    """
    system, inner = _open(path)
    source = pa.memory_map(inner) if isinstance(system, pafs.LocalFileSystem) else system.open_input_file(inner)
    reader = pa.ipc.open_file(source)
    return [reader.get_batch(k)["ids"].values.to_numpy() for k in range(reader.num_record_batches)]


def take_ids(batches: list[np.ndarray], first: int, count: int) -> np.ndarray:
    """``count`` ids from position ``first`` on; a view where they lie in one batch."""
    size = len(batches[0])  # all batches but the last are equally long
    parts = [
        batches[k][max(0, first - k * size) : first + count - k * size]
        for k in range(first // size, (first + count - 1) // size + 1)
    ]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


class WordEncoder:
    """Encodes many texts at once by their words, each word once as long as it is remembered.

    Words and their ids are Arrow arrays, so that no Python object is made for every
    word of a text.  The memory starts anew beyond ``most`` words, which bounds it.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype, most: int = 2_000_000):
        self._tokenizer, self._dtype, self._most = tokenizer, dtype, most
        self._line_end = self._encode_one("\n")
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.from_numpy_dtype(self._dtype)))

    def _encode_one(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self._dtype)

    def _learn(self, words: pa.BinaryArray) -> None:
        """Remember the ids of new words (with their leading space).

        Plain words are encoded together, one on each line, which costs far less than
        one by one: a line end between two words is always a token of its own.
        """
        texts = [word.decode("utf-8", "replace") for word in words.to_pylist()]
        is_plain = np.array([len(self._line_end) == 1 and _PLAIN.fullmatch(text) is not None for text in texts], bool)
        plain = [text for text, found in zip(texts, is_plain) if found]
        lines = [self._encode_one("\n".join(plain[k : k + 1000]) + "\n") for k in range(0, len(plain), 1000)]
        ids = np.concatenate([*lines, np.empty(0, self._dtype)])
        ends = np.flatnonzero(ids == self._line_end[0])[: len(plain)]
        others = [self._encode_one(text) for text, found in zip(texts, is_plain) if not found]
        counts = [0, *(np.diff(ends, prepend=-1) - 1), *map(len, others)]
        values = np.concatenate([np.delete(ids, ends), *others])
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(counts, dtype=np.int32)), pa.array(values))
        self._words = pa.concat_arrays([self._words, words.filter(pa.array(is_plain)), words.filter(pa.array(~is_plain))])
        self._ids = pa.concat_arrays([self._ids, lists])

    def _ids_of(self, words: pa.BinaryArray) -> pa.ListArray:
        unseen = words.filter(pc.is_null(pc.index_in(words, value_set=self._words)))
        if len(self._words) + len(unseen) > self._most:
            self._forget()
            unseen = words
        if len(unseen):
            self._learn(unseen)
        return self._ids.take(pc.index_in(words, value_set=self._words))

    def encode(self, texts: pa.BinaryArray) -> list[np.ndarray]:
        """The ids of each text; null texts have none, and bytes that are not UTF-8 count as U+FFFD."""
        texts = pa.concat_arrays([pc.fill_null(texts, b"")])
        starts = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][: len(texts) + 1]
        content = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[starts[0] : starts[-1]]
        starts = starts - starts[0]
        is_cut = np.zeros(len(content) + 1, bool)
        is_cut[starts] = is_cut[word_starts(content)] = True
        cuts = np.flatnonzero(is_cut)
        buffers = [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(content)]
        words = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, buffers).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        values, ends = ids.values.to_numpy(), ids.offsets.to_numpy()[np.searchsorted(cuts, starts)]
        return [values[a:b] for a, b in zip(ends[:-1], ends[1:])]


def _slices(batch: pa.RecordBatch, most_bytes: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``most_bytes`` of text each."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
    number = np.cumsum(sizes, dtype=np.int64) // most_bytes
    bounds = [0, *(np.flatnonzero(np.diff(number)) + 1), len(batch)]
    for start, end in zip(bounds, bounds[1:]):
        yield batch.slice(start, end - start)


def _write_batches(
    batches: Iterator[pa.RecordBatch], folder: str, tokenizer_path: str, end_id: int, length: int, ids_per_file: int
) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
    tokenizer = Tokenizer.from_file(tokenizer_path)
    dtype = np.dtype(np.uint16 if tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
    end = np.array([end_id], dtype)
    words = WordEncoder(tokenizer, dtype)
    file, number = None, 0
    for some in (rows for batch in batches if len(batch) for rows in _slices(batch)):
        rows = []
        for ids, part in zip(words.encode(some["text"].cast(pa.binary())), some["part"]):
            if file and file.written >= ids_per_file:
                file.close()
                file, number = None, number + 1
            # Names sort in the order of the documents.
            file = file or SequenceFile(folder, f"tokens-{part.as_py():08}-{number:06}", length, dtype)
            rows.append((file.name, file.add(np.concatenate([ids, end])), len(ids) + 1))
        names, first, counts = zip(*rows)
        arrays = [some["doc_id"], pa.array(names), pa.array(first, pa.int64()), pa.array(counts, pa.int64())]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "file", "first", "n_tokens"])
    if file:
        file.close()


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    ids_per_file: int = 1 << 28,
    bytes_per_part: int = 1 << 26,
) -> DataFrame:
    """Write the ids of every whole text to files in ``folder`` and return their index.

    The index has a row per document: (doc_id, file, first, n_tokens), with
    the position of its first id in the file and the number of its ids, the end
    id included.  Null and empty texts have only the end id; documents without a
    doc_id come first and rows that repeat one stay together.  A task encodes
    about ``bytes_per_part`` of text.  A task that is
    repeated writes new files, and the index names only those of the task that
    succeeded.
    """
    ship_code_by_value()
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    # Texts move once, before they are encoded: ids take more room than texts.
    # Large parts give few files and repeat most of their words.
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    placed = texts.repartitionByRange(size // bytes_per_part + 1, "doc_id").sortWithinPartitions("doc_id")
    placed = placed.select("doc_id", F.spark_partition_id().cast("long").alias("part"), "text")
    write = partial(
        _write_batches,
        folder=folder,
        tokenizer_path=tokenizer_path,
        end_id=end_id,
        length=sequence_length,
        ids_per_file=ids_per_file,
    )
    return Scratch(docs.sparkSession, "token-index").write(placed.mapInArrow(write, INDEX), "index")


def _read_file(rows: pa.Table, folder: str) -> pa.Table:
    """Checksums of the documents of one file."""
    batches = read_ids(f"{folder}/{rows['file'][0].as_py()}")
    spans = zip(rows["first"].to_pylist(), rows["n_tokens"].to_pylist())
    sums = [zlib.crc32(take_ids(batches, first, count).astype("<u4", copy=False)) for first, count in spans]
    return rows.select(["doc_id", "start", "n_tokens"]).append_column("ids_crc32", pa.array(sums, pa.int64()))


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """Read the files back: (doc_id, start, n_tokens, ids_crc32), one row per document.

    ``start`` counts the ids of all documents before it, and ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """
    ship_code_by_value()
    # One row per file: few enough for a single task.
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("ids"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("offset"))
    rows = index.join(F.broadcast(offsets), "file").withColumn("start", F.col("offset") + F.col("first"))

    def read(group: pa.Table) -> pa.Table:
        return _read_file(group, folder)

    return rows.groupBy("file").applyInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
