"""Token ids of documents in length-delimited binary record files with an offset index.

A record is one document:

    length       8 bytes, little-endian, of the data
    check        4 bytes, masked CRC-32 of those 8 bytes
    data         token ids, little-endian unsigned integers of ``id_bytes`` bytes
    check        4 bytes, masked CRC-32 of the data

A mask (rotation by 15 bits plus a constant) keeps checksums of data that holds
checksums apart. The index is a Parquet table with one row per record (file,
offset, length, doc_id, n_tokens), so that records can be read in any order.
"""

from __future__ import annotations

import os
import struct
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pallium.llm.tables import crc32, written

MASK = 0xA282EAD8
HEAD, CHECK = struct.Struct("<Q"), struct.Struct("<I")
INDEX = "file string, offset long, length long, doc_id {id_type}, n_tokens long"
#: Words whose ids a worker remembers; the memory is emptied when it is full.
REMEMBERED = 1_000_000


def masked_check(data: bytes) -> bytes:
    c = crc32(data)
    return CHECK.pack(((c >> 15 | c << 17) + MASK) & 0xFFFFFFFF)


def frame(data: bytes) -> bytes:
    head = HEAD.pack(len(data))
    return b"".join((head, masked_check(head), data, masked_check(data)))


def unframe(record: bytes) -> bytes:
    """The data of one whole record; ValueError if a length or checksum is wrong."""
    head, data = record[:8], record[12:-4]
    if record[8:12] != masked_check(head) or HEAD.unpack(head)[0] != len(data):
        raise ValueError("damaged record length")
    if record[-4:] != masked_check(data):
        raise ValueError("damaged record data")
    return data


#: Byte-level vocabularies write a byte without a visible character as the next one from U+0100 on.
BYTE_LETTERS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}


class Encoder(dict):
    """Whole texts to token ids for tokenizers that lower-case and drop the blanks between words.

    Tokens of such a tokenizer never reach over a blank, so a text's ids are those
    of its words in order. The dictionary holds the ids of the words met so far, as
    they were written, and is emptied when it is full. A new word of letters goes
    straight to the tokenizer's merges, in lower case; any other is encoded as a text
    of its own. The tokenizer composes letters and marks before it lower-cases, and
    some capitals compose otherwise than their small letters, so only words that are
    composed already may be lower-cased here.
    """

    def __init__(self, definition: str, id_bytes: int, end_id: int):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.merges = self.tokenizer.model
        self.dtype = np.dtype(f"<u{id_bytes}")
        self.end = self._packed([end_id])

    def _packed(self, ids: list[int]) -> bytes:
        return array(self.dtype.char, ids).tobytes()

    def _ids(self, text: bytes) -> bytes:
        # The fast call leaves out the offsets of tokens in the text.
        return self._packed(self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids)

    def encode(self, text: bytes) -> bytes:
        if b"<|" in text:  # may hold the name of a special token, which has to keep its case
            return self._ids(text) + self.end
        return b"".join(map(self.__getitem__, text.split())) + self.end

    def __missing__(self, word: bytes) -> bytes:
        small = word.lower()  # A-Z alone
        if small != word and word.isascii():
            ids = self[small]
        elif word.isalpha():  # ASCII letters alone
            ids = self._packed([t.id for t in self.merges.tokenize(word.decode())])
        elif word[-1:] in b".," and word[-2:-1].isalnum():  # a token apart
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            letters = small.decode()
            if letters.isalpha() and letters.islower() and is_normalized("NFC", word.decode()):
                tokens = self.merges.tokenize(small.decode("latin-1").translate(BYTE_LETTERS))
                ids = self._packed([t.id for t in tokens])
            else:
                ids = self._ids(word)
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids
        return ids


@lru_cache(maxsize=1)
def _encoder(definition: str, id_bytes: int, end_id: int) -> Encoder:
    """One per worker process, so that later tasks know the words of earlier ones."""
    return Encoder(definition, id_bytes, end_id)


def write_token_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                        doc_id: str = "doc_id", text: str = "text", id_bytes: int = 2) -> DataFrame:
    """Encode ``docs`` into record files under ``folder`` in ascending id order; returns the index.

    ``folder`` is a path or URL that all executors and the driver share. Each task
    writes one file under a name of its own, and the index names the files of the
    tasks that ended well, so a task that runs again leaves no double records. A
    null text is an empty one: its record holds the end id alone. Rows with equal
    ids follow each other. ``tokenizer_file`` is read once, here.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:")
                                             else f"file://{os.path.abspath(folder)}")
        path, offset, out = f"{root}/records-{uuid.uuid4().hex}.bin", 0, None
        encoder = _encoder(definition.value, id_bytes, end_id)
        try:
            for batch in batches:
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(path)
                offsets, lengths, counts = [], [], []
                for body in batch.column(1).to_pylist():
                    ids = encoder.encode(body or b"")
                    record = frame(ids)
                    out.write(record)
                    offsets.append(offset)
                    lengths.append(len(record))
                    counts.append(len(ids) // id_bytes)
                    offset += len(record)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path.rpartition("/")[2]] * len(offsets), pa.string()), pa.array(offsets, pa.int64()),
                     pa.array(lengths, pa.int64()), batch.column(0), pa.array(counts, pa.int64())],
                    ["file", "offset", "length", "doc_id", "n_tokens"])
        finally:
            if out is not None:
                out.close()

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return written(ordered.mapInArrow(write, INDEX.format(id_type=id_type)), "record-index")


def read_token_records(index: DataFrame, folder: str, id_bytes: int = 2) -> DataFrame:
    """Per row of ``index``: doc_id, file, offset, n_tokens and ids (array), each record checked."""
    id_type = index.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, records in opened(batches, folder):
            ids = [np.frombuffer(unframe(r), f"<u{id_bytes}").astype(np.int32) for r in records]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(ids, pa.list_(pa.int32()))],
                                             ["doc_id", "file", "offset", "ids"])

    return index.select("doc_id", "file", "offset", "length").mapInArrow(
        read, f"doc_id {id_type}, file string, offset long, ids array<int>")


def opened(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[tuple[pa.RecordBatch, Iterator[bytes]]]:
    """Each batch of index rows (doc_id, file, offset, length) with its records as bytes."""
    store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:")
                                         else f"file://{os.path.abspath(folder)}")
    files: dict[str, pa.NativeFile] = {}

    def records(batch: pa.RecordBatch) -> Iterator[bytes]:
        for file, offset, length in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
            if file not in files:
                for old in files.values():
                    old.close()
                files.clear()
                files[file] = store.open_input_file(f"{root}/{file}")
            files[file].seek(offset)
            yield files[file].read(length)

    for batch in batches:
        yield batch, records(batch)


def record_digests(index: DataFrame, folder: str, id_bytes: int = 2) -> DataFrame:
    """Per record, read back from its file: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all records before it, in id order; ``ids_crc32``
    is over the ids as little-endian unsigned 32-bit integers.
    """
    id_type = index.schema["doc_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, records in opened(batches, folder):
            counts, checks = [], []
            for record in records:
                ids = np.frombuffer(unframe(record), f"<u{id_bytes}").astype("<u4")
                counts.append(len(ids))
                checks.append(crc32(ids.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(counts, pa.int64()), pa.array(checks, pa.int64())],
                ["doc_id", "file", "offset", "n_tokens", "ids_crc32"])

    read = written(index.select("doc_id", "file", "offset", "length").mapInArrow(
        digest, f"doc_id {id_type}, file string, offset long, n_tokens long, ids_crc32 long"), "record-digests")
    # One row per file: files hold ranges of ids, so their totals give where each begins.
    before = Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = read.groupBy("file").agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("total")).select(
        F.col("file").alias("of"), F.coalesce(F.sum("total").over(before), F.lit(0)).alias("begin"))
    inside = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    return read.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(
        files, F.col("file") == F.col("of")).select(
            "doc_id", (F.col("begin") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def new_folder(spark: SparkSession, root: str) -> str:
    """A fresh folder name under ``root`` for one set of record files."""
    return f"{root.rstrip('/')}/token-records-{uuid.uuid4().hex}"
