"""Token ids of a corpus in Arrow files of equal-length sequences.

A file holds the documents of one range of ids, one after the other, cut into sequences of equal
length. Ids and masks are fixed-size lists, so sequence i lies at a known place and is read
without copying or decoding anything before it. The last sequence of a file is padded, and
its mask says where. Every sequence also names the documents that begin in it, which makes the
files complete in themselves.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from ..session import checkpoint_dir
from .bpe import token_bytes
from .tables import few_rows, stored

KEPT = 1_000_000  # fragments that a worker remembers
KEPT_BYTES = 64  # longer ones are not remembered
WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")  # Latin letters, whose small forms are single characters
BATCH = 512  # sequences in one record batch


class Fragments(dict):
    """Ids of text fragments between white space, for vocabularies that never merge across it.

    Each fragment is encoded by the tokenizer the first time it is met. Such vocabularies split a word from the
    punctuation after it and ignore case, so only a word's plain form is encoded, directly by the merge model."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 2**16 else "<u4")
        self.shown = {byte: char for char, byte in token_bytes().items()}

    def __missing__(self, fragment: bytes) -> bytes:
        text = fragment.decode()
        word = WORD.fullmatch(text)
        if not word:
            found = self.packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        elif word[2] or word[1] != word[1].lower():
            found = self[word[1].lower().encode()] + (self[word[2].encode()] if word[2] else b"")
        else:
            found = self.packed([t.id for t in self.model.tokenize(fragment.decode("latin-1").translate(self.shown))])
        if len(fragment) <= KEPT_BYTES:
            if len(self) >= KEPT:
                self.clear()
            self[fragment] = found
        return found

    def packed(self, ids: list[int]) -> bytes:
        return np.array(ids, self.kind).tobytes()

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").encode().split()))


@cache
def fragments(path: str) -> Fragments:
    """One set of fragments for each vocabulary file and worker."""
    return Fragments(path)


class SequenceWriter:
    """Writes one file; holds no more than one batch of sequences and one document."""

    def __init__(self, path: str, length: int, ids: np.dtype, documents: pa.DataType):
        self.length, self.ids, self.tokens, self.count = length, ids, 0, 0
        self.schema = pa.schema({"ids": pa.list_(pa.from_numpy_dtype(ids), length), "mask": pa.list_(pa.bool_(), length),
                                 "documents": pa.list_(documents), "begins": pa.list_(pa.int32())})
        files, place = fs.FileSystem.from_uri(path)
        self.out = files.open_output_stream(place)
        self.file = pa.ipc.new_file(self.out, self.schema)
        self.pending, self.documents, self.begins = bytearray(), [], []

    def add(self, document, ids: bytes) -> None:
        self.documents.append(document)
        self.begins.append(len(self.pending) // self.ids.itemsize)
        self.pending += ids
        self.count += 1
        self.tokens += len(ids) // self.ids.itemsize
        while len(self.pending) >= BATCH * self.length * self.ids.itemsize:
            self.flush(BATCH)

    def flush(self, rows: int) -> None:
        size = rows * self.length
        ids = np.frombuffer(bytes(self.pending[:size * self.ids.itemsize]), self.ids)
        del self.pending[:size * self.ids.itemsize]
        mask = np.arange(size) < len(ids)
        begins = np.array(self.begins, np.int64)
        here = int(np.searchsorted(begins, size))
        offsets = pa.array(np.searchsorted(begins[:here], np.arange(rows + 1) * self.length), pa.int32())
        self.file.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(np.pad(ids, (0, size - len(ids)))), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length),
            pa.ListArray.from_arrays(offsets, pa.array(self.documents[:here], self.schema.field("documents").type.value_type)),
            pa.ListArray.from_arrays(offsets, pa.array(begins[:here] % self.length, pa.int32()))], schema=self.schema))
        self.documents, self.begins = self.documents[here:], (begins[here:] - size).tolist()

    def close(self) -> None:
        if self.pending:
            self.flush(-(-len(self.pending) // (self.length * self.ids.itemsize)))
        self.file.close()
        self.out.close()


class SequenceFile:
    """Random access to one file: ``file[i]`` gives ids and mask of sequence i. Files on a local or
    mounted disk are mapped into memory, so the ids are a view of the file itself."""

    def __init__(self, path: str):
        files, place = fs.FileSystem.from_uri(path)
        local = isinstance(files, fs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(place) if local else files.open_input_file(place))
        self.batches = self.file.num_record_batches
        last = self.file.get_batch(self.batches - 1).num_rows if self.batches else 0
        self.rows = max(self.batches - 1, 0) * BATCH + last

    def __len__(self) -> int:
        return self.rows

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.BooleanArray]:
        if not 0 <= i < self.rows:
            raise IndexError(i)
        batch = self.file.get_batch(i // BATCH)
        return batch.column("ids")[i % BATCH].values.to_numpy(), batch.column("mask")[i % BATCH].values

    def documents(self) -> Iterator[tuple[object, int, np.ndarray]]:
        """Every document with the place of its first id in the file, and its ids."""
        current, start, parts, before = None, None, [], 0
        for b in range(self.batches):
            batch = self.file.get_batch(b)
            length = batch.schema.field("ids").type.list_size
            ids = batch.column("ids").flatten().to_numpy()
            ids = ids[:batch.column("mask").flatten().true_count]
            row = np.repeat(np.arange(batch.num_rows), batch.column("begins").value_lengths().to_numpy())
            at = row * length + batch.column("begins").flatten().to_numpy()
            if start is not None:
                parts.append(ids[:at[0] if len(at) else None])
            for document, low, high in zip(batch.column("documents").flatten().to_pylist(), at, [*at[1:], len(ids)]):
                if start is not None:
                    yield current, start, np.concatenate(parts)
                current, start, parts = document, before + int(low), [ids[low:high]]
            before += len(ids)
        if start is not None:
            yield current, start, np.concatenate(parts)


def write_sequences(docs: DataFrame, vocabulary: str, folder: str | None = None, id_col: str = "doc_id",
                    text_col: str = "text", end_id: int = 1, length: int = 2048) -> DataFrame:
    """Encode all documents and write them to ``folder`` in ascending order of their ids.

    ``vocabulary`` is a tokenizer file that every worker can read; ``end_id`` follows each document, so a null
    or empty text is that one id. ``folder`` has to be shared by all workers and defaults to a new one in
    the checkpoint folder. Documents of one id are ordered by text, nulls first; repeated rows are written each. Returns one
    row per file in order: ``path``, ``documents``, ``tokens`` and ``start``, the tokens in all earlier
    files. Only files listed there count: a task that is run again writes a new file. An empty table gives no files.
    """
    spark = docs.sparkSession
    folder = (folder or f"{checkpoint_dir(spark)}/sequences-{uuid.uuid4().hex}").rstrip("/")
    spark._jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(
        spark._jvm.org.apache.hadoop.fs.Path(folder))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, known = None, fragments(vocabulary)
        end = np.array([end_id], known.kind).tobytes()
        for batch in few_rows(batches):
            if out is None and batch.num_rows:
                path, first = f"{folder}/{uuid.uuid4().hex}.arrow", batch.slice(0, 1)
                out = SequenceWriter(path, length, known.kind, batch.schema.field("id").type)
            for document, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                out.add(document, known.encode(text.as_py()) + end)
        if out:
            out.close()
            yield pa.record_batch({"path": [path], "first": first.column("id"), "first_text": first.column("order"),
                                   "documents": pa.array([out.count], pa.int64()), "tokens": pa.array([out.tokens], pa.int64())})

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    ordered = (docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("order"), F.col(text_col).alias("text"))
               .repartitionByRange("id", "order").sortWithinPartitions("id", "order"))
    files = stored(ordered.mapInArrow(
        write, f"path string, first {kind}, first_text long, documents long, tokens long"), "sequence-files")
    earlier = Window.orderBy("first", "first_text").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", "documents", "tokens", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start"))


def read_sequences(files: DataFrame, id_type: str = "long", id_col: str = "doc_id") -> DataFrame:
    """Every document of the listed files: the id column, ``start`` (tokens of all documents before
    it), ``n_tokens`` and ``ids`` (binary, little-endian unsigned 32-bit). Each file is read on its own.
    ``id_type`` is the Spark type of the ids that were written. No files give an empty table."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in ((p, s) for b in batches for p, s in zip(b.column("path").to_pylist(), b.column("start").to_pylist())):
            file, rows, held = SequenceFile(path), [], 0
            kind = file.file.schema.field("documents").type.value_type
            for document, at, ids in file.documents():
                rows.append((document, start + at, len(ids), ids.astype("<u4").tobytes()))
                held += len(ids)
                if held > 2**20:
                    yield batch(rows, kind)
                    rows, held = [], 0
            yield batch(rows, kind)

    def batch(rows: list, kind: pa.DataType) -> pa.RecordBatch:
        ids, start, tokens, raw = zip(*rows) if rows else ((), (), (), ())
        return pa.record_batch({"id": pa.array(ids, kind), "start": pa.array(start, pa.int64()),
                                "n_tokens": pa.array(tokens, pa.int64()), "ids": pa.array(raw, pa.binary())})

    listed = files.select("path", "start")
    return (listed.repartition(max(listed.count(), 1), "path")
            .mapInArrow(read, f"id {id_type}, start long, n_tokens long, ids binary").withColumnRenamed("id", id_col))
