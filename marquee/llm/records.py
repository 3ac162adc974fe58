"""Token ids as length-delimited binary records with checksums and an offset index.

A file is a run of records: the payload's length (8 bytes), its masked CRC-32C
(4), the payload, its masked CRC-32C (4); all numbers little-endian. A payload
is the document's id (8 bytes) and its token ids, of 2 bytes each if the
vocabulary allows it, else of 4. Beside each file an index holds ``doc_id``,
offset and payload length (8 bytes each) of every record, for reads in any order.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.checksums import crc32c, masked
from marquee.llm.storage import saved
from marquee.llm.tokens import default_tokenizer, encoder, id_bytes
from marquee.llm.words import slices
from marquee.session import run_dir
from marquee.sources.tables import read_table

HEAD, TAIL = 12, 4
INDEX = np.dtype([("doc_id", "<i8"), ("at", "<i8"), ("size", "<i8")])
CHUNK = 4_000_000
FILES = "part int, file string, id_bytes int, records long, ids long"


def _frame(payload: np.ndarray, start: np.ndarray, end: np.ndarray) -> bytes:
    size = (end - start).astype("<u8")
    lengths = size.view(np.uint8)
    at = np.arange(len(size)) * 8
    length_crc, crc = masked(crc32c(lengths, at, at + 8)), masked(crc32c(payload, start, end))
    raw, parts = payload.tobytes(), []
    for i, (a, b) in enumerate(zip(start.tolist(), end.tolist())):
        parts += [size[i].tobytes(), length_crc[i].tobytes(), raw[a:b], crc[i].tobytes()]
    return b"".join(parts)


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Write all documents in ascending order of ``doc_id``; returns one row per file.

    Each whole text is encoded without special tokens and ``end_id`` follows
    it; a null or empty text is that id alone. Files are written under a name
    of their own and then renamed, so a repeated task leaves whole files only.
    The rows have the file's place in the order, path, bytes per id, and the
    numbers of records and ids.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        width = id_bytes(encode.tokenizer.get_vocab_size(), end_id)
        part = TaskContext.get().partitionId()
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name, mine = f"{path}/part-{part:06d}", f"{path}/.part-{part:06d}-{uuid.uuid4().hex}"
        at = ids = records = 0
        with store.open_output_stream(f"{mine}.records") as out, store.open_output_stream(f"{mine}.index") as index:
            for batch in batches:
                doc_id = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
                for row, stop, texts in slices(batch.column(1)):
                    found, first = encode.encode(texts)
                    size = np.diff(first) + 1
                    flat = np.insert(found, first[1:], end_id).astype(f"<u{width}").tobytes()
                    end = np.cumsum(size * width + 8)
                    start = end - size * width - 8
                    cut = [0, *np.cumsum(size * width).tolist()]
                    payload = np.frombuffer(b"".join(part for i, a, b in zip(doc_id[row:stop], cut, cut[1:])
                                                     for part in (i.tobytes(), flat[a:b])), np.uint8)
                    entry = np.empty(len(size), INDEX)
                    entry["doc_id"], entry["size"] = doc_id[row:stop], end - start
                    entry["at"] = at + start + (HEAD + TAIL) * np.arange(len(size))
                    index.write(entry.tobytes())
                    out.write(framed := _frame(payload, start, end))
                    at, ids, records = at + len(framed), ids + int(size.sum()), records + len(size)
        for kind in ("records", "index"):
            store.move(f"{mine}.{kind}", f"{name}.{kind}")
        yield pa.RecordBatch.from_pylist([{"part": part, "file": f"{folder}/part-{part:06d}", "id_bytes": width,
                                           "records": records, "ids": ids}],
                                         schema=pa.schema([("part", pa.int32()), ("file", pa.string()), ("id_bytes", pa.int32()),
                                                           ("records", pa.int64()), ("ids", pa.int64())]))

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return saved(ordered.mapInArrow(write, FILES), "record-files")


def map_records(files: DataFrame, work: Callable[[np.ndarray, np.ndarray, np.ndarray, int], dict], added: str) -> DataFrame:
    """Read the files back and give their ids to ``work``, some records at a time.

    ``work`` gets all ids in one array, where each record's ids start (with
    the end), the records' ``doc_id`` and how many ids stand before them in all
    files. A wrong checksum or length is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["file"])
                with store.open_input_stream(f"{path}.index") as stream:
                    index = np.frombuffer(stream.read(), INDEX)
                before, i = row["before"], 0
                with store.open_input_file(f"{path}.records") as stream:
                    while i < len(index):
                        stop = max(int(np.searchsorted(index["at"], index["at"][i] + CHUNK)), i + 1)
                        begin, end = int(index["at"][i]), int(index["at"][stop - 1] + index["size"][stop - 1]) + HEAD + TAIL
                        stream.seek(begin)
                        data = np.frombuffer(stream.read(end - begin), np.uint8)
                        start = index["at"][i:stop] - begin + HEAD
                        over = start + index["size"][i:stop]
                        kept = data[over[:, None] + np.arange(TAIL)].view("<u4").ravel()
                        head = data[start[:, None] - HEAD + np.arange(HEAD)]
                        length, length_crc = head[:, :8].copy(), head[:, 8:].copy().view("<u4").ravel()
                        eight = np.arange(len(start)) * 8
                        if ((length.view("<i8").ravel() != over - start).any() or (masked(crc32c(data, start, over)) != kept).any()
                                or (masked(crc32c(length.ravel(), eight, eight + 8)) != length_crc).any()):
                            raise ValueError(f"damaged records in {row['file']}")
                        doc_id = data[start[:, None] + np.arange(8)].view("<i8").ravel()
                        size = (over - start - 8) // row["id_bytes"]
                        first = np.concatenate([[0], np.cumsum(size)])
                        ids = np.concatenate([data[a:b] for a, b in zip((start + 8).tolist(), over.tolist())]).view(f"<u{row['id_bytes']}")
                        made = work(ids, first, doc_id, before)
                        yield pa.RecordBatch.from_pydict({"doc_id": doc_id} | made)
                        before, i = before + int(first[-1]), stop

    # one row per file; the sum over them is small work
    before = F.expr("coalesce(sum(ids) over (order by part rows between unbounded preceding and 1 preceding), 0)")
    named = saved(files.withColumn("before", before), "record-offsets")
    # a task for each file: with no number, adaptive execution puts these few small rows together again
    return named.repartitionByRange(max(named.count(), 1), "part").mapInArrow(read, f"doc_id long, {added}")


def _digest(ids: np.ndarray, first: np.ndarray, doc_id: np.ndarray, before: int) -> dict:
    raw = ids.astype("<u4").tobytes()
    cut = (4 * first).tolist()
    return {"start": before + first[:-1], "n_tokens": np.diff(first),
            "ids_crc32": np.array([zlib.crc32(raw[a:b]) for a, b in zip(cut[:-1], cut[1:])], np.int64)}


def token_records_job(spark: SparkSession, tables_dir: str, folder: str | None = None,
                      tokenizer: str | None = None) -> DataFrame:
    """Write the documents table as records and read them back.

    Returns for every document ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` (with the end id) and ``ids_crc32``.
    """
    files = write_records(read_table(spark, tables_dir, "documents"), folder or run_dir(spark, "token-records"),
                          tokenizer or default_tokenizer())
    return map_records(files, _digest, "start long, n_tokens long, ids_crc32 long")
