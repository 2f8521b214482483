"""Token ids as length-delimited record files with an offset index beside each.

A data file is a run of records in the framing that TFRecord readers know:

    length    8 bytes, little-endian
    checksum  4 bytes: masked CRC-32C of the length
    payload   the ids, little-endian, in 2 bytes each if the vocabulary has at
              most 65,536 entries, else in 4; filled up with zeros to whole
              4 bytes
    checksum  4 bytes: masked CRC-32C of the payload

Its index file has 24 bytes a record, in the same order: document id, place of
the record in the data file, number of ids (signed 64-bit, little-endian). A
loader can thus read records in any shuffled order without scanning.

Files are written from the executors through ``pyarrow.fs``, which knows local
and mounted folders, HDFS, S3 and Google Cloud Storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmart.llm.checksums import crc32c, masked
from obsmart.llm.storage import stored, with_base
from obsmart.llm.tokens import chunks, read_tokenizer, shared_encoder

# Stands for a missing document id in an index file.
NO_ID = -(2**63)
# Bytes of a data file read at once.
READ_BYTES = 8_000_000
MANIFEST = "part int, id_bytes int, data_file string, index_file string, n_records long, n_tokens long"


def _widened(counts: np.ndarray, id_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's length in 32-bit words, and each id's place in a payload without gaps between texts."""
    words = -(-counts * id_bytes // 4)
    starts = (np.cumsum(words) - words) * (4 // id_bytes)
    return words, np.arange(int(counts.sum())) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def frame(ids: np.ndarray, counts: np.ndarray, id_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Records of consecutive texts' ids (one at least each) as 32-bit words, and each record's length in words."""
    n, at = _widened(counts, id_bytes)
    payload = np.zeros(int(n.sum()) * 4 // id_bytes, f"<u{id_bytes}")
    payload[at] = ids
    payload = payload.view("<u4")
    ends = np.cumsum(n + 4)
    starts = ends - n - 4
    out = np.empty(int((n + 4).sum()), "<u4")
    lengths = np.stack([n * 4 & 0xFFFFFFFF, n * 4 >> 32], axis=1).astype("<u4")
    out[starts], out[starts + 1] = lengths[:, 0], lengths[:, 1]
    out[starts + 2] = masked(crc32c(lengths.ravel(), np.full(len(n), 2)))
    out[np.arange(len(payload)) + np.repeat(starts + 3 - (np.cumsum(n) - n), n)] = payload
    out[ends - 1] = masked(crc32c(payload, n))
    return out, n + 4


def unframe(words: np.ndarray, counts: np.ndarray, id_bytes: int) -> np.ndarray:
    """The ids of consecutive records; fails if a length or a checksum doesn't hold."""
    n, at = _widened(counts, id_bytes)
    ends = np.cumsum(n + 4)
    starts = ends - n - 4
    lengths = np.stack([words[starts], words[starts + 1]], axis=1)
    payload = words[np.arange(int(n.sum())) + np.repeat(starts + 3 - (np.cumsum(n) - n), n)]
    sound = (
        np.array_equal(lengths[:, 0] + (lengths[:, 1].astype(np.int64) << 32), n * 4)
        and np.array_equal(words[starts + 2], masked(crc32c(lengths.ravel(), np.full(len(n), 2))))
        and np.array_equal(words[ends - 1], masked(crc32c(payload, n)))
    )
    if not sound:
        raise ValueError("a record's length or checksum does not match its content")
    return payload.view(f"<u{id_bytes}")[at].astype("<u4")


def write_records(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Encode every whole text and write it to record files in ascending ``doc_id`` order.

    Each task writes the files of one range of ids. A text is closed by
    ``end_id``; None counts as empty; a missing id comes first. Returns the
    stored manifest, one row per data file in order of ids. A retried task
    writes files under new names, and the manifest names only those of the
    attempt that counted.
    """
    spec = read_tokenizer(docs.sparkSession, tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        batches = (rows for batch in batches for rows in chunks(batch))
        if (rows := next(batches, None)) is None:
            return
        fs, path = pafs.FileSystem.from_uri(folder)
        name = f"{path}/part-{part:05d}-{uuid.uuid4().hex}"
        encoder, at, tokens, records = shared_encoder(spec.value), 0, 0, 0
        id_bytes = encoder.id_bytes
        fs.create_dir(path, recursive=True)
        with fs.open_output_stream(f"{name}.records") as data, fs.open_output_stream(f"{name}.index") as index:
            while rows is not None:
                ids, counts = encoder.encode_with_end(rows.column("text").to_pylist(), end_id)
                words, sizes = frame(ids, counts, id_bytes)
                doc_ids = rows.column("doc_id").fill_null(NO_ID).to_numpy()
                places = at + (np.cumsum(sizes) - sizes) * 4
                data.write(words.tobytes())
                index.write(np.stack([doc_ids, places, counts], axis=1).astype("<i8").tobytes())
                at, tokens, records = at + len(words) * 4, tokens + len(ids), records + len(counts)
                rows = next(batches, None)
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "id_bytes": id_bytes, "data_file": f"{name}.records", "index_file": f"{name}.index", "n_records": records, "n_tokens": tokens}],
            schema=pa.schema([("part", pa.int32()), ("id_bytes", pa.int32()), ("data_file", pa.string()), ("index_file", pa.string()), ("n_records", pa.int64()), ("n_tokens", pa.int64())]),
        )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, MANIFEST), "manifest")


def read_records(manifest: DataFrame, folder: str) -> DataFrame:
    """Read record files back, checking every length and checksum.

    Returns ``doc_id``, ``start`` (ids of all records before it), ``n_tokens``
    and ``token_ids`` (little-endian unsigned 32-bit), one row per record.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = pafs.FileSystem.from_uri(folder)
        for file in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_stream(file["index_file"]) as f:
                index = np.frombuffer(f.read(), "<i8").reshape(-1, 3)
            starts = file["base"] + np.cumsum(index[:, 2]) - index[:, 2]
            cuts = [0, *np.flatnonzero(np.diff(index[:, 1] // READ_BYTES)) + 1, len(index)]
            with fs.open_input_stream(file["data_file"]) as f:
                for a, b in zip(cuts, cuts[1:]):
                    counts = index[a:b, 2]
                    size = int((_widened(counts, file["id_bytes"])[0] + 4).sum()) * 4
                    ids = unframe(np.frombuffer(f.read(size), "<u4"), counts, file["id_bytes"])
                    offsets = np.concatenate(([0], np.cumsum(counts) * 4)).astype("<i4")
                    data = pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                    doc_ids = pa.array(index[a:b, 0], mask=index[a:b, 0] == NO_ID)
                    yield pa.RecordBatch.from_arrays(
                        [doc_ids, pa.array(starts[a:b]), pa.array(counts), data], names=["doc_id", "start", "n_tokens", "token_ids"]
                    )

    # One task a file: the manifest itself is tiny and would be read by a single task.
    files = with_base(manifest, "part", F.col("n_tokens")).repartition(max(1, manifest.count()))
    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, token_ids binary")
