"""Packing: lay all documents end to end and cut the stream into equal sequences.

First pass: each task encodes its documents and notes where each one starts
within the task. Second pass: the tasks' totals, added up in order, turn those
into places in one global stream, which is cut every ``length`` ids. A document
that crosses a cut gives one piece on either side, so only the very last
sequence is short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmart.llm.storage import stored, with_base
from obsmart.llm.tokens import chunks, read_tokenizer, shared_encoder

ID_BYTES = 4


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Ids of every whole text, closed by ``end_id``, as a stored table.

    Takes ``doc_id`` and ``text`` (None counts as empty) and returns
    ``doc_id``, ``part`` (the task that encoded it), ``part_start`` (ids before
    it in that task), ``n_tokens`` and ``token_ids`` (little-endian unsigned
    32-bit ids). Repeated rows stay apart.
    """
    spec = read_tokenizer(docs.sparkSession, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = shared_encoder(spec.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in chunks(batch):
                ids, counts = encoder.encode_with_end(rows.column("text").to_pylist(), end_id)
                ends = np.concatenate(([0], np.cumsum(counts)))
                offsets = pa.py_buffer((ends * ID_BYTES).astype("<i4"))
                data = pa.Array.from_buffers(pa.binary(), len(counts), [None, offsets, pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.full(len(counts), part, np.int32)), pa.array(seen + ends[:-1]), pa.array(counts), data],
                    names=["doc_id", "part", "part_start", "n_tokens", "token_ids"],
                )
                seen += int(ends[-1])

    schema = "doc_id long, part int, part_start long, n_tokens long, token_ids binary"
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return stored(texts.mapInArrow(encode, schema), "encoded")


def pack(encoded: DataFrame, length: int) -> DataFrame:
    """Cut the encoded documents, laid end to end, into sequences of ``length`` ids.

    Returns one row per piece: ``sequence_id``, ``offset`` (its place in that
    sequence), ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``doc_tokens`` and the piece's own ``token_ids``. Every id is
    in exactly one piece. No documents give no pieces.
    """
    begin = F.col("base") + F.col("part_start")
    placed = with_base(encoded, "part", F.col("n_tokens")).select(
        "doc_id", "token_ids", F.col("n_tokens").alias("doc_tokens"), begin.alias("_from"), (begin + F.col("n_tokens")).alias("_to")
    )
    first, last = F.expr(f"_from div {length}"), F.expr(f"(_to - 1) div {length}")
    cut = placed.where("doc_tokens > 0").withColumn("sequence_id", F.explode(F.sequence(first, last)))
    piece_from = F.greatest(F.col("_from"), F.col("sequence_id") * length)
    piece_to = F.least(F.col("_to"), (F.col("sequence_id") + 1) * length)
    start, n = piece_from - F.col("_from"), piece_to - piece_from
    return cut.select(
        "sequence_id",
        (piece_from - F.col("sequence_id") * length).alias("offset"),
        "doc_id",
        start.alias("start"),
        n.alias("length"),
        "doc_tokens",
        F.substring("token_ids", (start * ID_BYTES + 1).cast("int"), (n * ID_BYTES).cast("int")).alias("token_ids"),
    )


def assemble(pieces: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Whole sequences from their pieces: ``sequence_id``, ``token_ids`` (padded to ``length``), ``doc_ids``.

    A sequence has at most ``length`` pieces, so its group is small.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, p: F.concat(ids, p["token_ids"]))
    padding = F.unhex(F.lit(pad_id.to_bytes(ID_BYTES, "little").hex() * length))
    return (
        pieces.groupBy("sequence_id").agg(parts.alias("parts"))
        .select("sequence_id", F.substring(F.concat(joined, padding), F.lit(1), F.lit(length * ID_BYTES)).alias("token_ids"), F.col("parts.doc_id").alias("doc_ids"))
    )
