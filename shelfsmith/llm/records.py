"""Store token ids in checksummed record files, with an offset index for shuffled reads.

A directory contains ``part-*.records`` files, whose names sort in document order, and the Parquet table
``index``. A record's payload is the document id (8 bytes), its not-null flag (1), the token id width (1), and
the token ids: two bytes each if all of them fit, otherwise four. Numbers are little-endian.

Tasks write to a hidden temporary file and then rename it. Retries are idempotent (same bytes, same file name),
and the index is committed last, so a directory with an index is complete.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsmith.llm.arrays import (
    lengths_to_offsets,
    run_starts,
    slice_by_size,
    to_binary,
)
from shelfsmith.llm.framing import CorruptRecord, encode_frames, decode_frames
from shelfsmith.llm.tasks import MB, chunks, broadcast_object, text_or_empty
from shelfsmith.llm.tokenizer import ID_TYPE, Tokenizer
from shelfsmith.session import get_shuffle_partitions
from shelfsmith.sources.files import list_dir, to_uri, write_table

INDEX_SCHEMA = "file string, doc_id long, offset long, size long, start_in_file long, n_tokens long"
_HEADER_FORMAT = "<q?B"


def write_records(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    end_id: int,
    file_bytes: int = 256 * MB,
) -> None:
    """Write one record per row in ascending ``doc_id`` order: the tokenized text followed by ``end_id``.

    ``folder`` must be empty or absent, and on a file system that pyarrow can access from the executors. Files
    roll over at about ``file_bytes``. Null or empty text produces only ``end_id``. Null ids sort first, rows
    with duplicate ids each get a record, and other columns are ignored. Empty input produces an empty index.
    Long texts are never split across records, so each must fit in a task's memory.
    """
    spark = docs.sparkSession
    if list_dir(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    tokenizer_bc = broadcast_object(spark, tokenizer)
    uri = to_uri(spark, folder)

    def serialize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.Array, np.ndarray, list[bytes]]]:
        bytes_written = 0
        for chunk in chunks(batches):
            ids, lengths = tokenizer_bc.value.encode(chunk["text"], end_id)
            sequences = np.split(ids, lengths_to_offsets(lengths)[1:-1])
            for rows in slice_by_size(lengths * ID_TYPE.itemsize, min(MB, file_bytes)):
                doc_ids = chunk["doc_id"][rows]
                frames = encode_frames(
                    list(map(_to_payload, doc_ids.to_pylist(), sequences[rows]))
                )
                yield bytes_written // file_bytes, doc_ids, lengths[rows], frames
                bytes_written += sum(map(len, frames))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_number, parts in groupby(serialize(batches), key=lambda part: part[0]):
            file_name = (
                f"part-{TaskContext.get().partitionId():08d}-{file_number:06d}.records"
            )
            yield from _write_file(uri, file_name, (part[1:] for part in parts))

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty())
    sorted_df = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    write_table(sorted_df.mapInArrow(write_partition, INDEX_SCHEMA), f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's ``file``, ``offset``, ``size``, ``doc_id``, ``start`` and ``n_tokens``.

    ``start`` is the global token offset: the number of tokens in all preceding records.
    """
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    # The unpartitioned window only sees one row per file.
    preceding_tokens = F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")
    token_counts = index.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    file_starts = token_counts.select("file", preceding_tokens.alias("earlier"))
    start = F.col("earlier") + F.col("start_in_file")
    entries = index.join(file_starts, "file").withColumn("start", start)
    return entries.select("file", "offset", "size", "doc_id", "start", "n_tokens")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records, scanning each file sequentially. See ``fetch_records``."""
    by_file = read_index(spark, folder).repartition(
        get_shuffle_partitions(spark), "file"
    )
    return fetch_records(by_file.sortWithinPartitions("file", "offset"), folder)


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Read all records in a random order determined by ``seed``. Only the index is sorted, not the tokens."""
    return fetch_records(
        read_index(spark, folder).orderBy(F.xxhash64(F.lit(seed), "start")), folder
    )


def fetch_records(entries: DataFrame, folder: str) -> DataFrame:
    """Fetch ``doc_id``, ``start`` and ``ids`` for the given ``read_index`` rows, preserving their order.

    Every record is validated, and a corrupt record fails the job.
    """
    uri = to_uri(entries.sparkSession, folder)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        index_chunks = (
            batch[rows]
            for batch in batches
            for rows in slice_by_size(batch["size"].to_numpy(), MB // 2)
        )
        for chunk in index_chunks:
            doc_ids, sequences = zip(
                *map(_from_payload, decode_frames(list(_read_frames(fs, root, chunk))))
            )
            lengths = np.array([len(sequence) for sequence in sequences])
            if not np.array_equal(lengths, chunk["n_tokens"]):
                raise CorruptRecord(f"the index of {uri} does not match its records")
            ids = to_binary(np.concatenate(sequences, dtype=ID_TYPE), lengths)
            doc_id = pa.array(doc_ids, pa.int64())
            yield pa.record_batch(
                {"doc_id": doc_id, "start": chunk["start"], "ids": ids}
            )

    locations = entries.select("file", "offset", "size", "start", "n_tokens")
    return locations.mapInArrow(fetch_partition, "doc_id long, start long, ids binary")


def _to_payload(doc_id: int | None, ids: np.ndarray) -> bytes:
    width = 2 if ids.max() < 1 << 16 else 4
    return (
        struct.pack(_HEADER_FORMAT, doc_id or 0, doc_id is not None, width)
        + ids.astype(f"<u{width}").tobytes()
    )


def _from_payload(payload: bytes) -> tuple[int | None, np.ndarray]:
    doc_id, has_id, width = struct.unpack_from(_HEADER_FORMAT, payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{width}", offset=struct.calcsize(_HEADER_FORMAT)
    )


def _write_file(
    uri: str, file_name: str, parts: Iterable[tuple[pa.Array, np.ndarray, list[bytes]]]
) -> Iterator[pa.RecordBatch]:
    """Write the documents' frames to one file and yield its index rows."""
    fs, root = FileSystem.from_uri(uri)
    fs.create_dir(root)
    temp_path = f"{root}/.{file_name}.{uuid.uuid4().hex}"
    token_count = 0
    with fs.open_output_stream(temp_path) as stream:
        for doc_ids, lengths, frames in parts:
            sizes = np.array([len(frame) for frame in frames])
            offsets, starts = stream.tell() + lengths_to_offsets(
                sizes
            ), token_count + lengths_to_offsets(lengths)
            stream.write(b"".join(frames))
            token_count = starts[-1]
            columns = [
                pa.repeat(file_name, len(frames)),
                doc_ids,
                offsets[:-1],
                sizes,
                starts[:-1],
                lengths,
            ]
            yield pa.record_batch(
                columns, [field.split()[0] for field in INDEX_SCHEMA.split(",")]
            )
    fs.move(temp_path, f"{root}/{file_name}")


def _read_frames(fs: FileSystem, root: str, entries: pa.RecordBatch) -> Iterator[bytes]:
    """Yield the frame for each index entry, coalescing contiguous frames into a single read."""
    offsets = entries["offset"].to_numpy()
    bounds = lengths_to_offsets(entries["size"].to_numpy())
    runs = run_starts(
        entries["file"].dictionary_encode().indices.to_numpy(), offsets - bounds[:-1]
    )
    for start, stop in pairwise([*runs, len(offsets)]):
        with fs.open_input_file(f"{root}/{entries['file'][start]}") as source:
            data = source.read_at(bounds[stop] - bounds[start], offsets[start])
        yield from (
            data[a:b]
            for a, b in pairwise((bounds[start : stop + 1] - bounds[start]).tolist())
        )
