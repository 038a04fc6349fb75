"""Storage format for token ids: compressed bit or byte planes with a chunk index for random access.

A dataset is a directory with one shard file per doc_id range and a Parquet ``manifest`` that records the shard
order. A shard holds its documents' concatenated ids, split into chunks with a fixed number of ids. Each chunk is
transposed into planes, least significant first, and each plane is a separate Zstandard frame. High-order planes have
much lower entropy than low-order ones, so each benefits from its own encoding. All numbers are little-endian::

    planes of chunk 0, planes of chunk 1, ...
    chunk index   int64: the byte offset of every plane, then the end offset of the last one
    documents     an Arrow stream of (doc_id, n_tokens)
    trailer       magic, bytes per id, bits per plane, ids per chunk, total ids, offsets of the two sections above
"""

from __future__ import annotations

import math
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.llm.batches import sizes_to_offsets, compute_slice_bounds
from wearcast.llm.frames import stored, to_pyarrow_uri
from wearcast.llm.tokens import END_ID, ID_TYPE, Encoder, ids_to_binary_array
from wearcast.operators.ordering import with_running_totals
from wearcast.operators.partitions import repartition_for_compute
from wearcast.sources.files import exists

CHUNK_IDS = 1 << 17
DOCUMENTS_PER_SHARD = 100_000

_MAGIC_BYTES = b"IDPLANE1"
_TRAILER_FORMAT = "<8sBBIQQQ"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)
_IDS_PER_READ = 1 << 21


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
    chunk_ids: int = CHUNK_IDS,
    plane_bits: int = 8,
    documents_per_shard: int = DOCUMENTS_PER_SHARD,
) -> None:
    """Tokenize the documents and write their token ids to a new dataset at ``path``, in ascending doc_id order.

    ``plane_bits`` is 8 for byte planes or 1 for bit planes. Texts are range-partitioned by doc_id in one shuffle, and
    each task streams its partition to one shard. The shuffle partition count is used, increased if shards would
    otherwise exceed ``documents_per_shard``. Each task attempt writes a unique file and the manifest is written
    last, so orphaned files from a lost executor are never read.

    Null or empty texts encode to just ``end_id``. Null doc_ids sort first, ties are broken by text, and duplicate
    rows are preserved. Empty input produces an empty dataset. Other columns are ignored.
    """
    if plane_bits not in (1, 8) or min(chunk_ids, documents_per_shard) < 1:
        raise ValueError(
            "plane_bits must be 1 or 8, and chunk_ids and documents_per_shard positive"
        )
    spark = documents.sparkSession
    if exists(spark, f"{path}/manifest"):
        raise FileExistsError(f"{path} already holds token files")
    encoder = Encoder(spark, tokenizer_file, end_id)
    dataset_uri = to_pyarrow_uri(spark, path)
    id_bytes = max((encoder.largest_id.bit_length() + 7) // 8, 1)

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = encoder.encode(batches)
        if (first_slice := next(slices, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        file_name = f"shard-{shard_id:06d}-{uuid.uuid4().hex[:12]}.planes"
        fs, base_path = FileSystem.from_uri(dataset_uri)
        fs.create_dir(base_path)
        with fs.open_output_stream(f"{base_path}/{file_name}") as stream:
            writer = _ShardWriter(stream, id_bytes, plane_bits, chunk_ids)
            for batch, ids, counts in chain([first_slice], slices):
                writer.add(batch["doc_id"], ids, counts)
            n_ids = writer.finish()
        yield pa.record_batch(
            {"shard": [shard_id], "file": [file_name], "n_ids": [n_ids]}
        )

    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = (
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange(
            max(math.ceil(documents.count() / documents_per_shard), n_partitions),
            "doc_id",
        )
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_shard, "shard long, file string, n_ids long")
    )
    manifest = with_running_totals(
        stored(shards, "shards"), [], ["shard"], {"stop": F.col("n_ids")}
    )
    manifest.selectExpr(
        "shard", "file", "stop - n_ids AS start", "n_ids"
    ).write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset as one row per document: doc_id, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of packed little-endian unsigned 32-bit integers.
    """
    dataset_uri = to_pyarrow_uri(spark, path)

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(dataset_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{base_path}/{entry['file']}") as file:
                reader = ShardReader(file)
                offsets = sizes_to_offsets(reader.n_tokens)
                for start, stop in compute_slice_bounds(reader.n_tokens, _IDS_PER_READ):
                    bounds = offsets[start : stop + 1]
                    columns = {
                        "doc_id": reader.doc_ids[start:stop],
                        "start": entry["start"] + bounds[:-1],
                    }
                    ids = ids_to_binary_array(
                        reader.read(bounds[0], bounds[-1]), bounds - bounds[0]
                    )
                    yield pa.record_batch(
                        columns | {"n_tokens": np.diff(bounds), "ids": ids}
                    )

    manifest = repartition_for_compute(spark.read.parquet(f"{path}/manifest"), "shard")
    return manifest.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def to_planes(ids: np.ndarray, id_bytes: int, plane_bits: int) -> np.ndarray:
    """Transpose ids into one row of bytes per plane, least significant byte or bit first."""
    planes = (
        ids.astype(ID_TYPE).view(np.uint8).reshape(-1, ID_TYPE.itemsize).T[:id_bytes]
    )
    if plane_bits == 1:
        planes = np.packbits(np.unpackbits(planes, axis=0, bitorder="little"), axis=1)
    return np.ascontiguousarray(planes)


def from_planes(planes: np.ndarray, n_ids: int, plane_bits: int) -> np.ndarray:
    """Reconstruct token ids from the output of ``to_planes``."""
    if plane_bits == 1:
        planes = np.packbits(
            np.unpackbits(planes, axis=1, count=n_ids), axis=0, bitorder="little"
        )
    return sum(
        plane.astype(ID_TYPE) << 8 * byte_index
        for byte_index, plane in enumerate(planes)
    )


class ShardReader:
    """Random-access reader for an open shard file, for use in Spark tasks and training data loaders."""

    def __init__(self, file: pa.NativeFile):
        trailer_offset = file.size() - _TRAILER_BYTES
        trailer = file.read_at(_TRAILER_BYTES, max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.startswith(_MAGIC_BYTES):
            raise ValueError("this is not a complete shard of token ids")
        _, *layout, index_offset, docs_offset = struct.unpack(_TRAILER_FORMAT, trailer)
        id_bytes, self._plane_bits, self._chunk_ids, self.n_ids = layout
        self._file, self._n_planes = file, 8 * id_bytes // self._plane_bits
        self._index = np.frombuffer(
            file.read_at(docs_offset - index_offset, index_offset), "<i8"
        )
        documents = pa.ipc.open_stream(
            file.read_at(trailer_offset - docs_offset, docs_offset)
        ).read_all()
        self.doc_ids = documents["doc_id"].combine_chunks()
        self.n_tokens = documents["n_tokens"].to_numpy()

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in ``[start, stop)``, fetching only the chunks that overlap the range."""
        if not 0 <= start < stop <= self.n_ids:
            raise IndexError(
                f"ids {start} to {stop} are no range within a shard of {self.n_ids}"
            )
        chunk_indices = range(
            start // self._chunk_ids, (stop - 1) // self._chunk_ids + 1
        )
        base_offset = chunk_indices[0] * self._chunk_ids
        return np.concatenate([self._chunk(i) for i in chunk_indices])[
            start - base_offset : stop - base_offset
        ]

    def _chunk(self, chunk_index: int) -> np.ndarray:
        bounds = self._index[
            chunk_index * self._n_planes : (chunk_index + 1) * self._n_planes + 1
        ]
        frames = np.frombuffer(
            self._file.read_at(bounds[-1] - bounds[0], bounds[0]), np.uint8
        )
        planes = b"".join(
            map(
                zstandard.ZstdDecompressor().decompress,
                np.split(frames, bounds[1:-1] - bounds[0]),
            )
        )
        n_ids = min(self._chunk_ids, self.n_ids - chunk_index * self._chunk_ids)
        return from_planes(
            np.frombuffer(planes, np.uint8).reshape(self._n_planes, -1),
            n_ids,
            self._plane_bits,
        )


class _ShardWriter:
    def __init__(
        self, stream: pa.NativeFile, id_bytes: int, plane_bits: int, chunk_ids: int
    ):
        self._stream = stream
        self._id_bytes = id_bytes
        self._plane_bits = plane_bits
        self._chunk_ids = chunk_ids
        self._compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self._pending = np.empty(0, ID_TYPE)
        self._n_ids = 0
        self._index = [0]
        self._documents = []

    def add(self, doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        # Copy doc_ids, because a slice would keep the whole batch's texts in memory.
        self._documents.append(
            pa.record_batch({"doc_id": pa.concat_arrays([doc_ids]), "n_tokens": counts})
        )
        self._n_ids += len(ids)
        self._pending = np.concatenate([self._pending, ids])
        while len(self._pending) >= self._chunk_ids:
            self._write_chunk()

    def finish(self) -> int:
        if len(self._pending):
            self._write_chunk()
        index = np.array(self._index, "<i8").tobytes()
        docs_buffer = pa.BufferOutputStream()
        with pa.ipc.new_stream(docs_buffer, self._documents[0].schema) as ipc_writer:
            ipc_writer.write_batch(pa.concat_batches(self._documents))
        layout = (self._id_bytes, self._plane_bits, self._chunk_ids, self._n_ids)
        trailer = struct.pack(
            _TRAILER_FORMAT,
            _MAGIC_BYTES,
            *layout,
            self._index[-1],
            self._index[-1] + len(index),
        )
        self._stream.write(index + docs_buffer.getvalue().to_pybytes() + trailer)
        return self._n_ids

    def _write_chunk(self) -> None:
        chunk, self._pending = (
            self._pending[: self._chunk_ids],
            self._pending[self._chunk_ids :],
        )
        for plane in to_planes(chunk, self._id_bytes, self._plane_bits):
            self._index.append(
                self._index[-1] + self._stream.write(self._compressor.compress(plane))
            )
