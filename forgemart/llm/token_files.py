"""Write and read a corpus as compact binary token files.

Token ids are remapped to their frequency rank in the corpus, so the most frequent tokens take one
byte. The directory layout is:

    shards/    the documents in id order (see ``shards``)
    ranks/     Parquet: ``rank``, ``token_id`` and ``occurrences``
    manifest/  Parquet: each shard's ``file``, ``start`` token offset, ``n_docs`` and ``n_tokens``

Each task attempt writes to unique file names. The manifest is written last and lists only files
from attempts that Spark committed, so a lost executor can leave orphaned files but never causes
missing or duplicate data.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, shiftright

from forgemart.llm.arrays import chunks, offsets
from forgemart.llm.columns import (
    ARROW_BATCH_BYTES,
    DOC_KEY_TYPE,
    NULL_ID_SENTINEL,
    select_keyed_texts,
)
from forgemart.llm.shards import encode_documents, pack_shard, unpack_shard
from forgemart.llm.tokenizing import TextEncoder
from forgemart.operators.relational import with_running_sum
from forgemart.sources.paths import SharedPath
from forgemart.sources.scratch import materialize, staged

SHARD_BYTES = 16 << 20
SHARDS_PER_READ_TASK = 8


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize each row's full text, append ``end_id`` and write the result to ``output_dir``.

    The directory must not already contain token files. Rows are sorted by ascending ``doc_id``,
    nulls last, with ties broken by text hash. Duplicate rows are preserved. Null text is treated
    as empty and produces only ``end_id``.
    """
    spark = docs.sparkSession
    root = SharedPath(spark, output_dir)
    encoder = TextEncoder(tokenizer_file)
    if not 0 <= end_id < encoder.vocabulary_size:
        raise ValueError(f"The end id {end_id} is not in the vocabulary")
    if (root / "ranks").exists():
        raise FileExistsError(f"{root} already holds token files")

    # Broadcast the encoder so that it and its word cache are reused across tasks.
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    with staged(_tokenize(docs, broadcast_encoder, end_id)) as tokens:
        broadcast_encoder.destroy()
        occurrences = _count_token_frequencies(
            tokens, encoder.id_type, encoder.vocabulary_size
        )
        rank_to_id = np.argsort(-occurrences, kind="stable")
        # Including the row id lets duplicates of one document span multiple partitions.
        sorted_docs = (
            _compress(tokens, encoder.id_type, np.argsort(rank_to_id).astype(np.uint32))
            .repartitionByRange("id", "text_hash", "row")
            .sortWithinPartitions("id", "text_hash", "row")
        )
        shards = materialize(
            _write_shards(sorted_docs, (root / "shards").physical_uri(), shard_bytes)
        )

    ranks = {
        "rank": range(len(rank_to_id)),
        "token_id": rank_to_id,
        "occurrences": occurrences[rank_to_id],
    }
    spark.createDataFrame(pa.table(ranks)).coalesce(1).write.parquet(
        str(root / "ranks")
    )
    partition_bucket = shiftright("position", 43)
    running_totals = with_running_sum(
        shards, [], partition_bucket, ["position"], col("n_tokens")
    )
    start = (col("running_sum") - col("n_tokens")).alias("start")
    running_totals.select("file", start, "n_docs", "n_tokens").write.parquet(
        str(root / "manifest")
    )


def read_token_files(
    spark: SparkSession, input_dir: str, with_ids: bool = True
) -> DataFrame:
    """Read token files as ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and optional ``ids``.

    ``start`` is the document's token offset in the corpus, and ``ids_crc32`` is the checksum of
    its token ids as little-endian 32-bit integers. A corrupt shard fails the read.
    """
    root = SharedPath(spark, input_dir)
    ranked_ids = (
        spark.read.parquet(str(root / "ranks")).toArrow().sort_by("rank")["token_id"]
    )
    rank_to_id = ranked_ids.to_numpy().astype("<i4")
    shards_uri = (root / "shards").physical_uri()

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(shards_uri)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_stream(f"{path}/{shard['file']}") as source:
                content, start = source.read(), shard["start"]
            for doc_ids, counts, ranks in unpack_shard(content):
                ids, doc_offsets = rank_to_id.take(ranks), offsets(counts)
                columns = {
                    "doc_id": pa.array(doc_ids, mask=doc_ids == NULL_ID_SENTINEL),
                    "start": start + doc_offsets[:-1],
                    "n_tokens": counts,
                    "ids_crc32": [
                        zlib.crc32(doc_tokens)
                        for doc_tokens in np.split(ids, doc_offsets[1:-1])
                    ],
                }
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(doc_offsets, ids)
                yield pa.record_batch(columns)
                start += len(ids)

    manifest = spark.read.parquet(str(root / "manifest"))
    n_partitions = max(
        spark.sparkContext.defaultParallelism, manifest.count() // SHARDS_PER_READ_TASK
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    schema += ", ids array<int>" if with_ids else ""
    return manifest.repartition(n_partitions).mapInArrow(read_shards, schema)


def _tokenize(
    docs: DataFrame, broadcast_encoder: Broadcast[TextEncoder], end_id: int
) -> DataFrame:
    end_bytes = np.array([end_id], broadcast_encoder.value.id_type).tobytes()

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Larger chunks benefit more from the encoder's per-batch word deduplication.
        for chunk in chunks(batches, limit=ARROW_BATCH_BYTES):
            ids = pc.binary_join_element_wise(
                broadcast_encoder.value.encode(chunk["text"]), end_bytes, b""
            )
            yield pa.record_batch({"doc": chunk["doc"], "ids": ids})

    tokens = select_keyed_texts(docs).mapInArrow(
        tokenize, f"doc {DOC_KEY_TYPE}, ids binary"
    )
    return tokens.select("doc.*", monotonically_increasing_id().alias("row"), "ids")


def _count_token_frequencies(
    tokens: DataFrame, id_type: np.dtype, vocabulary_size: int
) -> np.ndarray:
    """Count the occurrences of each token id across the corpus."""

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size, np.int64)
        for chunk in chunks(batches, "ids"):
            counts += np.bincount(
                _flatten_token_ids(chunk, id_type), minlength=vocabulary_size
            )
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"token_id": seen_ids, "n": counts[seen_ids]})

    partial_counts = tokens.select("ids").mapInArrow(
        count_tokens, "token_id bigint, n bigint"
    )
    totals = partial_counts.groupBy("token_id").agg(F.sum("n").alias("n")).toArrow()
    occurrences = np.zeros(vocabulary_size, np.int64)
    occurrences[totals["token_id"].to_numpy()] = totals["n"].to_numpy()
    return occurrences


def _compress(
    tokens: DataFrame, id_type: np.dtype, id_to_rank: np.ndarray
) -> DataFrame:
    """Compress each document's tokens. Runs before the sort to reduce shuffle size."""

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "ids"):
            counts = (
                pc.binary_length(chunk["ids"]).to_numpy().astype(np.int64)
                // id_type.itemsize
            )
            control, data = encode_documents(
                id_to_rank.take(_flatten_token_ids(chunk, id_type)), counts
            )
            keys = {name: chunk[name] for name in ("id", "text_hash", "row")}
            yield pa.record_batch(
                {**keys, "n_tokens": counts, "control": control, "data": data}
            )

    schema = f"{tokens.drop('ids').schema.toDDL()}, n_tokens bigint, control binary, data binary"
    return tokens.mapInArrow(compress, schema)


def _write_shards(
    sorted_docs: DataFrame, shards_uri: str, shard_bytes: int
) -> DataFrame:
    """Write the shards and return their file names, counts and a ``position`` in id order."""

    def write_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(shards_uri)
        fs.create_dir(path)
        for documents in _coalesce_batches(batches, shard_bytes):
            name = f"{documents['id'][0].as_py():020d}-{uuid.uuid4().hex}.svb"
            with fs.open_output_stream(f"{path}/{name}") as target:
                target.write(pack_shard(documents))
            n_tokens = pc.sum(documents["n_tokens"]).as_py()
            entry = {"file": name, "n_docs": len(documents), "n_tokens": n_tokens}
            yield pa.RecordBatch.from_pylist([entry])

    shards = sorted_docs.mapInArrow(
        write_shards, "file string, n_docs bigint, n_tokens bigint"
    )
    return shards.withColumn("position", monotonically_increasing_id())


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for chunk in chunks(batches, "data", max(1, shard_bytes // 8)):
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= shard_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _flatten_token_ids(chunk: pa.RecordBatch, id_type: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(chunk["ids"].to_pylist()), id_type)
