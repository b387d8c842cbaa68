"""Store a corpus as compressed token ids in random-access files for training jobs.

Each file is little-endian and contains, in order: the ``pfor`` blocks; each block's start offset
and the final end offset (8 bytes each); one record per document; and a trailer with the block and
document counts. The folder's ``manifest`` table lists each file and its start offset in the corpus.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from starsift.llm import files, pfor
from starsift.llm import words as W
from starsift.llm.encoding import ID, get_encoder
from starsift.llm.workers import Batches, map_batches
from starsift.operators.ranking import with_running_totals
from starsift.sources.filesystem import Location
from starsift.sources.scratch import materialize

MAGIC = b"PFORIDS1"
MANIFEST_SCHEMA = "file string, n_documents bigint, n_tokens bigint, start bigint"

_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("unnamed", "?")])
_TRAILER = struct.Struct("<qq8s")

# Approximate number of token ids that a read task decodes per batch.
_IDS_PER_BATCH = 2**20


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_token_id: int,
    percentile: float = 90,
    tokens_per_file: int = 2**26,
) -> DataFrame:
    """Tokenize ``docs_df`` (``doc_id``, ``text``) into a new folder and return its manifest.

    Documents are written in ascending id order, each terminated by ``eos_token_id``. Null or empty
    text produces only that token. Documents are never truncated or split across files. Null ids
    sort first; rows with duplicate ids are all written, ordered by text hash. Other columns are
    ignored, and empty input produces an empty manifest.

    Args:
        tokenizer_path: Path to a ``tokenizers`` JSON file, required only on the driver.
        percentile: Percentage of a block's ids that must fit its bit width; the rest are stored
            as PFOR exceptions.
        tokens_per_file: Soft limit on tokens per file, after which a task starts a new file.
    """
    spark = docs_df.sparkSession
    definition = spark.sparkContext.broadcast(Path(tokenizer_path).read_text("utf-8"))
    folder = files.new_folder(spark, folder)
    sort_keys = col("doc_id"), xxhash64("text")
    input_df = docs_df.select(col("doc_id").cast("long"), "text")

    def write_partition(batches: Batches) -> Iterator[Sequence]:
        chunks = _encode_batches(batches, definition, eos_token_id)
        for file_index, first_chunk in enumerate(chunks):
            filename = f"{TaskContext.get().partitionId():08d}-{file_index:05d}.pfor"
            with files.create(f"{folder}/{filename}") as file:
                counts = _write_file(
                    file, chain([first_chunk], chunks), percentile, tokens_per_file
                )
            yield [[value] for value in (filename, *counts)]

    sorted_df = input_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    files_df = materialize(
        map_batches(sorted_df, write_partition, MANIFEST_SCHEMA.rpartition(",")[0])
    )
    totals_df = with_running_totals(files_df, col("file"), ["n_tokens"])
    totals_df.selectExpr(
        *files_df.columns, "n_tokens_so_far - n_tokens AS start"
    ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's file manifest, which exists only if the write job completed."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the corpus, ``n_tokens`` and ``ids``.

    ``ids`` is an array or, with ``as_bytes``, a binary value of little-endian 32-bit integers.
    """
    files_df = files.repartition_by_file(
        read_manifest(spark, folder).select("file", "start"), "file"
    )
    ids_type = "binary" if as_bytes else "array<int>"
    read_partition = partial(_read_documents, Location(spark, folder).uri(), as_bytes)
    return map_batches(
        files_df,
        read_partition,
        f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}",
    )


class TokenFile:
    """Random-access reader for an open token file. ``documents`` holds its document records."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_offset = file.size() - _TRAILER.size
        n_blocks, n_docs, magic = _TRAILER.unpack(
            file.read_at(_TRAILER.size, trailer_offset)
        )
        if magic != MAGIC:
            raise ValueError("not a token file, or not a whole one")
        index_size = 8 * (n_blocks + 1) + _DOCUMENT_DTYPE.itemsize * n_docs
        index = file.read_at(index_size, trailer_offset - index_size)
        self._block_starts = np.frombuffer(index, "<i8", n_blocks + 1)
        self.documents = np.frombuffer(
            index, _DOCUMENT_DTYPE, n_docs, self._block_starts.nbytes
        )

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in ``[start, end)``, decoding only the blocks that contain them."""
        offsets = self._block_starts[start // pfor.BLOCK : -(-end // pfor.BLOCK) + 1]
        data = np.frombuffer(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return pfor.decode(data, offsets[:-1] - offsets[0])[start % pfor.BLOCK :][
            : end - start
        ]


def _encode_batches(
    batches: Batches, definition: Broadcast, eos_token_id: int
) -> Iterator[tuple]:
    """Yield the document records and token ids for each chunk of texts."""
    for chunk in W.chunks(batches):
        ids, counts = get_encoder(definition.value).encode(chunk["text"])
        records = np.zeros(len(chunk), _DOCUMENT_DTYPE)
        records["doc_id"] = chunk["doc_id"].fill_null(0)
        records["unnamed"] = chunk["doc_id"].is_null()
        records["n_tokens"] = counts + 1
        yield records, np.insert(ids, np.cumsum(counts), eos_token_id)


def _write_file(
    file: pa.NativeFile,
    chunks: Iterator[tuple],
    percentile: float,
    tokens_per_file: int,
) -> tuple[int, int]:
    """Write chunks until ``tokens_per_file`` is reached; return the document and token counts."""
    sizes = []
    records = []
    n_tokens = 0
    pending_ids = np.zeros(0, ID)

    def write_blocks(ids: np.ndarray) -> None:
        data, block_sizes = pfor.encode(ids, percentile)
        file.write(data)
        sizes.append(block_sizes)

    for documents, ids in chunks:
        records.append(documents)
        n_tokens += len(ids)
        ids = np.append(pending_ids, ids)
        full_blocks, pending_ids = np.split(ids, [len(ids) - len(ids) % pfor.BLOCK])
        write_blocks(full_blocks)
        if n_tokens >= tokens_per_file:
            break
    write_blocks(pending_ids)
    block_offsets = W.counts_to_offsets(np.concatenate(sizes))
    documents = np.concatenate(records)
    file.write(block_offsets.astype("<i8").tobytes() + documents.tobytes())
    file.write(_TRAILER.pack(len(block_offsets) - 1, len(documents), MAGIC))
    return len(documents), n_tokens


def _read_documents(
    folder: str, as_bytes: bool, batches: Batches
) -> Iterator[Sequence]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with files.open_file(f"{folder}/{entry['file']}") as file:
            token_file = TokenFile(file)
            doc_offsets = W.counts_to_offsets(token_file.documents["n_tokens"])
            batch_starts = W.run_starts(doc_offsets[:-1] // _IDS_PER_BATCH)
            for start, end in pairwise([*batch_starts, len(token_file.documents)]):
                documents = token_file.documents[start:end]
                ids = token_file.read(doc_offsets[start], doc_offsets[end])
                relative_offsets = doc_offsets[start : end + 1] - doc_offsets[start]
                yield (
                    pa.array(
                        documents["doc_id"].copy(), mask=documents["unnamed"].copy()
                    ),
                    entry["start"] + doc_offsets[start:end],
                    np.diff(relative_offsets),
                    (
                        W.to_binary(ids, relative_offsets * ID.itemsize)
                        if as_bytes
                        else pa.ListArray.from_arrays(
                            relative_offsets, ids.astype(np.int32)
                        )
                    ),
                )
