"""Write and read a corpus as compressed token ids, sorted by ``doc_id``.

A folder contains one ``.tokens`` file per ``doc_id`` range and a Parquet ``index`` with one row per block.
The index is committed last and only references files from successful tasks, so readers never see partial output
from a lost executor. Each file is a sequence of independently decodable blocks of complete documents.
Block layout (little-endian):

    magic "TMK1"; uint32 CRC-32 of the rest of the block
    uint32 each: vocabulary size, document count, token count, code word count, CRC-32 of the token ids as uint32
    int64 doc_id per document, then uint32 token count per document
    uint16 code word count per range coder lane, then the uint32 code words
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tillmark.errors import DataQualityError
from tillmark.functions.expressions import named_columns, over
from tillmark.llm.arrays import (
    numpy_to_list_array,
    lengths_to_offsets,
    list_array_to_numpy,
)
from tillmark.llm.byte_pairs import text_encoder
from tillmark.llm.documents import deduplicate_by_id
from tillmark.llm.range_coder import MAX_VOCABULARY, count_lanes, decode_ids, encode_ids
from tillmark.llm.stores import locate
from tillmark.llm.tasks import MEGABYTE, Columns, blocks, map_partitions
from tillmark.llm.word_cache import read_tokenizer
from tillmark.session import get_shuffle_partitions
from tillmark.sources.files import FileSystem
from tillmark.sources.scratch import eager_shuffle_cleanup

_MAGIC = b"TMK1"
_SEAL = struct.Struct("<4sI")
_HEADER = struct.Struct("<5I")
_ARRAY_TYPES = ("<i8", "<u4", "<u2", "<u4")
_INDEX_SCHEMA = "shard int, file string, offset long, size long, first_doc_id long, n_ids long, ids_before long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int = 0,
    block_bytes: int = 4 * MEGABYTE,
) -> None:
    """Tokenize each text, append ``eos_id``, and write blocks of about ``block_bytes`` of text to a new ``folder``.

    Null and empty texts produce only the EOS token, and invalid UTF-8 is replaced with U+FFFD. Null and duplicate
    ids are handled as in :func:`deduplicate_by_id`, and other columns are ignored. Empty input produces an empty
    index.
    """
    spark = docs.sparkSession
    tokenizer_definition = read_tokenizer(spark, tokenizer_path)
    folder = FileSystem(spark, folder).make_folder(folder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        block_iter = blocks(batches, block_bytes)
        if (first_block := next(block_iter, None)) is None:
            return
        encoder = text_encoder(tokenizer_definition)
        shard = TaskContext.get().partitionId()
        token_offset = 0
        filename = f"{shard:07d}-{uuid.uuid4().hex}.tokens"
        filesystem, path = locate(f"{folder}/{filename}")
        with filesystem.open_output_stream(path) as file:
            for block in chain([first_block], block_iter):
                doc_ids, (ids, offsets) = block[
                    "doc_id"
                ].to_numpy(), list_array_to_numpy(encoder.encode(block["text"]))
                ids = np.insert(ids, offsets[1:], eos_id)
                content = pack_block(
                    doc_ids,
                    np.diff(offsets) + 1,
                    ids,
                    max(encoder.vocabulary_size, eos_id + 1),
                )
                entry = {
                    "shard": shard,
                    "file": filename,
                    "offset": file.tell(),
                    "size": file.write(content),
                }
                entry |= {
                    "first_doc_id": doc_ids[0],
                    "n_ids": len(ids),
                    "ids_before": token_offset,
                }
                yield {column: [value] for column, value in entry.items()}
                token_offset += len(ids)

    sorted_docs = (
        deduplicate_by_id(docs.selectExpr("bigint(doc_id) AS doc_id", "text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .selectExpr("doc_id", "make_valid_utf8(text) AS text")
    )
    with eager_shuffle_cleanup(spark):
        map_partitions(sorted_docs, write_shard, _INDEX_SCHEMA).write.parquet(
            f"{folder}/index"
        )


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read token files into a DataFrame with one row per document.

    The columns are ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids_crc32`` and, if ``with_ids``
    is set, ``ids``. Every block is decoded and its checksums verified; a corrupt block fails the job.
    """
    folder = FileSystem(spark, folder).qualified(folder)
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    shard_starts = (
        index.groupBy("shard")
        .agg(*named_columns(n_ids="sum(n_ids)"))
        .selectExpr("shard", f"sum(n_ids) {over(order='shard')} - n_ids AS shard_start")
    )
    entries = index.join(shard_starts, "shard").selectExpr(
        "file", "offset", "size", "shard_start + ids_before AS start"
    )

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            filesystem, path = locate(f"{folder}/{entry['file']}")
            with filesystem.open_input_file(path) as file:
                doc_ids, lengths, ids = unpack_block(
                    file.read_at(entry["size"], entry["offset"])
                )
            offsets = lengths_to_offsets(lengths)
            yield {
                "doc_id": doc_ids,
                "start": entry["start"] + offsets[:-1],
                "n_tokens": lengths,
                "ids_crc32": [
                    _ids_crc32(ids[start:end]) for start, end in pairwise(offsets)
                ],
                "ids": numpy_to_list_array(ids, offsets),
            }

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", ids array<int>" if with_ids else ""
    )
    return map_partitions(
        entries.repartition(get_shuffle_partitions(spark)), read_blocks, schema
    )


def pack_block(
    doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray, vocabulary_size: int
) -> bytes:
    """Serialize one block of a token file."""
    if not 0 <= ids.min() <= ids.max() < vocabulary_size <= MAX_VOCABULARY:
        raise ValueError(
            f"ids must lie within a vocabulary of at most {MAX_VOCABULARY} tokens"
        )
    lane_sizes, code_words = encode_ids(ids, vocabulary_size)
    header = _HEADER.pack(
        vocabulary_size, len(doc_ids), len(ids), len(code_words), _ids_crc32(ids)
    )
    body = b"".join(
        [
            header,
            *map(
                np.ndarray.astype,
                (doc_ids, lengths, lane_sizes, code_words),
                _ARRAY_TYPES,
            ),
        ]
    )
    return _SEAL.pack(_MAGIC, zlib.crc32(body)) + body


def unpack_block(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialize a block from :func:`pack_block` into document ids, document lengths and token ids."""
    preamble = content[: _SEAL.size]
    body = content[_SEAL.size :]
    if preamble != _SEAL.pack(_MAGIC, zlib.crc32(body)):
        raise DataQualityError("a block of token ids is damaged")
    vocabulary_size, n_docs, n_ids, n_code_words, checksum = _HEADER.unpack_from(body)
    fields = [
        ("", dtype, (size,))
        for dtype, size in zip(
            _ARRAY_TYPES, (n_docs, n_docs, count_lanes(n_ids), n_code_words)
        )
    ]
    doc_ids, lengths, lane_sizes, code_words = (
        arr.copy() for arr in np.frombuffer(body, fields, 1, _HEADER.size)[0]
    )
    ids = decode_ids(lane_sizes, code_words, n_ids, vocabulary_size)
    if _ids_crc32(ids) != checksum:
        raise DataQualityError(
            "a block of token ids decodes to other ids than were written"
        )
    return doc_ids, lengths, ids


def _ids_crc32(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4"))
