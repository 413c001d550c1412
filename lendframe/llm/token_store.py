"""Store a tokenized corpus as one stream of ids, in binary files with random access to every token.

A store is a directory with files of directly addressable codes in ``codes/`` and a Parquet
``manifest`` of each file's start offset in the stream. Every task attempt writes unique file names
and Spark commits the manifest, so orphaned files from a lost executor are never read.
"""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_last, col, lit, substring
from tokenizers import Tokenizer

from lendframe.llm.addressable_codes import CodeFileReader, write_codes
from lendframe.llm.pieces import ENCODING_SLICE_BYTES, ID_LIST_TYPE, PieceEncoder
from lendframe.llm.tasks import WorkerSingleton, iter_slices, text_or_empty
from lendframe.operators.joins import lookup_join
from lendframe.operators.ordered import with_running_aggregates
from lendframe.session import get_shuffle_partitions
from lendframe.sources.files import HadoopFileSystem, write_parquet
from lendframe.sources.scratch import materialize

TOKENS_PER_FILE = 1 << 21

# The symbol that represents a space in a byte-level vocabulary.
_SPACE_SYMBOL = "Ġ"


def write_token_store(
    docs_df: DataFrame,
    store_path: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize each ``text``, append ``end_id`` and write all ids in ascending ``doc_id`` order.

    ``store_path`` is a path or URI accessible to all executors, and must not already contain a
    store. A file is closed once it reaches ``file_tokens`` ids; documents are never split across
    files. A null or empty text produces only the end id. Rows with a null ``doc_id`` sort last,
    and rows with a duplicate ``doc_id`` are all written, ordered by text. Other columns are
    ignored. Empty input produces no token files.
    """
    if end_id < 0:
        raise ValueError("end_id must not be negative")
    tokenizer = _LibraryTokenizer(tokenizer_path)
    encoder = WorkerSingleton(
        docs_df.sparkSession, lambda: PieceEncoder(tokenizer, tokenizer.special)
    )
    codes_uri = _resolve_codes_uri(docs_df.sparkSession, store_path)

    def encode_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, pa.ListArray]]:
        for batch in batches:
            texts = batch["text"].cast(pa.string())
            for rows in iter_slices(texts, min(ENCODING_SLICE_BYTES, 2 * file_tokens)):
                yield batch["doc_id"][rows], _append_end_id(
                    encoder.value(texts[rows]), end_id
                )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = fs.FileSystem.from_uri(codes_uri)
        filesystem.create_dir(path)
        for i, (doc_ids, ids) in enumerate(
            _batch_by_token_count(encode_batches(batches), file_tokens)
        ):
            file_name = (
                f"{TaskContext.get().partitionId():08d}-{i:06d}-{uuid4().hex}.dac"
            )
            with filesystem.open_output_stream(f"{path}/{file_name}") as file:
                write_codes(file, doc_ids, ids)
            yield pa.record_batch({"file": [file_name], "n_tokens": [len(ids.values)]})

    sort_keys = [asc_nulls_last("doc_id"), asc("text")]
    input_df = docs_df.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty("text").alias("text")
    )
    # A text prefix reduces skew from duplicate ids while keeping the sampled range bounds small.
    partitioned_df = input_df.repartitionByRange(sort_keys[0], substring("text", 1, 64))
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys)
    files_df = materialize(
        sorted_df.mapInArrow(write_partition, "file string, n_tokens long")
    )
    stream_df = files_df.withColumn("stream", lit(0))
    offsets_df = with_running_aggregates(
        stream_df, ["stream"], ["file"], before={"start": ("sum", "n_tokens")}
    )
    manifest_df = offsets_df.selectExpr(
        "file", "coalesce(start, 0) AS start", "n_tokens"
    )
    write_parquet(manifest_df, f"{store_path}/manifest")


def read_token_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Return one row per document: ``doc_id``, its ``start`` offset and its ``token_ids``."""
    return map_token_store(
        spark, store_path, lambda ids: {"token_ids": ids}, "token_ids array<int>"
    )


def map_token_store(
    spark: SparkSession,
    store_path: str,
    func: Callable[[pa.ListArray], Mapping[str, pa.Array]],
    schema: str,
) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` and the columns ``func`` derives from its ids."""
    codes_uri = _resolve_codes_uri(spark, store_path)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = fs.FileSystem.from_uri(codes_uri)
        for batch in batches:
            for entry in batch.to_pylist():
                with filesystem.open_input_file(f"{path}/{entry['file']}") as file:
                    doc_ids, ids = CodeFileReader(file).documents()
                starts = ids.offsets.to_numpy()[:-1].astype("int64") + entry["start"]
                yield pa.record_batch({"doc_id": doc_ids, "start": starts, **func(ids)})

    files_df = _read_manifest(spark, store_path).repartitionByRange(
        get_shuffle_partitions(spark), "start"
    )
    return files_df.mapInArrow(read_partition, f"doc_id long, start long, {schema}")


def lookup_tokens(positions_df: DataFrame, store_path: str) -> DataFrame:
    """Look up the ``token_id`` at each distinct ``position`` in the stream using random access.

    Null and out-of-range positions are dropped.
    """
    codes_uri = _resolve_codes_uri(positions_df.sparkSession, store_path)

    def fetch_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = fs.FileSystem.from_uri(codes_uri)
        for batch in batches:
            ids = []
            for file_name, rows in groupby(batch.to_pylist(), lambda row: row["file"]):
                with filesystem.open_input_file(f"{path}/{file_name}") as file:
                    read_token = CodeFileReader(file).token
                    ids += [read_token(row["position"] - row["start"]) for row in rows]
            yield pa.record_batch(
                {"position": batch["position"], "token_id": pa.array(ids, "i4")}
            )

    buckets_expr = f"sequence(start DIV {TOKENS_PER_FILE}, (start + n_tokens - 1) DIV {TOKENS_PER_FILE})"
    files_df = _read_manifest(positions_df.sparkSession, store_path).selectExpr(
        "*", f"explode({buckets_expr}) AS stretch"
    )
    requested_df = positions_df.selectExpr("bigint(position) AS position").distinct()
    requested_df = requested_df.selectExpr(
        "position", f"position DIV {TOKENS_PER_FILE} AS stretch"
    )
    matched_df = lookup_join(requested_df, files_df, ["stretch"], "inner")
    matched_df = matched_df.filter("position >= start AND position < start + n_tokens")
    return matched_df.sortWithinPartitions("position").mapInArrow(
        fetch_tokens, "position long, token_id int"
    )


def _read_manifest(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema("file string, start long, n_tokens long").parquet(
        f"{store_path}/manifest"
    )


def _resolve_codes_uri(spark: SparkSession, store_path: str) -> str:
    """Resolve the URI as Spark does for the manifest; PyArrow would treat a bare path as local."""
    return HadoopFileSystem(spark, store_path).uri(f"{store_path}/codes")


class _LibraryTokenizer:
    """Encodes pre-tokenized pieces with the Hugging Face ``tokenizers`` library."""

    def __init__(self, tokenizer_path: str) -> None:
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.special = [token.content for token in added_tokens]
        vocabulary = self._tokenizer.get_vocab().items()
        self._word_starts = np.array(
            [token_id for token, token_id in vocabulary if token[0] == _SPACE_SYMBOL]
        )

    def __call__(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces. For speed, plain words are concatenated, then split at word-start tokens."""
        is_word = pc.match_substring_regex(pieces, r"^ \pL+$").to_numpy(
            zero_copy_only=False
        )
        strings = pieces.to_numpy(zero_copy_only=False)
        chunks = [
            "".join(chunk)
            for chunk in np.array_split(strings[is_word], 1 + is_word.sum() // 64)
        ]
        ids = self._encode(chunks).flatten().to_numpy()
        starts = np.flatnonzero(np.isin(ids, self._word_starts))
        if len(starts) != is_word.sum():
            return self._encode(strings.tolist())
        word_ids = pa.ListArray.from_arrays(np.append(starts, len(ids)), ids)
        non_word_ids = self._encode(strings[~is_word].tolist())
        indices = (
            np.where(is_word, np.cumsum(is_word), len(word_ids) + np.cumsum(~is_word))
            - 1
        )
        return pa.concat_arrays([word_ids, non_word_ids]).take(indices)

    def _encode(self, texts: list[str]) -> pa.ListArray:
        # A Spark task gets one core, but the library defaults to one thread per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)


def _append_end_id(ids: pa.ListArray, end_id: int) -> pa.ListArray:
    offsets = ids.offsets.to_numpy()
    values = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
    return pa.ListArray.from_arrays(offsets + np.arange(len(offsets)), values)


def _batch_by_token_count(
    chunks: Iterable[tuple[pa.Array, pa.ListArray]], file_tokens: int
) -> Iterator[list[pa.Array]]:
    buffer, token_count = [], 0
    for doc_ids, ids in chunks:
        buffer.append((doc_ids, ids))
        token_count += len(ids.values)
        if token_count >= file_tokens:
            columns = list(map(pa.concat_arrays, zip(*buffer)))
            buffer = []
            token_count = 0
            yield columns
    if buffer:
        yield list(map(pa.concat_arrays, zip(*buffer)))
