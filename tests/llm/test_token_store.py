import zlib
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lendframe.llm.addressable_codes import (
    CodeFileReader,
    find_optimal_widths,
    write_codes,
)
from lendframe.llm.pieces import resolve_tokenizer_path
from lendframe.llm.queries import BYTE_TOKENIZER, run_token_store
from lendframe.llm.token_store import read_token_store, lookup_tokens, write_token_store
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support.tables import multiset, make_df

ROWS = make_edge_case_rows(
    [generate_text(size, size) for size in (30_000, *range(100, 130))]
) + [(-5, "first")]


def encode_values(values) -> bytes:
    sink = pa.BufferOutputStream()
    write_codes(sink, pa.array([7]), pa.array([values], pa.list_(pa.int32())))
    return sink.getvalue().to_pybytes()


def expected_stream(eos_id):
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    rows = sorted(ROWS, key=lambda row: (row[0] is None, row[0]))
    ids = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids + [eos_id]
        for _, text in rows
    ]
    return list(
        zip([row[0] for row in rows], accumulate(map(len, ids), initial=0), ids)
    )


@pytest.mark.parametrize("count", [1, 3, 512, 513, 5000])
@pytest.mark.parametrize("bits", [0, 7, 16, 31])
def test_tokens_round_trip_through_random_access_and_bulk_reads(count, bits):
    widths = bits * np.random.default_rng(count).random(count) ** 2
    values = (2**widths - 1).astype(int).tolist()
    reader = CodeFileReader(pa.BufferReader(encode_values(values)))
    assert [reader.token(position) for position in range(count)] == values
    assert [column.to_pylist() for column in reader.documents()] == [[7], [values]]
    with pytest.raises(IndexError):
        reader.token(count)


def test_small_ids_encode_compactly_and_token_lookup_reads_few_bytes():
    values = [
        50_000 if position % 50 == 0 else position % 16 for position in range(100_000)
    ]
    data, read_sizes = encode_values(values), []

    class CountingFile:
        def read_at(self, size, offset):
            read_sizes.append(size)
            return data[offset : offset + size]

    assert find_optimal_widths(np.array(values)) == [4, 12] and len(data) < 0.7 * len(
        values
    )
    assert (
        CodeFileReader(CountingFile()).token(77_750) == 50_000 and sum(read_sizes) < 120
    )


def test_rejects_invalid_file_format():
    with pytest.raises(ValueError, match="not a file"):
        CodeFileReader(pa.BufferReader(bytes(100)))


def test_multi_file_store_reads_as_one_stream_and_ignores_orphan_file(
    strained, tmp_path
):
    store_dir = str(tmp_path)
    docs_df = documents(strained, ROWS, "start", "file", "token_ids")
    write_token_store(
        docs_df,
        store_dir,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        50256,
        file_tokens=1000,
    )
    (tmp_path / "codes" / "00000000-000000-abandoned.dac").write_bytes(
        encode_values([1, 2, 3])
    )
    expected = expected_stream(50256)

    assert len(list(Path(store_dir, "codes").iterdir())) > 6
    assert multiset(read_token_store(strained, store_dir)) == multiset(expected)
    stream = list(chain(*(ids for _, _, ids in expected)))
    valid_positions = [*range(0, len(stream), 37), len(stream) - 1]
    positions_df = make_df(
        strained, "position long", zip([*valid_positions, 0, -1, len(stream), None])
    )
    assert multiset(lookup_tokens(positions_df, store_dir)) == multiset(
        (n, stream[n]) for n in set(valid_positions)
    )


def test_path_without_scheme_resolves_against_hadoop_working_directory(spark, tmp_path):
    hadoop = spark._jvm.org.apache.hadoop.fs
    filesystem = hadoop.FileSystem.get(spark._jsc.hadoopConfiguration())
    original_dir = filesystem.getWorkingDirectory()
    filesystem.setWorkingDirectory(hadoop.Path(str(tmp_path)))
    try:
        write_token_store(
            documents(spark, ROWS),
            "my tokens",
            resolve_tokenizer_path(BYTE_TOKENIZER),
            0,
        )
    finally:
        filesystem.setWorkingDirectory(original_dir)
    assert {path.name for path in (tmp_path / "my tokens").iterdir()} == {
        "codes",
        "manifest",
    }
    assert multiset(read_token_store(spark, str(tmp_path / "my tokens"))) == multiset(
        expected_stream(0)
    )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd rows", "no rows"])
def test_job_returns_offset_and_checksum_per_document(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert multiset(run_token_store(spark, str(tmp_path))) == multiset(
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in (expected_stream(0) if rows else [])
    )
