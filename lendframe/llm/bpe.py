"""Byte-pair encoding and decoding of a corpus with a compiled tokenization automaton."""

import json
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lendframe.llm.arrays import counts_to_offsets, to_struct_array
from lendframe.llm.merge_automaton import MergeAutomaton
from lendframe.llm.pieces import ENCODING_SLICE_BYTES, ID_LIST_TYPE, PieceEncoder
from lendframe.llm.tasks import WorkerSingleton, map_texts, with_struct_fields

# Sentinel for the end-of-word suffix. It is outside the byte-level alphabet, so no word contains it.
_WORD_END = "\0"
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
_ROWS_PER_DECODE = 1000


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Add a column of token ids using the byte-level BPE tokenizer in a ``tokenizer.json`` file.

    Every row, including duplicates, is encoded independently with no truncation or shuffle. A null
    or empty text produces no ids. Special tokens in the text are mapped to their ids, but none are
    inserted. An existing ``output_col`` is overwritten and other columns pass through. Empty input
    produces empty output.
    """
    config_json = Path(tokenizer_path).read_text("utf-8")
    encoder = WorkerSingleton(docs.sparkSession, lambda: compile_tokenizer(config_json))
    ids = map_texts(
        text_col, ID_LIST_TYPE, lambda texts: encoder.value(texts), ENCODING_SLICE_BYTES
    )
    return docs.withColumn(output_col, ids)


def decode_ids(
    df: DataFrame,
    tokenizer_path: str,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add a column of decoded text by looking up the token string for each id.

    Tokens are joined by the tokenizer's decoder, or by spaces if it has none. A null list decodes
    to an empty string, and null or unknown ids are skipped. An existing ``output_col`` is
    overwritten.
    """
    config_json = Path(tokenizer_path).read_text("utf-8")
    decoder = WorkerSingleton(df.sparkSession, lambda: _TokenDecoder(config_json))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for start in range(0, len(id_lists), _ROWS_PER_DECODE):
                yield decoder.value(id_lists.slice(start, _ROWS_PER_DECODE))

    return df.withColumn(output_col, arrow_udf(decode, "string")(ids_col))


def encode_and_decode(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    small_cache: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``decoded`` columns in a single Python worker.

    Equivalent to :func:`encode_texts` followed by :func:`decode_ids`.
    """
    config_json = Path(tokenizer_path).read_text("utf-8")
    codec = WorkerSingleton(
        docs.sparkSession,
        lambda: (
            _TokenDecoder(config_json),
            compile_tokenizer(config_json, small_cache),
        ),
    )

    def round_trip(texts: pa.Array) -> pa.Array:
        decode, encode = codec.value
        ids = encode(texts)
        return to_struct_array(token_ids=ids, decoded=decode(ids))

    return_type = pa.struct({"token_ids": ID_LIST_TYPE, "decoded": pa.string()})
    return with_struct_fields(
        docs, map_texts(text_col, return_type, round_trip, ENCODING_SLICE_BYTES)
    )


def compile_tokenizer(config_json: str, small_cache: bool = False) -> PieceEncoder:
    """Build an encoder from a tokenizer's JSON config.

    Raises ValueError if the tokenizer's output cannot be reproduced exactly.
    """
    tokenizer = _AutomatonTokenizer(config_json)
    return PieceEncoder(tokenizer, tokenizer.special, small_cache)


class _TokenDecoder:
    def __init__(self, config_json: str) -> None:
        config = json.loads(config_json)
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        self._labels = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )
        self._decoder = _load_tokenizer_without_model(config).decoder

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._labels)))
        tokens = self._labels.take(pc.if_else(in_range, ids, None))
        offsets = counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = counts_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        if self._decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(map(self._decoder.decode, token_lists.to_pylist()), pa.string())


class _AutomatonTokenizer:
    """Applies the tokenizer's normalizer and pre-tokenizer, then encodes with the automaton."""

    def __init__(self, config_json: str) -> None:
        config = json.loads(config_json)
        _validate_settings(config)
        tokenizer = _load_tokenizer_without_model(config)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._word_end = _WORD_END if config["model"].get("end_of_word_suffix") else ""
        self._automaton = _build_automaton(config["model"])

    def __call__(self, pieces: pa.Array) -> pa.ListArray:
        return pa.array(
            map(self._encode, pieces.to_numpy(zero_copy_only=False)), ID_LIST_TYPE
        )

    def _encode(self, piece: str) -> list[int]:
        ids = []
        for part in self._special_pattern.split(piece):
            if part in self.special:
                ids.append(self.special[part])
                continue
            if self._normalizer is not None:
                part = self._normalizer.normalize_str(part)
            for word, _ in self._splitter.pre_tokenize_str(part):
                ids += self._automaton.encode(word + self._word_end)
        return ids


def _load_tokenizer_without_model(config: dict) -> Tokenizer:
    """Load the tokenizer with an empty model, as ``tokenizers`` never frees a model's memory."""
    empty_model = {"type": "BPE", "vocab": {}, "merges": []}
    return Tokenizer.from_str(
        json.dumps({**config, "model": empty_model, "added_tokens": []})
    )


def _build_automaton(model: dict) -> MergeAutomaton:
    vocabulary = model["vocab"]
    suffix = model.get("end_of_word_suffix")
    alphabet = sorted(ByteLevel.alphabet())
    symbols = {vocabulary[char]: char for char in alphabet}
    if suffix:
        symbols |= {vocabulary[char + suffix]: char + _WORD_END for char in alphabet}
    merges, known_ids = [], set(symbols)
    for merge in model["merges"]:
        first, second = merge.split(" ") if isinstance(merge, str) else merge
        left = vocabulary[first]
        right = vocabulary[second]
        merged = vocabulary[first + second]
        if left not in known_ids or right not in known_ids or merged in known_ids:
            raise ValueError(
                f"the merge {merge} does not make a new token from two earlier ones"
            )
        merges.append((left, right, merged))
        known_ids.add(merged)
    return MergeAutomaton(symbols, merges)


def _validate_settings(config: dict) -> None:
    model = config["model"]
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(config["pre_tokenizer"]):
        raise ValueError("only byte-level BPE tokenizers can be compiled")
    unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    for token in config["added_tokens"]:
        unsupported += [name for name in _UNSUPPORTED_TOKEN_OPTIONS if token[name]]
    if unsupported:
        raise ValueError(f"unsupported tokenizer options: {', '.join(unsupported)}")
