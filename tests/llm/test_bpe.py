import json
from hashlib import sha256
from itertools import pairwise
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lendframe.llm import pieces
from lendframe.llm.bpe import compile_tokenizer, decode_ids, encode_texts
from lendframe.llm.merge_automaton import MergeAutomaton
from lendframe.llm.pieces import resolve_tokenizer_path
from lendframe.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, round_trip_digests
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support.tables import multiset, make_df

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER]
)
FRAGMENTS = [*"aAsé'.,1!  \n\n\t  ́", "the", "'ll", "<|endoftext|>", "antidis" * 3]


def apply_merges_sequentially(tokens, merges):
    for left, right, merged in merges:
        while (left, right) in pairwise(tokens):
            i = list(pairwise(tokens)).index((left, right))
            tokens[i : i + 2] = [merged]
    return tokens


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.integers(), st.lists(st.text("ab", min_size=1, max_size=30), max_size=20))
def test_automaton_matches_sequential_merges(seed, words):
    rng, vocab, merges = Random(seed), ["a", "b"], []
    for _ in range(25):
        left, right = (min(rng.choices(range(len(vocab)), k=2)) for _ in range(2))
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    automaton = MergeAutomaton({0: "a", 1: "b"}, merges)
    for word in words + vocab:
        assert automaton.encode(word) == apply_merges_sequentially(
            list(map("ab".index, word)), merges
        )


@parametrize_tokenizers
def test_text_splitting_and_cache_overflow_preserve_token_ids(name, monkeypatch):
    monkeypatch.setattr(pieces, "_SLOT_BITS", 6)
    monkeypatch.setattr(pieces, "_REMEMBERED_IDS", 3000)
    reference = Tokenizer.from_file(resolve_tokenizer_path(name))
    rng = Random(0)
    encoder = compile_tokenizer(reference.to_str())
    for _ in range(30):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(60)
        ]
        expected = [
            encoding.ids
            for encoding in reference.encode_batch(texts, add_special_tokens=False)
        ]
        assert encoder(pa.array(texts)).to_pylist() == expected


@parametrize_tokenizers
def test_encode_and_decode_match_reference_tokenizer_on_edge_cases(spark, name):
    path = resolve_tokenizer_path(name)
    rows = make_edge_case_rows([generate_text(200_000, 0)])
    reference = Tokenizer.from_file(path)
    docs = documents(spark, rows, "TOKEN_IDS", "decoded", "other")
    result = decode_ids(encode_texts(docs, path), path)

    expected_ids = [
        reference.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    assert multiset(
        result.select("doc_id", "token_ids", "decoded", "other")
    ) == multiset(
        (
            doc_id,
            token_ids,
            reference.decode(token_ids, skip_special_tokens=False),
            "extra",
        )
        for (doc_id, _), token_ids in zip(rows, expected_ids)
    )


def test_decode_skips_null_and_unknown_ids(spark):
    df = make_df(
        spark, "token_ids array<int>", [(None,), ([],), ([-1, 0, None, 10**6, 1],)]
    )
    decoded = decode_ids(df, resolve_tokenizer_path(WORD_TOKENIZER)).select("decoded")
    assert multiset(decoded) == multiset([("",), ("",), ('! "',)])


def test_round_trip_digests_handle_text_null_and_empty_input(spark):
    def digest(text):
        return sha256(text.encode()).hexdigest()

    path = resolve_tokenizer_path(WORD_TOKENIZER)
    docs = documents(spark, [(1, "The !"), (2, None)])
    assert multiset(round_trip_digests(docs, path).drop("token_ids")) == multiset(
        [
            (1, 2, digest("518 256"), digest("the</w> !</w>")),
            (2, 0, digest(""), digest("")),
        ]
    )
    assert round_trip_digests(documents(spark, []), path).collect() == []


def test_compile_rejects_unsupported_tokenizer():
    definition = json.loads(
        Path(resolve_tokenizer_path(WORD_TOKENIZER)).read_text("utf-8")
    )
    definition["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        compile_tokenizer(json.dumps(definition))
