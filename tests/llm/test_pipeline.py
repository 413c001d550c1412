from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from lendframe.llm.pieces import resolve_tokenizer_path
from lendframe.llm.queries import WORD_TOKENIZER
from lendframe.sources.scratch import materialize
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support.tables import multiset, make_df

# The insults and the password are synthetic test data.
TOXIC_TEXTS = [
    f"{generate_text(30, n)} zorgwit {generate_text(30, -n)} quibwax"
    for n in range(1, 61)
]
CLEAN_TEXTS = [generate_text(80, f"clean {n}") for n in range(120)]
TEXT_WITH_SECRET = f"{generate_text(40, 'leak')} password=hunter2hunter2"
ROWS = make_edge_case_rows(
    [
        *TOXIC_TEXTS,
        *CLEAN_TEXTS,
        CLEAN_TEXTS[0] + " again",
        CLEAN_TEXTS[1].upper(),
        TEXT_WITH_SECRET,
    ]
)


def write_inputs(spark, data_dir, rows, labels):
    rows_with_source = [
        (*row, "en", ["a", "b", None][len(row[1] or "") % 3]) for row in rows
    ]
    docs_df = documents(spark, rows_with_source, "kept", "size", "row").withColumn(
        "n_chars", length("text")
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return docs_df


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    docs_df = write_inputs(
        spark, data_dir, ROWS, [(n, int(n < 60)) for n in range(10, 170)]
    )
    results = {"input": docs_df}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = materialize(stage(spark, docs_df, str(data_dir)))
    return {name: df.collect() for name, df in results.items()}


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_all_stages_except_last_preserve_columns(outputs):
    *stage_columns, _ = (list(rows[0].asDict()) for rows in outputs.values())
    assert all(columns == stage_columns[0] for columns in stage_columns)


def test_drops_labelled_and_unlabelled_toxic_documents(outputs):
    assert ids(outputs["input"]) - ids(outputs["toxicity"]) == Counter(range(60))


def test_removes_near_duplicates_and_duplicate_rows(outputs):
    removed_ids = ids(outputs["toxicity"]) - ids(outputs["near_duplicates"])
    assert removed_ids == Counter([180, 181, ROWS[-2][0]])


def test_redaction_changes_only_the_secret(outputs):
    (changed_row,) = set(outputs["secrets"]) - set(outputs["near_duplicates"])
    assert changed_row.text == TEXT_WITH_SECRET.replace(
        "password=hunter2hunter2", "[REDACTED]"
    )
    assert changed_row.n_chars == len(changed_row.text)
    assert ids(outputs["secrets"]) == ids(outputs["near_duplicates"])


def test_mixing_samples_rows_at_most_twice_and_all_are_tokenized(outputs):
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    assert set(outputs["mixing"]) <= set(outputs["secrets"])
    assert max(ids(outputs["mixing"]).values()) == 2
    assert multiset((row.doc_id, row.token_ids) for row in outputs["bpe"]) == multiset(
        (row.doc_id, reference_tokenizer.encode(row.text or "").ids)
        for row in outputs["mixing"]
    )


def test_all_stages_handle_long_text_tied_rows_and_missing_n_chars(spark, tmp_path):
    long_text = generate_text(200_000, "long")
    tied_rows = [(2, CLEAN_TEXTS[0], lang) for lang in ("fr", "de")]
    docs_df = documents(
        spark,
        [
            (0, f"{long_text} token=hunter2hunter2"),
            (1, f"{long_text} and more"),
            *tied_rows,
        ],
    )
    write_inputs(spark, tmp_path, [], [(2, 0)])
    *cleaning_stages, (_, encode) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))

    assert set(multiset(docs_df)) == {
        (0, f"{long_text} [REDACTED]", None, None),
        (*tied_rows[1], None),
    }
    assert (
        encode(spark, docs_df, str(tmp_path)).agg(F.max("n_tokens")).first()[0]
        > 200_000
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_inputs(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
