"""Pipeline from raw documents to token ids: filter, deduplicate, redact, mix and tokenize.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the input columns. Every stage handles nulls, empty or very long texts, duplicate
rows, extra columns and empty input. Stages that run Python limit the session's Arrow batch size
and their own cache sizes so that they fit on 3 GB executors.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lendframe.llm.mixing import mix_sources
from lendframe.llm.near_duplicates import drop_near_duplicates
from lendframe.llm.pieces import resolve_tokenizer_path
from lendframe.llm.queries import (
    MIX_MAX_EPOCHS,
    MIX_VOLUME,
    WORD_TOKENIZER,
    read_corpus_table,
    assign_round_robin_weights,
    round_trip_digests,
)
from lendframe.llm.secret_scan import infer_corpus_formats, redact_secrets
from lendframe.llm.tasks import limit_arrow_batch_size
from lendframe.llm.toxicity import drop_toxic, fit_toxicity_model
from lendframe.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a neural network trained on the ``labels`` table.

    Documents with no words are kept.
    """
    limit_arrow_batch_size(spark)
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per near-duplicate cluster.

    Rows with no words or a null id are kept.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` if present. Preserves all rows and nulls."""
    limit_arrow_batch_size(spark)
    redacted_df = redact_secrets(docs, infer_corpus_formats(docs))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each row up to twice with the same id.

    A null source sorts last, a null text has zero words, and duplicate rows are sampled separately.
    """
    return mix_sources(
        docs, assign_round_robin_weights(docs), MIX_VOLUME, MIX_MAX_EPOCHS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count, and digests of the ids and the decoded text.

    A null or empty text produces no ids.
    """
    limit_arrow_batch_size(spark)
    return round_trip_digests(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), small_cache=True
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
