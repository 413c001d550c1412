"""Score documents for toxicity with a recurrent network trained on a labelled sample."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit, xxhash64

from lendframe.llm.sketches import ShingleSets
from lendframe.llm.tasks import WorkerSingleton, map_texts, iter_slices
from lendframe.llm.window_classifier import WindowClassifier
from lendframe.operators.joins import summarize, union_all


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    rows_per_class: int = 1500,
    bytes_per_class: int = 6 << 20,
    seed: int = 0,
) -> WindowClassifier:
    """Train the classifier on the 0/1 document labels in ``labels_df`` (``doc_id``, ``toxic``).

    Training runs in a single task on a hash-based sample of at most ``rows_per_class`` texts and
    ``bytes_per_class`` bytes per class. Texts larger than a tenth of the byte limit are excluded,
    and near-duplicates are removed. Null texts, ids and labels are ignored, as are labels with no
    matching document. A document with conflicting labels is treated as toxic.
    """
    valid_labels_df = labels_df.selectExpr("doc_id", "int(toxic) AS toxic").filter(
        "toxic IN (0, 1)"
    )
    doc_labels_df = summarize(valid_labels_df, ["doc_id"], toxic="max(toxic)")
    matched_df = doc_labels_df.join(docs_df.select("doc_id"), "doc_id", "left_semi")
    hashed_df = matched_df.withColumn("lot", xxhash64(lit(seed), "doc_id"))
    sampled_df = union_all(
        hashed_df.filter(f"toxic = {label}").sort("lot").limit(rows_per_class)
        for label in (0, 1)
    )
    texts_df = docs_df.select("doc_id", "text").join(broadcast(sampled_df), "doc_id")
    eligible_df = texts_df.filter(f"octet_length(text) <= {bytes_per_class // 10}")
    deduplicated_df = summarize(eligible_df, ["toxic", "lot"], text="min(text)")
    cumulative_bytes = expr(
        "sum(octet_length(text)) OVER (PARTITION BY toxic ORDER BY lot)"
    )
    training_df = deduplicated_df.withColumn("so_far", cumulative_bytes).filter(
        f"so_far <= {bytes_per_class}"
    )

    def train_model(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("lot")
        texts = sample["text"].combine_chunks().cast(pa.string())
        labels = sample["toxic"].to_numpy()
        unique_indices = _get_unique_texts(texts, labels)
        model = WindowClassifier.fit(
            texts.take(unique_indices), labels[unique_indices], seed
        )
        return pa.table({"model": [model.to_bytes()]})

    model_rows = (
        training_df.groupBy().applyInArrow(train_model, "model binary").collect()
    )
    return (
        WindowClassifier.from_bytes(model_rows[0].model)
        if model_rows
        else WindowClassifier(prior=0.0)
    )


def score_toxicity(
    docs_df: DataFrame,
    model: WindowClassifier,
    text_col: str = "text",
    output: str = "toxicity",
) -> DataFrame:
    """Add a toxicity score from 0 to 1, taken from each text's highest-scoring passage of windows.

    Each row is scored independently on its full text, with no shuffle, so identical texts get the
    same score. A text that is null or has no words scores 0. Other columns are preserved, except
    that an existing ``output`` column is replaced. Empty input produces an empty result.
    """
    return docs_df.withColumn(output, _toxicity_score_column(docs_df, model, text_col))


def drop_toxic(
    docs_df: DataFrame, model: WindowClassifier, threshold: float = 0.5
) -> DataFrame:
    """Return, unchanged, the rows whose ``text`` scores below ``threshold`` in :func:`score_toxicity`."""
    return docs_df.filter(_toxicity_score_column(docs_df, model, "text") < threshold)


def _toxicity_score_column(
    docs_df: DataFrame, model: WindowClassifier, text_col: str
) -> Column:
    broadcast_model = WorkerSingleton(docs_df.sparkSession, lambda: model)
    return map_texts(
        text_col,
        pa.float64(),
        lambda texts: pa.array(broadcast_model.value.score(texts)),
    )


def _get_unique_texts(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return the indices of texts that are not near-duplicates of an earlier one in their class.

    Duplicates would make rare words look toxic.
    """
    bands = np.vstack(
        [
            ShingleSets.of(texts[rows], 3).bands(4)
            for rows in iter_slices(texts, 1 << 20)
        ]
    )
    seen_by_label, unique_indices = (set(), set()), []
    for i, (band_keys, label) in enumerate(zip(bands.tolist(), labels)):
        if seen_by_label[label].isdisjoint(band_keys):
            unique_indices.append(i)
        seen_by_label[label].update(band_keys)
    return np.array(unique_indices, np.int64)
