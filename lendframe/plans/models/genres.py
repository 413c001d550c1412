"""Genre classification from a book's title, publisher and shelf mark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from lendframe.functions.text import fold
from lendframe.operators.joins import lookup_join, summarize, with_group_aggregates
from lendframe.plans.discovery.duplicates import find_spelling_variants
from lendframe.plans.shared import get_editions
from lendframe.sources.scratch import materialize
from lendframe.sources.store import open_store
from lendframe.spec import TableProvider

FIRST_SCORED_YEAR = 2015

# Dirichlet smoothing: pseudo-tokens added to each genre, following the overall token distribution.
_PRIOR_TOKENS = 1000


def genre_from_title(
    tables: TableProvider, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Predict the genre of recent or unlabelled books, training on all other books.

    Spelling variants of a genre are normalized to the most frequent spelling. Books with only
    out-of-vocabulary tokens fall back to the most frequent genre.
    """
    books = get_editions(
        tables, "title", "genre", "edition_year", "publisher", "shelf_mark"
    )
    is_training = (
        f"genre IS NOT NULL AND coalesce(edition_year < {first_scored_year}, true)"
    )
    tokenized = materialize(
        _with_tokens(books).selectExpr(
            "isbn", "genre", "tokens", f"{is_training} AS is_example"
        )
    )
    training_df = tokenized.filter("is_example")
    scoring_df = tokenized.filter("NOT is_example")
    variants = materialize(find_spelling_variants(training_df, "genre", plurals=True))
    labels = variants.selectExpr("spelling AS genre", "preferred AS label")
    fallback_genre = variants.selectExpr(
        "max(struct(row_count, spelling)).spelling"
    ).first()[0]

    predictions = _predict_naive_bayes(
        lookup_join(training_df, labels, ["genre"]), scoring_df
    )
    predicted_genre = coalesce("label", lit(fallback_genre)).alias("predicted_genre")
    return scoring_df.join(predictions, "isbn", "left").select(
        "isbn", "genre", predicted_genre
    )


def _predict_naive_bayes(training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Predict the most likely ``label`` for each isbn in ``scoring_df`` from its ``tokens``.

    The model is stored as a DataFrame of counts per token and label and applied with a join, so
    the vocabulary can scale with the collection. Token weights are summed as decimals to make the
    result independent of row order.
    """
    label_stats = summarize(
        training_df, ["label"], books="count(*)", length="sum(size(tokens))"
    )
    training_tokens = training_df.selectExpr("label", "explode(tokens) AS token")
    token_counts = materialize(
        summarize(training_tokens, ["token", "label"], uses="count(*)")
    )
    total_tokens = token_counts.selectExpr("coalesce(sum(uses), 1)").first()[0]
    pseudo_count = f"sum(uses) * {_PRIOR_TOKENS / total_tokens}D"
    token_weights = with_group_aggregates(
        token_counts, ["token"], expected=pseudo_count
    ).selectExpr(
        "token", "label", "CAST(log1p(uses / expected) AS DECIMAL(8, 5)) AS evidence"
    )

    scoring_tokens = scoring_df.selectExpr(
        "isbn", "size(tokens) AS size", "explode(tokens) AS token"
    )
    weighted_tokens = lookup_join(scoring_tokens, token_weights, ["token"])
    label_weights = summarize(
        weighted_tokens, ["isbn", "size", "label"], evidence="sum(evidence)"
    )
    score = f"ln(books) + evidence - size * ln(length + {_PRIOR_TOKENS})"
    best_label = f"max(struct({score} AS score, label)).label"
    return summarize(
        lookup_join(label_weights, label_stats, ["label"]), ["isbn"], label=best_label
    )


def _with_tokens(books: DataFrame) -> DataFrame:
    """Add a ``tokens`` array of distinct title words, publisher and shelf mark class letters."""
    normalized = books.withColumns(
        {name: fold(name) for name in ("title", "publisher", "shelf_mark")}
    )
    return normalized.selectExpr(
        "*",
        rf"""array_compact(array_union(
            regexp_extract_all(coalesce(title, ''), r'[\p{{L}}\p{{N}}]+', 0),
            array('publisher:' || publisher,
                  'class:' || regexp_extract(shelf_mark, r'^\p{{L}}*', 0)))) AS tokens""",
    )


def run_genre_from_title(
    spark: SparkSession, data_dir: str, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Predict a genre for recent and unlabelled books."""
    return genre_from_title(open_store(spark, data_dir), first_scored_year)
