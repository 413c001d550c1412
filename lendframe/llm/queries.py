"""Predefined jobs that run each corpus operator on a table directory and report per-row results."""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    asc_nulls_last,
    col,
    concat_ws,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from lendframe.llm.bpe import encode_and_decode
from lendframe.llm.collocations import score_collocations, top_collocations
from lendframe.llm.conversation_repair import repair_conversations, repaired_turns
from lendframe.llm.document_statistics import with_statistics
from lendframe.llm.impact_search import build_impact_index, search_top_k
from lendframe.llm.mixing import plan_mix
from lendframe.llm.near_duplicates import find_near_duplicate_groups
from lendframe.llm.page_differencing import extract_main_text
from lendframe.llm.personal_data import RECOGNIZERS, find_personal_data
from lendframe.llm.phrase_counts import find_frequent_phrases
from lendframe.llm.pieces import resolve_tokenizer_path
from lendframe.llm.quality import evaluate_quality
from lendframe.llm.quality_classifier import fit_quality_model, score_quality
from lendframe.llm.secret_scan import BASE_PATTERNS, infer_corpus_formats, find_secrets
from lendframe.llm.token_store import map_token_store, write_token_store
from lendframe.llm.toxicity import fit_toxicity_model, score_toxicity
from lendframe.operators.ordered import number_rows
from lendframe.sources.scratch import materialize, create_temp_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
MIX_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MIX_MAX_EPOCHS = 2.0

# Brute-force DuckDB reference query for run_nearest_vectors.
NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scores AS (
        SELECT q.vec_id AS query_id, c.vec_id,
               list_inner_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
        WHERE q.vec_id % 50 = 0
    )
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
           vec_id, score
    FROM scores
    QUALIFY rank <= 5
"""

# DuckDB reference query for run_collocations that counts every phrase exhaustively.
COLLOCATIONS_SQL = r"""
    WITH pieces AS (
        SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^ \t]+') AS words
        FROM documents, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\n-\r]'
        )) AS split(piece)
    ), counts AS (
        SELECT lang, words[start:start + size - 1] AS words, count(*) AS a
        FROM (SELECT lang, words, unnest(range(1, len(words) + 1)) AS start FROM pieces),
             range(1, 6) AS sizes(size)
        WHERE start + size - 1 <= len(words)
        GROUP BY ALL HAVING a >= 100
    ), phrases AS (
        SELECT *, array_to_string(words, ' ') AS phrase
        FROM counts JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang)
             USING (lang)
    ), scored AS (
        SELECT p.lang, p.phrase, p.a, l.a AS l, r.a AS r, p.n,
               (1000::HUGEINT * p.a * p.n // (l.a::HUGEINT * r.a))::BIGINT AS score
        FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM phrases) p
        JOIN counts l ON l.lang = p.lang AND l.words = p.words[:cut]
        JOIN counts r ON r.lang = p.lang AND r.words = p.words[cut + 1:]
        WHERE NOT EXISTS (
            FROM phrases longer
            WHERE longer.lang = p.lang AND longer.a = p.a AND longer.phrase <> p.phrase
              AND contains(' ' || longer.phrase || ' ', ' ' || p.phrase || ' ')
        )
        QUALIFY row_number() OVER (PARTITION BY p.lang, p.phrase ORDER BY score, cut) = 1
    )
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
           phrase, a, l, r, n, score
    FROM scored
    QUALIFY rank <= 2000
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def run_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both forms."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return round_trip_digests(
        docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    ).drop("token_ids")


def round_trip_digests(
    docs: DataFrame, tokenizer_path: str, small_cache: bool = False
) -> DataFrame:
    """Return each document's token count, token IDs, and digests of the IDs and decoded text."""
    return encode_and_decode(docs, tokenizer_path, small_cache=small_cache).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def run_token_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store and read back their positions, lengths and checksums.

    Without ``output_dir``, the store is temporary and lasts only as long as the application.
    """
    store_dir = output_dir or create_temp_folder(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_store(
        docs, store_dir, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), end_id=0
    )
    return map_token_store(
        spark, store_dir, _lengths_and_checksums, "n_tokens long, ids_crc32 long"
    )


def run_source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Plan a data mix 1.5 times the corpus size and return the sampled word count per document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(
        docs, assign_round_robin_weights(docs), MIX_VOLUME, MIX_MAX_EPOCHS, seed
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def assign_round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign the mix weights to sources round-robin, in code point order with nulls last."""
    sources = docs.select("source").distinct()
    numbered = number_rows(sources, [asc_nulls_last("source")], "turn", start=0)
    weight = lit(list(MIX_WEIGHTS))[col("turn") % len(MIX_WEIGHTS)]
    return numbered.select("source", weight.alias("weight"))


def run_nearest_vectors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` other embeddings by fixed-point inner product for every 50th ID."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    finite_embeddings = embeddings.filter(
        "forall(embedding, x -> abs(x) < double('inf'))"
    )
    vectors = finite_embeddings.selectExpr(
        "vec_id AS id", "transform(embedding, x -> floor(256 * double(x))) AS vector"
    )
    neighbors = search_top_k(
        build_impact_index(vectors), vectors.filter("id % 50 = 0"), k, True
    )
    return neighbors.withColumnRenamed("id", "vec_id")


def run_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a fifth of the labels held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    holdout_expr = "crc32(string(doc_id)) % 5 = 0"
    labels = read_corpus_table(spark, data_dir, "labels").filter(f"NOT {holdout_expr}")
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels), output="score")
    return scored.selectExpr(
        "doc_id",
        f"{holdout_expr} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the spans of personal data in every document."""
    detections = find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    kinds = list(dict.fromkeys(recognizer.kind for recognizer in RECOGNIZERS))
    keyed_spans = transform(
        "personal_data",
        lambda span: struct(
            array_position(lit(kinds), span["kind"]), span.alias("span")
        ),
    )
    spans_by_kind = detections.select(
        "doc_id", sort_array(keyed_spans)["span"].alias("spans")
    )
    return _build_span_report(spans_by_kind, ["email", "ip", "card", "phone"])


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.85."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, shingle_words=3, similarity=0.85)


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document with the base rules and a trigram model trained on the corpus."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents"))


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the spans of secrets in every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    detections = find_secrets(docs, infer_corpus_formats(docs), output="spans")
    return _build_span_report(detections, list(BASE_PATTERNS))


def run_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, with a third of the labels held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_stats = materialize(with_statistics(docs).select("doc_id", "statistics"))
    holdout_expr = "crc32(string(doc_id)) % 3 = 1"
    labels = read_corpus_table(spark, data_dir, "labels").filter(f"NOT {holdout_expr}")
    scored = score_quality(
        doc_stats, fit_quality_model(doc_stats, labels), output="score"
    )
    return scored.selectExpr(
        "doc_id",
        f"{holdout_expr} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def run_collocations(
    spark: SparkSession, data_dir: str, min_count: int = 100
) -> DataFrame:
    """Rank the top 2,000 collocations of two to five words for each language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts of its
    lowest-scoring split, and ``n`` is the language's total word count.
    """
    phrases = find_frequent_phrases(
        read_corpus_table(spark, data_dir, "documents"), min_count
    )
    count_exprs = ("count AS a", "left_count AS l", "right_count AS r", "n_words AS n")
    top_phrases = top_collocations(score_collocations(phrases))
    return top_phrases.selectExpr("lang", "rank", "phrase", *count_exprs, "score")


def run_conversation_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair every conversation so that user and assistant alternate, and return its turns."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return repaired_turns(materialize(repair_conversations(turns)))


def _build_span_report(detections: DataFrame, base_kinds: list[str]) -> DataFrame:
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def _lengths_and_checksums(token_ids: pa.ListArray) -> dict[str, pa.Array]:
    values = token_ids.values.to_numpy().astype("<u4")
    offsets = token_ids.offsets.to_numpy()
    checksums = [
        zlib.crc32(values[start:end]) for start, end in zip(offsets, offsets[1:])
    ]
    return {
        "n_tokens": token_ids.value_lengths().cast(pa.int64()),
        "ids_crc32": pa.array(checksums),
    }
