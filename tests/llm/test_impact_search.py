from math import inf, nan

import duckdb
import numpy as np
import pytest

from lendframe.llm.impact_search import ImpactShard, build_impact_index, search_top_k
from lendframe.llm.queries import NEAREST_VECTORS_SQL, run_nearest_vectors
from tests.support.tables import multiset, make_df

SCHEMA = "id long, vector array<long>, shard string, score string"


def brute_force_top_k(rows, queries, k, exclude_self):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vector_id)
            for vector_id, vector in rows
            if not (exclude_self and vector_id == query_id)
        ]
        for rank, (score, vector_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vector_id, -score


@pytest.mark.parametrize("k, skip_own", [(5, True), (1, False), (1000, True)])
def test_top_k_is_exact_with_ties_zeros_outliers_and_invalid_rows(spark, k, skip_own):
    vectors = np.random.default_rng(k).normal(0, 40, (500, 12)).astype(int).tolist()
    vectors += [vectors[0]] * 150 + [[0] * 12, [], [7, -7], [1] * 20, [10**8 + 1] * 12]
    rows = list(enumerate(vectors, -100))
    rows.append(rows[30])
    invalid_rows = [(None, [500] * 12), (9000, None), (9001, [500, None])]
    queries = rows[:500:40] + rows[-6:-1]

    index = build_impact_index(
        make_df(spark, SCHEMA, rows + invalid_rows), shard_rows=250
    )
    queries_df = make_df(spark, SCHEMA, queries + queries[:2] + invalid_rows)
    result = search_top_k(index, queries_df, k, skip_own, block_rows=8)
    assert multiset(result) == multiset(brute_force_top_k(rows, queries, k, skip_own))


def test_segments_are_sorted_by_impact_and_few_candidates_are_rescored(spark):
    vectors = np.random.default_rng(0).normal(0, 32, (3000, 32)).astype(int)
    index = build_impact_index(
        make_df(spark, SCHEMA, enumerate(vectors.tolist()))
    ).toArrow()
    row = index.to_struct_array()[0]
    impacts = np.abs(row["impacts"].as_py())
    candidates = ImpactShard(row).possible_members(
        vectors[:20], np.zeros((3000, 20), bool), 5
    )

    assert (np.diff(impacts) <= 0).all()
    assert 5 <= candidates.sum(axis=0).min() and candidates.sum(axis=0).max() <= 80


def test_empty_index_or_queries_return_no_rows(spark):
    non_empty_df = make_df(spark, SCHEMA, [(1, [1])])
    empty_df = make_df(spark, SCHEMA, [])
    assert search_top_k(build_impact_index(empty_df), non_empty_df, 3).collect() == []
    assert search_top_k(build_impact_index(non_empty_df), empty_df, 3).collect() == []


def test_non_finite_vectors_are_excluded(spark, tmp_path):
    rows = [(0, [0.5, -0.001]), (1, [1.0, 1.0]), (50, [nan, 1.0]), (2, [inf, 1.0])]
    rows += [(3, [-inf, 1.0]), (100, None), (4, [9.0, None])]
    embeddings = make_df(spark, "vec_id long, embedding array<float>", rows)
    embeddings.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert run_nearest_vectors(spark, str(tmp_path)).collect() == [
        (0, 1, 1, 128 * 256 - 256)
    ]


def test_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{sample_dir}/embeddings.parquet'"
        )
        expected = connection.sql(NEAREST_VECTORS_SQL).fetchall()
    assert multiset(run_nearest_vectors(spark, sample_dir)) == multiset(expected)
