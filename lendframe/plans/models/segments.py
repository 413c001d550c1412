"""Member segmentation by loan frequency, late return rate and recency."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from lendframe.operators.joins import summarize
from lendframe.plans.shared import filter_known_members
from lendframe.policy import DEFAULT_POLICY, Policy
from lendframe.sources.scratch import materialize
from lendframe.sources.store import open_store
from lendframe.spec import TableProvider


def member_segments(
    tables: TableProvider, policy: Policy = DEFAULT_POLICY, segments: int = 5
) -> DataFrame:
    """Return each borrower's features and k-means segment, numbered by ascending loan frequency."""
    features = summarize(
        tables["loans"].filter(f"loan_date <= DATE '{policy.today}'"),
        ["member_id"],
        loan_count="count(*)",
        late_share="count_if(return_date > due_date) / count(*)",
        idle_days=f"datediff(DATE '{policy.today}', max(loan_date))",
    )
    features = materialize(filter_known_members(features, tables))
    if features.isEmpty():
        return features.withColumn("segment", lit(0))

    feature_vector = array_to_vector(
        expr("array(log1p(loan_count), late_share, log1p(idle_days))")
    )
    assembled = features.withColumn("point", feature_vector)
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    scaled = scaler.fit(assembled).transform(assembled)
    model = KMeans(k=segments, seed=0, tol=0.02, maxIter=50).fit(scaled)

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = ", ".join(
        str(sorted(centroids).index(centroid)) for centroid in centroids
    )
    segment_expr = f"array({segment_ids})[prediction] AS segment"
    return model.transform(scaled).selectExpr(*features.columns, segment_expr)


def run_member_segments(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    segments: int = 5,
) -> DataFrame:
    """Cluster members into segments by loan frequency, late return rate and recency."""
    return member_segments(open_store(spark, data_dir), policy, segments)
