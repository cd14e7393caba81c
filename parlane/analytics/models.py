"""MLlib clustering and classification models trained on bond analytics."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlane.execution import checkpoint
from parlane.layouts import KEY_RATES
from parlane.operators.latest import get_daily_analytics, drop_null_cusips

SEED = 7

# Features for the security type classifier. The ratios are independent of a bond's term and size.
_TYPE_FEATURES = (
    "effective_duration",
    "convexity",
    "double(nullif(oas_bps, 0))",
    "spread_duration",
    "coupon_pct",
    "try_divide(spread_duration, effective_duration)",
    "try_divide(convexity, effective_duration * effective_duration)",
    *KEY_RATES,
)


def held_out() -> Column:
    """Return a predicate for a deterministic 20% holdout of securities, used for evaluation and never for training."""
    return F.right("cusip_id", F.lit(1)).isin("0", "1")


def cluster_peer_groups(bonds: DataFrame, num_clusters: int = 8) -> DataFrame:
    """Cluster bonds by their latest complete key rate profile and compute each bond's distance to its centroid."""
    latest_exprs = (
        F.expr(f"max_by({name}, pricing_dt) as {name}")
        for name in ("pricing_dt", *KEY_RATES)
    )
    profiles = _sort_deterministically(
        get_daily_analytics(bonds, KEY_RATES)
        .dropna(subset=list(KEY_RATES))
        .groupBy("cusip_id")
        .agg(*latest_exprs)
        .selectExpr(
            "cusip_id", "pricing_dt", f"array({', '.join(KEY_RATES)}) as profile"
        )
    )
    num_clusters = profiles.select("profile").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return profiles.selectExpr(
            "cusip_id", "pricing_dt", "0 as cluster_id", "0d as distance"
        )
    # MLlib fails if it finds fewer initial centroids than clusters; one initialization step per cluster prevents this.
    k_means = KMeans(
        predictionCol="cluster_id",
        k=num_clusters,
        initSteps=num_clusters,
        maxIter=50,
        seed=SEED,
    )
    features_df = profiles.withColumn("features", array_to_vector(F.col("profile")))
    clustered_df = k_means.fit(features_df).transform(features_df)
    centroid_sql = f"array({', '.join(f'avg(profile[{i}])' for i in range(len(KEY_RATES)))}) as centre"
    centroids = clustered_df.groupBy("cluster_id").agg(F.expr(centroid_sql))
    distance_sql = "sqrt(aggregate(zip_with(profile, centre, (x, y) -> x - y), 0d, (sum, gap) -> sum + gap * gap))"
    return clustered_df.join(F.broadcast(centroids), "cluster_id").selectExpr(
        "cusip_id", "pricing_dt", "cluster_id", f"{distance_sql} as distance"
    )


def predict_security_types(
    bonds: DataFrame, prices: DataFrame, is_test: Column
) -> DataFrame:
    """Predict each bond's security type with a random forest trained on the analytics of labelled bonds.

    ``actual_typ`` is the bond's most frequent type in the price feed. ``split`` is 'unlabelled' if
    there is none, 'test' if ``is_test`` is true, and 'train' otherwise.
    """
    labels = (
        prices.filter("security_typ != ''")
        .groupBy("cusip_id", "security_typ")
        .agg((-F.count("*")).alias("rarity"))
        .groupBy("cusip_id")
        .agg(
            F.min(F.struct("rarity", "security_typ"))["security_typ"].alias(
                "actual_typ"
            )
        )
    )
    # Cast to single precision to drop the low-order digits of each mean, which depend on summation order.
    means_sql = ", ".join(
        f"coalesce(float(avg(if(abs({f}) < 1e30, {f}, null))), 0f)"
        for f in _TYPE_FEATURES
    )
    split = (
        F.when(F.col("actual_typ").isNull(), "unlabelled")
        .when(is_test, "test")
        .otherwise("train")
    )
    features_df = _sort_deterministically(
        drop_null_cusips(bonds)
        .groupBy("cusip_id")
        .agg(F.expr(f"array({means_sql}) as features"))
        .join(labels, "cusip_id", "left")
        .select(
            "cusip_id",
            split.alias("split"),
            "actual_typ",
            array_to_vector(F.col("features")).alias("features"),
        )
    )
    return _with_predicted_type(features_df).select(
        "cusip_id", "split", "actual_typ", "predicted_typ"
    )


def _sort_deterministically(securities: DataFrame) -> DataFrame:
    """Partition and sort by CUSIP to make training reproducible, since MLlib samples by row position."""
    num_partitions = securities.sparkSession.sparkContext.defaultParallelism
    return checkpoint(
        securities.repartition(num_partitions, "cusip_id").sortWithinPartitions(
            "cusip_id"
        )
    )


def _with_predicted_type(features_df: DataFrame) -> DataFrame:
    train_df = features_df.filter("split = 'train'")
    indexer = StringIndexer(inputCol="actual_typ", outputCol="label").fit(train_df)
    labels = indexer.labels
    if len(labels) < 2:
        return features_df.withColumn(
            "predicted_typ", F.lit(labels[0] if labels else None).cast("string")
        )
    classifier = RandomForestClassifier(
        numTrees=12, maxDepth=6, featureSubsetStrategy="0.5", seed=SEED
    )
    predictions = classifier.fit(indexer.transform(train_df)).transform(features_df)
    return IndexToString(
        inputCol="prediction", outputCol="predicted_typ", labels=labels
    ).transform(predictions)
