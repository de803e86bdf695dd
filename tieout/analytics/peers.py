"""K-means clustering of units into peer groups with a similar mix of P&L accounts."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tieout.functions.amounts import total
from tieout.functions.codes import is_result_account
from tieout.operators.skew import lookup_join, with_running_sum
from tieout.session import run_concurrently
from tieout.storage.scratch import frees_scratch, materialize, create_scratch_folder


@frees_scratch
def peer_groups(package: DataFrame, groups: int = 6, restarts: int = 8) -> DataFrame:
    """Return each unit's k-means cluster and its distance from the cluster centroid.

    A profile holds each P&L account's share of the unit's gross movements, so it is scale-invariant. Profiles are
    sparse, so a unit's cost depends only on the accounts it uses. K-means only finds a local optimum, so several
    seeded runs are fitted to convergence and the model with the lowest training cost is selected.
    """
    points = _build_profiles(package)
    if points.isEmpty():
        return points.select(
            "ru",
            "gross_amount",
            F.lit(0).alias("peer_group"),
            F.lit(0.0).alias("distance"),
        )

    fit_tasks = (
        partial(_fit_until_converged, points, groups, seed) for seed in range(restarts)
    )
    best_model = min(
        run_concurrently(package.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )

    sizes = best_model.summary.clusterSizes
    used_ids = np.flatnonzero(sizes).astype(np.int32)
    id_map = {
        "prediction": used_ids,
        "peer_group": np.arange(len(used_ids), dtype=np.int32),
        "units": np.array(sizes)[used_ids],
    }
    id_map = points.sparkSession.createDataFrame(pa.table(id_map))
    assignments = best_model.transform(points).join(F.broadcast(id_map), "prediction")
    shares = assignments.select(
        "ru", "gross_amount", "peer_group", "units", F.inline("profile")
    )
    centroids = shares.groupBy("peer_group", "account").agg(
        F.sum(F.col("share") / F.col("units")).alias("mean")
    )
    centroids = materialize(centroids, "means")

    # An account missing from a unit contributes its squared mean. Decimal sums avoid floating-point noise at distance 0.
    sum_of_squares = F.sum(F.pow("mean", 2).cast("decimal(28,26)"))
    squared_norms = centroids.groupBy("peer_group").agg(sum_of_squares.alias("whole"))
    distance_terms = (
        lookup_join(shares, centroids, ["peer_group", "account"], spread_by=["ru"])
        .groupBy("ru", "gross_amount", "peer_group")
        .agg(
            F.sum(F.pow(F.col("share") - F.col("mean"), 2)).alias("apart"),
            sum_of_squares.alias("covered"),
        )
    )
    distance = F.sqrt(
        F.col("apart") + (F.col("whole") - F.col("covered")).cast("double")
    ).alias("distance")
    return distance_terms.join(F.broadcast(squared_norms), "peer_group").select(
        "ru", "gross_amount", "peer_group", distance
    )


def _fit_until_converged(
    points: DataFrame, groups: int, seed: int, steps: int = 300
) -> KMeansModel:
    """Fit k-means to convergence. Spark cannot resume a fit that hits maxIter, so refit with double the limit."""
    # Spark would choose the block solver here, which fails if there are fewer profiles than clusters.
    kmeans = KMeans(k=groups, seed=seed, initSteps=groups, tol=1e-9, solver="row")
    while (model := kmeans.setMaxIter(steps).fit(points)).summary.numIter >= steps:
        steps *= 2
    return model


def _build_profiles(package: DataFrame) -> DataFrame:
    """Build each unit's ``gross_amount``, ``profile`` (account indices and shares) and equivalent ``features`` vector."""
    by_account = (
        package.filter(is_result_account())
        .groupBy("ru", "ac")
        .agg(total(F.abs("p_amount")).alias("gross"))
    )
    by_account = materialize(by_account, "accounts")
    account_index = by_account.select("ac", F.lit(0).alias("chart")).distinct()
    account_index = with_running_sum(
        account_index, ["chart"], ["ac"], F.lit(1), "number", total_as="accounts"
    )
    entry = F.struct((F.col("number") - 1).cast("int").alias("account"), "gross")
    by_unit = (
        lookup_join(by_account, account_index, ["ac"], spread_by=["ru"])
        .groupBy("ru", "accounts")
        .agg(
            total("gross").alias("gross_amount"),
            F.sort_array(F.collect_list(entry)).alias("entries"),
        )
    )

    # Decimal division gives identical shares to units with proportional amounts; floating-point division may not.
    share_expr = "CAST(CAST(entry.gross AS decimal(24,2)) / CAST(gross_amount AS decimal(24,2)) AS double)"
    profiles = by_unit.selectExpr(
        "ru",
        "gross_amount",
        f"transform(entries, entry -> struct(entry.account AS account, {share_expr} AS share)) AS profile",
        "struct(0Y AS type, int(accounts) AS size, profile.account AS indices, profile.share AS values) AS features",
    )
    # No built-in function creates a sparse vector, so write its Parquet representation and read it back as VectorUDT.
    path = f"{create_scratch_folder(package.sparkSession, 'profiles')}/rows"
    profiles.write.parquet(path)
    schema = StructType(profiles.schema.fields[:-1]).add("features", VectorUDT())
    return package.sparkSession.read.schema(schema).parquet(path)
