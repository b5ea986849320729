"""Per-group k-means for any number of groups of any size.

Each group's distinct vectors are hash-partitioned into slices of bounded size. A single-slice group
is fitted within one task. For larger groups, each slice samples candidate centers, which are used
to initialize the restarts. The restarts of all large groups then run their Lloyd iterations in
shared passes over the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tabulyst.functions.columns import ColumnOrName, col
from tabulyst.operators.joins import join_lookup
from tabulyst.operators.kmeans import (
    MAX_ITERATIONS,
    cluster_totals,
    kmeans_plus_plus,
    lloyd,
    lloyd_step,
    shift_tolerance,
    sorted_centers,
)
from tabulyst.support.batches import dump, load, to_numpy, extend_schema
from tabulyst.support.storage import checkpoint, checkpoint_to_parquet
from tabulyst.support.vectors import get_count_and_dimension, packed, unpack_matrix

SLICE_VALUES = 1 << 21
PROPOSALS_PER_CLUSTER = 8


def fit_kmeans_per_group(
    df: DataFrame,
    by: str,
    features: ColumnOrName,
    k: int,
    starts: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Fit k-means per non-null ``by`` value and return the best ``centers`` of ``starts`` runs.

    Groups are independent. A group with fewer than ``k`` distinct vectors gets a center per vector.
    """
    _, width = get_count_and_dimension(df, features)
    vectors = df.dropna(subset=[by]).select(
        col(by).alias("group"), packed(features).alias("vector")
    )
    vector_counts = checkpoint(vectors.groupBy("group", "vector").count())
    num_slices = ceil(count("*") * width / SLICE_VALUES).alias("slices")
    points = join_lookup(
        vector_counts, vector_counts.groupBy("group").agg(num_slices), ["group"]
    )
    points = points.withColumn("slice", pmod(xxhash64("vector"), F.col("slices")))
    schema = extend_schema(
        points.select("group", "slices").schema, "state binary, moving boolean"
    )

    def fit_slice(rows: pa.Table) -> pa.Table:
        slice_points, weights = _unpack(rows, width)
        if rows["slices"][0].as_py() == 1:
            return _row(rows, _fit(slice_points, weights, k, starts, seed))
        candidates = kmeans_plus_plus(
            slice_points,
            weights,
            PROPOSALS_PER_CLUSTER * k,
            np.random.default_rng(seed),
        )
        return _row(
            rows,
            (candidates, cluster_totals([candidates], slice_points, weights)[:, 0]),
            moving=True,
        )

    def init_restarts(rows: pa.Table) -> pa.Table:
        candidates, weights = map(
            np.concatenate, zip(*load(rows["state"].sort()), strict=True)
        )
        weights = np.maximum(weights, 1)
        state = _fit(candidates, weights, k, starts, seed)
        lloyd_params = {
            "spares": candidates,
            "tolerance": shift_tolerance(candidates, weights),
        }
        return _row(
            rows, {**state, **lloyd_params, "moving": list(range(starts))}, moving=True
        )

    def compute_totals(rows: pa.Table, model: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return model.select(["group", "slices", "state", "moving"])[:0]
        return _row(
            rows, cluster_totals(next(load(model["state"])), *_unpack(rows, width))
        )

    def update_centers(model: pa.Table, totals: pa.Table) -> pa.Table:
        state = next(load(model["state"]))
        state["moving"] = lloyd_step(totals=sum(load(totals["state"].sort())), **state)
        return _row(model, state, bool(state["moving"]))

    slice_fits = checkpoint(
        points.groupBy("group", "slice").applyInArrow(fit_slice, schema)
    )
    large_groups = checkpoint(
        slice_fits.where("moving").groupBy("group").applyInArrow(init_restarts, schema)
    )
    for _ in range(MAX_ITERATIONS):
        active_groups = large_groups.where("moving")
        if not active_groups.count():
            break
        active_points = join_lookup(
            points, active_groups.select("group"), ["group"], "left_semi"
        )
        slice_id = explode(sequence(lit(0), F.col("slices") - 1))
        models = active_groups.withColumn("state", _active_centers("state"))
        models = models.withColumn("slice", slice_id)
        totals = _cogroup(active_points, models, "group", "slice").applyInArrow(
            compute_totals, schema
        )
        updated = _cogroup(active_groups, totals, "group").applyInArrow(
            update_centers, schema
        )
        large_groups = checkpoint_to_parquet(
            updated.union(large_groups.where("NOT moving"))
        )
    fitted = slice_fits.where("NOT moving").union(large_groups)
    return fitted.select(
        F.col("group").alias(by), _best_centers("state").alias("centers")
    )


def _cogroup(left: DataFrame, right: DataFrame, *keys: str) -> PandasCogroupedOps:
    """Cogroup on ``keys``, re-aliasing the right columns so a self-cogroup is not ambiguous."""
    return left.groupBy(*keys).cogroup(right.toDF(*right.columns).groupBy(*keys))


def _unpack(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    rows = rows.sort_by("vector")
    return unpack_matrix(rows["vector"], width), to_numpy(rows["count"])


def _fit(
    points: np.ndarray, weights: np.ndarray, k: int, starts: int, seed: int
) -> dict:
    rng = np.random.default_rng(seed)
    init_centers = [kmeans_plus_plus(points, weights, k, rng) for _ in range(starts)]
    centers, costs = lloyd(
        lambda fits: cluster_totals(fits, points, weights), init_centers, points, 0
    )
    return {"centers": centers, "costs": costs}


def _row(rows: pa.Table, state: object, moving: bool = False) -> pa.Table:
    keys = {name: rows[name][:1] for name in ("group", "slices")}
    return pa.table({**keys, "state": [dump(state)], "moving": [moving]})


def _active_centers(state: str) -> Column:
    @arrow_udf("binary")
    def extract_centers(states: pa.Array) -> pa.Array:
        fits = (
            [model["centers"][i] for i in model["moving"]] for model in load(states)
        )
        return pa.array(map(dump, fits), pa.binary())

    return extract_centers(state)


def _best_centers(state: str) -> Column:
    @arrow_udf("array<array<double>>")
    def extract_centers(states: pa.Array) -> pa.Array:
        best = (model["centers"][model["costs"].argmin()] for model in load(states))
        return pa.array([sorted_centers(matrix).tolist() for matrix in best])

    return extract_centers(state)
