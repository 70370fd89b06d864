"""Matrix-factorisation models: MLlib ALS training, and scoring with saved factor tables.

A factor model is either an ``ALSModel`` or two tables ``(id, features)``. Scoring with tables is a
pair of joins and a dot product; ranking is the tiled top-k kernel with a dot-product metric, so
neither side is collected or broadcast unchecked.

The least-squares steps solve, for every user (or item) ``u`` with rows ``R_u``::

    (sum_{i in R_u} y_i y_i^T + lambda * |R_u| * I) x_u = sum_{i in R_u} r_ui y_i

The normal equations are summed in NumPy over rows sorted by id within each partition (one partial
per id and partition, so a title with a tenth of all ratings adds one row per task to the shuffle), and
the partials are merged and the small ``rank x rank`` systems solved in Arrow batches.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.functions.vectors import as_double_array, dot
from affinity.operators.joins import BROADCAST_BUDGET_BYTES, broadcast_if_bounded, measured_bytes, spread
from affinity.operators.similarity import top_k_cross

INT32_MAX = 2**31 - 1
# Blocks of users and of items that ALS works on, whatever the cluster, and the ratings above which a block is split.
ALS_BLOCKS = 16
ALS_BLOCK_RATINGS = 5_000_000


def checked_int_id(col: str) -> F.Column:
    """An id column as int; an id outside the 32-bit range raises an error instead of wrapping."""
    c = F.col(col)
    return F.when(c.isNull() | c.between(-(2**31), INT32_MAX), c.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{col} does not fit in 32 bits: "), c.cast("string"))))


def training_rows(ratings: DataFrame, rating_col: str = "rating") -> DataFrame:
    """Ratings usable for training: a non-null rating; repeats count as separate observations."""
    return ratings.filter(F.col(rating_col).isNotNull())


def als_blocks(n_ratings: int) -> int:
    """Blocks for so many ratings: a task then holds a bounded number of them."""
    return max(ALS_BLOCKS, -(-n_ratings // ALS_BLOCK_RATINGS))


def fit_als(ratings: DataFrame, rank: int = 10, max_iter: int = 5, reg_param: float = 0.01, seed: int = 42,
            user_col: str = "user_id", item_col: str = "item_id", rating_col: str = "rating",
            cold_start: str = "drop", num_blocks: int | None = None) -> ALSModel:
    """Fit explicit-feedback ALS on rows with a non-null rating. Ids must fit in 32 bits.

    The first factors are drawn block by block, so another number of blocks gives another model from the same seed. The
    default therefore follows the number of ratings, never the cluster.
    """
    rows = training_rows(ratings, rating_col).select(
        checked_int_id(user_col).alias(user_col), checked_int_id(item_col).alias(item_col),
        F.col(rating_col).cast("float").alias(rating_col))
    num_blocks = num_blocks or als_blocks(rows.count())
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg_param, seed=seed, implicitPrefs=False,
              userCol=user_col, itemCol=item_col, ratingCol=rating_col, coldStartStrategy=cold_start,
              numUserBlocks=num_blocks, numItemBlocks=num_blocks)
    return als.fit(rows)


def model_factors(model: ALSModel) -> DataFrame:
    """``(side, id bigint, features array<float>)`` for both sides of an ``ALSModel``."""
    users = model.userFactors.select(F.lit("user").alias("side"), F.col("id").cast("bigint").alias("id"), "features")
    items = model.itemFactors.select(F.lit("item").alias("side"), F.col("id").cast("bigint").alias("id"), "features")
    return users.unionByName(items)


def predict_with_factors(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                         user_col: str = "user_id", item_col: str = "item_id", how: str = "inner") -> DataFrame:
    """Every ratings row with a user and an item factor row, plus ``prediction`` = dot product (float).

    The item side is broadcast when its size is bounded; a hot item then costs nothing extra.
    """
    uf = user_factors.select(F.col("id").alias(user_col), as_double_array("features").alias("_uf"))
    itf = broadcast_if_bounded(
        item_factors.select(F.col("id").alias(item_col), as_double_array("features").alias("_if")))
    joined = spread(ratings).join(uf, user_col, how).join(itf, item_col, how)
    cols = [c for c in ratings.columns]
    return joined.select(*cols, dot("_uf", "_if").cast("float").alias("prediction"))


def rmse(predictions: DataFrame, label_col: str = "rating", prediction_col: str = "prediction") -> DataFrame:
    """One row ``(n, rmse)`` over rows with a non-null label, in double precision."""
    rows = predictions.filter(F.col(label_col).isNotNull() & F.col(prediction_col).isNotNull())
    err = F.col(prediction_col).cast("double") - F.col(label_col).cast("double")
    return rows.agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"))


def cold_start_counts(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                      user_col: str = "user_id", item_col: str = "item_id") -> DataFrame:
    """``(reason, n)``: rating rows a factor model cannot score, by the missing side (user, item, both)."""
    users = user_factors.select(F.col("id").alias(user_col), F.lit(True).alias("_hu"))
    items = broadcast_if_bounded(item_factors.select(F.col("id").alias(item_col), F.lit(True).alias("_hi")))
    flagged = ratings.select(user_col, item_col).join(users, user_col, "left").join(items, item_col, "left")
    hu, hi = F.col("_hu").isNotNull(), F.col("_hi").isNotNull()
    reason = F.when(~hu & hi, "user").when(hu & ~hi, "item").when(~hu & ~hi, "both")
    return (flagged.select(reason.alias("reason")).filter(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).cast("bigint").alias("n")))


def top_items_for(users: DataFrame, item_factors: DataFrame, k: int = 10) -> DataFrame:
    """``(user_id, rank, item_id, score float)``: each user's ``k`` best items by dot product."""
    ranked = top_k_cross(users, item_factors, k=k, metric="dot", vector_col="features")
    return ranked.select(F.col("id").alias("user_id"), "rank", F.col("neighbor_id").alias("item_id"),
                         F.col("score").cast("float").alias("score"))


def top_users_for(items: DataFrame, user_factors: DataFrame, k: int = 10) -> DataFrame:
    """``(item_id, rank, user_id, score float)``: each item's ``k`` best users by dot product."""
    ranked = top_k_cross(items, user_factors, k=k, metric="dot", vector_col="features")
    return ranked.select(F.col("id").alias("item_id"), "rank", F.col("neighbor_id").alias("user_id"),
                         F.col("score").cast("float").alias("score"))


def _carry_reduce(key: str, finish):
    """Reduce rows sorted by ``key``: add ``n`` and ``_s`` of equal keys, carrying a key across batches.

    ``finish(keys, counts, sums)`` turns completed keys into an output record batch. Used twice: to make
    one partial per key and partition, and to merge the partials and solve.
    """

    def reduce(batches, prepare):
        import numpy as np

        pending = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            keys, n, s = prepare(batch)
            starts = np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1]
            sums = np.add.reduceat(s, starts, axis=0)
            counts = np.add.reduceat(n, starts)
            ukeys = keys[starts]
            if pending is not None:
                if ukeys[0] == pending[0]:
                    counts[0] += pending[1]
                    sums[0] += pending[2]
                else:
                    yield finish(np.array([pending[0]]), np.array([pending[1]]), pending[2][None, :])
            pending = (ukeys[-1], counts[-1], sums[-1].copy())
            if len(ukeys) > 1:
                yield finish(ukeys[:-1], counts[:-1], sums[:-1])
        if pending is not None:
            yield finish(np.array([pending[0]]), np.array([pending[1]]), pending[2][None, :])

    return reduce


def _make_partial_equations(key: str, rating_col: str):
    """Per key, over rows sorted by key: ``n``, and ``_s`` = the upper triangle of ``sum y y^T`` then ``sum r y``."""

    def emit(keys, counts, sums):
        import numpy as np
        import pyarrow as pa

        width = sums.shape[1]
        offsets = pa.array(np.arange(0, len(keys) * width + 1, width, dtype=np.int32), pa.int32())
        values = pa.ListArray.from_arrays(offsets, pa.array(sums.reshape(-1), pa.float64()))
        return pa.record_batch([pa.array(keys), pa.array(counts.astype(np.int64)), values], names=[key, "n", "_s"])

    reduce = _carry_reduce(key, emit)

    def prepare(batch):
        import numpy as np

        m = batch.num_rows
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        r = batch.column(rating_col).to_numpy(zero_copy_only=False).astype(np.float64)
        y = batch.column("_y").flatten().to_numpy(zero_copy_only=False).reshape(m, -1)
        i, j = np.triu_indices(y.shape[1])
        return keys, np.ones(m, dtype=np.int64), np.concatenate([y[:, i] * y[:, j], y * r[:, None]], axis=1)

    def partial(batches):
        yield from reduce(batches, prepare)

    return partial


def _make_merge_solver(key: str, reg: float):
    """Add the partials of each key and solve ``(A + reg * n * I) x = b`` for all keys of a batch at once."""

    def solved(keys, counts, sums):
        import numpy as np
        import pyarrow as pa

        g, width = sums.shape
        r = round(((9 + 8 * width) ** 0.5 - 3) / 2)
        i, j = np.triu_indices(r)
        a = np.empty((g, r, r))
        a[:, i, j] = a[:, j, i] = sums[:, :-r]
        a += (reg * counts.astype(np.float64))[:, None, None] * np.eye(r)
        x = np.linalg.solve(a, sums[:, -r:, None])[:, :, 0]
        offsets = pa.array(np.arange(0, g * r + 1, r, dtype=np.int32), pa.int32())
        feats = pa.ListArray.from_arrays(offsets, pa.array(x.reshape(-1), pa.float64()))
        return pa.record_batch([pa.array(keys), feats], names=[key, "features"])

    reduce = _carry_reduce(key, solved)

    def prepare(batch):
        m = batch.num_rows
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        n = batch.column("n").to_numpy(zero_copy_only=False)
        s = batch.column("_s").flatten().to_numpy(zero_copy_only=False).reshape(m, -1)
        return keys, n, s

    def merge_solve(batches):
        yield from reduce(batches, prepare)

    return merge_solve


def least_squares_step(ratings: DataFrame, fixed: DataFrame, solve_for: str, join_on: str,
                       reg_param: float = 0.01, rating_col: str = "rating", broadcast_fixed: bool = False,
                       gathered: bool = False) -> DataFrame:
    """One exact regularised least-squares update of every ``solve_for`` id against the ``fixed`` factors.

    ``ratings`` must only hold training rows; ``fixed`` is ``(id, features)``. Returns ``(solve_for, features)``
    with double features, one row per id that has at least one row.

    Each input partition is sorted by ``solve_for`` locally and summed in NumPy into one partial
    ``(n, sum y y^T, sum r y)`` per id; the partials are hash-partitioned by id, sorted, and merged and
    solved in NumPy batches. A running sum is carried across batch boundaries, so no id's rows or
    partials are ever held together, however hot the id. Say with ``gathered`` that all rows of an id are in one
    partition: unless the join has to move them, their sum is then complete and solved where it is.
    """
    f = fixed.select(F.col("id").alias(join_on), as_double_array("features").alias("_y"))
    small = broadcast_fixed and measured_bytes(f) <= BROADCAST_BUDGET_BYTES
    if small:
        f = F.broadcast(f)
    rows = ratings.select(solve_for, join_on, F.col(rating_col).cast("double").alias(rating_col)).join(f, join_on, "inner")
    key_type = rows.schema[solve_for].dataType.simpleString()
    partial = rows.select(solve_for, rating_col, "_y").sortWithinPartitions(solve_for).mapInArrow(
        _make_partial_equations(solve_for, rating_col), f"{solve_for} {key_type}, n bigint, _s array<double>")
    merged = partial if gathered and small else partial.repartition(solve_for).sortWithinPartitions(solve_for)
    return merged.mapInArrow(_make_merge_solver(solve_for, reg_param), f"{solve_for} {key_type}, features array<double>")


def refine_factors(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame, iterations: int = 5,
                   reg_param: float = 0.01, user_col: str = "user_id", item_col: str = "item_id",
                   rating_col: str = "rating") -> DataFrame:
    """Continue ALS from saved factors: each iteration solves all items, then all users.

    Training rows are non-null ratings whose user and item both have factors. Every half-step is
    checkpointed to the shared checkpoint folder, so the lineage stays one step long and a lost executor
    recomputes at most one step.
    """
    from affinity.session import work_root

    work_root(ratings.sparkSession)
    users = user_factors.select("id", as_double_array("features").alias("features"))
    items = item_factors.select("id", as_double_array("features").alias("features"))
    rows = (training_rows(ratings, rating_col).select(user_col, item_col, rating_col)
            .join(users.select(F.col("id").alias(user_col)), user_col, "left_semi")
            .join(broadcast_if_bounded(items.select(F.col("id").alias(item_col))), item_col, "left_semi"))
    # All steps for users find each user's ratings in one partition, and shuffle nothing.
    rows = rows.repartition(user_col).checkpoint(eager=True)
    for _ in range(iterations):
        items = least_squares_step(rows, users, item_col, user_col, reg_param, rating_col).select(
            F.col(item_col).alias("id"), "features").checkpoint(eager=True)
        users = least_squares_step(rows, items, user_col, item_col, reg_param, rating_col, broadcast_fixed=True,
                                   gathered=True).select(
            F.col(user_col).alias("id"), "features").checkpoint(eager=True)
    return (users.select(F.lit("user").alias("side"), "id", "features")
            .unionByName(items.select(F.lit("item").alias("side"), "id", "features")))
