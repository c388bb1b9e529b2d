"""Cross-fitted ridge regression on all ingredients, solved by conjugate gradient over DataFrames.

Products are split into folds, and each fold is predicted by a model trained on the others. All models
are fitted simultaneously, one per array element, so each iteration is a single pass over the products.
Folds are assigned by ingredient set to prevent target leakage between products with the same ingredients.
"""

from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    expr,
    get,
    isnotnull,
    lit,
    pmod,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from formulary.learning.matrices import (
    ProductBlocks,
    stage_parameters,
    aggregate_by_term,
    product_blocks,
    sums,
    with_dot_products,
)
from formulary.scaling.skew import CountedLookup
from formulary.scaling.staging import staged_result

N_FOLDS = 5
L2_PENALTY = 10.0
# A model has converged when an iteration reduces its loss by less than this fraction of the initial loss.
MIN_GAIN = 0.002
# One model per fold, plus one trained on all folds to predict unlabeled rows.
_N_MODELS = N_FOLDS + 1


@staged_result
def cross_fit(
    examples: DataFrame, target: Column, baseline: Column | None = None
) -> DataFrame:
    """Add an out-of-fold ``prediction`` column, from a model not trained on the row's own target.

    Rows with a null target are predicted from all labeled rows. Rows where ``baseline`` is true get a
    separate intercept. The prediction is null if there are no other labeled rows.
    """
    fold = (
        when(target.isNotNull(), pmod(xxhash64("terms"), lit(N_FOLDS)))
        .otherwise(N_FOLDS)
        .cast("int")
    )
    group = lit(False) if baseline is None else baseline.eqNullSafe(True)
    examples = examples.withColumns(
        {"target": target.cast("double"), "fold": fold, "group": group}
    )
    totals, counts = np.zeros((2, 2, _N_MODELS))
    fold_stats_df = examples.groupBy("group", "fold").agg(
        F.sum("target"), F.count("target")
    )
    for is_baseline, fold_id, total, count in fold_stats_df.collect():
        totals[int(is_baseline), fold_id], counts[int(is_baseline), fold_id] = (
            total or 0,
            count,
        )
    if np.count_nonzero(counts.sum(axis=0)) < 2:
        return _leave_one_out_mean(examples, float(totals.sum()), int(counts.sum()))

    totals, counts = (
        per_fold @ (1 - np.eye(_N_MODELS)) for per_fold in (totals, counts)
    )
    means = np.where(
        counts > 0,
        totals / np.maximum(counts, 1),
        totals.sum(axis=0) / counts.sum(axis=0),
    )
    examples = examples.withColumn(
        "levels", lit(means.tolist())[col("group").cast("int")]
    )
    fitted_df = with_dot_products(
        examples, _fit_coefficients(examples), "coefficients", _N_MODELS
    )
    return fitted_df.withColumn(
        "prediction", get("levels", "fold") + get("dots", "fold")
    )


def _fit_coefficients(examples: DataFrame) -> CountedLookup:
    """Solve the normal equations for all models using a Jacobi (diagonal) preconditioner."""

    def mask_to_training(expression: str) -> str:
        return f"if(fold != {{i}} AND target IS NOT NULL, {expression}, 0)"

    losses = sums(mask_to_training("pow(target - levels[{i}], 2)"), _N_MODELS)
    initial_loss, n_weights = examples.agg(losses, F.sum(array_size("terms"))).first()
    initial_df = aggregate_by_term(
        examples,
        _N_MODELS,
        residuals=mask_to_training("weight * (target - levels[{i}])"),
        diagonal=mask_to_training("weight * weight"),
    ).withColumn("diagonal", transform("diagonal", lambda value: value + L2_PENALTY))
    initial_df = initial_df.withColumns(
        {
            "coefficients": lit([0.0] * _N_MODELS),
            "directions": _preconditioned_residuals(),
        }
    )
    state = stage_parameters(
        initial_df, progress=sums("residuals[{i}] * directions[{i}]", _N_MODELS)
    )
    training_mask = array(
        *(expr(mask_to_training("1D").format(i=i)) for i in range(_N_MODELS))
    )
    with product_blocks(examples, training_mask, n_weights) as blocks:
        return _minimize_loss(state, blocks, MIN_GAIN * np.array(initial_loss))


def _minimize_loss(
    state: CountedLookup, blocks: ProductBlocks, tolerance: np.ndarray
) -> CountedLookup:
    """Run conjugate gradient iterations until no model's loss decreases by more than its ``tolerance``."""
    rho = np.array(state.measured["progress"])
    is_active = rho > 1e-12
    while is_active.any():
        matvec_df = blocks.images(state.table, "directions", _N_MODELS)
        regularized = _add_scaled("images", [L2_PENALTY] * _N_MODELS, "directions")
        state = stage_parameters(
            matvec_df.join(state.table.hint("merge"), "term").withColumn(
                "images", regularized
            ),
            curvature=sums("images[{i}] * directions[{i}]", _N_MODELS),
            overlap=sums("images[{i}] * residuals[{i}] / diagonal[{i}]", _N_MODELS),
            spread=sums("images[{i}] * images[{i}] / diagonal[{i}]", _N_MODELS),
        )
        curvature, cross_term, quadratic_term = (
            np.array(state.measured[name])
            for name in ("curvature", "overlap", "spread")
        )
        # Each model stops independently, so held-out targets cannot leak through the iteration count.
        step_sizes = np.divide(rho, curvature, out=np.zeros(_N_MODELS), where=is_active)
        prev_rho = rho
        rho = rho - 2 * step_sizes * cross_term + step_sizes**2 * quadratic_term
        betas = np.divide(rho, prev_rho, out=np.zeros(_N_MODELS), where=is_active)
        is_active &= (step_sizes * prev_rho > tolerance) & (rho > 1e-12)
        updated_df = state.table.withColumns(
            {
                "coefficients": _add_scaled(
                    "coefficients", step_sizes.tolist(), "directions"
                ),
                "residuals": _add_scaled("residuals", (-step_sizes).tolist(), "images"),
            }
        )
        next_df = updated_df.withColumn(
            "directions",
            _add_scaled(_preconditioned_residuals(), betas.tolist(), "directions"),
        )
        state = replace(state, table=next_df.drop("images"))
    return state


def _preconditioned_residuals() -> Column:
    return zip_with(
        "residuals", "diagonal", lambda residual, diagonal: residual / diagonal
    )


def _add_scaled(base: Column | str, factors: list[float], other: str) -> Column:
    """Compute ``base + factors * other`` element-wise."""
    scaled = zip_with(lit(factors), other, lambda factor, value: factor * value)
    return zip_with(base, scaled, lambda left, right: left + right)


def _leave_one_out_mean(
    examples: DataFrame, target_sum: float, n_labeled: int
) -> DataFrame:
    """Predict the leave-one-out target mean, as a fallback when labeled rows span fewer than two folds."""
    n_others = n_labeled - isnotnull("target").cast("int")
    return examples.withColumn(
        "prediction", try_divide(target_sum - coalesce("target", lit(0.0)), n_others)
    )
