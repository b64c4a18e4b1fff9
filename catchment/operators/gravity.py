"""The gravity model of store choice (Huff, 1964), fitted by maximum likelihood.

A customer chooses among a few nearby stores, each with probability proportional to
``size ** size_power / distance ** distance_power``.

A choices table has one row per choice set of up to k stores. The array columns ``log_size``,
``log_distance`` and ``visits`` hold one element per store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.functions.sql import compute_once
from catchment.session import NotConverged, broadcast_if_small
from catchment.sources.workspace import checkpoint_observing

# Textbook exponents, used as the initial values and as the regularisation target.
USUAL_SIZE_POWER, USUAL_DISTANCE_POWER = 1.0, 2.0
MAX_NEWTON_STEPS = 200
# Newton's method converges quadratically, so the step after one this small would be about 1e-10.
STEP_TOLERANCE = 1e-5

_EXPONENT_COLUMNS = ["size_power", "distance_power"]


def choice_probabilities_expr() -> str:
    """Return SQL for the array of non-zero choice probabilities. Requires the exponent columns."""
    utilities = "zip_with(log_size, log_distance, (s, d) -> size_power * s - distance_power * d)"
    exp_utilities = (
        f"transform({utilities}, u -> exp(greatest(-700, u - array_max({utilities}))))"
    )
    probabilities = "transform(pulls, pull -> pull / aggregate(pulls, 0D, (total, one) -> total + one))"
    return f"transform(array({exp_utilities}), pulls -> {probabilities})[0]"


def summarise_groups(choices: DataFrame, group_col: str) -> DataFrame:
    """Return each group's total ``visits`` and whether its model is ``identified``.

    The likelihood has a unique finite maximum unless some change in the exponents never lowers a
    visited store's utility relative to its alternatives. Equivalently, the feature differences
    between stores must not all lie in one half-plane, which is checked from their extreme angles.
    """
    differences = (
        choices.selectExpr(
            group_col, "log_size", "log_distance", "posexplode(visits) AS (chosen, n)"
        )
        .where("n > 0")
        .selectExpr("*", "posexplode(log_size) AS (other, size)")
        .selectExpr(
            group_col,
            "if(other = chosen, n, 0) AS n",
            "size - log_size[chosen] AS x",
            "log_distance[other] - log_distance[chosen] AS y",
        )
        .selectExpr("*", "if(y = 0, sign(x), sign(y)) AS half")
        .selectExpr("*", "atan2(abs(y), half * x) AS angle")
    )
    is_identified = " AND ".join(
        f"min(if(half = {half_plane}, angle, NULL)) + 1e-12 < max(if(half = {-half_plane}, angle, NULL))"
        for half_plane in (1, -1)
    )
    return differences.groupBy(group_col).agg(
        F.expr("sum(n) AS visits"),
        F.expr(f"coalesce({is_identified}, false) AS identified"),
    )


def fit_exponents(
    choices: DataFrame, groups: DataFrame, group_col: str, k: int, penalty: float = 0.0
) -> DataFrame:
    """Fit ``size_power`` and ``distance_power`` for each row of ``groups`` in a single batch.

    Each Newton step is one aggregation over ``choices``, which should be cached or checkpointed,
    so fitting scales to very large groups. A step that lowers the likelihood is halved. ``penalty``
    is the L2 regularisation towards the default exponents; if 0, every group must be identified.
    """
    state = groups.selectExpr(
        group_col,
        f"{USUAL_SIZE_POWER}D AS size_power",
        f"{USUAL_DISTANCE_POWER}D AS distance_power",
        "0D AS size_step",
        "0D AS distance_step",
        "double('-inf') AS best",
        "false AS done",
    )
    state, metrics = checkpoint_observing(state, moving="count_if(NOT done)")
    converged = state.where("done")
    for _ in range(MAX_NEWTON_STEPS):
        if not metrics["moving"]:
            return converged.select(group_col, *_EXPONENT_COLUMNS)
        unconverged = broadcast_if_small(state.where("NOT done"), metrics["moving"])
        derivatives = _compute_likelihood_derivatives(
            choices.join(unconverged, group_col), unconverged.columns, k, penalty
        )
        state = _newton_step(derivatives, group_col)
        state, metrics = checkpoint_observing(state, moving="count_if(NOT done)")
        converged = converged.union(state.where("done"))
    raise NotConverged(
        f"The powers were still changing after {MAX_NEWTON_STEPS} steps."
    )


def _compute_likelihood_derivatives(
    choices: DataFrame, group_cols: list[str], k: int, penalty: float
) -> DataFrame:
    """Compute the log-likelihood, gradient and Hessian for size (s) and distance (d) exponents."""

    def sum_over_stores(template: str) -> str:
        return "(" + " + ".join(template.format(r=r) for r in range(k)) + ")"

    def expand_per_store(**templates: str) -> dict[str, str]:
        return {
            f"{name}{r}": template.format(r=r)
            for r in range(k)
            for name, template in templates.items()
        }

    projections = (
        expand_per_store(
            s="coalesce(get(log_size, {r}) - log_size[0], 0)",
            d="coalesce(log_distance[0] - get(log_distance, {r}), 0)",
            n="coalesce(get(visits, {r}), 0)",
        ),
        expand_per_store(u="size_power * s{r} + distance_power * d{r}"),
        {
            "top": f"greatest(0, {', '.join(f'u{r}' for r in range(k))})",
            "n": sum_over_stores("n{r}"),
        },
        expand_per_store(pull="if({r} < size(visits), exp(u{r} - top), 0)"),
        {"pull": sum_over_stores("pull{r}")},
        {
            "s": f"{sum_over_stores('pull{r} * s{r}')} / pull",
            "d": f"{sum_over_stores('pull{r} * d{r}')} / pull",
        },
    )
    for projection in projections:
        choices = choices.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in projection.items())
        )
    size_deviation = f"(size_power - {USUAL_SIZE_POWER}D)"
    distance_deviation = f"(distance_power - {USUAL_DISTANCE_POWER}D)"
    agg_exprs = {
        "likelihood": f"sum({sum_over_stores('n{r} * u{r}')} - n * (top + ln(pull)))"
        f" - {penalty}D * (pow({size_deviation}, 2) + pow({distance_deviation}, 2)) / 2",
        "slope_s": f"sum({sum_over_stores('n{r} * s{r}')} - n * s) - {penalty}D * {size_deviation}",
        "slope_d": f"sum({sum_over_stores('n{r} * d{r}')} - n * d) - {penalty}D * {distance_deviation}",
        "ss": f"sum(n * {sum_over_stores('pull{r} * (s{r} - s) * (s{r} - s)')} / pull) + {penalty}D",
        "dd": f"sum(n * {sum_over_stores('pull{r} * (d{r} - d) * (d{r} - d)')} / pull) + {penalty}D",
        "sd": f"sum(n * {sum_over_stores('pull{r} * (s{r} - s) * (d{r} - d)')} / pull)",
    }
    return choices.groupBy(*group_cols).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())
    )


def _newton_step(derivatives: DataFrame, group_col: str) -> DataFrame:
    """Apply one damped Newton step, capping its length relative to the norm of the exponents."""
    determinant = "(ss * dd - sd * sd)"
    is_invertible = f"{determinant} > 1e-200"
    proposed_steps = derivatives.selectExpr(
        "*",
        compute_once(
            overshot="likelihood < best - 1e-11 * abs(best)",
            move_s=f"if({is_invertible}, (dd * slope_s - sd * slope_d) / {determinant}, slope_s)",
            move_d=f"if({is_invertible}, (ss * slope_d - sd * slope_s) / {determinant}, slope_d)",
        ),
    )
    damping = (
        "greatest(1, hypot(move_s, move_d) / (2 + hypot(size_power, distance_power)))"
    )
    return proposed_steps.selectExpr(
        group_col,
        f"size_power + if(overshot, -size_step / 2, move_s / {damping}) AS size_power",
        f"distance_power + if(overshot, -distance_step / 2, move_d / {damping}) AS distance_power",
        f"if(overshot, size_step / 2, move_s / {damping}) AS size_step",
        f"if(overshot, distance_step / 2, move_d / {damping}) AS distance_step",
        "greatest(best, likelihood) AS best",
        f"NOT overshot AND hypot(move_s, move_d) < {STEP_TOLERANCE} AS done",
    )
