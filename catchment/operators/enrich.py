"""Aggregate demographic variables over areas, circles or other groups of weighted points."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from catchment.functions.sql import quote_all, quoted
from catchment.operators.containment import PolygonIndex
from catchment.operators.features import POLYGON, require_kind
from catchment.operators.joins import lookup_join
from catchment.operators.radius import aggregate_within_radius


@dataclass(frozen=True)
class Variable:
    """A sum over points, or a weighted mean if a ``weight`` column is set.

    Sums ignore nulls and are 0 for empty groups. Means use only points with a non-null value and
    weight, and are null if there are none or their total weight is zero. ``value`` is an optional
    SQL expression to aggregate instead of the column given by ``name``.
    """

    name: str
    weight: str | None = None
    value: str | None = None

    def measures(self) -> dict[str, str]:
        """Return additive per-point expressions, which are safe for partial aggregation."""
        value = self.value or quoted(self.name)
        if self.weight is None:
            return {f"_total_{self.name}": value}
        weight = quoted(self.weight)
        return {
            f"_total_{self.name}": f"double({value}) * {weight}",
            f"_weight_{self.name}": f"if(({value}) IS NULL, NULL, {weight})",
        }

    def result(self) -> str:
        """Return the SQL expression that computes the variable from its summed measures."""
        total, *weight = quote_all(self.measures())
        value = (
            f"try_divide({total}, {weight[0]})" if weight else f"coalesce({total}, 0)"
        )
        return f"{value} AS {quoted(self.name)}"


POINT_COUNT = Variable("point_count", value="1L")
POPULATION = Variable("population")
HOUSEHOLDS = Variable("households")
GROCERY_SPEND = Variable("grocery_spend")


def get_catalog_variables(catalog: DataFrame, columns: Sequence[str]) -> list[Variable]:
    """Return a ``Variable`` for each of ``columns`` found in the catalog, preserving order."""
    catalog_entries = catalog.where(col("variable_name").isin(list(columns)))
    rules = {row["variable_name"]: row for row in catalog_entries.collect()}
    variables = []
    for rule in (rules[name] for name in columns if name in rules):
        if rule["summary_rule"] == "sum":
            variables.append(Variable(rule["variable_name"]))
        elif rule["summary_rule"] == "weighted_mean" and rule["weight_variable"]:
            variables.append(Variable(rule["variable_name"], rule["weight_variable"]))
        else:
            raise ValueError(
                f"The catalog has no usable rule for {rule['variable_name']!r}."
            )
    if not variables:
        raise ValueError(f"None of the columns {list(columns)} is a catalog variable.")
    return variables


def _merge_measures(variables: Sequence[Variable]) -> dict[str, str]:
    return {
        name: expr
        for variable in variables
        for name, expr in variable.measures().items()
    }


def summarise(
    points: DataFrame,
    group_cols: Sequence[str],
    variables: Sequence[Variable],
    groups: DataFrame | None = None,
) -> DataFrame:
    """Aggregate ``variables`` over points grouped by ``group_cols``.

    If ``groups`` is given, the result keeps its rows and columns, including empty groups.
    """
    sum_exprs = (
        F.expr(f"sum({expr}) AS {quoted(name)}")
        for name, expr in _merge_measures(variables).items()
    )
    totals = points.groupBy(*group_cols).agg(*sum_exprs)
    if groups is not None:
        totals = lookup_join(groups, totals, group_cols)
        group_cols = groups.columns
    return totals.selectExpr(
        *quote_all(group_cols), *(variable.result() for variable in variables)
    )


def enrich(
    areas: DataFrame,
    id_col: str,
    points: DataFrame,
    variables: Sequence[Variable],
    onto: DataFrame | None = None,
    areas_version: object = None,
) -> DataFrame:
    """Aggregate the points in each area and join the variables to ``areas``, or ``onto`` if given.

    All rows are preserved. Boundaries are half-open, so a tessellation counts each point once,
    while overlapping areas each count it. Pass ``areas_version`` to reuse the index across jobs.
    """
    require_kind(areas, POLYGON, "A table to enrich")
    index = PolygonIndex(areas.selectExpr(quoted(id_col), "rings"), areas_version)
    matched_points = index.join(points, "half_open")
    groups = (areas if onto is None else onto).drop(
        *(variable.name for variable in variables)
    )
    return summarise(matched_points, [id_col], variables, groups)


def enrich_drawn_areas(
    areas: DataFrame, points: DataFrame, variables: Sequence[Variable]
) -> DataFrame:
    """Enrich areas that may have duplicate geometries, aggregating each distinct polygon once."""
    ring_sizes = "transform(rings, ring -> size(ring))"
    hashed_areas = areas.selectExpr(
        "*", f"struct(xxhash64(rings), xxhash64({ring_sizes}, rings)) AS _shape"
    )
    distinct_shapes = hashed_areas.select("_shape", "rings").dropDuplicates(["_shape"])
    return enrich(distinct_shapes, "_shape", points, variables, onto=hashed_areas).drop(
        "_shape"
    )


def enrich_like(
    areas: DataFrame,
    id_col: str,
    template: DataFrame,
    points: DataFrame,
    catalog: DataFrame,
    *,
    keep_input: bool = False,
    keep_geometry: bool = True,
) -> DataFrame:
    """Enrich areas with the catalog variables found in the columns of ``template``."""
    require_kind(areas, POLYGON, "A table to enrich")
    variables = get_catalog_variables(catalog, template.columns)
    input_areas = areas if keep_input else areas.selectExpr(quoted(id_col), "rings")
    enriched = enrich_drawn_areas(input_areas, points, variables)
    attribute_cols = quote_all(name for name in enriched.columns if name != "rings")
    return enriched.selectExpr(*attribute_cols, *(["rings"] if keep_geometry else []))


def enrich_circles(
    centres: DataFrame,
    points: DataFrame,
    variables: Sequence[Variable],
    radii: Sequence[int] | None = None,
) -> DataFrame:
    """Aggregate variables around each valid centre, for each of ``radii`` or its ``radius_m``."""
    measures = _merge_measures(variables)
    totals = aggregate_within_radius(centres, points, measures, radii)
    passthrough_cols = quote_all(
        name for name in totals.columns if name not in measures
    )
    return totals.selectExpr(
        *passthrough_cols, *(variable.result() for variable in variables)
    )
