"""Spark ML stages for building features and scoring polygons in a single pipeline.

Each stage holds its lookup tables and is persisted with a copy of them, so ``PipelineModel.load``
needs only the model directory and reproduces the scores the model gave when it was saved.
These stages can be combined with any other Spark ML stage.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol, HasRegParam
from pyspark.ml.regression import LinearRegression
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr

from catchment.functions.sql import quote_all, quoted
from catchment.operators.closest import with_nearest_by_road
from catchment.operators.enrich import Variable, enrich
from catchment.operators.export import require_id_field
from catchment.operators.features import (
    POLYGON,
    compute_centroids,
    require_kind,
    normalize_ring_orientation,
)
from catchment.operators.nearest import with_nearest
from catchment.operators.ranking import nearest_to_columns
from catchment.operators.routing import RoadNetwork
from catchment.sources.sinks import write_table
from catchment.sources.workspace import (
    checkpoint_observing,
    list_committed_tables,
    resolve_output_folder,
)


def _make_param(name: str, doc: str, type_converter) -> Param:
    return Param(Params._dummy(), name, doc, type_converter)


class _TablesWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        for name, df in self.instance.tables.items():
            write_table(df, f"{path}/tables", name)


class _TablesReader(DefaultParamsReader):
    def load(self, path: str) -> _Stage:
        stage = super().load(path)
        spark = self.sparkSession
        tables_dir = f"{path}/tables"
        table_names = list_committed_tables(spark, tables_dir)
        stage.tables = {
            name: spark.read.parquet(f"{tables_dir}/{name}") for name in table_names
        }
        stage.is_reloaded = True
        return stage


class _Stage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Base transformer that persists its params together with its lookup ``tables``."""

    def __init__(self, tables: dict[str, DataFrame | None], **params):
        super().__init__()
        self.tables = {name: df for name, df in tables.items() if df is not None}
        self.is_reloaded = False
        self._set(**params)

    def write(self) -> _TablesWriter:
        return _TablesWriter(self)

    @classmethod
    def read(cls) -> _TablesReader:
        return _TablesReader(cls)


class LoadOrigins(_Stage):
    """Converts a polygon layer to ``origin_id``, ``rings`` and centroid ``lon`` and ``lat``.

    Rejects a layer with a missing ID field, non-polygon geometry, or null or duplicate IDs.
    """

    idCol = _make_param("idCol", "the layer's ID field", TypeConverters.toString)
    keepCols = _make_param(
        "keepCols", "fields to keep if present", TypeConverters.toListString
    )

    def __init__(self, idCol: str = "origin_id", keepCols: tuple[str, ...] = ()):
        super().__init__({}, idCol=idCol, keepCols=keepCols)

    def _transform(self, layer: DataFrame) -> DataFrame:
        id_col = self.getOrDefault(self.idCol)
        require_id_field(layer, id_col)
        require_kind(layer, POLYGON, "The origin layer")
        keep_cols = [
            quoted(col)
            for col in self.getOrDefault(self.keepCols)
            if col in layer.columns
        ]
        origins = layer.selectExpr(
            f"{quoted(id_col)} AS origin_id", "rings", *keep_cols
        )
        num_rows, num_ids = origins.selectExpr(
            "count(*)", "count(DISTINCT origin_id)"
        ).first()
        if num_rows > num_ids:
            raise ValueError(
                f"The ID field {id_col!r} is null or repeated in {num_rows - num_ids} rows."
            )
        origins = normalize_ring_orientation(origins)
        return origins.join(
            compute_centroids(origins, "origin_id"), "origin_id", "left"
        )


class AddDemographics(_Stage):
    """Adds variables aggregated from the ``points`` inside each origin, and drops ``rings``."""

    variables = _make_param(
        "variables", "the points' columns to add", TypeConverters.toListString
    )
    weights = _make_param(
        "weights", "each mean's weight; '' for a sum", TypeConverters.toListString
    )

    def __init__(
        self, points: DataFrame | None = None, variables: tuple[Variable, ...] = ()
    ):
        names = [variable.name for variable in variables]
        weights = [variable.weight or "" for variable in variables]
        required_cols = quote_all(
            dict.fromkeys(["lon", "lat", *names, *filter(None, weights)])
        )
        tables = {"points": points and points.select(*required_cols)}
        super().__init__(tables, variables=names, weights=weights)

    def _transform(self, origins: DataFrame) -> DataFrame:
        variable_specs = zip(
            self.getOrDefault(self.variables), self.getOrDefault(self.weights)
        )
        variables = [Variable(name, weight or None) for name, weight in variable_specs]
        return enrich(
            origins,
            "origin_id",
            self.tables["points"],
            variables,
            origins.drop("rings"),
        )


class AddNearest(_Stage):
    """Adds ``dest_id_<rank>`` and ``distance_m_<rank>`` for each origin's nearest destinations.

    ``destinations`` must have ``dest_id``, ``lon`` and ``lat``. If ``roads`` (nodes, edges) is
    given, destinations are ranked by drive time and ``time_s_<rank>`` is also added.
    """

    count = _make_param("count", "the destinations to list", TypeConverters.toInt)
    prefix = _make_param(
        "prefix", "what the new columns start with", TypeConverters.toString
    )
    byRoad = _make_param(
        "byRoad", "whether nearness is drive time", TypeConverters.toBoolean
    )

    def __init__(
        self,
        destinations: DataFrame | None = None,
        count: int = 6,
        prefix: str = "",
        roads: tuple[DataFrame, DataFrame] | None = None,
    ):
        tables = {
            "destinations": destinations
            and destinations.select("dest_id", "lon", "lat")
        }
        tables |= dict(zip(("road_nodes", "road_edges"), roads or ()))
        super().__init__(tables, count=count, prefix=prefix, byRoad=roads is not None)

    def _transform(self, origins: DataFrame) -> DataFrame:
        count = self.getOrDefault(self.count)
        prefix = self.getOrDefault(self.prefix)
        destinations = self.tables["destinations"]
        fields = ["dest_id", "distance_m"]
        if self.getOrDefault(self.byRoad):
            nearest = with_nearest_by_road(
                origins, destinations, "dest_id", self._network(), count
            )
            fields.insert(1, "time_s")
        else:
            nearest = with_nearest(origins, destinations, "dest_id", count)
        rank_exprs = nearest_to_columns(
            count, {prefix + field: field for field in fields}
        )
        return nearest.selectExpr(*quote_all(origins.columns), *rank_exprs)

    def _network(self) -> RoadNetwork:
        """Build the road network.

        A reloaded stage's files are immutable, so their paths serve as the network's cache key.
        """
        nodes = self.tables["road_nodes"]
        edges = self.tables["road_edges"]
        if not self.is_reloaded:
            return RoadNetwork(nodes, edges)
        cache_dir = resolve_output_folder(
            nodes.sparkSession, None, lasting_name="roads"
        )
        return RoadNetwork(
            nodes, edges, cache_dir, sorted(nodes.inputFiles() + edges.inputFiles())
        )


class LeastSquares(
    Estimator,
    HasLabelCol,
    HasPredictionCol,
    HasRegParam,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Fits a linear regression of a non-negative label on ``terms`` (non-null SQL expressions).

    The fitted model is a single row-level SQL expression, with predictions clipped at zero.
    It predicts null if the training set is empty.
    """

    terms = _make_param(
        "terms", "the expressions to weigh", TypeConverters.toListString
    )

    def __init__(
        self,
        terms: tuple[str, ...] = (),
        labelCol: str = "label",
        predictionCol: str = "prediction",
        regParam: float = 1e-3,
    ):
        super().__init__()
        self._set(
            terms=terms,
            labelCol=labelCol,
            predictionCol=predictionCol,
            regParam=regParam,
        )

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        terms = [f"double({term})" for term in self.getOrDefault(self.terms)]
        prediction = "NULL"
        features = array_to_vector(array(*map(expr, terms))).alias("features")
        label = F.col(quoted(self.getLabelCol())).alias("label")
        train_df, metrics = checkpoint_observing(dataset.select(features, label))
        if metrics["rows"]:
            model = LinearRegression(regParam=self.getRegParam(), solver="normal").fit(
                train_df
            )
            coefs = model.coefficients.toArray().tolist()
            weighted_sum = " + ".join(
                f"{coef!r}D * {term}" for coef, term in zip(coefs, terms)
            )
            prediction = f"greatest(0, {weighted_sum} + {model.intercept!r}D)"
        output_expr = f"double({prediction}) AS {quoted(self.getPredictionCol())}"
        return SQLTransformer(statement=f"SELECT *, {output_expr} FROM __THIS__")
