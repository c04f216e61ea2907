"""MLlib pipeline stages: a regression estimator, and transformers that convert odds and flag value bets.

They can be saved, loaded and tuned like built-in stages. Transforms use only column expressions, so a fitted
pipeline runs in the JVM, supports batch and streaming DataFrames, and propagates null inputs.
"""

from collections.abc import Callable

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCol,
    HasInputCols,
    HasLabelCol,
    HasOutputCol,
    HasPredictionCol,
    HasRegParam,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkbook.functions.odds import american_to_decimal, has_edge
from rinkbook.functions.parsing import finite_or_null
from rinkbook.models.glm import FAMILIES, INTERCEPT, LinearModel, fit_glm


def _make_param(name: str, doc: str, type_converter: Callable) -> Param:
    return Param(Params._dummy(), name, doc, type_converter)


class _Stage(DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that take params as keyword arguments and have no other state to persist."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)


class DecimalOdds(_Stage, Transformer, HasInputCol, HasOutputCol):
    """Converts American odds to decimal odds. Non-finite inputs produce null."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        odds = finite_or_null(F.col(self.getInputCol()))
        return dataset.withColumn(self.getOutputCol(), american_to_decimal(odds))


class ValueFlag(_Stage, Transformer, HasInputCol, HasPredictionCol, HasOutputCol):
    """Flags predictions that exceed the implied probability of the decimal odds in ``inputCol``; false if null."""

    minEdge = _make_param(
        "minEdge",
        "the lead that the predicted chance must exceed",
        TypeConverters.toFloat,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        predicted_prob = F.col(self.getPredictionCol())
        odds = F.col(self.getInputCol())
        is_value = has_edge(predicted_prob, odds, self.getOrDefault(self.minEdge))
        return dataset.withColumn(self.getOutputCol(), is_value.eqNullSafe(True))


class _RegressionParams(HasInputCols, HasLabelCol, HasPredictionCol, HasRegParam):
    family = _make_param(
        "family",
        f"the outcome's distribution: {' or '.join(FAMILIES)}",
        TypeConverters.toString,
    )

    def __init__(self):
        super().__init__()
        self._setDefault(family="binomial", regParam=0.0)

    def _moments(self) -> Callable:
        return FAMILIES[self.getOrDefault(self.family)]


class NewtonRegressionModel(_Stage, Model, _RegressionParams):
    """Fitted model that predicts the mean outcome. Feature names are persisted with it as ``inputCols``."""

    estimates = _make_param(
        "estimates", "the intercept, and a coefficient per input", TypeConverters.toList
    )
    trainRows = _make_param(
        "trainRows", "the number of rows that it was fitted to", TypeConverters.toInt
    )

    def linear_model(self) -> LinearModel:
        """Return the fitted ``LinearModel``. Raise ``ValueError`` unless there is exactly one estimate per term."""
        terms = zip(
            [INTERCEPT, *self.getInputCols()],
            self.getOrDefault(self.estimates),
            strict=True,
        )
        return LinearModel(dict(terms), self.getOrDefault(self.trainRows))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        _, mean, _ = self._moments()(self.linear_model().linear_score())
        return dataset.withColumn(self.getPredictionCol(), mean)


class NewtonRegression(_Stage, Estimator, _RegressionParams):
    """Regresses ``labelCol`` on ``inputCols`` with :func:`~rinkbook.models.glm.fit_glm` and L2 penalty ``regParam``.

    The input is read once, and rows with identical features are pre-aggregated before the shuffle. Rows with a
    null or NaN feature or label are dropped. If no rows remain, the model predicts null.
    """

    def _fit(self, dataset: DataFrame) -> NewtonRegressionModel:
        input_cols = self.getInputCols()
        label_col = self.getLabelCol()
        train_df = dataset.select(*input_cols, label_col).dropna()
        groups = train_df.groupBy(*input_cols).agg(
            F.sum(label_col).alias("_total"), F.count("*").alias("_size")
        )
        fitted = fit_glm(
            groups, input_cols, "_total", "_size", self._moments(), self.getRegParam()
        )
        model = NewtonRegressionModel(
            estimates=list(fitted.estimates.values()), trainRows=fitted.train_rows
        )
        return self._copyValues(model)
