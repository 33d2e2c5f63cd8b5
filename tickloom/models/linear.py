"""Linear models that are fitted by Spark ML, stored as a table of weights and applied as a column expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.numbers import has_multiple_values
from tickloom.sources.tables import MergeTable

INTERCEPT = "intercept"
# Round weights for reproducibility: further digits depend on task completion order.
_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per feature column and an intercept."""

    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        estimator: LinearRegression | LogisticRegression,
        examples: DataFrame,
        features: Sequence[str],
    ) -> "LinearModel":
        """Fit to the ``label`` column. All weights are 0 if there are fewer than two distinct labels."""
        if not examples.agg(has_multiple_values("label")).first()[0]:
            return cls(dict.fromkeys([*features, INTERCEPT], 0.0))
        vectors = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(examples)
        model = estimator.fit(vectors.select("features", "label"))
        weights = zip(
            [*features, INTERCEPT], [*model.coefficients.toArray(), model.intercept]
        )
        return cls({name: round(float(weight), _DECIMALS) for name, weight in weights})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load the latest model version from ``path``."""
        return cls(dict(sorted(_table(spark, path).read().collect())))

    def save(self, spark: SparkSession, path: str, version: str) -> None:
        """Save the model as the latest version, unless ``version`` already exists."""
        entries = F.create_map(
            *(F.lit(part) for entry in self.weights.items() for part in entry)
        )
        weights_df = spark.range(1, numPartitions=1).select(
            F.explode(entries).alias("feature", "weight")
        )
        _table(spark, path).replace(weights_df, version)

    def apply(self) -> Column:
        """Return the weighted sum of a row's features plus the intercept."""
        terms = (
            weight * F.col(name)
            for name, weight in self.weights.items()
            if name != INTERCEPT
        )
        return sum(terms, F.lit(self.weights[INTERCEPT]))


def _table(spark: SparkSession, path: str) -> MergeTable:
    return MergeTable(spark, path, "feature string, weight double", file_format="json")
