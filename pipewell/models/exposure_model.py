"""Predict whether a segment lies near well failures from its attributes alone.

Coordinates are not used as features, so the model can also score segments without a location.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from pipewell.models import IS_HELD_OUT
from pipewell.operators.aggregates import constant_rows, summarize
from pipewell.sources.scratch import stage

INPUTS = (
    "material",
    "environment",
    "substance",
    "status",
    "permit_decade",
    "h2s_content_mol_percentage",
)

_FEATURES = {
    "_material": "material",
    "_environment": "environment",
    "_combination": "concat(material, '|', environment)",
    "_substance": "substance",
    "_status": "status",
    "_decade": "string(permit_decade)",
    "_h2s_magnitude": "string(floor(log10(h2s_content_mol_percentage)))",
}
# Feature hashing needs no vocabulary, so it handles high cardinality and categories unseen in training.
_NUM_HASH_FEATURES = 2**12
# L2 penalty on the summed loss. It keeps predictions for a rare category close to what the other features imply.
_PENALTY = 4.0


def with_data_split(exposure: DataFrame) -> DataFrame:
    """Add ``data_split``, and set ``exposed`` to null for segments without a location, where it is unknown."""
    return exposure.selectExpr(
        "* EXCEPT (exposed)",
        f"CASE WHEN lat IS NULL THEN 'unlocated' WHEN {IS_HELD_OUT} THEN 'test' ELSE 'train' END AS data_split",
        "CASE WHEN lat IS NOT NULL THEN exposed END AS exposed",
    )


def _build_feature_exprs() -> list[str]:
    return [f"{expr} AS {name}" for name, expr in _FEATURES.items()]


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression on one weighted row per combination of features and label.

    A pseudocount of 0.5 is added per class, so empty input predicts 0.5 and single-class input gives a finite fit.
    """
    counts = summarize(
        train_df,
        [*_build_feature_exprs(), "double(exposed) AS label"],
        "double(count(*)) AS weight",
    )
    prior = constant_rows(
        train_df.sparkSession, ({"label": label, "weight": 0.5} for label in (0.0, 1.0))
    )
    counts = stage(counts.unionByName(prior, allowMissingColumns=True))
    total_weight = counts.selectExpr("sum(weight)").first()[0]
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES, inputCols=list(_FEATURES), outputCol="_features"
    )
    regression = LogisticRegression(
        featuresCol="_features",
        weightCol="weight",
        probabilityCol="_probabilities",
        regParam=_PENALTY / total_weight,
        standardization=False,
        tol=1e-5,
    )
    return Pipeline(stages=[hasher, regression]).fit(counts)


def score(model: PipelineModel, segments: DataFrame) -> DataFrame:
    """Add each segment's exposure ``probability``. ``segments`` must contain the ``INPUTS`` columns."""
    scored = model.transform(segments.selectExpr("*", *_build_feature_exprs()))
    return scored.select(
        *segments.columns, vector_to_array("_probabilities")[1].alias("probability")
    )


def error_report(scored: DataFrame) -> DataFrame:
    """Compare test mean squared error with a baseline of the training exposure rate by material and environment."""
    is_train = "data_split = 'train'"
    is_test = "data_split = 'test'"
    group_stats = summarize(
        scored,
        ["material", "environment"],
        f"avg(int(exposed)) FILTER (WHERE {is_train}) AS share",
        f"count_if({is_test}) AS n",
        f"count_if({is_test} AND exposed) AS hits",
        f"sum(pow(probability - int(exposed), 2)) FILTER (WHERE {is_test}) AS squared_error",
    )
    baseline_stats = group_stats.withColumn(
        "overall", scored.where(is_train).selectExpr("avg(int(exposed))").scalar()
    )
    return baseline_stats.selectExpr(
        "*", "coalesce(share, overall, 0.5D) AS guess"
    ).selectExpr(
        "coalesce(sum(n), 0) AS test_rows",
        "try_divide(sum(squared_error), sum(n)) AS model_mse",
        "try_divide(sum(hits * pow(1 - guess, 2) + (n - hits) * pow(guess, 2)), sum(n)) AS baseline_mse",
    )
