"""Predict the probability of finishing a race using logistic regression on grid position and form."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapcast.operators.standings import DRIVER_FORM, TEAM_FORM
from lapcast.runtime import checkpoint

# Field sizes range from a few cars to thousands, so positions and totals are log-scaled. A missing grid position
# is imputed as 0 and needs its own indicator, or it would be treated as the best position.
_FEATURE_EXPRESSIONS = [
    "double(startingposition = 0)",
    "log1p(startingposition)",
    "1 / (1 + startingposition)",
    "double(q2_s > 0)",
    "double(q3_s > 0)",
    *(f"asinh({name})" for name in (*DRIVER_FORM, *TEAM_FORM)),
]
RIDGE_PENALTY = 1e-3


def with_finish_probability(examples: DataFrame) -> DataFrame:
    """Fit on the examples whose ``role`` is ``fit``, using the binary ``target`` as the label, and score all examples."""
    assembled_df = examples.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(_FEATURE_EXPRESSIONS)})"))
    )
    train_df = checkpoint(
        assembled_df.filter(F.col("role") == "fit").select("target", "features")
    )
    finish_rate = train_df.agg(F.avg("target")).first()[0]
    if finish_rate in (None, 0, 1):
        return examples.withColumn(
            "finish_probability", F.lit(0.5 if finish_rate is None else finish_rate)
        )
    # Iteratively reweighted least squares converges in a few passes, whereas gradient-based solvers need dozens.
    estimator = GeneralizedLinearRegression(
        family="binomial",
        regParam=RIDGE_PENALTY,
        tol=1e-4,
        labelCol="target",
        predictionCol="finish_probability",
    )
    return estimator.fit(train_df).transform(assembled_df).drop("features")
