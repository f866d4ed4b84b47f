"""Run time prediction for partition settings, used to choose settings for the next sweep.

The model is linear in log space, which limits the influence of stragglers. Quadratic terms capture
the cost of both too few and too many partitions, and a first-iteration indicator captures warm-up.
"""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.models.evaluation import save_evaluation
from wattline.operators.runs import successful_runs
from wattline.plans.ordering import number_rows
from wattline.plans.pruning import drop_null_rows
from wattline.session import checkpoint

_M, _R, _SIZE = (f"log1p(greatest({name}, 0))" for name in ("m", "r", "load_count"))
_TERMS = {
    "log_m": _M,
    "log_m_squared": f"pow({_M}, 2)",
    "log_r": _R,
    "log_r_squared": f"pow({_R}, 2)",
    "log_size": _SIZE,
    "is_first": "double(iteration = 1)",
}
_RESULT_COLUMNS = (
    "sweep_id",
    "experiment",
    "iteration",
    "execution_time",
    "predicted_time",
)

# Keeps the prediction finite for settings far outside the training range.
_MAX_LOG_SECONDS = 30


def fit_run_time_model(runs: DataFrame) -> PipelineModel:
    """Fit a model of ``predicted_time`` from ``m``, ``r``, ``load_count`` and ``iteration``."""
    features_sql = ", ".join(f"{term} AS {name}" for name, term in _TERMS.items())
    prediction_sql = f"expm1(least(log_time, {_MAX_LOG_SECONDS})) AS predicted_time"
    stages = [
        SQLTransformer(statement=f"SELECT *, {features_sql} FROM __THIS__"),
        VectorAssembler(inputCols=list(_TERMS), outputCol="features"),
        LinearRegression(predictionCol="log_time", regParam=1e-6),
        SQLTransformer(statement=f"SELECT *, {prediction_sql} FROM __THIS__"),
    ]
    label = F.log1p(F.greatest("execution_time", F.lit(0.0)))
    return Pipeline(stages=stages).fit(runs.withColumn("label", label))


def train_and_test(records: DataFrame, folder: str) -> DataFrame:
    """Train on the earlier sweeps and evaluate on the latest 20% of sweeps.

    Writes ``model``, ``predictions`` and ``errors`` to ``folder``. With fewer than two sweeps
    no train/test split is possible, and nothing is written.
    """
    runs = checkpoint(drop_null_rows(successful_runs(records), "m", "r", "load_count"))
    sweeps, num_sweeps = number_rows(runs.select("sweep_id").distinct(), ["sweep_id"])
    if num_sweeps < 2:
        return (
            runs.withColumn("predicted_time", F.lit(0.0))
            .select(*_RESULT_COLUMNS)
            .limit(0)
        )

    first_test_id = (
        sweeps.filter(F.col("position") == num_sweeps - math.ceil(num_sweeps / 5))
        .first()
        .sweep_id
    )
    training = runs.filter(F.col("sweep_id") < first_test_id)
    model = fit_run_time_model(training)
    model.write().overwrite().save(f"{folder}/model")

    mean_time = training.agg(F.avg("execution_time")).first()[0]
    scored = model.transform(runs.filter(F.col("sweep_id") >= first_test_id))
    predictions = scored.select(*_RESULT_COLUMNS, F.lit(mean_time).alias("baseline"))
    return save_evaluation(predictions, "execution_time", "predicted_time", folder)
