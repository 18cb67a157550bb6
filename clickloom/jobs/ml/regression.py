"""Linear regression models that predict ``response`` in a ``prediction`` column."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    covar_pop,
    greatest,
    isnotnull,
    lit,
    regr_intercept,
    regr_slope,
    stddev_samp,
    var_pop,
    when,
)

from clickloom.functions.columns import is_finite
from clickloom.jobs.ml.evaluation import error_metrics
from clickloom.jobs.ml.models import (
    TrainingResult,
    fit_model,
    get_linear_coefficients,
    build_training_result,
    drop_training_summary,
)
from clickloom.jobs.ml.samples import VECTOR_COL
from clickloom.plans.scratch import cached


def fit_ols_by_group(
    points: DataFrame, group_col: str, x_col: str, y_col: str
) -> DataFrame:
    """Compute each group's OLS slope, intercept and MSE in one pass; all are null if ``x_col`` is constant."""
    valid_points = points.filter(
        isnotnull(group_col) & is_finite(x_col) & is_finite(y_col)
    )
    x_varies = F.max(x_col) > F.min(x_col)
    slope = regr_slope(y_col, x_col)
    residual_variance = greatest(
        var_pop(y_col) - slope * covar_pop(y_col, x_col), lit(0.0)
    )
    return valid_points.groupBy(group_col).agg(
        count("*").alias("n_points"),
        when(x_varies, slope).alias("slope"),
        when(x_varies, regr_intercept(y_col, x_col)).alias("intercept"),
        when(x_varies, residual_variance).alias("mse"),
    )


def train_linear(
    samples: DataFrame, fit_intercept: bool = True, max_iterations: int = 100
) -> TrainingResult:
    """Fit ordinary least squares on the training samples and evaluate on the ``held_out`` samples."""
    estimator = LinearRegression(
        featuresCol=VECTOR_COL,
        labelCol="response",
        fitIntercept=fit_intercept,
        maxIter=max_iterations,
    )
    model = fit_model(estimator, samples.filter("NOT held_out"))
    return build_training_result(
        [model], samples, error_metrics, **get_linear_coefficients(model)
    )


def train_elastic_net(
    samples: DataFrame,
    penalty: float = 0.3,
    l1_ratio: float = 0.8,
    max_iterations: int = 10,
) -> TrainingResult:
    """Minimise ``mse / 2 + penalty * (l1_ratio * sum|v| + (1 - l1_ratio) * sum(v^2) / 2)`` on all samples.

    ``v`` are the weights on standardised features. The report includes the objective value after each iteration.
    """
    with cached(samples.select(VECTOR_COL, "response")) as train_df:
        # Spark divides the response by its standard deviation, which weakens the L2 term by that factor.
        response_stddev = train_df.agg(stddev_samp("response")).first()[0] or 1.0
        l1 = penalty * l1_ratio
        l2 = penalty * (1 - l1_ratio) * response_stddev
        model = LinearRegression(
            featuresCol=VECTOR_COL,
            labelCol="response",
            regParam=l1 + l2,
            elasticNetParam=l1 / (l1 + l2) if penalty else 0.0,
            maxIter=max_iterations,
        ).fit(train_df)
        report = {
            **get_linear_coefficients(model),
            "rmse": model.summary.rootMeanSquaredError,
            "r2": model.summary.r2,
            "objective_history": [
                scaled_loss * response_stddev**2
                for scaled_loss in model.summary.objectiveHistory
            ],
        }
    return TrainingResult(
        PipelineModel([drop_training_summary(model, samples.sparkSession)]), report
    )


def compute_residuals(model: PipelineModel, samples: DataFrame) -> DataFrame:
    return model.transform(samples).selectExpr(
        "sample_id", "response - prediction AS residual"
    )
