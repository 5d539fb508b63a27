"""Multi-model experiments. Each scans the observations once and fits its models concurrently."""

from __future__ import annotations

import logging
from collections import ChainMap, defaultdict
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from statistics import fmean

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthstat.models.encoding import Encoding
from hearthstat.models.regression import (
    BOOSTED,
    CONVERGED_LINEAR,
    EXACT_LINEAR,
    FOREST,
    LINEAR,
    PriceModel,
    Recipe,
    fit_model,
    fit_models,
)
from hearthstat.models.scoring import compute_split_errors
from hearthstat.models.tallies import (
    LABELS,
    NUMBERS,
    PREDICTORS,
    SEED,
    TEST,
    TRAIN,
    pool,
    rmse,
    row_count,
    split_input,
    tally_panel,
    tally_series,
    tally_split,
    with_predictors,
)
from hearthstat.operators.parallel import map_concurrently
from hearthstat.operators.sampling import split_rows
from hearthstat.operators.staging import checkpoint
from hearthstat.panel.prices import SERIES
from hearthstat.panel.star import Panel

log = logging.getLogger(__name__)

_CONVERGENCE_TOLERANCE = 1e-8
_COARSE_TO_FINE = ("indicator_id", "state", "county", "city", "zip_code")

PENALTIES = (
    ("none", 0.0),
    ("ridge", 0.1),
    ("ridge", 10.0),
    ("lasso", 0.1),
    ("lasso", 10.0),
)
_L1_RATIO_BY_PENALTY = {"none": 0.0, "ridge": 0.0, "lasso": 1.0}

_LOG_NUMERIC_FEATURES = tuple(f"log_{feature}" for feature in NUMBERS)
_LOG_LINEAR = replace(LINEAR.changed(maxIter=30), log_target=True)
ALTERNATIVES = {
    "linear": (LINEAR, PREDICTORS),
    "forest": (FOREST, PREDICTORS),
    "linear_log_numbers": (LINEAR, (*LABELS, *_LOG_NUMERIC_FEATURES)),
    "log_linear": (_LOG_LINEAR, (*LABELS, *_LOG_NUMERIC_FEATURES)),
    "log_linear_with_year": (_LOG_LINEAR, (*LABELS, "year", *_LOG_NUMERIC_FEATURES)),
    "deep_forest": (
        FOREST.changed(maxDepth=8, featureSubsetStrategy="all"),
        PREDICTORS,
    ),
    "boosted_trees": (BOOSTED, PREDICTORS),
    "boosted_trees_with_year": (BOOSTED, (*PREDICTORS, "year")),
}


def compare_models(panel: Panel) -> DataFrame:
    """Compare the errors of the mean baseline, linear model and random forest on the same split."""
    reports = [
        compute_split_errors(predictions_df).selectExpr(f"'{name}' AS model", "*")
        for name, predictions_df in _predict_with_standard_models(panel).items()
    ]
    return reduce(DataFrame.union, reports)


def compute_errors_by_state(panel: Panel) -> DataFrame:
    """Compute per-state test RMSE and bias for the mean baseline, linear model and random forest.

    A positive bias means the model overpredicts.
    """
    bias = F.expr("sum(n * prediction - total) / sum(n) AS bias")
    reports = [
        predictions_df.where(TEST)
        .groupBy(F.lit(name).alias("model"), "state")
        .agg(row_count("n_test"), rmse("test_rmse"), bias)
        for name, predictions_df in _predict_with_standard_models(panel).items()
    ]
    return reduce(DataFrame.union, reports)


def _predict_with_standard_models(panel: Panel) -> dict[str, DataFrame]:
    value_stats_df = _aggregate_by_split(panel, *FOREST.tally_keys)
    stats_df = checkpoint(pool(value_stats_df, *PREDICTORS, "split"))
    encoding = Encoding.learn(stats_df.where(TRAIN))

    def fit_and_predict(recipe: Recipe) -> DataFrame:
        train_df = (value_stats_df if recipe.tally_keys else stats_df).where(TRAIN)
        return fit_model(recipe, train_df, encoding).predict(stats_df)

    linear_df, forest_df = map_concurrently(
        stats_df.sparkSession, fit_and_predict, [LINEAR, FOREST]
    )
    baseline_df = stats_df.withColumn("prediction", F.lit(encoding.mean_value))
    return {"mean": baseline_df, "linear": linear_df, "forest": forest_df}


def compare_feature_sets(panel: Panel) -> DataFrame:
    """Add categorical features to the numeric ones one at a time, fitting each set to convergence.

    ``fit_rmse`` is the minimum in-sample error over all rows. ``test_rmse`` is the test error of
    the same kind of model fitted on the training rows only.
    """
    stats_df = _aggregate_by_split(panel)
    spark = stats_df.sparkSession
    train_df = stats_df.where(TRAIN)
    full_encoding, train_encoding = map_concurrently(
        spark, Encoding.learn, [stats_df, train_df]
    )

    def evaluate_feature_set(n_categorical: int) -> dict:
        features = (*NUMBERS, *_COARSE_TO_FINE[:n_categorical])
        fit_args = [
            (EXACT_LINEAR, stats_df, full_encoding.only(features)),
            (CONVERGED_LINEAR, train_df, train_encoding.only(features)),
        ]
        full_model, train_model = map_concurrently(
            spark, lambda args: fit_model(*args), fit_args
        )
        return {
            "feature_set": features[-1] if n_categorical else "numeric",
            "n_features": full_model.encoding.width,
            **_score_least_squares_fit(full_model, stats_df),
            **_evaluate_model(train_model, stats_df.where(TEST), rmse("test_rmse")),
        }

    return _build_report(
        spark,
        "feature_set string, n_features int, n_rows bigint, fit_rmse double, test_rmse double",
        map_concurrently(spark, evaluate_feature_set, range(len(_COARSE_TO_FINE) + 1)),
    )


def tune_penalty(
    panel: Panel, candidates: Sequence[tuple[str, float]] = PENALTIES, n_folds: int = 3
) -> tuple[DataFrame, PriceModel]:
    """Tune the linear model's regularisation by cross-validation on the training set.

    Each candidate pairs a penalty ("none", "ridge" or "lasso") with a strength. Returns the report
    and the best model refitted on all training rows. Only that model is evaluated on the test set.
    """
    if n_folds < 2 or not candidates:
        raise ValueError("Tuning needs at least one candidate and two folds.")
    recipes = [_build_penalised_recipe(*candidate) for candidate in candidates]
    folds_df = split_rows(
        split_input(panel), dict.fromkeys(range(n_folds), 1), SEED + 1, "fold"
    )
    stats_df = checkpoint(
        pool(tally_split(folds_df, panel, "fold"), *PREDICTORS, "split", "fold")
    )
    spark = stats_df.sparkSession
    train_df = stats_df.where(TRAIN)

    def evaluate_fold(fold: int) -> list[float | None]:
        models = fit_models(recipes, train_df.where(f"fold <> {fold}"))
        validation_df = checkpoint(models[0].encode(train_df.where(f"fold = {fold}")))
        return map_concurrently(
            spark,
            lambda m: _evaluate_model(m, validation_df, rmse("rmse"))["rmse"],
            models,
        )

    errors_by_fold = map_concurrently(spark, evaluate_fold, range(n_folds))
    results = [
        {
            "penalty": penalty,
            "strength": float(strength),
            "cv_rmse": _mean_fold_error(errors),
        }
        for (penalty, strength), *errors in zip(
            candidates, *errors_by_fold, strict=True
        )
    ]
    best = min(
        results, key=lambda r: (r["cv_rmse"] or 0.0, r["strength"], r["penalty"])
    )
    best_model = fit_model(
        _build_penalised_recipe(best["penalty"], best["strength"]), train_df
    )
    best.update(
        _evaluate_model(
            best_model, stats_df, row_count("n_rows"), rmse("test_rmse", TEST)
        )
    )
    report_df = _build_report(
        spark,
        "penalty string, strength double, n_rows bigint, cv_rmse double, is_best boolean, "
        "test_rmse double",
        [
            {**result, "n_rows": best["n_rows"], "is_best": result is best}
            for result in results
        ],
    )
    return report_df, best_model


def _build_penalised_recipe(penalty: str, strength: float) -> Recipe:
    if penalty not in _L1_RATIO_BY_PENALTY or (penalty == "none" and strength):
        raise ValueError(f"{penalty} with strength {strength} is not a penalty.")
    return LINEAR.changed(
        regParam=strength, elasticNetParam=_L1_RATIO_BY_PENALTY[penalty]
    )


def _mean_fold_error(errors: Sequence[float | None]) -> float | None:
    """Return the mean error across non-empty folds."""
    valid_errors = [error for error in errors if error is not None]
    return fmean(valid_errors) if valid_errors else None


def backtest_by_year(panel: Panel) -> DataFrame:
    """Run an expanding-window backtest of a linear model fitted to convergence.

    Each year after the first is evaluated with a model trained on all earlier years. A test row
    is "seen" if its series appears in the training data.
    """
    dated_df = panel.observations.where("date IS NOT NULL").withColumn(
        "year", F.year("date")
    )
    is_seen = F.col("year") > F.min("year").over(Window.partitionBy(*SERIES))
    yearly_stats_df = tally_panel(panel.over(dated_df), "year").withColumn(
        "seen", is_seen
    )
    stats_df = checkpoint(pool(yearly_stats_df, *PREDICTORS, "year", "seen"))
    counts_by_year = dict(stats_df.groupBy("year").agg(row_count("n_rows")).collect())

    def evaluate_year(year: int) -> dict:
        model = fit_model(CONVERGED_LINEAR, stats_df.where(f"year < {year}"))
        metrics = _evaluate_model(
            model,
            stats_df.where(f"year = {year}"),
            row_count("n_test"),
            row_count("n_seen", "seen"),
            rmse("baseline_rmse", prediction=f"{model.encoding.mean_value!r}D"),
            rmse("model_rmse"),
            rmse("seen_rmse", "seen"),
        )
        n_train = sum(
            n for train_year, n in counts_by_year.items() if train_year < year
        )
        return {"year": year, "n_train": n_train, **metrics}

    return _build_report(
        stats_df.sparkSession,
        "year int, n_train bigint, n_test bigint, n_seen bigint, baseline_rmse double, "
        "model_rmse double, seen_rmse double",
        map_concurrently(
            stats_df.sparkSession, evaluate_year, sorted(counts_by_year)[1:]
        ),
    )


def search_alternatives(panel: Panel) -> DataFrame:
    """Compare other transforms, features and model families with the linear model and forest.

    All models are fitted on the same 75% of the training rows. The remaining 25% is a validation
    set for choosing the best model, which keeps selection bias out of its test error.
    """
    split_df = split_rows(
        split_input(panel), {"fit": 3, "validation": 1}, SEED + 1, "part"
    )
    split_df = split_df.withColumns(
        {"split": F.expr(f"if({TRAIN}, part, split)"), "year": F.year("date")}
    )
    log_columns = {f"log_{feature}": F.log1p(feature) for feature in NUMBERS}
    # Per-value aggregates are nearly as large as the input, so compute them once and train only
    # the forests on them.
    value_stats_df = checkpoint(
        tally_series(split_df, "split", "year", *FOREST.tally_keys)
    )
    yearly_stats_df = with_predictors(
        pool(value_stats_df, *SERIES, "split", "year"), panel
    )
    stats_df = checkpoint(
        pool(yearly_stats_df, *PREDICTORS, "split", "year").withColumns(log_columns)
    )
    train_values_df = with_predictors(
        value_stats_df.where("split = 'fit'"), panel
    ).withColumns(log_columns)
    train_df = stats_df.where("split = 'fit'")
    encoding = Encoding.learn(
        train_df, (*LABELS, "year"), (*NUMBERS, *_LOG_NUMERIC_FEATURES)
    )

    recipe_groups = defaultdict(dict)
    for name, (recipe, features) in ALTERNATIVES.items():
        recipe_groups[recipe.family, features][name] = recipe

    def fit_group(group_key: tuple[str, Sequence[str]]) -> dict[str, PriceModel]:
        recipes, (_, features) = list(recipe_groups[group_key].values()), group_key
        input_df = train_values_df if recipes[0].tally_keys else train_df
        return dict(
            zip(
                recipe_groups[group_key],
                fit_models(recipes, input_df, encoding.only(features)),
            )
        )

    models = ChainMap(
        *map_concurrently(stats_df.sparkSession, fit_group, recipe_groups)
    )

    def evaluate_alternative(name: str) -> dict:
        recipe, features = ALTERNATIVES[name]
        metrics = _evaluate_model(
            models[name],
            pool(stats_df.where("split <> 'fit'"), *features, "split"),
            rmse("validation_rmse", "split = 'validation'"),
            row_count("n_test", TEST),
            rmse("test_rmse", TEST),
        )
        return {"model": name, "family": recipe.family, **metrics}

    results = map_concurrently(
        stats_df.sparkSession, evaluate_alternative, ALTERNATIVES
    )
    best = min(results, key=lambda result: result["validation_rmse"] or 0.0)
    return _build_report(
        stats_df.sparkSession,
        "model string, family string, validation_rmse double, n_test bigint, test_rmse double, "
        "is_best boolean",
        [{**result, "is_best": result is best} for result in results],
    )


def _aggregate_by_split(panel: Panel, *extra_keys: str) -> DataFrame:
    """Aggregate observations by features, the standard train/test split and ``extra_keys``."""
    stats_df = tally_split(split_input(panel), panel, *extra_keys)
    return checkpoint(pool(stats_df, *PREDICTORS, "split", *extra_keys))


def _score_least_squares_fit(model: PriceModel, stats_df: DataFrame) -> dict:
    """Evaluate a model expected to be the exact least-squares fit, and warn if it is not.

    At the optimum, the residuals within each category sum to zero. Otherwise, adjusting only that
    category's coefficient would reduce the total squared error by ``sum(residuals) ** 2 / n``.
    """
    predictions_df = checkpoint(model.predict(stats_df))
    metrics = predictions_df.agg(row_count("n_rows"), rmse("fit_rmse")).first()
    categorical_cols = list(model.encoding.n_labels)
    by_category = predictions_df.groupingSets(
        [[], *([column] for column in categorical_cols)], *categorical_cols
    )
    gains_df = by_category.agg(
        F.expr("pow(sum(total - n * prediction), 2) / sum(n) AS gain")
    )
    [max_gain] = gains_df.agg(F.max("gain")).first()
    if (
        max_gain
        and max_gain
        > _CONVERGENCE_TOLERANCE * metrics.n_rows * max(metrics.fit_rmse, 1) ** 2
    ):
        log.warning(
            "The fit to %s stopped short of the least error.", model.encoding.predictors
        )
    return metrics.asDict()


def _evaluate_model(
    model: PriceModel, stats_df: DataFrame, *metric_exprs: Column
) -> dict:
    [metrics] = model.predict(stats_df).agg(*metric_exprs).collect()
    return metrics.asDict()


def _build_report(
    spark: SparkSession, schema_ddl: str, results: Sequence[dict]
) -> DataFrame:
    """Build a DataFrame with one row per trial, using null for missing metrics."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.table(
        {name: [result.get(name) for result in results] for name in schema.names}
    )
    return spark.createDataFrame(table, schema)
