"""Train a model on a train/test split and join its predictions back to the input rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.models.regression import PriceModel, Recipe, fit_model
from hearthstat.models.tallies import (
    PREDICTORS,
    TEST,
    TRAIN,
    pool,
    rmse,
    row_count,
    split_input,
    tally_split,
    with_predictors,
)
from hearthstat.operators.copies import COPIES_COLUMN, explode_copies
from hearthstat.operators.joins import join_lookup
from hearthstat.operators.staging import checkpoint, stage
from hearthstat.panel.prices import PRICE_COLUMNS, SERIES
from hearthstat.panel.star import Panel
from hearthstat.storage.versions import VersionedFolder
from hearthstat.storage.workspace import Workspace


def compute_split_errors(predictions_df: DataFrame) -> DataFrame:
    """Return a single row with the row counts and RMSE of the training and test sets."""
    return predictions_df.agg(
        row_count("n_rows"),
        row_count("n_train", TRAIN),
        row_count("n_test", TEST),
        rmse("train_rmse", TRAIN),
        rmse("test_rmse", TEST),
    )


def train(
    recipe: Recipe, stats_df: DataFrame, workspace: Workspace, name: str
) -> DataFrame:
    """Fit on the training set, save the model and its errors, and return per-series predictions."""
    stats_df = checkpoint(stats_df)
    model = fit_model(recipe, stats_df.where(TRAIN))
    workspace.folder(name).commit(model.save)
    series_stats_df = pool(stats_df, "region_id", *PREDICTORS, "split")
    predictions_df = checkpoint(model.predict(series_stats_df).drop(*PREDICTORS[1:]))
    workspace.table(f"{name}_errors").replace(compute_split_errors(predictions_df))
    return predictions_df


def train_and_predict_rows(
    recipe: Recipe, panel: Panel, workspace: Workspace, name: str
) -> DataFrame:
    """Train on the standard split and return every complete row with its split and prediction."""
    split_df = split_input(panel)
    predictions_df = train(
        recipe, tally_split(split_df, panel, *recipe.tally_keys), workspace, name
    )
    lookup = stage(predictions_df.select(*SERIES, "prediction").distinct())
    return join_lookup(split_df, lookup, SERIES).select(
        *PRICE_COLUMNS, "split", "prediction"
    )


def load_saved_model(spark: SparkSession, path: str) -> PriceModel:
    """Load the latest model version under ``path``, or ``path`` itself if it is a version."""
    model_folder = VersionedFolder(spark, path)
    return PriceModel.load(
        spark, model_folder.latest().path if model_folder.exists() else path
    )


def score_rows(model: PriceModel, panel: Panel) -> DataFrame:
    """Score every complete row of a panel, and flag ZIP codes not seen during training."""
    flagged_df = model.encoding.flag_unseen(
        _build_series_predictors(panel), "zip_code", "new_zip"
    )
    scored_df = _join_predictions_to_rows(model.predict(flagged_df), panel, "new_zip")
    return scored_df.withColumn("residual", F.expr("value - prediction"))


def score_with_models(models: Mapping[str, PriceModel], panel: Panel) -> DataFrame:
    """Return one row per ``model`` and complete panel row. All models share a single pass."""
    series_df = _build_series_predictors(panel)
    prediction_dfs = [
        model.predict(series_df).withColumn("model", F.lit(name))
        for name, model in models.items()
    ]
    scored_df = _join_predictions_to_rows(
        reduce(DataFrame.unionByName, prediction_dfs), panel, "model"
    )
    return scored_df.select("model", *PRICE_COLUMNS, "prediction")


def compute_errors_by_model(scored_df: DataFrame) -> DataFrame:
    """Compute each model's RMSE from the output of ``score_with_models``."""
    rmse_expr = "sqrt(avg(pow(value - prediction, 2))) AS rmse"
    return scored_df.groupBy("model").agg(
        F.expr("count(*) AS n_rows"), F.expr(rmse_expr)
    )


def _build_series_predictors(panel: Panel) -> DataFrame:
    series_df = panel.complete().observations.select(*SERIES).distinct()
    return checkpoint(with_predictors(series_df, panel))


def _join_predictions_to_rows(
    predictions_df: DataFrame, panel: Panel, extra_col: str
) -> DataFrame:
    lookup = stage(
        predictions_df.select(*SERIES, extra_col, "prediction", COPIES_COLUMN)
    )
    scored_df = join_lookup(panel.complete().observations, lookup, SERIES)
    return explode_copies(scored_df).select(*PRICE_COLUMNS, extra_col, "prediction")
