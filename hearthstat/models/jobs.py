"""Jobs for feature preparation and for training, comparing and applying price models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.models import coverage, density, experiments, scoring, tallies
from hearthstat.models.encoding import Encoding, label_index, vector_entries
from hearthstat.models.regression import FOREST, LINEAR, fit_model
from hearthstat.operators.parallel import map_concurrently
from hearthstat.operators.staging import checkpoint
from hearthstat.panel.inputs import Inputs, Source
from hearthstat.panel.prices import HOME_VALUES, PRICE_COLUMNS, RENTALS, SERIES
from hearthstat.panel.star import MODEL_COLUMNS, Panel
from hearthstat.storage.workspace import Workspace


def _load_rentals(spark: SparkSession, data_dir: Source) -> Panel:
    return Panel.load(spark, data_dir).of(RENTALS)


def _load_observation_updates(spark: SparkSession, data_dir: Source) -> DataFrame:
    return (
        Inputs.of(data_dir).tables(spark)["observation_updates"].select(*PRICE_COLUMNS)
    )


def _load_rent_tallies(spark: SparkSession, data_dir: Source) -> DataFrame:
    return checkpoint(tallies.tally_panel(_load_rentals(spark, data_dir)))


def rent_model_input(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return rentals that have a state, density and value, dropping the sparse metro column."""
    return _load_rentals(spark, data_dir).complete().rows(MODEL_COLUMNS)


def rent_train_test_split(
    spark: SparkSession,
    data_dir: Source,
    train_weight: float = 0.8,
    test_weight: float = 0.2,
    seed: int = tallies.SEED,
) -> DataFrame:
    """Create a reproducible random train/test split of the model input."""
    weights = {"train": train_weight, "test": test_weight}
    split_df = tallies.split_input(_load_rentals(spark, data_dir), weights, seed)
    return split_df.select(*PRICE_COLUMNS, "split")


def rent_label_index(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Index each feature's categories by descending frequency, plus one index for null/unseen."""
    rent_stats_df = _load_rent_tallies(spark, data_dir)
    return label_index(Encoding.learn(rent_stats_df, numbers=()), rent_stats_df)


def rent_numeric_features(
    spark: SparkSession, data_dir: Source, out_dir: str | None = None
) -> DataFrame:
    """Impute and scale each region's population and density, and save the fitted encoding."""
    rent_stats_df = _load_rent_tallies(spark, data_dir)
    encoding = Encoding.learn(rent_stats_df, labels=())
    Workspace(spark, out_dir).folder("rent_numeric_encoding").commit(encoding.save)
    return rent_stats_df.select(
        "region_id",
        encoding.imputed("population").cast("int").alias("population_imputed"),
        encoding.imputed("density").alias("density_imputed"),
        encoding.scaled("population").alias("population_scaled"),
        encoding.scaled("density").alias("density_scaled"),
    ).distinct()


def rent_feature_vectors(
    spark: SparkSession, data_dir: Source, out_dir: str | None = None
) -> DataFrame:
    """Return the non-zero entries of each rent series' feature vector, and save the encoding."""
    rent_stats_df = _load_rent_tallies(spark, data_dir)
    encoding = Encoding.learn(rent_stats_df)
    Workspace(spark, out_dir).folder("rent_encoding").commit(encoding.save)
    return vector_entries(encoding.one_hot(rent_stats_df), SERIES)


def rent_model_linear(
    spark: SparkSession, data_dir: Source, out_dir: str | None = None
) -> DataFrame:
    """Train the linear rent model, save it with its test error, and score every row."""
    rentals = _load_rentals(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    return scoring.train_and_predict_rows(
        LINEAR, rentals, workspace, "rent_model_linear"
    )


def rent_model_forest(
    spark: SparkSession, data_dir: Source, out_dir: str | None = None
) -> DataFrame:
    """Train the random forest rent model, save it with its test error, and score every row."""
    rentals = _load_rentals(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    return scoring.train_and_predict_rows(
        FOREST, rentals, workspace, "rent_model_forest"
    )


def home_value_model(
    spark: SparkSession, data_dir: Source, out_dir: str | None = None
) -> DataFrame:
    """Train and save a linear model across all home value series, and score each series."""
    home_values = Panel.load(spark, data_dir).of(HOME_VALUES)
    stats_df = tallies.tally_split(tallies.split_input(home_values), home_values)
    return (
        scoring.train(LINEAR, stats_df, Workspace(spark, out_dir), "home_value_model")
        .groupBy(*SERIES)
        .agg(
            tallies.row_count("n_rows"),
            F.expr("sum(total) / sum(n) AS mean_value"),
            tallies.row_count("n_test", tallies.TEST),
            F.expr("max(prediction) AS prediction"),
        )
    )


def rent_model_batch_scoring(
    spark: SparkSession,
    data_dir: Source,
    out_dir: str | None = None,
    refit: bool = False,
    model_dir: str | None = None,
) -> DataFrame:
    """Score incoming rental observations with a saved model, and write the scores.

    ``model_dir`` can point to any saved rent model. By default the job uses its own linear model,
    which it first fits on all stored rentals and saves if none exists yet or ``refit`` is set.
    """
    rentals = _load_rentals(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    if model_dir is None:
        model_folder = workspace.folder("rent_scoring_model")
        if refit or not model_folder.exists():
            model_folder.commit(fit_model(LINEAR, tallies.tally_panel(rentals)).save)
        model_dir = model_folder.latest().path
    new_rentals = rentals.over(_load_observation_updates(spark, data_dir)).of(RENTALS)
    scores_df = scoring.score_rows(
        scoring.load_saved_model(spark, model_dir), new_rentals
    )
    return workspace.table("rent_scores").replace(scores_df)


def saved_rent_models_scoring(
    spark: SparkSession,
    data_dir: Source,
    out_dir: str | None = None,
    model_dirs: Sequence[str] | None = None,
) -> DataFrame:
    """Score incoming rental observations with several saved models, and write scores and errors.

    If ``model_dirs`` is given, those models are used and the stored prices are not read. The
    default is the linear, forest and tuned models in ``out_dir``, each trained first if missing.
    """
    workspace = Workspace(spark, out_dir)
    if model_dirs is None:
        training_jobs = {
            "rent_model_linear": rent_model_linear,
            "rent_model_forest": rent_model_forest,
            "rent_model_tuned": rent_model_tuning,
        }
        pending_jobs = [
            job
            for name, job in training_jobs.items()
            if not workspace.folder(name).exists()
        ]
        map_concurrently(
            spark, lambda job: job(spark, data_dir, workspace.path), pending_jobs
        )
        model_dirs = [workspace.path_of(name) for name in training_jobs]

    names = [
        path.rstrip("/").rpartition("/")[2].removeprefix("rent_model_")
        for path in model_dirs
    ]
    if not names or len(set(names)) < len(names):
        raise ValueError(
            f"Give one or more models in differently named folders, not {model_dirs}."
        )
    models = map_concurrently(
        spark, lambda path: scoring.load_saved_model(spark, path), model_dirs
    )
    new_rentals = Panel.around(_load_observation_updates(spark, data_dir), data_dir).of(
        RENTALS
    )
    scores_df = scoring.score_with_models(dict(zip(names, models)), new_rentals)
    saved_df = workspace.table("saved_model_scores").replace(scores_df)
    workspace.table("saved_model_errors").replace(
        scoring.compute_errors_by_model(saved_df)
    )
    return saved_df


def uncovered_region_rent_estimates(
    spark: SparkSession,
    data_dir: Source,
    out_dir: str | None = None,
    seed: int = tallies.SEED,
) -> DataFrame:
    """Estimate yearly rents where only home values are published, and test on held-out regions."""
    workspace = Workspace(spark, out_dir)
    estimates_df = coverage.estimate_rents(Panel.load(spark, data_dir), seed)
    saved_df = workspace.table("rent_estimates").replace(estimates_df)
    workspace.table("rent_estimate_errors").replace(
        coverage.compute_errors_by_split(saved_df)
    )
    return saved_df


def rent_model_comparison(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compare the linear model, random forest and mean baseline on the same train/test split."""
    return experiments.compare_models(_load_rentals(spark, data_dir))


def rent_model_errors_by_state(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Break down each rent model's test error by state to show where it performs poorly."""
    return experiments.compute_errors_by_state(_load_rentals(spark, data_dir))


def rent_feature_subsets(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Measure how much each geographic level improves the linear rent model."""
    return experiments.compare_feature_sets(_load_rentals(spark, data_dir))


def rent_model_tuning(
    spark: SparkSession,
    data_dir: Source,
    out_dir: str | None = None,
    candidates: Sequence[tuple[str, float]] = experiments.PENALTIES,
    n_folds: int = 3,
) -> DataFrame:
    """Tune the linear rent model's regularisation by cross-validation, and save the best model."""
    report_df, best_model = experiments.tune_penalty(
        _load_rentals(spark, data_dir), candidates, n_folds
    )
    Workspace(spark, out_dir).folder("rent_model_tuned").commit(best_model.save)
    return report_df


def rent_model_time_backtest(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Backtest the linear rent model on each year, training on all earlier years."""
    return experiments.backtest_by_year(_load_rentals(spark, data_dir))


def rent_model_alternatives(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Search alternative transforms and model families for a better rent model."""
    return experiments.search_alternatives(_load_rentals(spark, data_dir))


def rent_density_regression(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Regress rent on ZIP code population density within each state."""
    return density.fit_density_regressions(_load_rentals(spark, data_dir))
