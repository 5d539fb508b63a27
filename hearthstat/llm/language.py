"""Language identification: fit a subword model to a bounded sample, then score every text."""

from __future__ import annotations

import json
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthstat.functions.values import deterministic_uniform
from hearthstat.llm.batches import (
    WorkerSingleton,
    configure_arrow_batch_size,
    iter_text_slices,
)
from hearthstat.llm.subword_model import SubwordModel, train
from hearthstat.storage.files import Folder

UNDETERMINED = "und"
SAMPLE_BYTES = 8 << 20
MAX_LANGUAGES = 500


def fit_language_model(
    labelled_docs: DataFrame,
    sample_bytes: int = SAMPLE_BYTES,
    false_rejection_rate: float = 0.01,
    seed: int = 17,
) -> SubwordModel:
    """Train a classifier that predicts ``lang`` from ``text``; no other column is read.

    The model is fitted to a hash-based stratified sample of whole texts. Each language gets an
    equal share of ``sample_bytes`` and exceeds it by at most one text. Its class weight is the
    square root of its total text size, so rare languages are learned but a spurious label cannot
    compete with a common one. The rejection threshold is calibrated to reject a fraction
    ``false_rejection_rate`` of correctly classified passages of a few words; longer texts in a
    known language are rejected far less often.

    Rows with a null language or a text without letters are excluded from training, and duplicate
    rows count once. With no training data, the model labels every text as undetermined and rejects
    only those without letters.
    """
    examples = labelled_docs.selectExpr(
        "string(lang) AS lang", "string(text) AS text"
    ).dropna()
    sample_df, bytes_by_lang = _sample_by_language(examples, sample_bytes, seed)
    sample = (
        sample_df.toArrow()
        .sort_by([("draw", "ascending"), ("lang", "ascending")])
        .to_pydict()
    )
    class_weights = {
        lang: math.sqrt(n_bytes) for lang, n_bytes in bytes_by_lang.items()
    }
    return train(
        sample["text"], sample["lang"], class_weights, false_rejection_rate, seed
    )


def predict_language(
    spark: SparkSession, text: Column | str, model: SubwordModel
) -> Column:
    """Return a struct of ``lang_pred``, its calibrated probability ``score``, and ``rejected``.

    Texts are never truncated. A text that is null or has no letters is labelled ``und`` with score
    0 and rejected. Any other text gets the most probable known language, with ties broken
    alphabetically, and is rejected if its score is below the model's threshold.
    """
    configure_arrow_batch_size(spark)
    worker_model = WorkerSingleton(
        spark, lambda fields: SubwordModel(**fields), vars(model)
    )
    labels = np.array([*model.labels, UNDETERMINED], object)
    threshold = model.threshold

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def identify(texts: pa.Array) -> pa.Array:
        label_ids = np.empty(len(texts), int)
        scores = np.empty(len(texts))
        for row_slice in iter_text_slices(texts):
            label_ids[row_slice], scores[row_slice] = worker_model.get().predict(
                texts[row_slice]
            )
        fields = [
            pa.array(labels[label_ids], pa.string()),
            scores,
            (label_ids < 0) | (scores < threshold),
        ]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "rejected"])

    return identify(F.coalesce(text, F.lit("")))


def filter_identified_documents(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Return the rows whose ``text`` the model does not reject, unchanged and not deduplicated."""
    return docs.where(~predict_language(docs.sparkSession, "text", model)["rejected"])


def save_model(spark: SparkSession, model: SubwordModel, path: str) -> None:
    """Save a model to a new folder so that it can be reused on unlabelled corpora."""
    folder, settings = Folder(spark, path), dict(vars(model))
    folder.write_bytes(
        "bucket_logits.f32", settings.pop("bucket_logits").astype("<f4").tobytes()
    )
    folder.write_text("model.json", json.dumps([model.bucket_logits.shape, settings]))


def load_model(spark: SparkSession, path: str) -> SubwordModel:
    folder = Folder(spark, path)
    shape, settings = json.loads(folder.read_text("model.json"))
    logits = np.frombuffer(folder.read_bytes("bucket_logits.f32"), "<f4").reshape(shape)
    return SubwordModel(bucket_logits=logits, **settings)


def _sample_by_language(
    examples: DataFrame, sample_bytes: int, seed: int
) -> tuple[DataFrame, dict[str, int]]:
    """Return a stratified sample of distinct texts and the total bytes per language.

    Each language's byte budget is filled in ascending order of ``draw``, a uniform hash of the
    text. A histogram of text bytes by ``draw``, rounded up to a power of two, gives a cutoff per
    language. Filtering on that cutoff first means only a small multiple of the sample is shuffled,
    however many duplicates there are.
    """
    hashed = examples.withColumns(
        {"draw": deterministic_uniform(seed, "text"), "size": F.octet_length("text")}
    )
    bin_upper_bound = F.pow(2, F.ceil(F.log2(F.col("draw") + 2.0**-64))).alias(
        "ceiling"
    )
    bin_sizes = (
        hashed.drop("text")
        .distinct()
        .groupBy("lang", bin_upper_bound)
        .agg(F.sum("size").alias("size"))
    )
    histograms_df = bin_sizes.groupBy("lang").agg(
        F.collect_list(F.struct("ceiling", "size"))
    )
    histograms = histograms_df.take(MAX_LANGUAGES + 1)
    if len(histograms) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")

    byte_budget = sample_bytes // max(len(histograms), 1)
    draw_cutoff = F.when(F.lit(False), 0.0)
    for lang, bins in histograms:
        upper_bounds, sizes = zip(*sorted(bins))
        cutoff_idx = min(np.searchsorted(np.cumsum(sizes), byte_budget), len(sizes) - 1)
        draw_cutoff = draw_cutoff.when(F.col("lang") == lang, upper_bounds[cutoff_idx])
    preceding_bytes = F.sum("size").over(
        Window.partitionBy("lang").orderBy("draw")
    ) - F.col("size")
    candidates = hashed.where(F.col("draw") <= draw_cutoff).distinct()
    bytes_by_lang = {lang: sum(size for _, size in bins) for lang, bins in histograms}
    return (
        candidates.withColumn("earlier", preceding_bytes).where(
            F.col("earlier") <= byte_budget
        ),
        bytes_by_lang,
    )
