"""Jobs that persist the trained model and score tables with it.

Scoring never collects rows: distinct input cells are routed through the
forest and joined back to the rows, so the work grows with the table while
the model stays a bounded broadcast. Levels (or NULL) the vocabulary lacks
give an all-zero block.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrate.config import DEFAULT_COLUMNS, DEFAULT_SEED
from claimrate.operators.forest import ForestModel, cell_columns, encode_cells, with_unseen_flag
from claimrate.operators.models import load_model
from claimrate.operators.split import ordered_runs
from claimrate.operators.tuning import fold_spread
from claimrate.operators.vocabulary import UNSEEN
from claimrate.plans.modelling import holdout_report
from claimrate.plans.portfolio import eligible, policies, split_policies
from claimrate.plans.training import DEFAULT_MODEL_NAME, TUNING_SCHEMA, trained_model
from claimrate.sources import tables
from claimrate.sources.policy_table import write_new_table
from claimrate.sources.requests import request_frame
from claimrate.sources.storage import cut_lineage, join_path, scratch_root

COLS = DEFAULT_COLUMNS

# Probabilities reported by the prediction monitor, and its rank accuracy.
MONITOR_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
QUANTILE_ACCURACY = 10_000


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    result = trained_model(spark, data_dir)
    return split_policies(spark, data_dir) if result.split is None else result.split


def _test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(spark, data_dir).where(F.col("is_test"))


def _train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(spark, data_dir).where(~F.col("is_test"))


def best_model_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cross-validation winner refitted on all training rows: its parameters."""
    result = trained_model(spark, data_dir)
    best = result.best
    row = (
        int(best["num_trees"]),
        int(best["max_depth"]),
        best["mean_r2"],
        int(result.report["n_train"]),
        int(result.model.vocabulary.size),
    )
    return spark.createDataFrame([row], "num_trees int, max_depth int, mean_r2 double, n_train bigint, vector_size int")


def holdout_r2_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure-weighted R^2 of the refitted model on the held-out policies."""
    result = trained_model(spark, data_dir)
    return holdout_report(result.model, _test_rows(spark, data_dir))


def model_save(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    model_name: str = DEFAULT_MODEL_NAME,
) -> DataFrame:
    """Save the refitted model (replacing one of that name), read it back, and compare."""
    model = trained_model(spark, data_dir).model
    model_path = model_path or join_path(scratch_root(spark), "saved_models")
    location = join_path(model_path, model_name)
    model.save(spark, location)
    loaded = ForestModel.load(spark, location)
    test = _test_rows(spark, data_dir).select(COLS.key, *COLS.categoricals)
    before = model.transform(test, prediction_col="prediction_before")
    both = loaded.transform(before, prediction_col="prediction_after")
    return both.select(COLS.key, "prediction_before", "prediction_after")


def model_load(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    model_name: str = DEFAULT_MODEL_NAME,
) -> DataFrame:
    """Load a saved model by folder and name and score the held-out policies.

    A missing model raises ``FileNotFoundError`` naming the path. Without a
    folder, the model trained on ``data_dir`` is saved first under a folder of
    the session's checkpoint folder and loaded from there.
    """
    if model_path is None:
        model_path = join_path(scratch_root(spark), "saved_models")
        trained_model(spark, data_dir).model.save(spark, join_path(model_path, model_name))
    model = load_model(spark, join_path(model_path, model_name))
    test = _test_rows(spark, data_dir).select(COLS.key, *COLS.categoricals)
    return model.transform(test).select(COLS.key, "prediction")


def score_requests_frame(model: ForestModel, requests: DataFrame) -> DataFrame:
    """One prediction per distinct request id (its earliest receipt)."""
    return model.transform(request_frame(requests)).select("request_id", "prediction")


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected claims per year for every distinct scoring request."""
    model = trained_model(spark, data_dir).model
    return score_requests_frame(model, tables.score_requests(spark, data_dir))


def prediction_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of the predicted rates over all scored requests.

    ``percentile_approx`` keeps a bounded sketch per partition and merges
    them, so the rank error stays below n / accuracy without sorting the rows.
    """
    preds = batch_predict(spark, data_dir)
    qs = F.array(*[F.lit(q) for q in MONITOR_QUANTILES])
    values = preds.agg(F.percentile_approx("prediction", qs, QUANTILE_ACCURACY).alias("v"))
    return values.select(
        F.posexplode("v").alias("i", "value")
    ).select(F.element_at(qs, F.col("i") + 1).alias("q"), "value")


def _expected_vs_observed(scored: DataFrame, by: str) -> DataFrame:
    return scored.groupBy(by).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_policies"),
        F.sum(COLS.exposure).alias("exposure"),
        F.sum(COLS.claims).cast("bigint").alias("observed_claims"),
        F.sum(F.col("prediction") * F.col(COLS.exposure)).alias("expected_claims"),
    )


def prediction_calibration_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected against observed claims per area on the held-out policies."""
    model = trained_model(spark, data_dir).model
    scored = model.transform(_test_rows(spark, data_dir))
    area = COLS.categoricals[0]
    return _expected_vs_observed(scored, area).select(
        area,
        "n_policies",
        "exposure",
        "observed_claims",
        "expected_claims",
        (F.col("observed_claims") / F.col("exposure")).alias("observed_rate"),
        (F.col("expected_claims") / F.col("exposure")).alias("predicted_rate"),
    )


def expected_claims_by_region(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Expected against observed claims per region over the eligible portfolio."""
    model = trained_model(spark, data_dir, seed).model
    scored = model.transform(eligible(spark, data_dir))
    region = COLS.categoricals[-1]
    return _expected_vs_observed(scored, region).select(
        region,
        "n_policies",
        "exposure",
        "observed_claims",
        "expected_claims",
        F.try_divide(F.col("observed_claims").cast("double"), F.col("expected_claims")).alias("ratio"),
    )


def lift_by_decile(scored: DataFrame) -> DataFrame:
    """Observed against expected claims per tenth of the scored policies, from the lowest predictions to the highest.

    ``lift`` is a tenth's claims per year over those of all policies. Tenths
    without policies have no row.
    """
    columns = scored.select(COLS.key, COLS.claims, COLS.exposure, "prediction")
    tenths = _expected_vs_observed(ordered_runs(columns, ("prediction", COLS.key), 10, "decile"), "decile")
    overall = tenths.agg((F.sum("observed_claims") / F.sum("exposure")).alias("r")).scalar()
    observed = F.col("observed_claims") / F.col("exposure")
    return tenths.select(
        "*",
        observed.alias("observed_rate"),
        (F.col("expected_claims") / F.col("exposure")).alias("predicted_rate"),
        F.try_divide(observed, overall).alias("lift"),
    )


def holdout_lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lift check of the trained model on the held-out policies."""
    model = trained_model(spark, data_dir).model
    return lift_by_decile(model.transform(_test_rows(spark, data_dir)))


def requests_by_month(model: ForestModel, requests: DataFrame) -> DataFrame:
    """Requests per calendar month (UTC) in which the client made them, to watch the scored population drift.

    Counts each request once, with those that hold a level unknown to the
    model, and averages their predictions.
    """
    first = with_unseen_flag(request_frame(requests, keep=("requested_at",)), model.vocabulary, "_unseen")
    month = F.date_format(F.to_utc_timestamp("requested_at", F.current_timezone()), "yyyy-MM")
    return model.transform(first).groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if("_unseen").alias("n_unseen"),
        F.avg(F.col("_unseen").cast("double")).alias("unseen_share"),
        F.avg("prediction").alias("mean_prediction"),
    )


def score_requests_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volume, unknown levels and mean predicted rate of the logged requests."""
    return requests_by_month(trained_model(spark, data_dir).model, tables.score_requests(spark, data_dir))


def cv_candidate_fold_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread and fold ranks of every candidate that the trained model was chosen from."""
    return fold_spread(spark.createDataFrame(trained_model(spark, data_dir).tuning, TUNING_SCHEMA))


def score_table(model: ForestModel, rows: DataFrame) -> DataFrame:
    """Annual rate and expected claims (rate x exposure) for every row, repeats kept."""
    scored = model.transform(rows)
    return scored.select(
        COLS.key,
        COLS.exposure,
        "prediction",
        (F.col("prediction") * F.col(COLS.exposure)).alias("expected_claims"),
    )


def score_policy_table(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    model_name: str = DEFAULT_MODEL_NAME,
    output_path: str | None = None,
) -> DataFrame:
    """Load the saved model, score every policy row and write the result as a new table.

    A missing model fails before anything is written; an existing output
    table is an error. Without a model folder, the model trained on
    ``data_dir`` is used (trained once, then loaded from its store).
    """
    if model_path is None:
        location = trained_model(spark, data_dir).report["model_location"]
    else:
        location = join_path(model_path, model_name)
    model = load_model(spark, location)
    output_path = output_path or join_path(scratch_root(spark), "scored", uuid.uuid4().hex)
    write_new_table(score_table(model, policies(spark, data_dir)), output_path)
    return spark.read.parquet(output_path)


def rate_table(model: ForestModel, train: DataFrame) -> DataFrame:
    """The model's annual rate for every combination of levels, with one entry 'other' per input.

    Columns: the inputs' levels (NULL for the NULL level and for 'other'), their
    positions in the vocabulary (NULL for 'other' alone), n_train (training rows
    with exactly these levels) and prediction. A combination is a number whose
    digits are its entries, so the table is made in parallel.
    """
    vocab, pcols = model.vocabulary, cell_columns(len(model.vocabulary.features))
    entries, digits, step = math.prod(size + 1 for size in vocab.sizes), [], 1
    for offset, size, name in zip(vocab.offsets, vocab.sizes, pcols):
        digit = F.floor(F.col("id") / step) % (size + 1)
        digits.append(F.when(digit < size, digit + offset).otherwise(UNSEEN).cast("int").alias(name))
        step *= size + 1
    rates = model.predict_cells(train.sparkSession.range(entries).select(*digits))
    seen = encode_cells(train, vocab, strict=True).groupBy(*pcols).agg(F.count(F.lit(1)).alias("n_train"))
    levels = [
        F.get(F.array(*[F.lit(level).cast("string") for level in known]), F.col(name) - offset).alias(feature)
        for feature, known, offset, name in zip(vocab.features, vocab.levels, vocab.offsets, pcols)
    ]
    positions = [F.when(F.col(name) != UNSEEN, F.col(name)).alias(f"{feature}_position") for feature, name in zip(vocab.features, pcols)]
    n_train = F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train")
    return rates.join(seen, pcols, "left").select(*levels, *positions, n_train, "prediction")


def publish_rate_table(
    spark: SparkSession, data_dir: str, model_path: str | None = None, model_name: str = DEFAULT_MODEL_NAME, output_path: str | None = None
) -> DataFrame:
    """Write the saved forest as a new table of annual rates, for systems that look up four values.

    A missing model is a ``FileNotFoundError``. Without a model folder, the
    model trained on ``data_dir`` is used.
    """
    location = join_path(model_path, model_name) if model_path else trained_model(spark, data_dir).report["model_location"]
    model = ForestModel.load(spark, location)
    output_path = output_path or join_path(scratch_root(spark), "rates", uuid.uuid4().hex)
    write_new_table(rate_table(model, _train_rows(spark, data_dir)), output_path)
    return spark.read.parquet(output_path)


def level_effects(model: ForestModel, train: DataFrame) -> DataFrame:
    """What each level does to the predicted rate when all other inputs stay as they are.

    One row per level: feature, level, exposure and observed_rate of the
    training rows that have it, predicted_rate (their mean prediction) and
    level_rate (the mean prediction of all training rows, were they to have it).
    Means are weighted by exposure. Rows that differ in nothing else are scored
    once.
    """
    vocab, pcols = model.vocabulary, cell_columns(len(model.vocabulary.features))
    sums = [F.sum(COLS.exposure).alias("w"), F.sum(COLS.claims).alias("s")]
    cells = cut_lineage(encode_cells(train, vocab, strict=True).groupBy(*pcols).agg(*sums))
    moved = cells.select("*", F.lit(-1).alias("_block"))
    for b, (name, offset, size) in enumerate(zip(pcols, vocab.offsets, vocab.sizes)):
        rest = cells.groupBy(*[c for c in pcols if c != name]).agg(F.sum("w").alias("w"), F.sum("s").alias("s"))
        every = F.explode(F.sequence(F.lit(offset), F.lit(offset + size - 1))).alias(name)
        moved = moved.unionByName(rest.select("*", every, F.lit(b).alias("_block")))
    moved = cut_lineage(moved)
    scored = cut_lineage(moved.join(model.predict_cells(moved.select(*pcols).distinct()), pcols))
    mean = (F.sum(F.col("w") * F.col("prediction")) / F.sum("w")).alias
    real = scored.where("_block = -1").select(F.explode(F.array(*pcols)).alias("position"), "w", "s", "prediction")
    real = real.groupBy("position").agg(F.sum("w").alias("exposure"), (F.sum("s") / F.sum("w")).alias("observed_rate"), mean("predicted_rate"))
    changed = scored.where("_block >= 0").select(F.get(F.array(*pcols), F.col("_block")).alias("position"), "w", "prediction")
    changed = changed.groupBy("position").agg(mean("level_rate"))
    return vocab.to_frame(train.sparkSession).join(real, "position").join(changed, "position").select(
        "feature", "level", "exposure", "observed_rate", "predicted_rate", "level_rate"
    )


def forest_level_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The effect of every level in the trained forest, apart from the mix of policies that have it."""
    return level_effects(trained_model(spark, data_dir).model, _train_rows(spark, data_dir))
