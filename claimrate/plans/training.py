"""The training job and the store of trained models.

Training reads the policy table with its declared schema, sets aside rows
that may not train (with reasons), splits the eligible rows exactly, learns
the vocabulary once from the training rows, cross-validates the forest grid
with unweighted R^2, refits the best candidate on all training rows, scores
the holdout with exposure-weighted R^2 and saves the model. Errors propagate;
a poor holdout score never blocks the save.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrate.config import (
    DEFAULT_COLUMNS,
    DEFAULT_MAX_DEPTHS,
    DEFAULT_NUM_TREES,
    DEFAULT_SEED,
    POLICY_COLUMN_NAMES,
)
from claimrate.functions.expressions import claim_frequency
from claimrate.functions.metrics import r2_frame
from claimrate.operators.eligibility import classify_rows, eligible_policies
from claimrate.operators.forest import ForestModel, fit_forest, saved_model
from claimrate.operators.models import load_model
from claimrate.operators.split import assign_parts
from claimrate.operators.tariff import TariffModel, fit_tariff
from claimrate.operators.tuning import cross_validate, param_grid, summarize_candidates
from claimrate.operators.vocabulary import Vocabulary, learn_vocabulary
from claimrate.plans.modelling import holdout_report
from claimrate.sources import tables
from claimrate.sources.policy_csv import parse_policy_lines
from claimrate.sources.policy_table import project_schema
from claimrate.sources.storage import file_fingerprint, join_path, path_exists, scratch_root, stored

COLS = DEFAULT_COLUMNS
DEFAULT_MODEL_NAME = "claim_frequency_rf"

REPORT_SCHEMA = (
    "n_read bigint, n_set_aside bigint, n_train bigint, n_test bigint, vector_size int, num_trees int,"
    " max_depth int, mean_cv_r2 double, holdout_r2 double, model_location string"
)
TUNING_SCHEMA = (
    "candidate int, num_trees int, max_depth int, fold_r2 array<double>, mean_r2 double, is_best boolean"
)


@dataclass
class TrainingResult:
    """A trained model with its tuning table and report."""

    model: ForestModel | TariffModel
    tuning: list  # rows of the candidate table; none for a model without a search
    report: dict
    split: DataFrame | None = None

    @property
    def best(self):
        return next(r for r in self.tuning if r["is_best"])


def train_claim_model(
    spark: SparkSession,
    policies: DataFrame,
    seed: int = DEFAULT_SEED,
    num_trees: tuple[int, ...] = DEFAULT_NUM_TREES,
    max_depths: tuple[int, ...] = DEFAULT_MAX_DEPTHS,
    set_aside_path: str | None = None,
    fit: Callable[[DataFrame, Vocabulary], ForestModel | TariffModel] | None = None,
) -> TrainingResult:
    """Run the whole training job on ``policies`` (the 12 declared columns).

    ``fit`` makes the model from the training rows and their vocabulary. By
    default that is the forest whose size wins the cross-validated grid search.
    """
    policies = project_schema(policies)
    classified = classify_rows(policies)
    counts = classified.agg(
        F.count(F.lit(1)).alias("n_read"), F.count("reason").alias("n_set_aside")
    ).collect()[0]
    if set_aside_path:
        classified.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(set_aside_path)
    eligible = classified.where(F.col("reason").isNull()).select(*POLICY_COLUMN_NAMES)
    split = assign_parts(eligible)
    train = split.where(~F.col("is_test"))
    test = split.where(F.col("is_test"))
    vocab = learn_vocabulary(train)
    if fit is None:
        scores = cross_validate(train, vocab, param_grid(num_trees, max_depths), seed)
        tuning = [r.asDict() for r in summarize_candidates(scores).orderBy("candidate").collect()]
        best = next(r for r in tuning if r["is_best"])
        model = fit_forest(train, vocab, best["num_trees"], best["max_depth"], seed)
    else:
        tuning, best = [], {"num_trees": None, "max_depth": None, "mean_r2": None}
        model = fit(train, vocab)
    holdout = holdout_report(model, test).collect()[0]
    n_test = int(holdout["n_test"])
    n_train = train.count()
    report = {
        "n_read": int(counts["n_read"]),
        "n_set_aside": int(counts["n_set_aside"]),
        "n_train": n_train,
        "n_test": n_test,
        "vector_size": vocab.size,
        "num_trees": best["num_trees"],
        "max_depth": best["max_depth"],
        "mean_cv_r2": best["mean_r2"],
        "holdout_r2": holdout["r2"],
        "model_location": None,
    }
    return TrainingResult(model, tuning, report, split)


def save_training(spark: SparkSession, result: TrainingResult, path: str) -> None:
    """Save the model together with its tuning table and report."""
    result.report["model_location"] = path
    tuning = spark.createDataFrame(result.tuning, TUNING_SCHEMA)
    result.model.save(spark, path, {"tuning": tuning, "report": spark.createDataFrame([result.report], REPORT_SCHEMA)})


def load_training(spark: SparkSession, path: str) -> TrainingResult:
    model = load_model(spark, path)
    path = saved_model(spark, path)
    tuning = [r.asDict() for r in spark.read.parquet(join_path(path, "tuning")).orderBy("candidate").collect()]
    report = spark.read.parquet(join_path(path, "report")).collect()[0].asDict()
    return TrainingResult(model, tuning, report)


def build_claim_frequency_model(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    model_name: str = DEFAULT_MODEL_NAME,
    seed: int = DEFAULT_SEED,
    num_trees: tuple[int, ...] = DEFAULT_NUM_TREES,
    max_depths: tuple[int, ...] = DEFAULT_MAX_DEPTHS,
) -> DataFrame:
    """Train, evaluate and save the model; return the one-row report.

    The model goes to ``model_path/model_name`` (replacing a model there); the
    set-aside rows go to a new folder under the session's checkpoint folder.
    """
    run = join_path(scratch_root(spark), "runs", uuid.uuid4().hex)
    model_path = model_path or join_path(scratch_root(spark), "models")
    location = join_path(model_path, model_name)
    result = train_claim_model(
        spark,
        tables.policy_records(spark, data_dir),
        seed,
        num_trees,
        max_depths,
        set_aside_path=join_path(run, "set_aside"),
    )
    save_training(spark, result, location)
    _MEMO[spark.sparkContext.applicationId, _model_key(spark, data_dir, seed, num_trees, max_depths)] = result
    return spark.createDataFrame([result.report], REPORT_SCHEMA)


def train_multiplicative_tariff(spark: SparkSession, data_dir: str, model_path: str | None = None, model_name: str = "claim_tariff") -> DataFrame:
    """Train, evaluate and save a multiplicative tariff in the forest's place; return its factors.

    One row per level: feature, level, exposure, claims, relativity and
    base_rate. The report, with the weighted R^2 on the held-out policies, is
    saved beside the model.
    """
    result = train_claim_model(spark, tables.policy_records(spark, data_dir), fit=fit_tariff)
    save_training(spark, result, join_path(model_path or join_path(scratch_root(spark), "models", uuid.uuid4().hex), model_name))
    return result.model.levels(spark).drop("position")


def new_eligible_policies(records: DataFrame, known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delivered records that may train, and the others with their reasons.

    The records are checked as one policy table. A record without a policy
    number (``no_idpol``) or of a policy in ``known`` (``known_idpol``) is set
    aside too.
    """
    classified = classify_rows(records)
    stored_keys = known.select(COLS.key).distinct().withColumn("_known", F.lit(True))
    reason = F.coalesce(
        "reason", F.when(F.col(COLS.key).isNull(), F.lit("no_idpol")).when(F.col("_known"), F.lit("known_idpol"))
    )
    checked = stored(classified.join(stored_keys, COLS.key, "left").select(*POLICY_COLUMN_NAMES, reason.alias("reason")))
    return checked.where("reason is null").drop("reason"), checked.where("reason is not null")


RETRAINING_SCHEMA = (
    "model string, n_train bigint, vector_size int, n_test bigint, observed_claims bigint, expected_claims double, r2 double"
)


def retrain_with_new_deliveries(
    spark: SparkSession, data_dir: str, model_path: str | None = None, model_name: str = "claim_frequency_retrained", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Retrain the model with the delivered policies added, and compare it with the saved one.

    The new model has the saved one's size and a vocabulary of its own. Both
    score the held-out policies, which neither has learned from. It is saved
    under a name of its own, with the delivered records that were set aside and
    their reasons; the saved model stays as it is.
    """
    saved = trained_model(spark, data_dir, seed)
    policies = project_schema(tables.policy_records(spark, data_dir))
    records = project_schema(parse_policy_lines(tables.policy_csv_lines(spark, data_dir)))
    added, set_aside = new_eligible_policies(records, policies)
    split = saved.split if saved.split is not None else assign_parts(eligible_policies(policies))
    train = stored(split.where(~F.col("is_test")).select(*POLICY_COLUMN_NAMES).unionByName(added))
    vocab = learn_vocabulary(train)
    retrained = fit_forest(train, vocab, saved.model.num_trees, saved.model.max_depth, seed)
    location = join_path(model_path or join_path(scratch_root(spark), "models", uuid.uuid4().hex), model_name)
    retrained.save(spark, location, {"set_aside": set_aside})
    rows = []
    for name, model, n_train in (("saved", saved.model, saved.report["n_train"]), ("retrained", retrained, train.count())):
        scored = stored(model.transform(split.where("is_test")))
        claims, exposure = F.col(COLS.claims), F.col(COLS.exposure)
        total = scored.agg(F.sum(claims), F.sum(F.col("prediction") * exposure)).collect()[0]
        r2 = r2_frame(scored, claim_frequency(COLS.claims, COLS.exposure), "prediction", COLS.exposure).collect()[0]
        rows.append((name, int(n_train), model.vocabulary.size, r2["n"], total[0], total[1], r2["r2"]))
    return spark.createDataFrame(rows, RETRAINING_SCHEMA)


# Results hold tables of the session that made them, so each application keeps its own.
_MEMO: dict[tuple[str, str], TrainingResult] = {}


def _model_key(spark: SparkSession, data_dir: str, seed: int, num_trees, max_depths) -> str:
    source = tables.table_path(data_dir, "policy_records")
    key = "|".join([source, file_fingerprint(spark, source), str(seed), repr(tuple(num_trees)), repr(tuple(max_depths)), "v1"])
    return hashlib.sha256(key.encode()).hexdigest()[:16]


def trained_model(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    num_trees: tuple[int, ...] = DEFAULT_NUM_TREES,
    max_depths: tuple[int, ...] = DEFAULT_MAX_DEPTHS,
) -> TrainingResult:
    """The model trained on ``data_dir``'s policy table, trained once and kept.

    Models live in the session's checkpoint folder under a name derived from
    the policy table's files and the training parameters; a later scoring job
    over the same table loads it instead of training again.
    """
    digest = _model_key(spark, data_dir, seed, num_trees, max_depths)
    kept = (spark.sparkContext.applicationId, digest)
    if kept in _MEMO:
        return _MEMO[kept]
    path = join_path(scratch_root(spark), "models", f"{DEFAULT_MODEL_NAME}_{digest}")
    if path_exists(spark, join_path(path, "saves")):
        result = load_training(spark, path)
    else:
        result = train_claim_model(spark, tables.policy_records(spark, data_dir), seed, num_trees, max_depths)
        save_training(spark, result, path)
    _MEMO[kept] = result
    return result
