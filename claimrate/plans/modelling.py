"""Jobs that encode, fit, tune and evaluate the claim-frequency forest.

Training rows are the eligible policies the split does not hold out; the
vocabulary is learned once from them. Each job takes a Spark session and the
folder of stored tables; model parameters have the library defaults.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrate.config import (
    DEFAULT_COLUMNS,
    DEFAULT_MAX_DEPTHS,
    DEFAULT_NUM_TREES,
    DEFAULT_SEED,
)
from claimrate.functions.expressions import claim_frequency
from claimrate.functions.metrics import r2_frame, r2_from_sums
from claimrate.operators.forest import ForestModel, cell_columns, encode_cells, fit_forest, with_unseen_flag
from claimrate.operators.levels import LevelTable, learn_levels
from claimrate.operators.split import rank_split
from claimrate.operators.tuning import cross_validate, param_grid, summarize_candidates
from claimrate.operators.vocabulary import UNSEEN, Vocabulary, learn_vocabulary
from claimrate.plans.portfolio import split_policies
from claimrate.sources import tables
from claimrate.sources.requests import request_frame
from claimrate.sources.storage import stored

COLS = DEFAULT_COLUMNS


class TrainingSet:
    """The split eligible policies of a data folder, computed once per job."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.split = split_policies(spark, data_dir)
        self.train = self.split.where(~F.col("is_test"))
        self.test = self.split.where(F.col("is_test"))
        self._vocab: Vocabulary | None = None

    @property
    def vocabulary(self) -> Vocabulary:
        if self._vocab is None:
            self._vocab = learn_vocabulary(self.train)
        return self._vocab

    @cached_property
    def levels(self) -> LevelTable:
        """The vocabulary as a stored table, for jobs that fit no model."""
        return learn_levels(self.train)

    def labelled(self, df: DataFrame) -> DataFrame:
        return df.withColumn(COLS.label, claim_frequency(COLS.claims, COLS.exposure))


def _long_positions(df: DataFrame, levels: LevelTable, id_col: str, strict: bool) -> DataFrame:
    """One row per row and input: the position of its level, NULL where the levels lack it."""
    encoded = levels.encode(df.select(id_col, *levels.features), strict)
    stack = ", ".join(f"'{f}', _p{b}" for b, f in enumerate(levels.features))
    long = encoded.selectExpr(id_col, f"stack({len(levels.features)}, {stack}) as (feature, position)")
    return long.withColumn("position", F.when(F.col("position") != UNSEEN, F.col("position")))


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sorted levels of each model input, with their one-hot positions."""
    return TrainingSet(spark, data_dir).levels.to_frame(spark)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The position set to 1 in each block of each training policy's vector."""
    ts = TrainingSet(spark, data_dir)
    return _long_positions(ts.train, ts.levels, COLS.key, strict=True)


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_frame(tables.score_requests(spark, data_dir))


def one_hot_encode_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests encoded with the training vocabulary; unknown levels give no position."""
    return _long_positions(_requests(spark, data_dir), TrainingSet(spark, data_dir).levels, "request_id", strict=False)


def feature_vector_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training policy's vector: its size and the ascending positions set to 1."""
    ts = TrainingSet(spark, data_dir)
    encoded = ts.levels.encode(ts.train.select(COLS.key, *ts.levels.features), strict=True)
    return encoded.select(
        COLS.key,
        F.lit(ts.levels.size).cast("int").alias("vector_size"),
        F.array(*cell_columns(len(ts.levels.features))).alias("active_positions"),
    )


def request_unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request inputs whose level (or NULL) the training vocabulary lacks."""
    levels = TrainingSet(spark, data_dir).levels
    encoded = levels.encode(_requests(spark, data_dir).select("request_id", *levels.features), strict=False)
    stack = ", ".join(f"'{f}', `{f}`, _p{b}" for b, f in enumerate(levels.features))
    long = encoded.selectExpr("request_id", f"stack({len(levels.features)}, {stack}) as (feature, level, position)")
    return long.where(F.col("position") == UNSEEN).select("request_id", "feature", "level")


def forest_fit_weighted(
    spark: SparkSession,
    data_dir: str,
    num_trees: int = 100,
    max_depth: int = 3,
    seed: int = DEFAULT_SEED,
    bootstrap: bool = True,
) -> DataFrame:
    """Fit the exposure-weighted forest on the training policies; predict each of them."""
    ts = TrainingSet(spark, data_dir)
    model = fit_forest(ts.train, ts.vocabulary, num_trees, max_depth, seed, bootstrap)
    scored = model.transform(ts.labelled(ts.train), strict=True)
    return scored.select(COLS.key, COLS.label, COLS.exposure, "prediction")


def weighted_stump(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weighted tree of depth one without resampling: its split and two rates."""
    ts = TrainingSet(spark, data_dir)
    model = fit_forest(ts.train, ts.vocabulary, 1, 1, DEFAULT_SEED, bootstrap=False)
    nodes = model.nodes.set_index("node")
    root = nodes.loc[1]
    if int(root["split_position"]) < 0:
        row = (None, None, None, None, float(root["exposure"]), None, float(root["prediction"]))
    else:
        pos = int(root["split_position"])
        feature, level = ts.vocabulary.describe(pos)
        zero, one = nodes.loc[2], nodes.loc[3]
        row = (
            pos,
            feature,
            level,
            float(one["exposure"]),
            float(zero["exposure"]),
            float(one["prediction"]),
            float(zero["prediction"]),
        )
    schema = (
        "split_position int, split_feature string, split_level string, exposure_one double,"
        " exposure_zero double, rate_one double, rate_zero double"
    )
    return spark.createDataFrame([row], schema)


def weighted_tree_depth2(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weighted tree of depth two without resampling; each training policy's leaf and rate."""
    ts = TrainingSet(spark, data_dir)
    model = fit_forest(ts.train, ts.vocabulary, 1, 2, DEFAULT_SEED, bootstrap=False)
    with_leaf = model.leaves(ts.train, strict=True)
    return model.transform(with_leaf, strict=True).select(COLS.key, "leaf", "prediction")


def compose_encoder_forest(
    spark: SparkSession,
    data_dir: str,
    num_trees: int = 100,
    max_depth: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit vocabulary and forest together on the training rows; apply the unit to the test rows."""
    ts = TrainingSet(spark, data_dir)
    model = fit_forest(ts.train, ts.vocabulary, num_trees, max_depth, seed)
    raw_test = ts.test.select(COLS.key, *COLS.categoricals)
    return model.transform(raw_test).select(COLS.key, "prediction")


def holdout_predictions(
    spark: SparkSession,
    data_dir: str,
    num_trees: int = 20,
    max_depth: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Expected annual claim frequency of each held-out policy beside its observed one."""
    ts = TrainingSet(spark, data_dir)
    model = fit_forest(ts.train, ts.vocabulary, num_trees, max_depth, seed)
    scored = model.transform(ts.labelled(ts.test))
    return scored.select(COLS.key, COLS.label, COLS.exposure, "prediction")


def cv_grid_search(
    spark: SparkSession,
    data_dir: str,
    num_trees: tuple[int, ...] = DEFAULT_NUM_TREES,
    max_depths: tuple[int, ...] = DEFAULT_MAX_DEPTHS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Five-fold cross-validated unweighted R^2 of every grid candidate."""
    ts = TrainingSet(spark, data_dir)
    scores = cross_validate(ts.train, ts.vocabulary, param_grid(num_trees, max_depths), seed)
    return summarize_candidates(scores)


def deterministic_cv_depth_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated single unresampled trees of depth one and two, and the better depth."""
    ts = TrainingSet(spark, data_dir)
    grid = param_grid((1,), (1, 2))
    scores = cross_validate(ts.train, ts.vocabulary, grid, DEFAULT_SEED, bootstrap=False)
    summary = summarize_candidates(scores).select("max_depth", "mean_r2", "is_best")
    return scores.join(summary, "max_depth").select(
        F.col("max_depth").cast("int"), F.col("fold").cast("int"), "r2", "mean_r2", "is_best"
    )


def _area_rate_predictions(ts: TrainingSet) -> DataFrame:
    """Stand-in predictions: the training claims per year of the test row's exact Area."""
    area = COLS.categoricals[0]
    rates = ts.train.groupBy(area).agg((F.sum(COLS.claims) / F.sum(COLS.exposure)).alias("_rate"))
    overall = ts.train.agg((F.sum(COLS.claims) / F.sum(COLS.exposure)).alias("r")).scalar()
    test = ts.labelled(ts.test)
    joined = test.join(rates.withColumnRenamed(area, "_a"), test[area].eqNullSafe(F.col("_a")), "left")
    return joined.withColumn("_p", F.coalesce(F.col("_rate"), overall))


def r2_unweighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted R^2 of per-area stand-in predictions on the test rows."""
    scored = _area_rate_predictions(TrainingSet(spark, data_dir))
    return r2_frame(scored, COLS.label, "_p").select("n", "r2")


def r2_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure-weighted R^2 of per-area stand-in predictions on the test rows."""
    scored = _area_rate_predictions(TrainingSet(spark, data_dir))
    return r2_frame(scored, COLS.label, "_p", COLS.exposure)


def holdout_report(model: ForestModel, test: DataFrame) -> DataFrame:
    """Weighted R^2 of ``model`` on ``test``: n_test, n_test_unseen, total_weight, r2."""
    scored = model.transform(with_unseen_flag(test, model.vocabulary, "_unseen"))
    scored = scored.withColumn(COLS.label, claim_frequency(COLS.claims, COLS.exposure))
    r2 = r2_frame(scored, COLS.label, "prediction", COLS.exposure)
    unseen = scored.agg(F.sum(F.col("_unseen").cast("bigint")).alias("u")).scalar()
    return r2.select(
        F.col("n").alias("n_test"),
        F.coalesce(unseen, F.lit(0)).cast("bigint").alias("n_test_unseen"),
        "total_weight",
        "r2",
    )


def indicator_vector(vocab: Vocabulary, extra: tuple[str, ...] = ()) -> F.Column:
    """The one-hot vector of encoded rows (levels the vocabulary lacks give zeros), then ``extra`` numeric columns.

    A dense MLlib vector, for estimators that need a feature column. It reads
    the position columns, so a level is looked up once and not for every
    indicator.
    """
    from pyspark.ml.functions import array_to_vector

    parts = []
    for name, off, size in zip(cell_columns(len(vocab.features)), vocab.offsets, vocab.sizes):
        parts += [(F.col(name) == F.lit(off + i)).cast("double") for i in range(size)]
    parts += [F.col(c).cast("double") for c in extra]
    return array_to_vector(F.array(*parts))


# Training rows in one partition of MLlib's forest.
ROWS_PER_PARTITION = 200_000


class NumericForest:
    """The forest with the five numeric columns appended to the indicators, fitted with MLlib.

    Numeric inputs break the cell structure, so this variant uses MLlib's
    weighted random forest (every feature tried at each split; numeric
    thresholds from MLlib's binning). Its resampling depends on row layout,
    so rows are hash-partitioned and sorted by key first: the same seed and
    rows give the same forest however the input arrived. Rows with a NULL in
    a numeric input are skipped and counted, never imputed.
    """

    def __init__(self, spark: SparkSession, data_dir: str, num_trees: int, max_depth: int, seed: int):
        from pyspark.ml.regression import RandomForestRegressor

        ts = TrainingSet(spark, data_dir)
        self.vocabulary = ts.vocabulary
        has_null = F.lit(False)
        for c in COLS.numerics:
            has_null = has_null | F.col(c).isNull()
        self.skipped = ts.split.where(has_null).count()
        self.test = ts.labelled(ts.test.where(~has_null))
        train = ts.labelled(ts.train.where(~has_null))
        self.n_train = train.count()
        partitions = max(8, math.ceil(self.n_train / ROWS_PER_PARTITION))
        self.forest = RandomForestRegressor(
            featuresCol="features",
            labelCol=COLS.label,
            weightCol=COLS.exposure,
            numTrees=num_trees,
            maxDepth=max_depth,
            seed=seed,
            featureSubsetStrategy="all",
        ).fit(self.with_features(encode_cells(train, self.vocabulary, strict=False).repartition(partitions, COLS.key).sortWithinPartitions(COLS.key)))

    def with_features(self, encoded: DataFrame) -> DataFrame:
        features = encoded.withColumn("features", indicator_vector(self.vocabulary, tuple(COLS.numerics)))
        return features.drop(*cell_columns(len(self.vocabulary.features)))

    def score(self, df: DataFrame) -> DataFrame:
        return self.forest.transform(self.with_features(encode_cells(df, self.vocabulary, strict=False)))


def numeric_passthrough_forest(
    spark: SparkSession, data_dir: str, num_trees: int = 20, max_depth: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit and evaluate the forest with the five numeric columns as further inputs (:class:`NumericForest`)."""
    model = NumericForest(spark, data_dir, num_trees, max_depth, seed)
    r2 = r2_frame(model.score(model.test), COLS.label, "prediction", COLS.exposure)
    return r2.select(
        F.lit(model.vocabulary.size + len(COLS.numerics)).cast("int").alias("vector_size"),
        F.lit(model.n_train).cast("bigint").alias("n_train_used"),
        F.col("n").cast("bigint").alias("n_test_scored"),
        F.lit(model.skipped).cast("bigint").alias("n_skipped"),
        "r2",
    )


def with_donors(rows: DataFrame, columns: tuple[str, ...], seed: int) -> DataFrame:
    """Every row with the ``columns`` of another one, named ``_donor_`` and so on; each row gives once.

    Rows follow one another in an order drawn by a hash of seed and key, and
    each takes from the next: a random exchange that depends on neither
    partitions nor row order, and brings no more than one join.
    """
    placed = stored(rank_split(rows, salt=f"exchange:{seed}:").drop("is_test", "fold"))
    n = placed.count()
    donors = placed.select((F.col("split_rank") % n + 1).alias("split_rank"), *[F.col(c).alias(f"_donor_{c}") for c in columns])
    return placed.join(donors, "split_rank").drop("split_rank")


def input_importance(scored_by: Callable[[DataFrame], DataFrame], test: DataFrame, inputs: tuple[str, ...], seed: int) -> DataFrame:
    """What the weighted R^2 on ``test`` loses when one input's values are exchanged among the rows.

    ``scored_by`` adds predictions to rows. One row per input: feature, r2,
    r2_shuffled and importance (their difference). All versions of a row are
    scored in one pass, and their errors added up in the same order, so an input
    that the model never uses has importance 0 exactly.
    """
    version = F.explode(F.sequence(F.lit(0), F.lit(len(inputs)))).alias("_version")
    keep = test.select(COLS.key, COLS.label, COLS.exposure, *inputs)
    versions = with_donors(keep, inputs, seed).select("*", version)
    for i, name in enumerate(inputs, 1):
        versions = versions.withColumn(name, F.when(F.col("_version") == i, F.col(f"_donor_{name}")).otherwise(F.col(name)))
    y, w = F.col(COLS.label), F.col(COLS.exposure)
    ybar = keep.agg((F.sum(w * y) / F.sum(w)).alias("m")).scalar()
    error = w * (y - F.col("prediction")) * (y - F.col("prediction"))
    whole = F.col("_version") == 0
    sums = scored_by(versions).agg(
        *[F.sum(F.when(F.col("_version") == i, error).otherwise(0.0)).alias(f"sse{i}") for i in range(len(inputs) + 1)],
        *[F.max(F.when(F.col("_version") == i, F.abs(y - F.col("prediction")))).alias(f"worst{i}") for i in range(len(inputs) + 1)],
        F.sum(F.when(whole, w * (y - ybar) * (y - ybar)).otherwise(0.0)).alias("sst"),
        F.count_if(whole).alias("n"), F.min(y).alias("y_min"), F.max(y).alias("y_max"),
    )
    scores = [r2_from_sums("n", f"sse{i}", "sst", "y_min", "y_max", f"worst{i}") for i in range(len(inputs) + 1)]
    rows = F.array(*[F.struct(F.lit(name).alias("feature"), scores[0].alias("r2"), scores[i].alias("r2_shuffled")) for i, name in enumerate(inputs, 1)])
    return sums.select(F.inline(rows)).withColumn("importance", F.col("r2") - F.col("r2_shuffled"))


def forest_input_importance(
    spark: SparkSession, data_dir: str, num_trees: int = 20, max_depth: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """How much each of the nine policy inputs adds to the holdout score of the forest with numeric inputs."""
    model = NumericForest(spark, data_dir, num_trees, max_depth, seed)
    return input_importance(model.score, model.test, (*COLS.categoricals, *COLS.numerics), seed)
