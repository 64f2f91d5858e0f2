"""Binary income classification from 106 tabular census features.

Training rows are the labelled ``train`` rows without missing features. The
five numeric columns are standardised with training statistics, which are
saved with each model so that scoring reuses them. Three classifiers share
that preparation: a shared-covariance Gaussian discriminant, an unpenalised
logistic regression and a one-hidden-layer neural network.
"""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.config import job_dir, path_exists
from ferrule.functions.numeric import EPS, binary_log_loss, clip_probability, dot, sigmoid, threshold
from ferrule.models import gaussian as G
from ferrule.operators.labels import MatchReport, attach_labels, match_report
from ferrule.operators.ordering import holdout_split, k_fold, with_positions
from ferrule.operators.stats import ColumnStats, column_stats, standardize
from ferrule.sources.sinks import write_predictions_csv
from ferrule.sources.tables import N_CENSUS_FEATURES, read_table

log = logging.getLogger(__name__)

FEATURE_COLS = [f"f{i}" for i in range(N_CENSUS_FEATURES)]
# numeric columns that are standardised: age, sampling weight, capital gain, capital loss, weekly hours
SCALED = ["f0", "f1", "f3", "f4", "f5"]
# inclusive column ranges of the seven one-hot groups
ONE_HOT_GROUPS = [(6, 14), (15, 30), (31, 37), (38, 52), (53, 58), (59, 63), (64, 105)]


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """census_rows with repeated deliveries of a row_id collapsed (copies are identical)."""
    return read_table(spark, data_dir, "census_rows").dropDuplicates(["row_id"])


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census_labels").dropDuplicates(["row_id"])


def features_array(cols: list[str] | None = None) -> Column:
    return F.array(*[F.col(c) for c in (cols or FEATURE_COLS)])


def _no_null_features() -> Column:
    cond = F.lit(True)
    for c in FEATURE_COLS:
        cond = cond & F.col(c).isNotNull()
    return cond


def labelled_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct train rows with their label (feature columns kept, NULLs included)."""
    train = distinct_rows(spark, data_dir).where(F.col("split") == "train")
    return attach_labels(train, distinct_labels(spark, data_dir), "row_id")


def attach_report(spark: SparkSession, data_dir: str) -> MatchReport:
    train = distinct_rows(spark, data_dir).where(F.col("split") == "train")
    report = match_report(train, distinct_labels(spark, data_dir), "row_id")
    log.info("census labels: %s", report.as_dict())
    return report


def census_attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    attach_report(spark, data_dir)
    rows = labelled_training_rows(spark, data_dir)
    return rows.select("row_id", features_array().alias("features"), "label")


def fit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of the classifiers: labelled train rows without NULL features."""
    return labelled_training_rows(spark, data_dir).where(_no_null_features())


def training_stats(spark: SparkSession, data_dir: str) -> ColumnStats:
    return column_stats(fit_rows(spark, data_dir), SCALED)


def scaled_array(stats: ColumnStats) -> Column:
    """The 106 features with the numeric columns replaced by their z-scores."""
    return F.array(*[stats.zscore(c) if c in SCALED else F.col(c) for c in FEATURE_COLS])


def save_stats(spark: SparkSession, stats: ColumnStats, path: str) -> None:
    spark.createDataFrame(stats.to_rows(), "column string, mean double, std double").coalesce(1).write.mode(
        "overwrite"
    ).parquet(path)


def load_stats(spark: SparkSession, path: str) -> ColumnStats:
    rows = spark.read.parquet(path).collect()
    return ColumnStats({r["column"]: r["mean"] for r in rows}, {r["column"]: r["std"] for r in rows})


# ---------------------------------------------------------------- positions and splits

def census_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows numbered 1, 2, ... in row_id order."""
    test = distinct_rows(spark, data_dir).where(F.col("split") == "test").select("row_id")
    return with_positions(test, [F.col("row_id")], "out_id", base=1).select("row_id", "out_id")


def census_holdout_split(spark: SparkSession, data_dir: str, fraction: float = 0.25, seed: int = 0) -> DataFrame:
    rows = labelled_training_rows(spark, data_dir).select("row_id")
    return holdout_split(rows, "row_id", fraction, seed).select("row_id", "holdout")


def census_k_fold(spark: SparkSession, data_dir: str, ratio: float = 0.25, fold: int = 1) -> DataFrame:
    rows = labelled_training_rows(spark, data_dir).select("row_id")
    return k_fold(rows, "row_id", ratio, fold).select("row_id", "position", "holdout")


# ---------------------------------------------------------------- scaling

def census_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of the numeric columns over all distinct rows, both splits."""
    rows = distinct_rows(spark, data_dir).select("row_id", *SCALED)
    z = standardize(rows, SCALED)
    return z.select("row_id", *[F.col(c).alias(c.replace("f", "z")) for c in SCALED])


def census_scale_with_train_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct row scaled with statistics of the training rows only; the
    statistics are saved for scoring."""
    stats = training_stats(spark, data_dir)
    save_stats(spark, stats, f"{job_dir(spark, 'tabular', data_dir)}/scaling")
    rows = distinct_rows(spark, data_dir)
    return rows.select("row_id", "split", *[stats.zscore(c).alias(c.replace("f", "z")) for c in SCALED])


# ---------------------------------------------------------------- class moments

def _unscaled_fit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_rows(spark, data_dir).select(features_array().alias("features"), "label")


def census_class_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.class_stats(_unscaled_fit_rows(spark, data_dir), "features", "label", N_CENSUS_FEATURES)


def census_class_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.class_covariance(_unscaled_fit_rows(spark, data_dir), "features", "label", N_CENSUS_FEATURES)


def census_pooled_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _unscaled_fit_rows(spark, data_dir)
    moments = G.class_moments(rows, "features", "label", N_CENSUS_FEATURES).persist()
    cov = G.class_covariance(rows, "features", "label", N_CENSUS_FEATURES, moments)
    return G.pooled_covariance(cov, moments)


# ---------------------------------------------------------------- Gaussian discriminant

def _scaled_fit_rows(spark: SparkSession, data_dir: str, stats: ColumnStats) -> DataFrame:
    return fit_rows(spark, data_dir).select("row_id", scaled_array(stats).alias("features"), "label")


def fit_generative(spark: SparkSession, data_dir: str) -> tuple[G.GaussianDiscriminant, ColumnStats]:
    stats = training_stats(spark, data_dir)
    rows = _scaled_fit_rows(spark, data_dir, stats).persist()
    try:
        model = G.fit_gaussian(rows, "features", "label", N_CENSUS_FEATURES)
    finally:
        rows.unpersist()
    base = job_dir(spark, "tabular_generative", data_dir)
    model.parameters(spark).coalesce(1).write.mode("overwrite").parquet(f"{base}/parameters")
    save_stats(spark, stats, f"{base}/scaling")
    return model, stats


def generative_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = fit_generative(spark, data_dir)
    return model.parameters(spark)


def _test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_rows(spark, data_dir).where(F.col("split") == "test")


def _write_labels_csv(spark: SparkSession, scored: DataFrame, path: str) -> None:
    """``id,label`` CSV with ids 1, 2, ... in row_id order."""
    numbered = with_positions(scored.select("row_id", "label"), [F.col("row_id")], "id", base=1)
    write_predictions_csv(numbered.select("id", "label"), path, F.col("id"))


def tabular_generative_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the discriminant on training rows and label every distinct test row;
    rows with a missing feature get NULL probability and label."""
    attach_report(spark, data_dir)
    model, stats = fit_generative(spark, data_dir)
    x = scaled_array(stats)
    scored = _test_rows(spark, data_dir).select(
        "row_id",
        F.when(_no_null_features(), model.probability(x)).alias("probability"),
    ).withColumn("label", threshold(F.col("probability")))
    _write_labels_csv(spark, scored, f"{job_dir(spark, 'tabular_generative', data_dir)}/predictions_csv")
    return scored


def generative_train_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    model, stats = fit_generative(spark, data_dir)
    rows = _scaled_fit_rows(spark, data_dir, stats)
    p = model.probability(F.col("features"))
    scored = rows.select(p.alias("p"), "label")
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((threshold(F.col("p")) == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(binary_log_loss(F.col("p"), F.col("label"))).alias("log_loss"),
    )


# ---------------------------------------------------------------- logistic regression

def require_both_classes(rows: DataFrame, label: str = "label") -> None:
    """Fail with a clear message when the training rows lack a class (for
    instance when every labelled row has a missing feature)."""
    present = {r[0] for r in rows.select(F.col(label).cast("int")).distinct().limit(3).collect()}
    if present != {0, 1}:
        raise ValueError(f"training rows without missing features need labels 0 and 1, got {sorted(present)}")


def fit_logistic(rows: DataFrame, max_iter: int = 100, tol: float = 1e-6):
    require_both_classes(rows)
    lr = LogisticRegression(
        featuresCol="x", labelCol="label", regParam=0.0, elasticNetParam=0.0,
        maxIter=max_iter, tol=tol, family="binomial", standardization=True,
    )
    return lr.fit(rows.select(array_to_vector("features").alias("x"), F.col("label").cast("double").alias("label")))


def tabular_logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised logistic regression on standardised training rows; labels for
    every test row without missing features."""
    attach_report(spark, data_dir)
    stats = training_stats(spark, data_dir)
    rows = _scaled_fit_rows(spark, data_dir, stats).persist()
    try:
        model = fit_logistic(rows)
    finally:
        rows.unpersist()
    base = job_dir(spark, "tabular_logistic", data_dir)
    model.write().overwrite().save(f"{base}/model")
    save_stats(spark, stats, f"{base}/scaling")
    w = [float(v) for v in model.coefficients.toArray()]
    b = float(model.intercept)
    scored = (
        _test_rows(spark, data_dir)
        .where(_no_null_features())
        .select("row_id", sigmoid(dot(scaled_array(stats), w) + F.lit(b)).alias("probability"))
        .withColumn("label", threshold(F.col("probability")))
    )
    _write_labels_csv(spark, scored, f"{base}/predictions_csv")
    return scored


def logistic_loss_trace(spark: SparkSession, data_dir: str, every: int = 500, max_iter: int = 2000) -> DataFrame:
    """Training log loss of the logistic fit at iteration 0, every ``every``
    iterations, and at the last iteration the optimiser ran."""
    stats = training_stats(spark, data_dir)
    rows = _scaled_fit_rows(spark, data_dir, stats)
    model = fit_logistic(rows, max_iter=max_iter)
    hist = model.summary.objectiveHistory
    last = len(hist) - 1
    keep = [(i, float(v)) for i, v in enumerate(hist) if i % every == 0 or i == last]
    return spark.createDataFrame(keep, "iteration int, log_loss double")


# ---------------------------------------------------------------- neural network

ROWS_PER_TASK = 50_000  # about 43 MB of 106 features each
HIDDEN_UNITS = 689


HOLDOUT_SCHEMA = "n bigint, accuracy double, majority_rate double"


def tabular_mlp_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout rows, accuracy and majority-class rate of the network, as saved by
    :func:`tabular_mlp_job` (which runs first when nothing is saved yet)."""
    path = f"{job_dir(spark, 'tabular_mlp', data_dir)}/holdout"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        tabular_mlp_job(spark, data_dir)
    return spark.read.schema(HOLDOUT_SCHEMA).parquet(path)


def spread_rows(rows: DataFrame, key: str, n: int) -> DataFrame:
    """``n`` rows over all cores, with about ROWS_PER_TASK in a task at most.

    Census rows are far smaller in a shuffle than in memory, so partitions sized by the shuffle
    would give a few tasks gigabytes to read in each step of a fit."""
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, 1 + n // ROWS_PER_TASK), key)


def tabular_mlp_job(spark: SparkSession, data_dir: str, seed: int = 0, max_iter: int = 20,
                    batch: int = 100) -> DataFrame:
    """106 -> 689 -> 2 network on standardised rows; 25% seeded holdout for the
    accuracy report; class-1 probability and label for test rows."""
    attach_report(spark, data_dir)
    stats = training_stats(spark, data_dir)
    rows = _scaled_fit_rows(spark, data_dir, stats)
    require_both_classes(rows)
    split = holdout_split(rows.select("row_id"), "row_id", 0.25, seed)
    data = spread_rows(rows.join(split, "row_id"), "row_id", split.count()).select(
        array_to_vector("features").alias("x"), F.col("label").cast("double").alias("label"), "holdout"
    ).persist()
    try:
        mlp = MultilayerPerceptronClassifier(
            featuresCol="x", labelCol="label", layers=[N_CENSUS_FEATURES, HIDDEN_UNITS, 2],
            blockSize=batch, maxIter=max_iter, seed=seed,
        )
        model = mlp.fit(data.where(~F.col("holdout")))
        pos = F.avg(F.col("label"))
        report = (
            model.transform(data.where(F.col("holdout")))
            .agg(
                F.count(F.lit(1)).alias("n"),
                F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
                F.greatest(pos, F.lit(1.0) - pos).alias("majority_rate"),
            )
            .first()
        )
    finally:
        data.unpersist()
    log.info("mlp holdout: %s", report.asDict())
    base = job_dir(spark, "tabular_mlp", data_dir)
    spark.createDataFrame([report], HOLDOUT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{base}/holdout")
    model.write().overwrite().save(f"{base}/model")
    save_stats(spark, stats, f"{base}/scaling")
    scored = score_mlp(spark, _test_rows(spark, data_dir).where(_no_null_features()), f"{base}/model", stats)
    _write_labels_csv(spark, scored, f"{base}/predictions_csv")
    return scored


def score_mlp(spark: SparkSession, rows: DataFrame, model_path: str, stats: ColumnStats) -> DataFrame:
    """Score rows with a saved network: class-1 probability, label above 0.5."""
    model = MultilayerPerceptronClassificationModel.load(model_path)
    x = rows.select("row_id", array_to_vector(scaled_array(stats)).alias("x"))
    out = model.transform(x)
    return out.select(
        "row_id", F.get(vector_to_array("probability"), 1).alias("probability")
    ).withColumn("label", threshold(F.col("probability")))


# ---------------------------------------------------------------- comparison

COMPARISON_SCHEMA = "method string, fold int, n_train bigint, n_holdout bigint, majority_rate double, accuracy double, log_loss double"


def _folded(rows: DataFrame, folds: int) -> tuple[DataFrame, np.ndarray, list[G.Moments]]:
    """Rows with their fold (-1: always trains), values near the means, and each fold's moments around them."""
    placed = with_positions(rows, [F.col("row_id")], "position")
    size = round(placed.count() / folds)
    fold = F.when(F.col("position") < folds * size, F.floor(F.col("position") / max(size, 1))).otherwise(-1)
    placed = placed.withColumn("fold", fold.cast("int")).persist()
    means = column_stats(placed.select(*(F.get("features", FEATURE_COLS.index(c)).alias(c) for c in SCALED)), SCALED).mean
    centre = np.array([means.get(c) or 0.0 for c in FEATURE_COLS])
    return placed, centre, G.fold_moments(placed, "features", "label", "fold", folds, centre)


def compare_models(rows: DataFrame, folds: int = 4, hidden: int = HIDDEN_UNITS, seed: int = 0) -> DataFrame:
    """Cross-validate the three classifiers on rows of (row_id, features, label) without NULLs.

    The folds are equal stretches of the rows in row_id order; rows past the last one always
    train. Scaling statistics and the discriminant of all folds come from one scan that keeps
    each fold's moments: a training set's are the total without its fold. The other two methods
    are fitted fold by fold on the scaled rows. An empty holdout gives NULL rates, and training
    rows of one class give NULL accuracy and log loss."""
    spark = rows.sparkSession
    placed, centre, moments = _folded(rows, folds)
    total = sum(moments[1:], moments[0])
    chosen = np.isin(FEATURE_COLS, SCALED)
    out = []
    for k in range(folds):
        own = total - moments[k]
        held = placed.where(F.col("fold") == k)
        n_train, n_held = int(own.n.sum()), int(moments[k].n.sum())
        majority = float(moments[k].n.max() / n_held) if n_held else None
        if not n_held or not own.n.all():
            out += [(method, k, n_train, n_held, majority, None, None) for method in ("generative", "logistic", "mlp")]
            continue
        mean, deviation = own.spread()
        shift = np.where(chosen, mean, 0.0)
        scale = np.where(chosen, np.divide(1, deviation, out=np.zeros_like(deviation), where=deviation > 0), 1)
        x = F.array(*((F.get("features", i) - float(centre[i] + shift[i])) * float(scale[i]) for i in range(len(scale))))
        train = placed.where(F.col("fold") != k).select(x.alias("features"), "label").persist()
        logistic = fit_logistic(train)
        network = MultilayerPerceptronClassifier(featuresCol="x", labelCol="label", layers=[len(scale), hidden, 2], blockSize=100, maxIter=20, seed=seed)
        network = network.fit(train.select(array_to_vector("features").alias("x"), F.col("label").cast("double").alias("label")))
        train.unpersist()
        scored = network.transform(held.select(array_to_vector(x).alias("x"), x.alias("z"), "label"))
        p = {
            "generative": own.fit(shift, scale).probability(F.col("z")),
            "logistic": sigmoid(dot(F.col("z"), [float(v) for v in logistic.coefficients.toArray()]) + F.lit(float(logistic.intercept))),
            "mlp": F.get(vector_to_array("probability"), 1),
        }
        measured = scored.agg(*(m for name, v in p.items() for m in (
            F.avg((threshold(v) == F.col("label")).cast("double")).alias(f"{name}_accuracy"), F.avg(binary_log_loss(v, F.col("label"))).alias(f"{name}_loss"),
        ))).first()
        out += [(name, k, n_train, n_held, majority, measured[f"{name}_accuracy"], measured[f"{name}_loss"]) for name in p]
    placed.unpersist()
    return spark.createDataFrame(out, COMPARISON_SCHEMA)


def tabular_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy and log loss of the three income classifiers on the same four folds."""
    return compare_models(fit_rows(spark, data_dir).select("row_id", features_array().alias("features"), "label"))


QUESTIONS = [(i, i) for i in range(ONE_HOT_GROUPS[0][0])] + ONE_HOT_GROUPS


def ablate_questions(rows: DataFrame, folds: int = 4) -> DataFrame:
    """Held-out accuracy and log loss of the discriminant without each question, and with all of them.

    rows and folds are those of compare_models. One scan gives the moments; leaving out a question
    means leaving out its lines of them, so the 14 models of each fold take no further pass. A second
    scan scores every held-out row with its fold's models."""
    spark = rows.sparkSession
    placed, centre, moments = _folded(rows, folds)
    total = sum(moments[1:], moments[0])
    chosen = np.isin(FEATURE_COLS, SCALED)
    left_out = [(None, None), *QUESTIONS]
    weights, offsets = np.zeros((folds, len(centre), len(left_out))), np.zeros((folds, len(left_out)))
    n = int(sum(m.n.sum() for m in moments[:folds]))
    measured = n > 0
    for k in range(folds):
        own = total - moments[k]
        if not moments[k].n.any():
            continue
        if not own.n.all():
            measured = False
            break
        mean, deviation = own.spread()
        shift = np.where(chosen, mean, 0.0)
        scale = np.where(chosen, np.divide(1, deviation, out=np.zeros_like(deviation), where=deviation > 0), 1)
        for q, (first, last) in enumerate(left_out):
            keep = np.array([i for i in range(len(centre)) if first is None or not first <= i <= last])
            model = own.only(keep).fit(shift[keep], scale[keep])
            weights[k, keep, q] = np.array(model.w) * scale[keep]
            offsets[k, q] = model.b - weights[k, :, q] @ (shift + centre)

    def score(batches):
        for pdf in batches:
            for k, own in pdf.groupby("fold"):
                logit = np.stack(own["features"].to_numpy()) @ weights[k] + offsets[k]
                p = np.clip(1 / (1 + np.exp(-np.clip(logit, -500, 500))), EPS, 1 - EPS)
                y = own["label"].to_numpy()[:, None]
                yield pd.DataFrame({
                    "question": np.arange(len(left_out)), "right": ((p > 0.5) == (y == 1)).sum(axis=0), "loss": -np.log(np.where(y == 1, p, 1 - p)).sum(axis=0),
                })

    found = {}
    if measured:
        scored = placed.where("fold >= 0").select("fold", "features", "label").mapInPandas(score, "question int, right long, loss double")
        found = {r["question"]: r for r in scored.groupBy("question").agg(F.sum("right").alias("right"), F.sum("loss").alias("loss")).collect()}
    placed.unpersist()
    out = [(*q, n, found[i]["right"] / n if measured else None, found[i]["loss"] / n if measured else None) for i, q in enumerate(left_out)]
    return spark.createDataFrame(out, "first_column int, last_column int, n long, accuracy double, log_loss double")


def census_question_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much worse the income classifier gets without each census question."""
    return ablate_questions(fit_rows(spark, data_dir).select("row_id", features_array().alias("features"), "label"))


# ---------------------------------------------------------------- validation

def census_input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct row_id: copies, NULL features, broken one-hot groups, label
    coverage and an overall verdict. Invalid rows are written to the job's quarantine folder."""
    raw = read_table(spark, data_dir, "census_rows")
    per_id = raw.groupBy("row_id").agg(
        F.count(F.lit(1)).cast("int").alias("copies"),
        F.first(F.struct("split", features_array().alias("x")), ignorenulls=False).alias("r"),
    )
    groups = [F.slice(F.col("r.x"), lo + 1, hi - lo + 1) for lo, hi in ONE_HOT_GROUPS]
    bad = sum(
        (
            ~F.coalesce(
                F.forall(g, lambda v: (v == 0) | (v == 1)) & (F.size(F.filter(g, lambda v: v == 1)) == 1),
                F.lit(False),
            )
        ).cast("int")
        for g in groups
    )
    labelled = distinct_labels(spark, data_dir).select("row_id", F.lit(True).alias("has_label"))
    out = per_id.join(labelled, "row_id", "left").select(
        "row_id",
        F.col("r.split").alias("split"),
        "copies",
        F.size(F.filter(F.col("r.x"), lambda v: v.isNull())).alias("null_features"),
        bad.alias("bad_groups"),
        F.coalesce(F.col("has_label"), F.lit(False)).alias("has_label"),
    )
    checked = out.withColumn(
        "valid",
        (F.col("null_features") == 0)
        & (F.col("bad_groups") == 0)
        & ((F.col("split") != "train") | F.col("has_label")),
    )
    rejected = checked.where(~F.col("valid")).drop("valid")
    rejected.write.mode("overwrite").parquet(f"{job_dir(spark, 'tabular', data_dir)}/quarantine")
    return checked


def clip(p: Column) -> Column:
    return clip_probability(p)


def logistic_train_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and mean log loss of the saved logistic fit on its own
    standardised training rows (the fit runs first when nothing is saved)."""
    base = job_dir(spark, "tabular_logistic", data_dir)
    if not path_exists(spark, f"{base}/model/metadata"):
        tabular_logistic_job(spark, data_dir)
    model = LogisticRegressionModel.load(f"{base}/model")
    stats = load_stats(spark, f"{base}/scaling")
    w = [float(v) for v in model.coefficients.toArray()]
    p = sigmoid(dot(F.col("features"), w) + F.lit(float(model.intercept)))
    scored = _scaled_fit_rows(spark, data_dir, stats).select(p.alias("p"), "label")
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((threshold(F.col("p")) == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(binary_log_loss(F.col("p"), F.col("label"))).alias("log_loss"),
    )
