"""Seven-class facial-expression classification from grey face crops.

Ingest validates each record and converts it to RGB bytes; invalid records go
to quarantine with a reason. Images become channel-first tensors in [0, 1] and
fixed feature vectors (grey, 2 x 2 average pooled). A softmax classifier head
is trained pass by pass on those features; passes whose training accuracy
exceeds 0.9 are kept as checkpoints, and test images are scored from the
saved last pass. A user-supplied network (NumPy weights) can also score the
images in Arrow batches.
"""

from __future__ import annotations

import logging
from functools import reduce

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler, StandardScalerModel
from pyspark.ml.functions import array_to_vector, predict_batch_udf, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferrule.config import image_batches, job_dir, path_exists
from ferrule.functions.numeric import argmax, one_hot, softmax
from ferrule.functions.pixels import channels_first, grey_grid, n_bytes, to_rgb
from ferrule.models import passes as MP
from ferrule.operators.labels import match_report
from ferrule.operators.ordering import seeded_head_split, seeded_key, with_positions
from ferrule.sources.sinks import read_predictions_csv, write_predictions_csv
from ferrule.sources.tables import read_table

_log = logging.getLogger(__name__)

N_CLASSES = 7
TRAIN_SIZE = 28_500
PASSES = 20
HELD_OUT_ITERATIONS = 40
KEEP_ACCURACY = 0.9
GRID = 24
N_LATENT = GRID**2


def invalid_reason(df: DataFrame):
    """NULL for a valid record, else why it is rejected."""
    return (
        F.when(F.col("pixels").isNull(), F.lit("null"))
        .when(~F.col("channels").isin(1, 3), F.lit("bad channel count"))
        .when((F.col("height") <= 0) | (F.col("width") <= 0), F.lit("bad size"))
        .when(
            F.length("pixels") != n_bytes(F.col("height"), F.col("width"), F.col("channels")),
            F.lit("wrong length"),
        )
    )


def ingest(images: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid RGB records, quarantined records with a reason)."""
    tagged = image_batches(images).withColumn("reason", invalid_reason(images))
    valid = tagged.where(F.col("reason").isNull()).select(
        "image_id", "path", "split", "height", "width", to_rgb(F.col("pixels"), F.col("channels")).alias("rgb")
    )
    bad = tagged.where(F.col("reason").isNotNull()).select("image_id", "path", "split", "reason")
    return valid, bad


def valid_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest(read_table(spark, data_dir, "face_images"))[0]


def face_image_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid RGB images; the other records are written to the job's quarantine folder."""
    valid, bad = ingest(read_table(spark, data_dir, "face_images"))
    bad.write.mode("overwrite").parquet(f"{job_dir(spark, 'faces', data_dir)}/quarantine")
    return valid


def face_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    _, bad = ingest(read_table(spark, data_dir, "face_images"))
    return bad


def tensors(valid: DataFrame) -> DataFrame:
    return valid.select(
        "image_id",
        F.array(F.lit(3), F.col("height"), F.col("width")).alias("shape"),
        channels_first(F.col("rgb"), F.col("height"), F.col("width"), F.lit(3)).alias("values"),
    )


def face_tensor_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    return tensors(valid_faces(spark, data_dir))


def latent(valid: DataFrame) -> DataFrame:
    """Fixed features: the grey image of any size, averaged over a 24 x 24 grid, in [0, 1]."""
    return valid.select("image_id", grey_grid(F.col("rgb"), F.col("height"), F.col("width"), F.lit(3), GRID).alias("features"))


def face_latent_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return latent(valid_faces(spark, data_dir))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    train = valid_faces(spark, data_dir).where(F.col("split") == "train")
    return train.join(read_table(spark, data_dir, "face_labels"), "image_id")


def face_attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    train = valid_faces(spark, data_dir).where(F.col("split") == "train").select("image_id")
    labels = read_table(spark, data_dir, "face_labels")
    _log.info("face labels: %s", match_report(train, labels, "image_id").as_dict())
    return _labelled(spark, data_dir).select("image_id", "path", "label")


def face_train_val_split(spark: SparkSession, data_dir: str, seed: int = 0, train_size: int = TRAIN_SIZE) -> DataFrame:
    rows = face_attach_labels(spark, data_dir).select("image_id")
    return seeded_head_split(rows, "image_id", seed, train_size).select("image_id", "part")


def face_one_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return face_attach_labels(spark, data_dir).select("image_id", one_hot(F.col("label"), N_CLASSES).alias("target"))


# ---------------------------------------------------------------- classifier

def _ckpt(spark: SparkSession, data_dir: str, train_size: int = TRAIN_SIZE) -> str:
    return f"{job_dir(spark, 'faces', data_dir)}/checkpoints-{train_size}"


def _scaler(spark: SparkSession, data_dir: str, train_size: int = TRAIN_SIZE) -> str:
    return f"{job_dir(spark, 'faces', data_dir)}/scaler-{train_size}"


def _features(spark: SparkSession, data_dir: str, feats: DataFrame, train_size: int = TRAIN_SIZE) -> DataFrame:
    """Standardise latent features with the scaler fitted on the training part."""
    scaler = StandardScalerModel.load(_scaler(spark, data_dir, train_size))
    v = feats.withColumn("raw_x", array_to_vector("features"))
    return scaler.setInputCol("raw_x").setOutputCol("x").transform(v).drop("raw_x")


def _training_data(spark: SparkSession, data_dir: str, seed: int = 0, train_size: int = TRAIN_SIZE) -> DataFrame:
    labelled = _labelled(spark, data_dir)
    split = seeded_head_split(labelled.select("image_id"), "image_id", seed, train_size)
    rows = (
        latent(labelled)
        .join(labelled.select("image_id", "label"), "image_id")
        .join(split, "image_id")
        .where(F.col("label").between(0, N_CLASSES - 1))
    )
    if not path_exists(spark, f"{_scaler(spark, data_dir, train_size)}/metadata"):
        train = rows.where(F.col("part") == "train").select(array_to_vector("features").alias("raw_x"))
        StandardScaler(inputCol="raw_x", outputCol="x", withMean=True, withStd=True).fit(train).write().overwrite().save(
            _scaler(spark, data_dir, train_size)
        )
    return _features(spark, data_dir, rows, train_size).select(
        "image_id", "x", F.col("label").cast("double").alias("label"), "part"
    )


def train_face_classifier(spark: SparkSession, data_dir: str, seed: int = 0, train_size: int = TRAIN_SIZE) -> int:
    ckpt = _ckpt(spark, data_dir, train_size)
    if path_exists(spark, f"{ckpt}/metrics") and MP.saved_passes(spark, ckpt)[-1:] == [PASSES]:
        return PASSES
    data = _training_data(spark, data_dir, seed, train_size).persist()
    try:
        return MP.train_in_passes(
            spark, data, N_LATENT, N_CLASSES, ckpt, PASSES, seed=seed,
            keep=lambda m: (m["train"]["accuracy"] or 0.0) > KEEP_ACCURACY,
        )
    finally:
        data.unpersist()


def face_epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pass and part: rows, loss and accuracy, with the kept checkpoints flagged."""
    last = train_face_classifier(spark, data_dir)
    m = MP.read_metrics(spark, _ckpt(spark, data_dir)).where(F.col("pass") <= last)
    kept = m.where((F.col("part") == "train") & (F.col("accuracy") > KEEP_ACCURACY)).select(
        "pass", F.lit(True).alias("kept")
    )
    return m.join(kept, "pass", "left").select(
        "pass", "part", "n", "loss", "accuracy", F.coalesce(F.col("kept"), F.lit(False)).alias("kept")
    )


def _final_model(spark: SparkSession, data_dir: str, train_size: int = TRAIN_SIZE) -> MultilayerPerceptronClassificationModel:
    train_face_classifier(spark, data_dir, train_size=train_size)
    return MultilayerPerceptronClassificationModel.load(f"{_ckpt(spark, data_dir, train_size)}/latest")


def face_validation_metrics(spark: SparkSession, data_dir: str, train_size: int = TRAIN_SIZE) -> DataFrame:
    """Log loss and accuracy on the labelled images that follow the first train_size shuffled ones."""
    model = _final_model(spark, data_dir, train_size)
    val = _training_data(spark, data_dir, train_size=train_size).where(F.col("part") == "validation")
    m = MP.score_metrics(MP.scores(model, val))
    return m.select("n", F.col("loss").alias("log_loss"), "accuracy")


def held_out_predictions(features: DataFrame, folds: int = 4, seed: int = 0, iterations: int = HELD_OUT_ITERATIONS) -> DataFrame:
    """Predict each row of (image_id, features, label) by a classifier that never saw its fold.

    A seed deals the rows into folds whose sizes differ by one at most. Scaling and weights
    are learned from the other folds alone. Returns image_id, label, predicted and label_probability,
    the probability that the classifier gives to the label. Without other folds every class is
    equally likely."""
    dealt = with_positions(features.select("image_id"), [seeded_key(seed, "image_id"), F.col("image_id")], "fold")
    rows = features.join(dealt.withColumn("fold", F.col("fold") % folds), "image_id").select(
        "image_id", "fold", array_to_vector("features").alias("raw_x"), F.col("label").cast("double").alias("label")
    ).persist()
    head = Pipeline(stages=[
        StandardScaler(inputCol="raw_x", outputCol="x", withMean=True, withStd=True),
        MultilayerPerceptronClassifier(featuresCol="x", predictionCol="predicted", layers=[N_LATENT, N_CLASSES], maxIter=iterations, seed=seed),
    ])
    parts = []
    for fold in range(folds):
        seen, unseen = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
        if seen.isEmpty():
            scored = unseen.select("*", F.lit(0).alias("predicted"), F.array_repeat(F.lit(1 / N_CLASSES), N_CLASSES).alias("p"))
        else:
            scored = head.fit(seen).transform(unseen).withColumn("p", vector_to_array("probability"))
        label = F.col("label").cast("int")
        parts.append(scored.select("image_id", label.alias("label"), F.col("predicted").cast("int"), F.get("p", label).alias("label_probability")))
    found = reduce(DataFrame.unionByName, parts).checkpoint()
    rows.unpersist()
    return found


def _held_out_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = _labelled(spark, data_dir).where(F.col("label").between(0, N_CLASSES - 1))
    return held_out_predictions(latent(labelled).join(labelled.select("image_id", "label"), "image_id"))


def face_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled images ranked by how little a classifier that never saw them believes their label."""
    return with_positions(_held_out_faces(spark, data_dir), ["label_probability", "image_id"], "rank", base=1)


def face_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often held-out images of each expression are taken for each other one; 49 rows."""
    found = _held_out_faces(spark, data_dir)
    grid = spark.range(N_CLASSES**2).select((F.col("id") / N_CLASSES).cast("int").alias("label"), (F.col("id") % N_CLASSES).cast("int").alias("predicted"))
    counted = grid.join(found.groupBy("label", "predicted").agg(F.count("*").alias("images")), ["label", "predicted"], "left").fillna(0)
    totals = counted.groupBy("label").agg(F.sum("images").alias("label_images"))
    return counted.join(totals, "label").select("label", "predicted", "images", "label_images")


def face_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train (or resume), then label every valid test image from the saved last
    pass and write ``id,label`` CSV."""
    model = _final_model(spark, data_dir)
    test = latent(valid_faces(spark, data_dir).where(F.col("split") == "test"))
    scored = MP.scores(model, _features(spark, data_dir, test))
    out = scored.select("image_id", argmax(F.col("scores")).alias("label"))
    write_predictions_csv(
        out.select(F.col("image_id").alias("id"), "label"), f"{job_dir(spark, 'faces', data_dir)}/predictions_csv", F.col("id")
    )
    return out


def face_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each expression for every valid test image, and the likeliest one."""
    model = _final_model(spark, data_dir)
    test = latent(valid_faces(spark, data_dir).where(F.col("split") == "test"))
    scored = MP.scores(model, _features(spark, data_dir, test))
    return scored.select("image_id", softmax(F.col("scores")).alias("probabilities"), argmax(F.col("scores")).alias("label"))


# ---------------------------------------------------------------- user-supplied network

def head_arrays(model: MultilayerPerceptronClassificationModel, n_in: int, n_out: int) -> dict[str, np.ndarray]:
    """A trained one-layer softmax head as NumPy arrays: scores = x @ w + b.

    MLlib stores the layer matrix column-major with shape (n_out, n_in), followed
    by the bias."""
    flat = np.asarray(model.weights.toArray())
    return {"w": flat[: n_in * n_out].reshape(n_in, n_out), "b": flat[n_in * n_out:]}


def numpy_network_loader(network: str | dict[str, np.ndarray]):
    """predict_batch_udf factory for a dense network given as a ``.npz`` path on a
    file system every executor sees, or as arrays shipped with the task. Arrays
    are pairs w0, b0, w1, b1, ... (or w, b); ReLU between layers, raw scores out."""

    def make():
        data = np.load(network) if isinstance(network, str) else network
        keys = list(data.keys()) if isinstance(data, dict) else list(data.files)
        if "w" in keys:
            layers = [(np.asarray(data["w"]), np.asarray(data["b"]))]
        else:
            layers = [(np.asarray(data[f"w{i}"]), np.asarray(data[f"b{i}"])) for i in range(len(keys) // 2)]

        def predict(x: np.ndarray) -> np.ndarray:
            h = x
            for i, (w, b) in enumerate(layers):
                h = h @ w + b
                if i < len(layers) - 1:
                    h = np.maximum(h, 0.0)
            return h

        return predict

    return make


def classify_with_network(features: DataFrame, network, n_in: int, batch_size: int = 256) -> DataFrame:
    """Top class of a user-supplied network for each row of (image_id, features),
    evaluated in Arrow batches; the network is loaded once per Python worker."""
    udf = predict_batch_udf(
        numpy_network_loader(network),
        return_type=T.ArrayType(T.DoubleType()),
        batch_size=batch_size,
        input_tensor_shapes=[[n_in]],
    )
    scored = features.withColumn("scores", udf(F.col("features")))
    return scored.select("image_id", "scores", argmax(F.col("scores")).alias("label"))


def classify_faces_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch inference over every valid face image with the trained head, applied
    as a NumPy network in Arrow batches (the scaler is folded into the weights)."""
    model = _final_model(spark, data_dir)
    scaler = StandardScalerModel.load(_scaler(spark, data_dir))
    head = head_arrays(model, N_LATENT, N_CLASSES)
    mean = np.asarray(scaler.mean.toArray())
    std = np.asarray(scaler.std.toArray())
    inv = np.where(std > 0, 1.0 / np.where(std > 0, std, 1.0), 0.0)
    w = head["w"] * inv[:, None]
    b = head["b"] - (mean * inv) @ head["w"]
    feats = latent(valid_faces(spark, data_dir))
    return classify_with_network(feats, {"w": w, "b": b}, N_LATENT)


def face_predictions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the classifier job and read its ``id,label`` CSV back, as delivered."""
    face_classifier_job(spark, data_dir)
    return read_predictions_csv(spark, f"{job_dir(spark, 'faces', data_dir)}/predictions_csv", "id bigint, label int")
