"""Economic profiles and activity labels learned with Spark ML.

Training and scoring run on executors (Spark ML's distributed k-means and
random forest); only model parameters reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.operators.place_metrics import SECTORS, sector_mix
from almanac.storage import materialize

SHARES = [f"{s}_share" for s in SECTORS]


def place_profiles(panel: DataFrame) -> DataFrame:
    """Mean sector shares of each place over its years with readable shares."""
    mix = sector_mix(panel).where(F.col("agro_share").isNotNull())
    return mix.groupBy("municipality_code").agg(*[F.avg(s).alias(s) for s in SHARES])


def profile_clusters(panel: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Cluster places into ``k`` economic profiles by mean sector shares."""
    profiles = materialize(place_profiles(panel))
    features = VectorAssembler(inputCols=SHARES, outputCol="features").transform(profiles)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    scored = model.transform(features)
    return scored.select("municipality_code", F.col("cluster").cast("int").alias("cluster"), *SHARES)


def activity_features(panel: DataFrame) -> DataFrame:
    """Rows with readable sector shares, the state text as a feature and the
    top activity label where present."""
    rows = sector_mix(panel, F.upper(F.trim("state")).alias("state_key"), F.col("top_activity"))
    rows = rows.dropna(subset=["municipality_code", "year"])
    # Fitting reads these rows several times (indexers, forest, scoring).
    return materialize(rows.where(F.col("agro_share").isNotNull()).fillna({"state_key": "?"}))


def is_held_out(modulus: int = 5) -> F.Column:
    return F.pmod(F.col("municipality_code"), F.lit(modulus)) == 0


def train_activity_model(rows: DataFrame, seed: int = 11):
    """Fit the feature pipeline and a random forest on rows with a label
    that are not held out.  The label indexer is kept out of the scoring
    pipeline, so rows without a label are still scored."""
    train = rows.where(F.col("top_activity").isNotNull() & ~is_held_out())
    state = StringIndexer(inputCol="state_key", outputCol="_state_ix", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["_state_ix"], outputCols=["_state_vec"], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=[*SHARES, "_state_vec"], outputCol="features")
    features = Pipeline(stages=[state, onehot, assemble]).fit(train)
    label = StringIndexer(inputCol="top_activity", outputCol="label").fit(train)
    forest = RandomForestClassifier(
        labelCol="label", featuresCol="features", numTrees=40, maxDepth=10, seed=seed
    ).fit(label.transform(features.transform(train)))
    return (features, forest), list(label.labels)


def predict_activity(rows: DataFrame, model, labels: list[str]) -> DataFrame:
    """Predicted label for every row, as one of the labels seen in training."""
    features, forest = model
    scored = forest.transform(features.transform(rows))
    return IndexToString(inputCol="prediction", outputCol="predicted_activity", labels=labels).transform(scored)


def activity_classifier(panel: DataFrame) -> DataFrame:
    rows = activity_features(panel)
    model, labels = train_activity_model(rows)
    return predict_activity(rows, model, labels).select("municipality_code", "year", "predicted_activity")


def held_out_accuracy(panel: DataFrame) -> float:
    """Share of held-out labelled rows whose predicted label is right."""
    rows = activity_features(panel)
    model, labels = train_activity_model(rows)
    scored = predict_activity(rows.where(is_held_out() & F.col("top_activity").isNotNull()), model, labels)
    agg = scored.agg(F.avg((F.col("predicted_activity") == F.col("top_activity")).cast("double"))).first()
    return float(agg[0])
