"""Outcome classifier: learn from labelled passengers, predict the others.

Training and scoring are Spark ML stages, so both run distributed: tree
training aggregates split statistics per partition and merges them, and
scoring is a per-row transformation. Text features become numbers by a join
with the outcome rate of each value (among other rows, for a row learned from), so there is no vocabulary to collect or
to cut off; only the fitted trees reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext import presets as P
from tabletext.console import tell
from tabletext.plans.passengers import PassengerChain, write_output
from tabletext.session import frozen
from tabletext.sources.tables import read_table

CATEGORY_FEATURES = ["Sex", "Embarked", "Title", "Deck"]
NUMERIC_FEATURES = ["Pclass", "Age", "Fare", "SibSp", "Parch", "FamilySize", "IsAlone"]
# A missing count or class is encoded as -1, which trees separate cleanly.
MISSING_NUMBER = -1.0
# Rows' worth of the overall outcome rate mixed into each value's own rate.
PRIOR_ROWS = 10


# Training rows are dealt into so many parts, and encoded by the outcomes of the other parts.
ENCODING_PARTS = 5
FOLDS = 5


@dataclass
class OutcomeModel:
    """A fitted pipeline, the outcome rates of each text feature's values in the
    training rows (:func:`value_rates`), and the rate over all of them (for unseen values)."""
    pipeline: PipelineModel
    rates: dict[str, DataFrame]
    overall: float


def _encoding_part() -> Column:
    return F.pmod(F.xxhash64(P.KEY), F.lit(ENCODING_PARTS)).cast("int")


def value_rates(labelled: DataFrame, feature: str, overall: float) -> DataFrame:
    """``value, part, rate``: the outcome rate of each value of the text ``feature``,
    null included, drawn towards ``overall`` where there are few rows.

    A rate with a ``part`` leaves out the rows of that part, for encoding them
    without their own outcomes; the one without a part is over all rows.
    """
    sums = (labelled.groupBy(F.col(feature).alias("value"), _encoding_part().alias("part"))
            .agg(F.sum(F.col(P.LABEL).cast("double")).alias("s"), F.count("*").alias("n")))
    # At most one row per part, so a value's rows fit in an array.
    totals = sums.groupBy("value").agg(
        F.sum("s").alias("s"), F.sum("n").alias("n"), F.collect_list(F.struct("part", "s", "n")).alias("parts"))
    none = F.array(F.struct(F.lit(None).cast("int").alias("part"), F.lit(0.0).alias("s"), F.lit(0).cast("long").alias("n")))
    return totals.select("value", "s", "n", F.explode(F.concat("parts", none)).alias("own")).select(
        "value", "own.part", ((F.col("s") - F.col("own.s") + overall * PRIOR_ROWS)
                              / (F.col("n") - F.col("own.n") + PRIOR_ROWS)).alias("rate"))


def model_inputs(features: DataFrame, rates: dict[str, DataFrame], overall: float, training: bool = False,
                 keep: list[str] = ()) -> DataFrame:
    """Feature columns ready for the pipeline: numbers as doubles with missing
    values encoded, the text features in ``rates`` as outcome rates, the label
    as double. Columns in ``keep`` stay as they are.

    With ``training``, each row's rates come from the other parts of the rows.
    """
    rows = features.select(
        P.KEY, *keep,
        *[F.coalesce(F.col(c).cast("double"), F.lit(MISSING_NUMBER)).alias(c)
          for c in NUMERIC_FEATURES],
        *CATEGORY_FEATURES, (_encoding_part() if training else F.lit(None).cast("int")).alias("own_part"),
        F.col(P.LABEL).cast("double").alias("label"))
    for name, table in rates.items():
        table = table.select("value", "part", F.col("rate").alias(f"{name}_rate"))
        same = rows[name].eqNullSafe(table["value"]) & rows["own_part"].eqNullSafe(table["part"])
        rows = rows.join(table, same, "left").drop("value", "part").fillna(overall, [f"{name}_rate"])
    return rows


def outcome_pipeline(num_trees: int = 50, max_depth: int = 6, seed: int = 7) -> Pipeline:
    """Assemble a vector, fit a random forest."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=NUMERIC_FEATURES + [f"{c}_rate" for c in CATEGORY_FEATURES],
                        outputCol="features"),
        RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=num_trees,
                               maxDepth=max_depth, maxBins=64, seed=seed),
    ])


def fit_outcome_model(training: DataFrame, **params) -> OutcomeModel:
    """Fit :func:`outcome_pipeline` on rows with a known label.

    The forest is kept as a copy, which carries the trees but not the
    training summary: the summary holds a reference to the session, and
    scoring would otherwise have to serialise it into every task.
    """
    labelled = training.where(F.col(P.LABEL).isNotNull())
    overall = labelled.agg(F.avg(F.col(P.LABEL).cast("double"))).first()[0] or 0.0
    found = frozen(reduce(DataFrame.union, [value_rates(labelled, name, overall).withColumn("feature", F.lit(name))
                                            for name in CATEGORY_FEATURES]))
    rates = {name: found.where(F.col("feature") == name) for name in CATEGORY_FEATURES}
    # The forest draws rows by their place, so places must not depend on which task finished first.
    places = int(labelled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    inputs = model_inputs(labelled, rates, overall, training=True).repartition(places, P.KEY)
    fitted = outcome_pipeline(**params).fit(inputs.sortWithinPartitions(P.KEY))
    return OutcomeModel(PipelineModel(fitted.stages[:-1] + [fitted.stages[-1].copy()]), rates, overall)


def score(model: OutcomeModel, rows: DataFrame, keep: list[str] = ()) -> DataFrame:
    """``PassengerId, predicted_survived, survival_probability`` per row, with its ``keep`` columns after the key."""
    scored = model.pipeline.transform(model_inputs(rows, model.rates, model.overall, keep=keep))
    return scored.select(
        P.KEY, *keep,
        F.col("prediction").cast("int").alias("predicted_survived"),
        vector_to_array("probability")[1].alias("survival_probability"))


def manifest_features(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Features of the passengers whose key is in the manifest ``table``.

    The keys are matched by a shuffle: as many as a manifest has rows, they
    must not gather on the driver, which a broadcast would make them do.
    """
    keys = read_table(spark, data_dir, table).select(P.KEY)
    return PassengerChain(spark, data_dir).features().join(keys.hint("merge"), P.KEY, "left_semi")


def predict_missing_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled passengers' features; predict each unlabelled one.

    Training rows are cleaned passengers whose key comes from the labelled
    manifest (their own observed outcome); predictions cover every cleaned
    passenger whose key comes from the unlabelled manifest.
    """
    # Learning reads its rows several times, so they are matched and written once.
    training = write_output(spark, data_dir, "outcome_model_rows", manifest_features(spark, data_dir, "passengers_labelled"))
    targets = manifest_features(spark, data_dir, "passengers_unlabelled")
    return score(fit_outcome_model(training), targets)


def cross_fitted(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``PassengerId, fold, Survived, base_rate, probability`` for rows with a known
    outcome: what a model fitted on the other folds alone says about each fold.

    A row's fold is the remainder of its key. ``base_rate`` is the outcome rate of
    the other folds. Both are null where those have no rows. ``rows`` are read
    several times per fold, so they should be a written table.
    """
    rows = rows.withColumn("fold", F.pmod(P.KEY, F.lit(folds)).cast("int"))
    known = {row["fold"]: (row["n"], row["s"]) for row in
             rows.groupBy("fold").agg(F.count("*").alias("n"), F.sum(P.LABEL).alias("s")).collect()}
    parts = []
    for fold in range(folds):
        n, s = (sum(counts[k] for other, counts in known.items() if other != fold) for k in (0, 1))
        base = F.lit(s / n if n else None).cast("double").alias("base_rate")
        own = rows.where(F.col("fold") == fold)
        if 0 < s < n:
            own = (score(fit_outcome_model(rows.where(F.col("fold") != fold)), own, keep=["fold", P.LABEL])
                   .withColumnRenamed("survival_probability", "probability"))
        else:  # nothing to tell apart
            own = own.withColumn("probability", base)
        parts.append(own.select(P.KEY, "fold", P.LABEL, base, "probability"))
    return reduce(DataFrame.union, parts)


def outcome_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the classifier predicts outcomes it has not seen: each labelled
    passenger's chance by a model fitted without their fold, beside the plain outcome rate.

    Prints the mean squared error of both.
    """
    rows = manifest_features(spark, data_dir, "passengers_labelled").where(F.col(P.LABEL).isin(0, 1))
    rows = write_output(spark, data_dir, "outcome_model_rows", rows)
    result = write_output(spark, data_dir, "outcome_model_evaluation", cross_fitted(rows))
    errors = result.select(*[F.avg(F.pow(F.col(c) - F.col(P.LABEL), 2)).alias(c) for c in ("probability", "base_rate")]).first()
    tell("Mean squared error", {"of the model": errors["probability"], "of the outcome rate": errors["base_rate"]})
    return result
