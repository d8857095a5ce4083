"""Census income classifier: clean, split by a seeded hash of record_id, encode
the text features with encoders fitted on training rows only, fit a logistic
regression, tune its penalty by five-fold cross-validation and evaluate on the
held-out rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlab.functions.text import stripped
from fieldlab.operators.encode import hash_fold, hash_split
from fieldlab.operators.evaluate import accuracy
from fieldlab.plans.census import (
    CONTINUOUS_FEATURES,
    HIGH_INCOME,
    LOW_INCOME,
    SPLIT_SEED,
    TEXT_FEATURES,
    clean_and_quarantine,
    records,
)
from fieldlab.session import materialize, scratch_dir, write_table

BASE_REG = 0.3
GRID_REGS = [0.01, 0.5]
MAX_ITER = 10
FOLDS = 5
FOLD_SEED = 4321


def labelled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean records with a usable label and every continuous feature, with the
    0/1 label, the train/test split and a cross-validation fold."""
    cleaned, _ = clean_and_quarantine(records(spark, data_dir))
    for c in CONTINUOUS_FEATURES:
        cleaned = cleaned.where(F.col(c).isNotNull())
    split = hash_split(cleaned, "record_id", seed=SPLIT_SEED)
    return split.withColumn("label", F.col("income_high").cast("double")).withColumn(
        "fold", hash_fold(F.col("record_id"), FOLDS, FOLD_SEED)
    )


def encoder() -> Pipeline:
    """Frequency-ordered indexers (unseen and NULL values in an extra bucket),
    drop-last one-hot encoders and the assembler of indicators then continuous
    values."""
    idx = [f"{c}_idx" for c in TEXT_FEATURES]
    vec = [f"{c}_vec" for c in TEXT_FEATURES]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=TEXT_FEATURES, outputCols=idx, handleInvalid="keep",
                          stringOrderType="frequencyDesc"),
            OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True),
            VectorAssembler(inputCols=vec + CONTINUOUS_FEATURES, outputCol="features"),
        ]
    )


def logistic(reg: float) -> LogisticRegression:
    return LogisticRegression(maxIter=MAX_ITER, regParam=reg, elasticNetParam=0.0,
                              fitIntercept=True, standardization=True)


def roc_evaluator() -> BinaryClassificationEvaluator:
    """Exact area under ROC (no down-sampling, ties count half)."""
    return BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0)


@dataclass
class Prepared:
    encoder: PipelineModel
    train: DataFrame
    test: DataFrame


def prepare(spark: SparkSession, data_dir: str) -> Prepared:
    """Split, fit the encoders on the training rows, and encode both splits.
    The encoded training rows are cached while models are fitted on them."""
    data = labelled_split(spark, data_dir)
    train_raw = data.where(F.col("split") == "train")
    fitted = encoder().fit(train_raw)
    cols = ["record_id", "label", "fold", "features"]
    train = fitted.transform(train_raw).select(*cols).cache()
    test = fitted.transform(data.where(F.col("split") == "test")).select(*cols)
    return Prepared(fitted, train, test)


def cross_validate(prepared: Prepared) -> CrossValidatorModel:
    estimator = logistic(GRID_REGS[0])
    grid = ParamGridBuilder().addGrid(estimator.regParam, GRID_REGS).build()
    cv = CrossValidator(estimator=estimator, estimatorParamMaps=grid,
                        evaluator=roc_evaluator(), numFolds=FOLDS, foldCol="fold", parallelism=2)
    return cv.fit(prepared.train)


def _best_reg(cv_model: CrossValidatorModel) -> float:
    pairs = sorted(zip(GRID_REGS, cv_model.avgMetrics), key=lambda p: (-p[1], p[0]))
    return float(pairs[0][0])


def _refitted(cv_model: CrossValidatorModel, best: float, prepared: Prepared) -> LogisticRegressionModel:
    """The winner refitted on all training rows: the cross-validator's own refit,
    unless a tie made the smaller penalty the winner instead of its choice."""
    model = cv_model.bestModel
    if float(model.getRegParam()) == best:
        return model
    return logistic(best).fit(prepared.train)


def _test_report(model: LogisticRegressionModel, test: DataFrame) -> tuple[int, float | None, float | None]:
    scored = model.transform(test)
    acc = accuracy(scored).collect()[0]
    auc = roc_evaluator().evaluate(scored) if acc.rows else None
    return int(acc.rows), acc.accuracy, auc


REPORT = "model string, reg_param double, test_rows bigint, accuracy double, area_under_roc double"


def train_income_classifier(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Fit the encoder and both models and write them to a new folder, with the fold
    assignments, the test predictions, the class counts per split and the report of
    held-out accuracy and area under ROC, which is returned."""
    prepared = prepare(spark, data_dir)
    prepared.encoder.write().save(f"{out_dir}/encoder")
    prepared.train.select("record_id", "fold").write.parquet(f"{out_dir}/folds")
    base = logistic(BASE_REG).fit(prepared.train)
    cv_model = cross_validate(prepared)
    best = _best_reg(cv_model)
    tuned = _refitted(cv_model, best, prepared)
    rows = []
    for name, reg, model in (("base", BASE_REG, base), ("tuned", best, tuned)):
        model.write().save(f"{out_dir}/{name}_model")
        rows.append((name, reg, *_test_report(model, prepared.test)))
    tuned.transform(prepared.test).select(
        "record_id", "label", "prediction", vector_to_array("probability")[1].alias("probability")
    ).write.parquet(f"{out_dir}/test_predictions")
    labelled_split(spark, data_dir).groupBy("split", "label").count().write.parquet(f"{out_dir}/class_counts")
    prepared.train.unpersist()
    spark.createDataFrame(rows, REPORT).write.parquet(f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/report")


def census_income_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy and area under ROC of the base and the tuned model, which are
    saved with their predictions."""
    return train_income_classifier(spark, data_dir, scratch_dir(spark, "income-classifier"))


def predict_income(raw: DataFrame, model_dir: str) -> DataFrame:
    """The income class of census records by the tuned model that
    :func:`train_income_classifier` saved in ``model_dir``; nothing is fitted.

    A record's result depends on that record alone. Both columns are NULL where a
    continuous value is missing; a missing or unknown category has its own place in the
    model.
    """
    encoder = PipelineModel.load(f"{model_dir}/encoder")
    model = LogisticRegressionModel.load(f"{model_dir}/tuned_model")
    known = F.lit(True)
    for c in CONTINUOUS_FEATURES:
        known = known & F.col(c).isNotNull()
    rows = raw.select("record_id", known.alias("_known"), *(stripped(c).alias(c) for c in TEXT_FEATURES),
                      *(F.coalesce(c, F.lit(0)).alias(c) for c in CONTINUOUS_FEATURES))
    probability = F.when(F.col("_known"), vector_to_array("probability")[1])
    return model.transform(encoder.transform(rows)).select("record_id", probability.alias("probability")).withColumn(
        "predicted_income", F.when(F.col("probability") > 0.5, HIGH_INCOME).when(F.col("probability").isNotNull(), LOW_INCOME)
    )


def census_missing_income(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """The predicted income class of records whose own label is missing or unusable, by
    the classifier saved in ``model_dir``; without one, it is trained and saved first."""
    if model_dir is None:
        model_dir = scratch_dir(spark, "income-classifier")
        train_income_classifier(spark, data_dir, model_dir)
    return predict_income(clean_and_quarantine(records(spark, data_dir))[1], model_dir)


def feature_names(fitted: PipelineModel) -> list[str]:
    """Names of the assembled vector's positions: column=category for each kept
    one-hot position, then the continuous column names."""
    indexer = fitted.stages[0]
    names = []
    for column, labels in zip(TEXT_FEATURES, indexer.labelsArray):
        names.extend(f"{column}={value}" for value in labels)
    return names + list(CONTINUOUS_FEATURES)


def census_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base model's weight per named feature position, and its intercept."""
    prepared = prepare(spark, data_dir)
    model = logistic(BASE_REG).fit(prepared.train)
    prepared.train.unpersist()
    names = feature_names(prepared.encoder)
    weights = model.coefficients.toArray().tolist()
    rows = [(i, name, float(w)) for i, (name, w) in enumerate(zip(names, weights, strict=True))]
    rows.append((-1, "intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "position int, feature string, weight double")


def census_logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin, probability of high income and predicted class of each test record."""
    prepared = prepare(spark, data_dir)
    model = logistic(BASE_REG).fit(prepared.train)
    prepared.train.unpersist()
    return model.transform(prepared.test).select(
        "record_id", "label",
        vector_to_array("rawPrediction")[1].alias("margin"),
        vector_to_array("probability")[1].alias("probability"),
        "prediction",
    )


def census_cross_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean held-out area under ROC over five folds for each penalty. The fold of every
    training record is written to ``out_dir``."""
    prepared = prepare(spark, data_dir)
    write_table(prepared.train.select("record_id", "fold"), out_dir, "folds")
    cv_model = cross_validate(prepared)
    prepared.train.unpersist()
    best = _best_reg(cv_model)
    rows = [(float(r), FOLDS, float(m), float(r) == best) for r, m in zip(GRID_REGS, cv_model.avgMetrics)]
    return spark.createDataFrame(rows, "reg_param double, fold_count int, mean_auc double, is_best boolean")


def census_best_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The winning penalty refitted on all training rows, with its test accuracy. The model
    is saved in ``out_dir``."""
    prepared = prepare(spark, data_dir)
    cv_model = cross_validate(prepared)
    best = _best_reg(cv_model)
    model = _refitted(cv_model, best, prepared)
    model.write().save(out_dir or scratch_dir(spark, "best-model"))
    prepared.train.unpersist()
    acc = accuracy(model.transform(prepared.test)).collect()[0]
    return spark.createDataFrame(
        [(best, MAX_ITER, int(acc.rows), int(acc.correct), acc.accuracy, acc.accuracy_percent)],
        "reg_param double, max_iter int, test_rows bigint, correct bigint, accuracy double, "
        "accuracy_percent double",
    )


def census_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split and income class: the records with that label and, for the test
    split, how many the tuned model predicts as that class."""
    prepared = prepare(spark, data_dir)
    cv_model = cross_validate(prepared)
    tuned = _refitted(cv_model, _best_reg(cv_model), prepared)
    labels = materialize(
        prepared.train.select(F.lit("train").alias("split"), "label")
        .unionByName(prepared.test.select(F.lit("test").alias("split"), "label"))
        .groupBy("split", "label")
        .agg(F.count(F.lit(1)).alias("records")),
        "class-counts",
    )
    prepared.train.unpersist()
    predicted = (
        tuned.transform(prepared.test)
        .groupBy(F.col("prediction").alias("label"))
        .agg(F.count(F.lit(1)).alias("predicted"))
        .withColumn("split", F.lit("test"))
    )
    grid = spark.createDataFrame(
        [(s, c) for s in ("train", "test") for c in (0.0, 1.0)], "split string, label double"
    )
    zero = F.lit(0).cast("long")
    return grid.join(labels, ["split", "label"], "left").join(predicted, ["split", "label"], "left").select(
        "split", "label", F.coalesce("records", zero).alias("records"),
        F.when(F.col("split") == "test", F.coalesce("predicted", zero)).alias("predicted"),
    )
