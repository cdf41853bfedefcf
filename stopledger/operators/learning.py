"""Learned predictors for stop outcome, violation and arrest, trained on the ledger with Spark ML.

These extend the most-frequent-value predictor: instead of requiring an identical past stop,
a logistic regression over one-hot encoded circumstances generalises to requests whose
exact cohort never occurred.  Features are the entry form's fields: gender, race, county,
duration label, search and drug flags, five-year age band and hour of day.  Missing and
unseen values get their own category.  Training is Spark ML's distributed optimiser, so the
ledger is never gathered in one place.

A tenth of the stop entries, chosen by a hash of ``stop_id`` (so every copy of an entry falls
on the same side), is held out; the fitted model is scored on it and the result is returned
with the predictions.
"""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopledger.operators.prediction import _validity

# Optimiser passes over the training rows; each pass is one distributed aggregation.
MAX_ITERATIONS = 100

TEXT_FEATURES = ["driver_gender", "driver_race", "country_name", "stop_duration"]
DERIVED_FEATURES = ["search_flag", "drugs_flag", "age_band", "hour_band"]


def held_out(stop_id: Column, share_in_ten: int = 1) -> Column:
    """True for the stop entries held out for evaluation: ``share_in_ten`` tenths, by hash."""
    return F.pmod(F.xxhash64(stop_id), F.lit(10)) < share_in_ten


def _flag_text(flag: Column) -> Column:
    return F.when(flag, F.lit("yes")).when(~flag, F.lit("no"))


def stop_features(stops: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Feature columns of ledger rows (flags as booleans)."""
    extra = extra or []
    return stops.select(
        "*",
        _flag_text(F.col("search_conducted")).alias("search_flag"),
        _flag_text(F.col("drugs_related_stop")).alias("drugs_flag"),
        F.floor(F.col("driver_age") / 5).cast("string").alias("age_band"),
        F.call_function("div", F.col("stop_time"), F.lit(3600)).cast("string").alias("hour_band"),
    )


def request_features(requests: DataFrame) -> DataFrame:
    """Feature columns of valid prediction requests (flags as '0'/'1' text)."""
    valid = _validity(requests).where(F.col("is_valid")).drop("missing_fields", "bad_flag", "age_out_of_range", "is_valid")
    flags = {flag: F.col(flag) == "1" for flag in ("search_conducted", "drugs_related_stop")}
    return stop_features(valid.withColumns(flags))


def collapse(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Identical rows of ``columns`` as one row with a ``weight`` (their count).

    Every feature is categorical, so a weighted fit on the collapsed rows optimises exactly
    the same objective as a fit on the raw rows, while each optimiser pass costs one row per
    distinct combination instead of one per stop.  The collapse is a partial aggregation, and
    its result, bounded by the number of distinct combinations, is kept in memory while the
    model is fitted and evaluated.
    """
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).cast("double").alias("weight"))


def _pipeline(label: str | None, text_columns: list[str], classifier) -> Pipeline:
    columns = text_columns + DERIVED_FEATURES
    indexed = [f"{c}_idx" for c in columns]
    encoded = [f"{c}_vec" for c in columns]
    stages = [
        StringIndexer(inputCols=columns, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep", dropLast=False),
        VectorAssembler(inputCols=encoded, outputCol="features"),
    ]
    if label is not None:
        stages.append(StringIndexer(inputCol=label, outputCol="label", stringOrderType="frequencyDesc"))
    stages.append(classifier)
    return Pipeline(stages=stages)


@dataclass
class Evaluation:
    """How a model did on the held-out stops."""

    metric: str
    value: float
    baseline: float
    held_out_rows: int

    def as_row(self) -> tuple:
        return (self.metric, float(self.value), float(self.baseline), int(self.held_out_rows))


EVALUATION_SCHEMA = "metric string, value double, baseline double, held_out_rows bigint"


def validation_slice(stop_id: Column) -> Column:
    """About a ninth of the training entries (a tenth of all), chosen by a second hash of ``stop_id``."""
    return F.pmod(F.xxhash64(stop_id, F.lit("validation")), F.lit(9)) == 0


def _weighted_accuracy(scored: DataFrame, label: str, predicted: Column) -> float:
    row = scored.agg(F.sum("weight").alias("n"), F.sum(F.when(predicted == F.col(label), F.col("weight"))).alias("hits")).first()
    return float(row["hits"] or 0) / float(row["n"]) if row["n"] else 0.0


def learn_class(
    stops: DataFrame, requests: DataFrame, label: str, text_columns: list[str] | None = None
) -> tuple[DataFrame, Evaluation, PipelineModel | None]:
    """Fit a multinomial logistic regression for text column ``label``; predict valid requests.

    The model is fitted on the training entries outside a validation slice and compared there
    with always answering the most frequent class; when it does not do strictly better, the
    most frequent class is the prediction (the form's fields then carry no usable signal).
    Returns ``(request_id, predicted_<label>)`` rows, the held-out accuracy of the chosen
    predictor against the share of the most frequent held-out class, and the fitted model
    (None when the most frequent class was chosen).
    """
    text_columns = text_columns or TEXT_FEATURES
    columns = text_columns + DERIVED_FEATURES + [label]
    rows = stop_features(stops.where(F.col(label).isNotNull()))
    training = rows.where(~held_out(F.col("stop_id")))
    fit_rows = collapse(training.where(~validation_slice(F.col("stop_id"))), columns).persist()
    check_rows = collapse(training.where(validation_slice(F.col("stop_id"))), columns).persist()
    test = collapse(rows.where(held_out(F.col("stop_id"))), columns).persist()
    classifier = LogisticRegression(
        maxIter=MAX_ITERATIONS, regParam=1e-4, family="multinomial", standardization=False, weightCol="weight"
    )
    column = f"predicted_{label.replace('stop_', '')}"
    try:
        model = _pipeline(label, text_columns, classifier).fit(fit_rows)
        to_text = IndexToString(inputCol="prediction", outputCol="predicted", labels=list(model.stages[3].labelsArray[0]))
        majority = (
            fit_rows.groupBy(label).agg(F.sum("weight").alias("n")).orderBy(F.desc("n"), F.asc(label)).first()[0]
        )
        model_score = _weighted_accuracy(to_text.transform(model.transform(check_rows)), label, F.col("predicted"))
        majority_score = _weighted_accuracy(check_rows, label, F.lit(majority))
        use_model = model_score > majority_score
        if use_model:
            hits = _weighted_accuracy(to_text.transform(model.transform(test)), label, F.col("predicted"))
        else:
            hits = _weighted_accuracy(test, label, F.lit(majority))
        totals = test.groupBy(label).agg(F.sum("weight").alias("n")).agg(F.max("n"), F.sum("n")).first()
    finally:
        fit_rows.unpersist()
        check_rows.unpersist()
        test.unpersist()
    n = int(totals[1] or 0)
    evaluation = Evaluation(
        metric="accuracy",
        value=hits,
        baseline=(float(totals[0]) / n) if n else 0.0,
        held_out_rows=n,
    )
    features = request_features(requests)
    if use_model:
        predictions = to_text.transform(model.transform(features)).select("request_id", F.col("predicted").alias(column))
        return predictions, evaluation, model
    predictions = features.select("request_id", F.lit(majority).alias(column))
    return predictions, evaluation, None


def learn_arrest_probability(
    stops: DataFrame, requests: DataFrame
) -> tuple[DataFrame, Evaluation, PipelineModel]:
    """Fit a binary logistic regression for ``is_arrested``; estimate it for valid requests.

    Violation is a feature when present; requests carry none, so it is the missing category
    for them.  The evaluation is the held-out area under the ROC curve, with the held-out
    arrest rate as the baseline figure.
    """
    text_columns = TEXT_FEATURES + ["violation"]
    columns = text_columns + DERIVED_FEATURES + ["label"]
    rows = stop_features(stops.where(F.col("is_arrested").isNotNull())).withColumn(
        "label", F.col("is_arrested").cast("double")
    )
    train = collapse(rows.where(~held_out(F.col("stop_id"))), columns).persist()
    test = collapse(rows.where(held_out(F.col("stop_id"))), columns).persist()
    classifier = LogisticRegression(
        maxIter=MAX_ITERATIONS, regParam=1e-4, family="binomial", standardization=False, weightCol="weight"
    )
    try:
        model = _pipeline(None, text_columns, classifier).fit(train)
        scored_test = model.transform(test)
        auc = BinaryClassificationEvaluator(metricName="areaUnderROC", weightCol="weight").evaluate(scored_test)
        stats = scored_test.agg(
            F.sum("weight").alias("n"), (F.sum(F.col("label") * F.col("weight")) / F.sum("weight")).alias("rate")
        ).first()
    finally:
        train.unpersist()
        test.unpersist()
    evaluation = Evaluation(metric="auc", value=auc, baseline=stats["rate"] or 0.0, held_out_rows=int(stats["n"] or 0))
    features = request_features(requests).withColumn("violation", F.lit(None).cast("string"))
    predictions = model.transform(features).select(
        "request_id", vector_to_array("probability")[1].alias("arrest_probability")
    )
    return predictions, evaluation, model


def mean_probability_on(model: PipelineModel, stops: DataFrame) -> float:
    """Mean predicted arrest probability over the held-out stops (a calibration check)."""
    rows = stop_features(stops.where(F.col("is_arrested").isNotNull() & held_out(F.col("stop_id"))))
    scored = model.transform(rows)
    return scored.select(F.avg(vector_to_array("probability")[1])).first()[0]
