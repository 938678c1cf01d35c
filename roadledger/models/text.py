"""Text classifiers that predict the faulty component and the risk of harm from complaint summaries.

Tokens are hashed into a fixed number of features, so model size does not grow with the vocabulary.
Complaints whose number is divisible by five are held out of training and used for evaluation.
"""

import logging
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    lit,
    substring_index,
    transform,
    when,
)

from roadledger.functions.text import (
    extract_all_matches,
    distinct_pieces,
    lower_case,
    strip_whitespace,
)
from roadledger.plans.complaints.current import (
    NOT_STATED,
    get_latest_complaints,
    is_harmful,
)
from roadledger.sinks.journal import Journal
from roadledger.sinks.parquet import write_table
from roadledger.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

NUM_FEATURES = 2**14


class ScoringResult(NamedTuple):
    """Saved predictions (`rows`) and their held-out metric (`quality`), which is None if it cannot be computed."""

    rows: DataFrame
    quality: float | None


def _tokenize(text: Column) -> Column:
    return extract_all_matches(lower_case(coalesce(text, lit(""))), r"\p{L}+")


def _prefix_terms(prefix: str, terms: Column) -> Column:
    return transform(terms, lambda term: concat(lit(f"{prefix}:"), term))


def _is_held_out() -> Column:
    return (col("odiNumber") % 5 == 0).alias("held_out")


def _build_hashing_tf() -> HashingTF:
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )


def _report_quality(
    df: DataFrame, folder: str, metric_name: str, metric_value: float | None
) -> ScoringResult:
    log.info("Held-out %s: %s", metric_name, metric_value)
    Journal(df.sparkSession, folder).update(**{f"held_out_{metric_name}": metric_value})
    return ScoringResult(df, metric_value)


def _component_terms() -> Column:
    """Tokenize the summary, adding prefixed tokens for the first sentence, which usually names the main fault."""
    first_sentence = substring_index("summary", ".", 1)
    return concat(
        _tokenize(col("summary")), _prefix_terms("opening", _tokenize(first_sentence))
    )


def suggest_components(complaints: DataFrame, model_path: str) -> DataFrame:
    """Apply a saved model to each `summary` and add the `predicted` component."""
    scored_df = PipelineModel.load(model_path).transform(
        complaints.withColumn("terms", _component_terms())
    )
    return scored_df.select(*complaints.columns, "predicted")


@scratch_scope()
def classify_components(records: DataFrame, folder: str) -> ScoringResult:
    """Train a classifier for the first listed component, and apply it to every complaint that has a summary.

    Uses complement naive Bayes, which trains in one pass and handles severe class imbalance. All labels
    are kept, with `NUM_FEATURES` weights each. The model, predictions and held-out accuracy are written
    to `folder`.
    """
    first_component = strip_whitespace(substring_index("components", ",", 1))
    label = when(~first_component.isin("", NOT_STATED), first_component).alias("label")
    with_summary_df = get_latest_complaints(records, "summary", "components").filter(
        col("summary") != ""
    )
    complaints = materialize(
        with_summary_df.select("odiNumber", label, _is_held_out(), "summary")
    )

    train_df = complaints.filter("label IS NOT NULL AND NOT held_out")
    labels_by_frequency = sorted(
        train_df.groupBy("label").agg(-count("*")).collect(), key=lambda row: row[::-1]
    )
    if labels := [row.label for row in labels_by_frequency]:
        label_indexer = StringIndexerModel.from_labels(labels, "label", "label_number")
        features_df = _build_hashing_tf().transform(
            label_indexer.transform(train_df).withColumn("terms", _component_terms())
        )
        nb_model = NaiveBayes(labelCol="label_number", modelType="complement").fit(
            features_df
        )
        label_converter = IndexToString(
            inputCol="prediction", outputCol="predicted", labels=labels
        )
        PipelineModel(
            [_build_hashing_tf(), nb_model, label_converter]
        ).write().overwrite().save(f"{folder}/model")
        predictions = suggest_components(complaints, f"{folder}/model")
    else:
        predictions = complaints.withColumn("predicted", lit(None).cast("string"))

    saved_df = write_table(predictions.drop("summary"), f"{folder}/predictions")
    is_correct = (col("label") == col("predicted")).cast("int")
    return _report_quality(
        saved_df,
        folder,
        "accuracy",
        saved_df.filter("held_out").agg(avg(is_correct)).first()[0],
    )


def _harm_terms() -> Column:
    components = distinct_pieces(coalesce("components", lit("")))
    return concat(_tokenize(col("summary")), _prefix_terms("component", components))


def score_harm(complaints: DataFrame, model_path: str) -> DataFrame:
    """Apply a saved model to `summary` and `components` and add a `risk` score from 0 to 1."""
    scored_df = PipelineModel.load(model_path).transform(
        complaints.withColumn("terms", _harm_terms())
    )
    # Further digits only reflect floating-point summation order during training.
    risk = F.round(vector_to_array(col("probability"))[1], 6)
    return scored_df.select(*complaints.columns, risk.alias("risk"))


@scratch_scope()
def rate_harm(records: DataFrame, folder: str) -> ScoringResult:
    """Train a classifier for complaints involving a crash, fire or casualty, and score every complaint.

    Uses regularized logistic regression. Unless the training set contains both classes, no model is
    fitted and all complaints get the same risk. The model, scores and held-out area under the ROC curve
    are written to `folder`.
    """
    latest_df = get_latest_complaints(
        records, is_harmful().alias("harmful"), "summary", "components"
    )
    complaints = materialize(
        latest_df.select(
            "odiNumber", "harmful", _is_held_out(), "summary", "components"
        )
    )
    label = col("harmful").cast("double")
    positive_rate_by_split = dict(
        complaints.groupBy("held_out").agg(avg(label)).collect()
    )

    def has_both_classes(held_out: bool) -> bool:
        return 0 < (positive_rate_by_split.get(held_out) or 0) < 1

    if has_both_classes(held_out=False):
        train_df = complaints.filter("harmful IS NOT NULL AND NOT held_out")
        features_df = _build_hashing_tf().transform(
            train_df.withColumns({"terms": _harm_terms(), "label": label})
        )
        lr_model = LogisticRegression(regParam=0.05, maxIter=15, tol=1e-4).fit(
            features_df
        )
        PipelineModel([_build_hashing_tf(), lr_model]).write().overwrite().save(
            f"{folder}/model"
        )
        scores = score_harm(complaints, f"{folder}/model")
    else:
        scores = complaints.withColumn(
            "risk", lit(positive_rate_by_split.get(False) or 0.0)
        )

    saved_df = write_table(scores.drop("summary", "components"), f"{folder}/scores")
    auc = None
    if has_both_classes(held_out=True):
        test_df = saved_df.filter("harmful IS NOT NULL AND held_out").withColumn(
            "label", label
        )
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="risk", numBins=0
        ).evaluate(test_df)
    return _report_quality(saved_df, folder, "area_under_roc", auc)
