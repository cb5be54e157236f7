"""Train a classifier on review verdicts to detect mistyped quotes.

The fixed outlier rule requires rates to differ by a whole unit, so it misses errors in low-value
currencies. This model fits a logistic regression on a few binary, scale-invariant features instead.
Quotes with identical features are indistinguishable to the model, so training needs only their
counts, which bounds the size of the training table regardless of the number of verdicts.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratesieve.functions.decimals import ratio
from ratesieve.functions.ranks import median
from ratesieve.functions.rates import rates_in_order
from ratesieve.operators.cleaning import normalize_labels, with_year
from ratesieve.operators.duplicates import keep_first
from ratesieve.operators.groups import compute_per_group
from ratesieve.operators.skew import Lookup
from ratesieve.schema import CENTRAL, RATES, SERIES_YEAR
from ratesieve.sources.inputs import create_small_dataframe
from ratesieve.sources.scratch import materialize
from ratesieve.sources.table import Table

_log = logging.getLogger(__name__)

# Thermometer encoding: each feature indicates that a relative metric exceeds one threshold.
_THRESHOLDS = {
    "asymmetry": (0.0, 0.0001, 0.001, 0.01, 0.1),
    "distance": (0.2, 0.4, 0.7),
    "disorder": (0.0,),
}
FEATURE_COLUMNS = tuple(
    f"{name}_{i}" for name, cutoffs in _THRESHOLDS.items() for i in range(len(cutoffs))
)

# Keep weights positive so that a few noisy labels cannot make a feature lower the error score.
_MIN_WEIGHT = 0.01
_REGULARIZATION = 0.001


@dataclass(frozen=True)
class ErrorModel:
    """Logistic regression intercept and feature weights for the log odds of a mistyped quote."""

    intercept: float
    weights: Mapping[str, float]

    def score(self) -> Column:
        """Return the probability that a row from :func:`extract_quote_features` is mistyped."""
        terms = [
            F.col(name).cast("double") * weight for name, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


# Fallback used until the training data contains both classes.
UNTRAINED_MODEL = ErrorModel(
    intercept=-3.0, weights=dict.fromkeys(FEATURE_COLUMNS, 1.0)
)


def extract_quote_features(quotes: DataFrame) -> DataFrame:
    """Return each quote's ``id`` and :data:`FEATURE_COLUMNS`.

    The features indicate whether the central rate deviates from the buying/selling midpoint, whether
    it is far from its series' yearly median, and whether the rates are out of order or not positive.
    """
    rates = with_year(normalize_labels(quotes)).select("id", *SERIES_YEAR, *RATES)
    rates = compute_per_group(
        rates,
        SERIES_YEAR,
        lambda df, aggregator: aggregator.attach(df, {"typical": median(CENTRAL)}),
    )
    buying, central, selling = map(F.col, RATES)
    yearly_median = F.col("typical")
    metrics = {
        "asymmetry": ratio(
            F.abs(buying + selling - 2 * central), sum(map(F.abs, RATES))
        ),
        "distance": ratio(
            F.abs(central - yearly_median), F.abs(central) + F.abs(yearly_median)
        ),
        "disorder": (~rates_in_order()).cast("double"),
    }
    indicators = [
        F.col(name) > cutoff
        for name, cutoffs in _THRESHOLDS.items()
        for cutoff in cutoffs
    ]
    features = (
        rates.withColumns(metrics)
        .select("id", *indicators)
        .toDF("id", *FEATURE_COLUMNS)
    )
    return features.fillna(False)


def get_latest_verdicts(reviews: DataFrame, test_from: date) -> DataFrame:
    """Return the latest non-null verdict per quote ``id`` and its split, ``train`` or ``test``."""
    labelled = reviews.where(F.isnotnull("is_error"))
    latest = keep_first(
        labelled, ["quote_id"], [F.desc("reviewed_at"), F.desc("review_id")]
    )
    split = F.when(F.col("reviewed_at").cast("date") < test_from, "train").otherwise(
        "test"
    )
    return latest.select(
        F.col("quote_id").alias("id"), "is_error", split.alias("label_use")
    )


def fit(sample_counts: DataFrame) -> ErrorModel:
    """Fit the model on combinations of features and ``label``, weighted by their ``count``."""
    if not _has_both_labels(sample_counts):
        return UNTRAINED_MODEL
    # The table is small, so sort it in a single partition to make the weights deterministic.
    ordered = sample_counts.coalesce(1).sortWithinPartitions(*FEATURE_COLUMNS, "label")
    regression = LogisticRegression(
        weightCol="count",
        regParam=_REGULARIZATION,
        standardization=False,
        maxIter=30,
        lowerBoundsOnCoefficients=Matrices.dense(
            1, len(FEATURE_COLUMNS), [_MIN_WEIGHT] * len(FEATURE_COLUMNS)
        ),
    )
    assembler = VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features")
    fitted = regression.fit(assembler.transform(ordered))
    return ErrorModel(
        fitted.intercept, dict(zip(FEATURE_COLUMNS, map(float, fitted.coefficients)))
    )


def area_under_roc(model: ErrorModel, sample_counts: DataFrame) -> float | None:
    """Return the model's ROC AUC, or None unless both classes are present."""
    if not _has_both_labels(sample_counts):
        return None
    evaluator = BinaryClassificationEvaluator(weightCol="count", numBins=0)
    return evaluator.evaluate(sample_counts.withColumn("rawPrediction", model.score()))


def score_quotes(
    quotes: DataFrame, reviews: DataFrame, test_from: date, output: str
) -> DataFrame:
    """Train on the verdicts before ``test_from`` and compute an ``error_score`` for every quote.

    The ROC AUC on the held-out verdicts is logged and written to the ``held_out_quality`` table.
    """
    spark = quotes.sparkSession
    verdicts = Lookup(get_latest_verdicts(reviews, test_from), ["id"])
    features = materialize(verdicts.join(extract_quote_features(quotes), "left"))
    label = F.col("is_error").cast("double").alias("label")
    labelled = features.where(F.isnotnull("is_error"))
    sample_counts = materialize(
        labelled.groupBy("label_use", label, *FEATURE_COLUMNS).count()
    )

    model = fit(sample_counts.where(F.col("label_use") == "train"))
    auc = area_under_roc(model, sample_counts.where(F.col("label_use") == "test"))
    _log.info("area under the ROC curve on the verdicts from %s on: %s", test_from, auc)
    report = create_small_dataframe(
        spark, [(test_from, auc)], "test_from date, area_under_roc double"
    )
    Table(spark, f"{output}/held_out_quality").replace(report)

    scores = features.select("id", "label_use", model.score().alias("error_score"))
    return scores.fillna({"label_use": "none"})


def _has_both_labels(sample_counts: DataFrame) -> bool:
    return bool(
        sample_counts.coalesce(1).agg(F.min("label") < F.max("label")).first()[0]
    )
