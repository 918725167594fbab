"""A decision tree that imputes a defect's severity from its measurement.

Input rows have the typed columns in ``INPUTS``, any of which may be null. Severity mostly depends on how far
a measurement exceeds its threshold, so that ratio is included as a separate feature.
"""

from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.functions import sql

SEVERITIES = ("Watch", "Priority", "Urgent")
INPUTS = ("peak_value", "peak_threshold_test", "class_test", "exc_length", "exc_type")

_FEATURES = (
    f"IF({sql.is_finite('peak_threshold_test')}, abs(try_divide(peak_value, peak_threshold_test)), NULL)",
    "abs(peak_value)",
    "abs(peak_threshold_test)",
    "double(class_test)",
    "double(exc_length)",
    # Use feature hashing because the number of defect types is unbounded.
    "double(pmod(hash(exc_type), 61))",
)
_LABEL_METADATA = {"ml_attr": {"type": "nominal", "vals": list(SEVERITIES)}}


def _with_features(df: DataFrame) -> DataFrame:
    """Add the feature vector. Missing values become -1, below the normal range, so a split can isolate them."""
    features_expr = sql.array(
        f"IF({sql.is_finite(feature)}, {feature}, -1D)" for feature in _FEATURES
    )
    return df.withColumn("features", array_to_vector(F.expr(features_expr)))


@dataclass(frozen=True)
class SeverityModel:
    """A severity classifier. With no training data, ``tree`` is None and it predicts the lowest severity."""

    tree: DecisionTreeClassificationModel | None

    @classmethod
    def train(cls, history_df: DataFrame) -> "SeverityModel":
        """Train on the rows whose ``severity`` is one of ``SEVERITIES``."""
        labelled_df = history_df.select(*INPUTS, "severity").where(
            F.col("severity").isin(*SEVERITIES)
        )
        if labelled_df.isEmpty():
            return cls(None)
        label = F.expr(
            f"double(array_position({sql.text_array(SEVERITIES)}, severity) - 1)"
        )
        train_df = _with_features(labelled_df).select(
            "features", label.alias("label", metadata=_LABEL_METADATA)
        )
        return cls(
            DecisionTreeClassifier(
                maxDepth=5, maxBins=64, minInstancesPerNode=10, seed=0
            ).fit(train_df)
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_severity`` and drop the ``INPUTS`` columns."""
        scored_df = (
            self.tree.transform(_with_features(df))
            if self.tree
            else df.withColumn("prediction", F.lit(0))
        )
        predicted_severity = F.expr(
            f"{sql.text_array(SEVERITIES)}[int(prediction)] AS predicted_severity"
        )
        return scored_df.select(
            *(column for column in df.columns if column not in INPUTS),
            predicted_severity,
        )
