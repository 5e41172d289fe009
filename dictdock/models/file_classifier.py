"""Predict which dictionary an XML file holds from its content, so that misnamed files can be recovered.

The naive Bayes model uses element paths as binary features, since paths rather than values distinguish the tables.
"""

from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, lit, when

from dictdock.functions.columns import with_columns_evaluated_once
from dictdock.operators.screening import route_files
from dictdock.sources import xml
from dictdock.sources.tables import read_for_parsing
from dictdock.workspace import materialize, resolve_output_folder

TRAINED_UNTIL = datetime(2025, 1, 1, tzinfo=UTC)
NUM_FEATURES = 1 << 12
SMOOTHING = 0.001


def extract_path_features(files: DataFrame) -> DataFrame:
    """Extract each well-formed file's distinct element ``paths`` and the ``table_name`` derived from its file name."""
    features = with_columns_evaluated_once(
        route_files(files, "xml"), paths=xml.distinct_paths(col("content"))
    )
    return features.dropna(subset="paths").select(
        "file_id", "arrived_at", "table_name", "paths"
    )


def train(features: DataFrame) -> PipelineModel:
    """Fit a pipeline that predicts ``table_name``. The returned model requires only the ``paths`` column."""
    hashing_tf = HashingTF(
        inputCol="paths", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    label_indexer = StringIndexer(
        inputCol="table_name", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(features)
    classifier = NaiveBayes(smoothing=SMOOTHING).fit(
        hashing_tf.transform(label_indexer.transform(features))
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_table", labels=label_indexer.labels
    )
    return PipelineModel([hashing_tf, classifier, label_converter])


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add each file's ``predicted_table`` and the model's ``confidence`` in it."""
    confidence = array_max(vector_to_array(col("probability"))).alias("confidence")
    return model.transform(features).select(
        *features.columns, "predicted_table", confidence
    )


def classify_misnamed_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trained_until: datetime = TRAINED_UNTIL,
) -> DataFrame:
    """Train on validly named files that arrived before ``trained_until``, and classify the rest.

    The model is saved to the new folder ``output``. Validly named later files get the role ``test``, so their names
    serve as ground truth for evaluation.
    """
    features = materialize(
        extract_path_features(read_for_parsing(spark, data_dir, "xml_files"))
    )
    has_valid_name = col("table_name").isNotNull()
    is_training = has_valid_name & (col("arrived_at") < trained_until)
    training_files = features.where(is_training)
    scoring_files = features.where(~is_training)
    if training_files.isEmpty():
        null_predictions = {
            "predicted_table": lit(None).cast("string"),
            "confidence": lit(None).cast("double"),
        }
        predictions = scoring_files.withColumns(null_predictions)
    else:
        model = train(training_files)
        model.save(resolve_output_folder(spark, "file-classifier", output))
        predictions = predict(model, scoring_files)
    role = when(has_valid_name, "test").otherwise("misnamed").alias("role")
    return predictions.select(
        "file_id",
        role,
        col("table_name").alias("named_table"),
        "predicted_table",
        "confidence",
    )
