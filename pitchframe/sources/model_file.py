"""JSON serialization of an xG model's weights, intercept and scaling parameters."""

import json
from dataclasses import asdict

from pyspark.sql import SparkSession

from pitchframe import filesystem
from pitchframe.operators.logistic import Scaling, XgModel


def save_model(spark: SparkSession, model: XgModel | None, path: str) -> None:
    """Write the model to `path`, which must not already exist. Pass None to record that no model could be trained."""
    filesystem.publish_text(spark, path, json.dumps(model and asdict(model), indent=1))


def load_model(spark: SparkSession, path: str) -> XgModel | None:
    """Load the model exactly as it was saved, or return None if no model could be trained."""
    fields = json.loads(filesystem.read_text(spark, path))
    return fields and XgModel(**fields | {"scaling": Scaling(**fields["scaling"])})
