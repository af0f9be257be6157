"""Queries that train models on the readings and on the operators' review labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymend.learning import corruption, fault_groups, volumes
from daymend.queries.workspace import Workspace
from daymend.sources.exports import read_export

# The last two weeks of the export are the test set; earlier days are the training set.
FIRST_TEST_DAY = "20250118"


def learn_corrupt_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out every fifth review and score it with a model trained on the rest."""
    with Workspace(spark, data_dir) as workspace:
        is_test = F.col("review_id") % 5 == 0
        return corruption.evaluate_corruption_model(
            workspace.export("reviewed_readings"), is_test, workspace.path("model")
        )


def learn_expected_daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast daily reading counts per device for the last two weeks."""
    return volumes.forecast_daily_rows(
        read_export(spark, data_dir, "readings"), FIRST_TEST_DAY
    )


def learn_device_fault_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices into four groups by their rates of over-limit, null-counter and duplicate rows."""
    return fault_groups.cluster_devices_by_fault(
        read_export(spark, data_dir, "readings")
    )
