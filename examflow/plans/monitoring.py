"""Jobs that show when a model needs attention: drifting features, ranking quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.operators import messages as M
from examflow.operators.comparison import feature_distances, ranking_quality
from examflow.operators.layout import spread
from examflow.operators.models import LinearModel
from examflow.sources.tables import read_table
from examflow.spec import DEFAULT_TOPIC


def feature_drift(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """How far each feature of the arriving messages has moved from the landed records."""
    sent = read_table(spark, tables_dir, "exam_messages").where(F.col("topic") == topic)
    arriving = M.dedupe_positions(M.parse_records(spread(sent, M.POSITION), with_label=False, corrupt_col=None))
    return feature_distances(read_table(spark, tables_dir, "exam_landed"), arriving)


def rank_quality_by_class(spark: SparkSession, tables_dir: str, model_id: str = "exam_lr_v1") -> DataFrame:
    """How well a stored model ranks the landed records of each class above all others."""
    model = LinearModel.from_weights(read_table(spark, tables_dir, "model_weights"), model_id)
    return ranking_quality(read_table(spark, tables_dir, "exam_landed"), model)
