"""Work on a landed folder, as a landing stream writes it: train, score, compact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.operators import training
from examflow.operators.models import LinearModel
from examflow.operators.scoring import score
from examflow.plans.records import train_on_landed
from examflow.sinks.compaction import compact_parts, landed_parts
from examflow.sinks.files import write_predictions
from examflow.sources.files import read_landed_csv


def _read_parquet(spark: SparkSession, parts: str | list[str]) -> DataFrame:
    return spark.read.parquet(*([parts] if isinstance(parts, str) else parts))


READERS = {"csv": read_landed_csv, "parquet": _read_parquet}


def read_landed(spark: SparkSession, landed: str, fmt: str = "parquet", compacted: str | None = None) -> DataFrame:
    """The records of a landed folder, merged parts taken from ``compacted``."""
    return READERS[fmt](spark, landed_parts(spark, landed, compacted) if compacted else landed)


def compact_landed(spark: SparkSession, landed: str, compacted: str, fmt: str = "parquet",
                   target_bytes: int = 128 * 1024 * 1024) -> int:
    """Merges the folder's small parts; returns how many parts readers now take."""
    return compact_parts(spark, landed, compacted, READERS[fmt], fmt, target_bytes)


def train_from_landed(records: DataFrame, model_path: str, model_id: str, c: float | None = None) -> float | None:
    """Trains on landed records and stores the weights at ``model_path``.

    With ``c``, a penalised model of all trainable records; there is then no
    record left to measure it on. Else a model of 80 % of them, whose accuracy on
    the others is returned; its Spark ML form is saved beside the weights."""
    spark = records.sparkSession
    if c is not None:
        training.fit_l2_multinomial(training.filter_trainable(records), model_id, c=c).save(spark, model_path)
        return None
    keys = ["row_id"] if "row_id" in records.columns else ["partition", "offset"]
    scored = train_on_landed(records, keys, f"{model_path}_spark_ml", model_id)
    LinearModel.load_spark(f"{model_path}_spark_ml", model_id).save(spark, model_path)
    right = F.avg((F.col("prediction") == F.col("target")).cast("double"))
    return scored.where(F.col("split") == training.TEST).agg(right).first()[0]


def score_landed(records: DataFrame, model_path: str, output_path: str) -> None:
    """Writes the classes that a stored model predicts as headerless lines."""
    write_predictions(score(records, LinearModel.load(records.sparkSession, model_path)), output_path)
