"""The exam record: field order, raw sources, encoding rules and defaults.

One ``FieldSpec`` per encoded field drives the encoder, the JSON schemas of
the message stream and the feature order of every model, so the layout is
stated once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Category codes of the raw export (exact text -> code).
SEX_CODES = {"Female": 0, "Male": 1}
CP_CODES = {"typical angina": 0, "atypical angina": 1, "non-anginal pain": 2, "asymptomatic": 3}
RESTECG_CODES = {"normal": 0, "ST-T wave abnormality": 1, "left ventricular hypertrophy": 2}
SLOPE_CODES = {"upsloping": 0, "flat": 1, "downsloping": 2}
THAL_CODES = {"normal": 1, "fixed defect": 2, "reversible defect": 3}

# Flag texts read as true / as a known false (after trimming, any case).
FLAG_TRUE = ("true", "1")
FLAG_FALSE = ("false", "0")

INT = "int"
DOUBLE = "double"
FLAG = "flag"
CATEGORY = "category"


@dataclass(frozen=True)
class FieldSpec:
    """How one encoded field is made from one raw column."""

    name: str
    source: str
    rule: str
    default: float | int = 0
    codes: dict[str, int] = field(default_factory=dict)

    @property
    def spark_type(self) -> T.DataType:
        return T.DoubleType() if self.rule == DOUBLE else T.IntegerType()


@dataclass(frozen=True)
class RecordSpec:
    """An ordered record: features first, then the label."""

    fields: tuple[FieldSpec, ...]
    label: str

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def features(self) -> list[str]:
        return [f.name for f in self.fields if f.name != self.label]

    def get(self, name: str) -> FieldSpec:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    def schema(self, with_label: bool = True) -> T.StructType:
        return T.StructType(
            [T.StructField(f.name, f.spark_type, True) for f in self.fields
             if with_label or f.name != self.label]
        )

    @property
    def renames(self) -> dict[str, str]:
        return {f.source: f.name for f in self.fields if f.source != f.name}


EXAM_RECORD = RecordSpec(
    fields=(
        FieldSpec("age", "age", INT),
        FieldSpec("sex", "sex", CATEGORY, -1, SEX_CODES),
        FieldSpec("cp", "cp", CATEGORY, -1, CP_CODES),
        FieldSpec("trestbps", "trestbps", INT),
        FieldSpec("chol", "chol", INT),
        FieldSpec("fbs", "fbs", FLAG),
        FieldSpec("restecg", "restecg", CATEGORY, -1, RESTECG_CODES),
        FieldSpec("thalach", "thalch", INT),
        FieldSpec("exang", "exang", FLAG),
        FieldSpec("oldpeak", "oldpeak", DOUBLE, 0.0),
        FieldSpec("slope", "slope", CATEGORY, -1, SLOPE_CODES),
        FieldSpec("ca", "ca", INT),
        FieldSpec("thal", "thal", CATEGORY, -1, THAL_CODES),
        FieldSpec("target", "num", INT),
    ),
    label="target",
)

FEATURES: list[str] = EXAM_RECORD.features
RECORD_FIELDS: list[str] = EXAM_RECORD.names
LABEL = EXAM_RECORD.label

# Raw export layout (header CSV of the source system).
RAW_SCHEMA = T.StructType([
    T.StructField("exam_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("sex", T.StringType()),
    T.StructField("cp", T.StringType()),
    T.StructField("trestbps", T.DoubleType()),
    T.StructField("chol", T.DoubleType()),
    T.StructField("fbs", T.StringType()),
    T.StructField("restecg", T.StringType()),
    T.StructField("thalch", T.DoubleType()),
    T.StructField("exang", T.StringType()),
    T.StructField("oldpeak", T.DoubleType()),
    T.StructField("slope", T.StringType()),
    T.StructField("ca", T.DoubleType()),
    T.StructField("thal", T.StringType()),
    T.StructField("num", T.IntegerType()),
])

# Landed records: the encoded fields plus a landing id.
LANDED_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType())] + list(EXAM_RECORD.schema().fields)
)

# Broker envelope of one message (the columns a Kafka source yields).
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

DEFAULT_TOPIC = "exams.v1"
