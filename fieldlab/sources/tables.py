"""Declared schemas of the input tables and a typed reader.

Reading with a declared schema keeps jobs independent of schema inference and
lets Parquet push filters and prune columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_F = T.FloatType()
_S = T.StringType()
_TS = T.TimestampType()
_B = T.BinaryType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_FRAME = _schema(
    ("transfer_id", _L), ("arrival_no", _L), ("frame_id", _L), ("length", _L), ("payload", _B)
)

SCHEMAS: dict[str, T.StructType] = {
    "sensor_reads": _schema(
        ("device_id", _L), ("seq", _L), ("ts", _TS), ("level", _F), ("received_at", _TS)
    ),
    "devices": _schema(
        ("device_id", _L), ("kind", _S), ("site", _S), ("label", _S), ("firmware", _S),
        ("installed_at", _TS),
    ),
    "transfer_manifest": _schema(
        ("transfer_id", _L), ("file_name", _S), ("total_frames", _L), ("client_host", _S),
        ("requested_at", _TS),
    ),
    "udp_frames": _FRAME,
    "resent_frames": _FRAME,
    "census_records": _schema(
        ("record_id", _L), ("age", _L), ("workclass", _S), ("fnlwgt", _L), ("education", _S),
        ("educational_num", _L), ("marital_status", _S), ("occupation", _S),
        ("relationship", _S), ("race", _S), ("gender", _S), ("capital_gain", _L),
        ("capital_loss", _L), ("hours_per_week", _L), ("native_country", _S), ("income", _S),
    ),
    "activity_samples": _schema(
        ("experiment_id", _L), ("sample_no", _L), ("acc_x", _D), ("acc_y", _D), ("acc_z", _D),
        ("gyro_x", _D), ("gyro_y", _D), ("gyro_z", _D),
    ),
    "activity_segments": _schema(
        ("experiment_id", _L), ("subject_id", _I), ("activity_id", _I), ("start_sample", _L),
        ("end_sample", _L),
    ),
    "activity_names": _schema(("activity_id", _I), ("name", _S)),
    "window_features": _schema(("window_id", _L), ("features", T.ArrayType(_F))),
    "window_labels": _schema(("window_id", _L), ("subject_id", _I), ("activity_id", _I)),
    "feature_names": _schema(("feature_no", _I), ("name", _S)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
