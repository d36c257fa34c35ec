"""Fresh output folders for jobs, inside the cluster's shared checkpoint folder, and tables that may not exist yet."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from skyloom.session import checkpoint_dir


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder path for one run of job ``name``; nothing is ever written there twice."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/skyloom-runs/{name}-{uuid.uuid4().hex[:12]}"


def read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None while nothing has been written there; other errors are raised."""
    try:
        return (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
