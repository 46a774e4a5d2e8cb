"""Write a model's predictions together with its evaluation metrics."""

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from waxtally.scratch import new_scratch_path
from waxtally.sources.files import Folder

log = logging.getLogger(__name__)


def publish(
    name: str,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], dict],
    out_dir: str | None,
) -> DataFrame:
    """Write the predictions to a new folder, log what `measure` makes of them, and keep that as `quality.json`."""
    spark = predictions.sparkSession
    out_dir = out_dir or new_scratch_path(spark, name)
    predictions.write.parquet(f"{out_dir}/{name}")
    written = spark.read.schema(predictions.schema).parquet(f"{out_dir}/{name}")
    metrics = evaluate(written)
    log.info("%s: %s", name, metrics)
    Folder(spark, out_dir).write_text("quality.json", json.dumps(metrics))
    return written
