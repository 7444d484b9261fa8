"""The result of a model job: predictions and evaluation metrics."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from orderlake.sources.table import save_result

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelResult:
    rows: DataFrame
    quality: dict[str, float | None]


def record_metrics(
    predictions: DataFrame, metrics_df: DataFrame, folder: str
) -> ModelResult:
    """Save and log the single-row ``metrics_df``, and return the metrics with the predictions."""
    metrics = save_result(metrics_df, folder, "quality").first().asDict()
    log.info("quality on held-out data: %s", metrics)
    return ModelResult(predictions, metrics)
