"""Record each model's evaluation metrics on held-out data."""

import logging
from collections.abc import Mapping
from datetime import UTC, datetime

from cartilha.sources.lake import Lake
from cartilha.sources.scratch import create_local_df

log = logging.getLogger(__name__)

MODEL_METRICS = "model_metrics"


def report_metrics(
    lake: Lake, model_name: str, held_out_year: int, metrics: Mapping[str, float | None]
) -> None:
    """Log the metrics and append them to ``ops.model_metrics``."""
    log.info("%s on %d: %s", model_name, held_out_year, dict(metrics))
    rows = [
        (model_name, datetime.now(UTC), held_out_year, name, value)
        for name, value in metrics.items()
    ]
    schema = "model string, evaluated_at timestamp, held_out_year int, metric string, value double"
    lake.ops[MODEL_METRICS].append(
        create_local_df(lake.spark, rows, schema).coalesce(1)
    )
