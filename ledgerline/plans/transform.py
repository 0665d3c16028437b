"""Apply a spec's ordered steps to a DataFrame.

Each step replaces every listed feature that exists (exact, case-sensitive
name) by the step's function of it; absent features are skipped and recorded.
Later steps see the values and types earlier steps produced.  Steps are only
projections: no shuffle is added.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.mapping import map_present_columns
from ledgerline.plans.spec import JobSpec
from ledgerline.plans.udfs import bind_step

log = logging.getLogger(__name__)


@dataclass
class SpecTransform:
    frame: DataFrame
    skipped: list[tuple[int, str]] = field(default_factory=list)


def transform_by_spec(spark: SparkSession, df: DataFrame, spec: JobSpec, *,
                      arrow_steps: frozenset[int] = frozenset()) -> SpecTransform:
    """Fold the spec's steps over ``df``; returns the frame and skipped (step, feature) pairs.

    ``arrow_steps`` lists 1-based step numbers to evaluate with Arrow batches.
    """
    skipped: list[tuple[int, str]] = []
    for number, step in enumerate(spec.steps, start=1):
        fn = bind_step(spark, step, use_arrow=number in arrow_steps)
        mapped = map_present_columns(df, fn, step.features)
        for name in mapped.skipped:
            log.info("step %d (%s): column %s not found; skipped", number, step.udf_name, name)
            skipped.append((number, name))
        df = mapped.frame
    return SpecTransform(df, skipped)
