"""Bounded samples of labelled rows for fitting classifiers on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def sample_by_class(rows: DataFrame, label: str, key: str, per_class: int) -> tuple[DataFrame, dict]:
    """About `per_class` rows of each class, chosen by a hash of `key`, and all classes' row counts.

    Rows without a label are left out.  The choice does not depend on how the
    rows are stored, so reruns fit the same model.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(11)), F.lit(_STEPS))
    keep = F.lit(False)
    for value, n in counts.items():
        keep = keep | ((F.col(label) == value) & (draw < int(_STEPS * min(1.0, per_class / n))))
    return rows.where(keep), counts
