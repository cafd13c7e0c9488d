"""Reproducible Bernoulli sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bernoulli_sample(df: DataFrame, fraction: float, seed: int = 42,
                     columns: list[str] | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The decision is a hash of the row's values and the seed, mapped to
    [0, 1): the same seed picks the same rows on the same input, however the
    input is partitioned or ordered (a position-based random stream would
    change with shuffle order). Identical rows are kept or dropped together.
    """
    cols = [F.col(c) for c in (columns or df.columns)]
    bucket = F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 53))
    return df.where(bucket < F.lit(int(fraction * (1 << 53))))
