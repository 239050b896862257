"""Joins against key tables whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proficio.session import pin

# Key tables up to this many rows are broadcast; larger ones are shuffled and
# left to adaptive execution, which splits skewed partitions of the big side.
BROADCAST_ROW_LIMIT = 2_000_000


def join_keys(df: DataFrame, keys: DataFrame, on, how: str = "left_semi",
              n_keys: int | None = None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``df`` with a key table, broadcasting it only when its row count is within ``limit``.

    ``n_keys`` is the known row count of ``keys``; when absent it is counted
    on a materialised copy.  A broadcast join leaves the big side in place, so a
    hot key on that side causes no skew.
    """
    if n_keys is None:
        keys = pin(keys)
        n_keys = keys.count()
    side = F.broadcast(keys) if n_keys <= limit else keys
    joined = df.join(side, on, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined.select(*df.columns)
    if isinstance(on, list) and all(isinstance(c, str) for c in on):
        return joined.select(*df.columns, *[c for c in keys.columns if c not in on])
    return joined
