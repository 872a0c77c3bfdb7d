"""Join helpers with explicit, checked size bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.session import checkpoint_root

#: Most duplicated ids broadcast to a scan (8 bytes each).
DUPLICATE_IDS_BROADCAST = 5_000_000


def checkpointed_count(df: DataFrame) -> tuple[DataFrame, int]:
    """``df`` checkpointed to the session's checkpoint folder, and its row count.

    Checkpointing first means counting does not compute ``df`` a second time
    when it is used afterwards.
    """
    checkpoint_root(df.sparkSession)
    df = df.checkpoint(eager=True)
    return df, df.count()


def bounded_broadcast(small: DataFrame, max_rows: int) -> DataFrame:
    """``small`` marked for broadcast when it proves to hold at most ``max_rows``.

    Above the bound the frame is returned unmarked and Spark joins it by
    shuffling.
    """
    small, rows = checkpointed_count(small)
    return F.broadcast(small) if rows <= max_rows else small


def once_per_id(df: DataFrame, id_col: str,
                max_duplicates: int = DUPLICATE_IDS_BROADCAST) -> DataFrame:
    """One row per ``id_col`` value, for tables whose repeated ids are copies.

    Ids that occur more than once are found from the id column alone (a
    narrow shuffle).  Rows with a unique id pass through untouched; only the
    rows of repeated ids are shuffled to drop their copies.  With more than
    ``max_duplicates`` repeated ids the whole table is de-duplicated instead.
    """
    repeated, rows = checkpointed_count(
        df.select(id_col).groupBy(id_col).count().where(F.col("count") > 1).select(id_col))
    if rows == 0:
        return df
    if rows > max_duplicates:
        return df.dropDuplicates([id_col])
    marked = F.broadcast(repeated)
    single = df.join(marked, id_col, "left_anti")
    copies = df.join(marked, id_col, "left_semi").dropDuplicates([id_col])
    return single.unionByName(copies)
