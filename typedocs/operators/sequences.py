"""Orders in which selection methods usually follow each other, by PrefixSpan."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typedocs.functions.bulletin import selection_text
from typedocs.session import checkpoint_root


def frequent_sequences(lists: DataFrame, column: str = "selection", per_hundred: int = 1) -> DataFrame:
    """``sequence`` (written ``[a, b]``), ``bulletins`` and ``share`` of each sequence of two or more steps that enough lists contain.

    A list contains a sequence whose steps it has in this order, with or
    without others between. ``per_hundred`` is the least share, in percent of
    all non-null lists. Without lists there are no sequences.
    """
    checkpoint_root(lists.sparkSession)
    known = lists.where(F.col(column).isNotNull()).select(F.transform(column, lambda step: F.array(step)).alias("sequence")).checkpoint()
    total, longest = known.agg(F.count("*"), F.max(F.size("sequence"))).first()
    if not total:
        return lists.sparkSession.createDataFrame([], "sequence string, bulletins bigint, share double")
    # Rounding must not lose a sequence at the limit: search a little below it, then compare whole numbers.
    miner = PrefixSpan(minSupport=(per_hundred - 1e-6) / 100, maxPatternLength=longest)
    found = miner.findFrequentSequentialPatterns(known).where((F.size("sequence") > 1) & (F.col("freq") * 100 >= total * per_hundred))
    return found.select(selection_text(F.flatten("sequence")).alias("sequence"), F.col("freq").alias("bulletins"), (F.col("freq") / total).alias("share"))
