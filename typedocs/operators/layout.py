"""Months in which incoming documents changed their layout, seen by how often each field is found.

A span of months is split where two separate shares of documents with the field
explain its counts best, if they explain them much better than one; both parts
are then treated alike.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typedocs.functions.bulletin import FIELD_ORDER
from typedocs.functions.text import is_hidden_name
from typedocs.operators.extract import landing_fields

#: All fields but those that every document has.
FIELDS = FIELD_ORDER[FIELD_ORDER.index("classcode") : FIELD_ORDER.index("application_location")]
#: Log-likelihood that a split must gain.
LEAST_GAIN = 10.0
SPLITS = "field string, month date, share_before double, share_after double, gain double"


def likelihood(found: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Greatest log-likelihood of finding the field in ``found`` of ``of`` documents, with one share for all."""
    def term(part: np.ndarray) -> np.ndarray:
        return np.where(part > 0, part * np.log(np.maximum(part, 1) / np.maximum(of, 1)), 0.0)

    return term(found) + term(of - found)


def splits(found: np.ndarray, of: np.ndarray, least: float = LEAST_GAIN) -> list[tuple[int, float, float, float]]:
    """(place, share before, share after, gain) of each split of a series of monthly counts."""
    total_found, total = (np.concatenate([[0], np.cumsum(x)]) for x in (found, of))
    result, spans = [], [(0, len(found))]
    for start, end in spans:  # grows with each split
        if end - start < 2:
            continue
        at = np.arange(start + 1, end)
        before, after = (total_found[at] - total_found[start], total[at] - total[start]), (total_found[end] - total_found[at], total[end] - total[at])
        gain = likelihood(*before) + likelihood(*after) - likelihood(total_found[end] - total_found[start], total[end] - total[start])
        best = int(np.argmax(gain))
        if gain[best] >= least:
            result.append((int(at[best]), before[0][best] / before[1][best], after[0][best] / after[1][best], float(gain[best])))
            spans += [(start, int(at[best])), (int(at[best]), end)]
    return result


def layout_changes(files: DataFrame, least: float = LEAST_GAIN) -> DataFrame:
    """Per field and split: the first ``month`` after it, the shares of documents with the field on both sides, and the gain.

    Every non-empty landing of a landing log counts in the month (UTC) in which it landed.
    """
    fields = landing_fields(files.where((F.col("size_bytes") > 0) & ~is_hidden_name("path")), FIELDS)
    month = F.trunc(F.date_from_unix_date(F.floor(F.unix_micros("landed_at") / 86_400_000_000).cast("int")), "month")
    monthly = fields.groupBy(month.alias("month")).agg(F.count("*").alias("files"), *[F.count(c).alias(c) for c in FIELDS])
    counts = monthly.unpivot(["month", "files"], FIELDS, "field", "found")

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("month")
        found = splits(rows["found"].to_numpy(), rows["files"].to_numpy(), least)
        return pd.DataFrame([(rows["field"].iloc[0], rows["month"].iloc[at], *rest) for at, *rest in found], columns=["field", "month", "share_before", "share_after", "gain"])

    return counts.groupBy("field").applyInPandas(split, SPLITS)  # one row per calendar month in a group
