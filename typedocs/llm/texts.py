"""Helpers shared by the corpus operators: words of whole texts, per-document work in Arrow batches, written tables.

Words are runs of anything but ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return). ``bytes.split()`` cuts UTF-8 text
exactly there, so texts travel to the Python workers as bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from typedocs.session import scratch_folder

WHITE_SPACE = b" \t\n\x0b\x0c\r"


def map_texts(
    docs: DataFrame,
    work: Callable[[Iterator[list[list]]], Iterator[list[list]]],
    schema: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    others: tuple[str, ...] = (),
) -> DataFrame:
    """Apply ``work`` to (ids, UTF-8 texts, any ``others``) of one Arrow batch after another; a null text counts as empty.

    Only the named columns are read, whatever else ``docs`` holds. ``work``
    yields the output columns, in the order of ``schema``, for each batch it takes.
    """
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = ([c.to_pylist() for c in b.columns] for b in batches if b.num_rows)
        for columns in work(source):
            arrays = [pa.array(values, type=field.type) for values, field in zip(columns, fields, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=fields.names)

    text = F.coalesce(docs[text_col].cast("binary"), F.lit(b""))
    return docs.select(docs[id_col].alias("id"), text.alias("text"), *[docs[c].alias(f"other{k}") for k, c in enumerate(others)]).mapInArrow(run, schema)


def written(frame: DataFrame, purpose: str, file_rows: int = 0) -> DataFrame:
    """Write ``frame`` as Parquet in the shared checkpoint folder and read it back.

    What follows then starts from files that every executor can read, so a lost
    executor costs no earlier step. With ``file_rows``, no file has more rows.
    """
    spark: SparkSession = frame.sparkSession
    path = scratch_folder(spark, purpose)
    frame.write.option("maxRecordsPerFile", file_rows).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
