"""Schemas of the bulletin inputs and of the output record.

Schemas are fixed in code and never inferred; every field is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, DT = T.StringType(), T.DoubleType(), T.DateType()

# Fields of a JSON bulletin record, in file order. experience_length is last:
# exp_type is a kind of experience, not a length, so it is not used for it.
JSON_FIELDS = [
    ("file_name", S), ("position", S), ("classcode", S), ("salary_start", D),
    ("salary_end", D), ("start_date", DT), ("end_date", DT), ("req", S), ("notes", S),
    ("duties", S), ("selection", S), ("exp_type", S), ("education_length", S),
    ("school_type", S), ("application_location", S), ("experience_length", S),
]
JSON_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in JSON_FIELDS])

# The bulletin record both inputs are conformed to, in output order.
RECORD_FIELDS = [
    ("file_name", S), ("start_date", DT), ("end_date", DT), ("salary_start", D),
    ("salary_end", D), ("classcode", S), ("req", S), ("notes", S), ("duties", S),
    ("selection", S), ("experience_length", S), ("education_length", S),
    ("application_location", S),
]
RECORD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RECORD_FIELDS])
RECORD_COLUMNS = [n for n, _ in RECORD_FIELDS]

# A landing log: one row per file that appeared in a watched folder.
LANDING_COLUMNS = ["path", "landed_at", "modified_at", "size_bytes", "content"]
