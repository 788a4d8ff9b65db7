"""Learned suggestions must beat a trivial baseline on held-out bulletins."""

import datetime as dt
import os
from typedocs.plans import jobs


def test_salary_model_beats_the_average(spark, data_dir):
    out = jobs.salary_model_from_text(spark, os.path.join(data_dir, "sf0.01"))
    row = out.select("holdout_rmse_start", "baseline_rmse_start").first()
    assert row.holdout_rmse_start < row.baseline_rmse_start


def test_class_code_model_beats_the_most_common_code(spark, data_dir):
    out = jobs.class_code_from_title_model(spark, os.path.join(data_dir, "sf0.01"))
    row = out.select("holdout_accuracy", "baseline_accuracy").first()
    assert row.holdout_accuracy > row.baseline_accuracy
