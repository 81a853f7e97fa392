"""Regression models implemented as `pyspark.ml` estimators and transformers.

They share an input schema: `row_id` (unique long), `features` (array of doubles) and `label` (double).
Models add a `prediction` column; scalers replace `features`.
"""
