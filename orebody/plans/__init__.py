"""Queries and jobs per data set; each query is a function (spark, data_dir) -> DataFrame."""
