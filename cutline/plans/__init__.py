"""Spark jobs. Each is a function with the signature ``(spark, input_dir, output_dir=None)`` that returns a DataFrame.

``input_dir`` contains the raw feeds. A job writes its outputs to ``output_dir`` and also reads tables and models
saved by upstream jobs from there; any that are missing are recomputed from the feeds.
"""
