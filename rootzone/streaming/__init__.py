"""Streaming jobs that update tables incrementally as records arrive.

Data can arrive weeks late from loggers and months late from suppliers, so no job uses a watermark:
late data is never dropped, and results do not depend on arrival order or batching.

Every job takes ``(spark, data_dir, output_dir, pace)``. By default it processes all available data,
stops, and returns its table. Rerunning with the same ``output_dir`` resumes where it left off.
"""
