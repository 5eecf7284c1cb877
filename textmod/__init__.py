"""textmod: content-moderation data jobs on Apache Spark.

The package is a set of plain functions over DataFrames:

* ``textmod.functions``  Column expressions (tokens, word counts, label encodings, JSON).
* ``textmod.sources``    Loaders for labelled comments and annotated posts, CSV/JSON readers, sinks.
* ``textmod.operators``  DataFrame-to-DataFrame jobs: curation, annotation analysis, decisions,
  experiments, drift, sketches and abuse detection.
* ``textmod.ml``         MLlib text classifiers, evaluation and linear SHAP explanations.
* ``textmod.streaming``  Structured Streaming versions of the moderation service jobs.
* ``textmod.plans``      Ready-made jobs that read a folder of Parquet tables and run one report.
"""

__version__ = "0.1.0"
