"""retentio: early-warning learning analytics as Spark DataFrame operators.

The package turns course-run activity logs into leakage-safe features as of a
cutoff day, validates and pseudonymises them, evaluates risk scores, audits
fairness, privacy and drift, and segments learners by engagement trajectory.
Every operator takes and returns Spark DataFrames; nothing is gathered on the
driver except small model parameters and one-row summaries.

Layout:
    sources    table loaders, raw ingestion, string cleaning
    functions  reusable Column expressions and distributed ordered statistics
    operators  the building blocks (features, labels, evaluation, fairness, ...)
    plans      whole jobs of (spark, data_dir) that compose the operators
    streaming  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
