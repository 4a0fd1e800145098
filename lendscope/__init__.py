"""lendscope: credit-risk analytics on Spark.

From a monthly borrower panel the library bins features by Weight of Evidence,
selects them by Information Value, groups borrowers into cohorts, derives
time-decayed behavioural states, fits interpretable per-cohort default models
and a boosted-tree challenger, monitors drift, and produces credit scores,
risk trajectories and applicant reports.  Every step is a DataFrame (or MLlib)
operation, so the work is partitioned and shuffled by Spark.

Layout:
    sources/    readers, validation and writers for feeds, stages and models
    functions/  column expressions (scores, bands, formatting, state solutions)
    operators/  DataFrame -> DataFrame building blocks
    plans/      end-to-end jobs that read a folder of tables and run operators
    streaming/  Structured Streaming versions of the ingestion and scoring jobs
"""

__version__ = "0.1.0"
