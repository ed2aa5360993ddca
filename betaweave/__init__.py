"""betaweave: DNA-methylation study and sequence-analysis jobs on Apache Spark.

The package is a set of DataFrame-to-DataFrame operators (``operators``), table readers
and writers (``sources``), column expressions and small numeric kernels (``functions``),
whole jobs that chain operators over a folder of tables (``plans``) and restartable
streaming ingests (``streaming``).
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
