"""linkforge: probabilistic record linkage and entity clustering on Spark.

The library deduplicates a table of person records.  It standardises records
into nodes, generates blocked candidate pairs, compares them into comparison
vectors, scores them with a Fellegi-Sunter model (trained from random pairs,
labels or expectation-maximisation), clusters scored pairs by connected
components at several thresholds, measures cluster graphs and compares pairs
and clusters with known truth.  Every step takes and returns Spark DataFrames.
"""

__version__ = "0.1.0"
