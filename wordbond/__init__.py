"""wordbond: decade-by-decade collocation extraction on Apache Spark.

Finds word pairs that occur together more often than chance in dated corpora
(2-gram count records or raw text), scores them with normalized pointwise mutual
information per decade, and selects those passing an absolute or a
decade-relative threshold. Every stage is a DataFrame operator.
"""

__version__ = "0.1.0"
