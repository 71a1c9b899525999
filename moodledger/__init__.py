"""moodledger: trading behaviour under a daily fear/greed index, as PySpark jobs.

Subpackages: ``functions`` (column functions and quantiles), ``sources``
(readers, parsers, writers), ``operators`` (DataFrame-to-DataFrame steps and
MLlib models), ``plans`` (one function per query, end-to-end jobs, reference
SQL) and ``streaming`` (Structured Streaming jobs).
"""

__version__ = "0.1.0"
