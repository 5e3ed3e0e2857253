"""roadgaze: turn labeled image collections into gray pixel vectors and train classifiers on Spark.

Subpackages: ``functions`` (column expressions and small vectorised helpers), ``sources``
(tables, image and text readers, text sinks), ``operators`` (ranking, split, models,
metrics), ``plans`` (end-to-end jobs) and ``streaming`` (incremental jobs).
"""
