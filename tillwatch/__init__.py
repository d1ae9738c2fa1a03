"""Card-payment fraud analytics on Apache Spark.

The package is layered, and each layer depends only on those listed before it: ``functions`` (column
expressions), ``operators`` (DataFrame transformations), ``sources`` (files and tables), ``models``,
``jobs`` and ``streaming`` (pipelines that persist their results), and ``plans`` (named queries over a
directory of input tables).
"""

__version__ = "0.1.0"
