"""Multi-touch marketing attribution on Apache Spark.

``operators``, ``analytics`` and ``learning`` provide DataFrame transformations. ``sources`` handles
storage I/O, ``service`` calls an external scoring service, ``plans`` and ``streaming`` combine
these into restartable jobs, and ``queries`` runs any of them on a directory of Parquet tables.
"""

__version__ = "0.2.0"
