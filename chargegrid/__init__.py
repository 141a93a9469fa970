"""chargegrid: PySpark analytics for an electric-vehicle charging network.

Sub-packages: ``sources`` (tables, ingest, export, stores), ``functions``
(column expressions), ``operators`` (DataFrame-to-DataFrame operators),
``plans`` (jobs of ``(spark, data_dir)``) and ``streaming`` (Structured
Streaming pipelines).
"""

__version__ = "0.1.0"
