"""caresight: healthcare operations reporting on Apache Spark.

Composable DataFrame operators (cleaning, reshaping, effective-dated and
pattern joins, per-patient histories, monthly panels, clinical-note
extraction, repeatable incremental loads) and the reporting jobs built from
them.  Every job is a lazy Spark plan over the source tables; nothing is
collected to the driver.
"""

__version__ = "0.1.0"
