"""staylens: hospital discharge (PMSI) analytics on Spark.

Stays, their procedures, diagnoses and unit passages are read as DataFrames.
The library produces activity and case-mix reports, classifies stays into
authorised-activity classes from yearly code lists, estimates revenue from
tariff tables and selects cohorts from declarative criteria.  Every operator
is a plain ``DataFrame -> DataFrame`` function, so Catalyst plans the work and
the same code runs on one laptop core or on a large cluster.
"""

__version__ = "0.1.0"
