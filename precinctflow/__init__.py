"""precinctflow: public-safety incident analytics on Spark.

Raw stop, shooting, use-of-force, precinct and complaint records are landed as
bronze tables, cleaned into silver tables, joined into gold tables and
summarised into report DataFrames.  Every step is a plain function from
DataFrames to a DataFrame, so Catalyst sees one lazy plan per job.
"""

__version__ = "0.1.0"
