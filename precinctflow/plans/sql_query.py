"""Analysts' SQL over layer tables and landed tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from precinctflow.plans.refresh import JOB
from precinctflow.sources.store import tables_of_newest

# Quoted text and comments, which are left as they are, or else a table of a layer.
TABLE = re.compile(
    r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|--[^\n]*|/\*.*?\*/"""
    r"""|(?<![\w.`])`?(?P<layer>silver|gold)`?\s*\.\s*`?(?P<table>\w+)`?""",
    re.IGNORECASE | re.DOTALL,
)

#: Shooting victims by neighborhood; a precinct without areas keeps its victims.
VICTIMS_BY_NEIGHBORHOOD = """
    SELECT s.precinct, p.neighborhoods, count(*) AS victims, count_if(s.statistical_murder_flag = 'true') AS murders
    FROM gold.shootings s LEFT JOIN gold.precincts p ON s.precinct = p.precinct
    GROUP BY s.precinct, p.neighborhoods
"""


def query_tables(spark: SparkSession, text: str, root: str, landed: dict[str, str]) -> DataFrame:
    """Run one SQL query over `silver.NAME`, `gold.NAME` and landed tables (name: path) by their bare names.

    All layer tables come from the last finished refresh under `root`, chosen
    before the query is read, so a refresh that finishes meanwhile changes
    nothing.  Names may be written in any case.  The text runs as a subquery in
    a session of its own: anything but a query fails to parse, and so does
    nothing; an unknown table is an error.
    """
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            own.conf.set(key, value)
    paths = {f"{layer}_{table}".lower(): path for (layer, table), path in tables_of_newest(spark, root, JOB).items()}

    def view(found: re.Match) -> str:
        if not found["layer"]:
            return found[0]
        name = f"{found['layer']}_{found['table']}".lower()
        if name in paths:
            own.read.parquet(paths[name]).createOrReplaceTempView(f"layer_{name}")
            return f"layer_{name}"
        return found[0]

    for name, path in landed.items():
        own.read.parquet(path).createOrReplaceTempView(name)
    rewritten = TABLE.sub(view, text).strip().rstrip(";")
    return own.sql(f"SELECT * FROM (\n{rewritten}\n)")
