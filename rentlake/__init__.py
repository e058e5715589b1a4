"""rentlake: a layered data lake for a car-rental business, built on Spark.

Raw extracts (relational tables, contract documents and a contract message
topic) are masked in bronze, typed, filtered and accumulated as history in
silver, and summarised into gold reports that analysts query with SQL.

Sub-packages:

* ``functions`` - column expressions (dates, money, text, messages).
* ``sources``   - readers for raw tables, documents, messages and JDBC.
* ``sinks``     - partition-aware writers for the lake layers.
* ``operators`` - DataFrame -> DataFrame transformations (masking, cleaning,
  history, latest versions, validity periods, reports, quality checks).
* ``plans``     - jobs that read the raw tables and compose operators into
  one result, plus the daily bronze/silver/gold runs and the catalog.
* ``streaming`` - Structured Streaming jobs over the contract topic.
"""

__version__ = "0.1.0"
