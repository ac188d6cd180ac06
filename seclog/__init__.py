"""seclog: security-log analytics on Apache Spark.

Reads web, login, IDS and labelled-alert logs as tables or streams, detects web
attacks by signature and brute-force logins by repetition, normalises every
feed into one attack-record schema, keeps hourly/daily/trailing-horizon
statistics, forecasts the next period from the last growth rate, and publishes
results to files, catalog tables and JDBC databases.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so the same code serves batch jobs and Structured
Streaming micro-batches and stays inside whole-stage code generation.
"""

__version__ = "0.1.0"
