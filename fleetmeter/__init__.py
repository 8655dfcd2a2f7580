"""fleetmeter: efficiency and cost analytics for GPU inference fleets on Apache Spark.

Every job is a DataFrame transformation keyed by deployment, GPU series or sweep run, so
Catalyst plans it and the work spreads across a cluster by key.
"""

__version__ = "0.1.0"
