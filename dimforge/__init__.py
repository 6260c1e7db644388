"""dimforge: build and query a star-schema sales warehouse with Spark.

Raw extracts are landed as timestamped snapshots, typed into staging tables,
and replayed load by load into dimensions and a fact table with stable
surrogate keys, type-1 upserts and soft deletes.  Gold reports are computed
on top of the published warehouse.  Every step is a DataFrame plan; only
small metadata (load stamps, per-table counts) ever reaches the driver.
"""

__version__ = "0.1.0"
