"""merchscope: merchant performance analytics for an online marketplace, on Spark.

From the logs of sales, restock orders and storage-rate changes the library
derives each merchant's running inventory, time-weighted holding cost,
sliding-window and cumulative revenue and profit, and market share.  Every
metric is a DataFrame -> DataFrame function built from Spark's own operators,
so the same plan runs on a laptop and on a cluster, in batch and (for the
streaming jobs) with Structured Streaming.
"""

__version__ = "0.1.0"
