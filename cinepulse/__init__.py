"""cinepulse: clickstream analytics for a movie-streaming service on Spark.

Two event families flow through the library.  Activity events (browsing,
playback and marketing tags) feed hourly count reports; interaction events
(clicks, likes, ratings and review flags) feed one preference score per
(user, movie).  Both arrive on message topics as JSON, are landed as CSV
batches and read back for reporting.  Every operator is a plain
DataFrame -> DataFrame or Column function made of Spark built-ins, so
Catalyst plans, prunes and codegens the whole job.
"""

__all__ = ["schemas"]
