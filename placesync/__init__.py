"""placesync: keep a gazetteer of places in step with a publisher's snapshots
and daily change files, as Spark DataFrame jobs."""

__version__ = "0.1.0"
