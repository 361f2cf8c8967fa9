"""mobilake: a Spark-native medallion pipeline for taxi trips, hourly weather and a zone lookup.

Landed files become a raw Bronze layer, a cleaned Silver layer with row verdicts and a Gold star
schema (trip fact, calendar, zone and weather dimensions). A declarative data-quality framework
audits every layer, keeps a run history and gates the next layer. Everything is expressed as
DataFrame functions so Catalyst plans the work and the same code runs on a laptop or a cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
