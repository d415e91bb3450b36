"""indicalake: a Spark-native lakehouse for literacy indicators.

Raw assessment rows and measurement events are validated against declared
contracts, merged into one canonical measurement table, gated by quality
checks and published as indicator marts.  Every stage is a composable
``DataFrame -> DataFrame`` operator; only sinks, gates and model fits run
actions.
"""

__version__ = "0.1.0"
