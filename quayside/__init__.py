"""quayside: container-shipping analytics on Spark.

Raw vessel position reports become resolved vessel identities, port calls
and voyage legs; a versioned star schema and a route graph are built from
the same tables; and reports answer questions about schedule reliability,
port dwell, chokepoint exposure and rerouting under closures.
"""

__version__ = "0.1.0"
