"""deskpulse: support-ticket analytics on Spark.

From a log of ticket status changes the library derives response, tier, work,
resolution and closing times, flags service-level breaches, attaches ticket,
client and agent details, cleans and pseudonymizes flat extracts, and builds
KPI tables for dashboards. Every job is a composition of DataFrame operations
so that Catalyst plans it and Spark runs it across the cluster.
"""

__version__ = "0.1.0"
