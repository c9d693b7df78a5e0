"""Membership analytics and mailing-list upkeep for CRM tables on Apache Spark.

``rollcall`` counts the members of a group who can be reached by email,
removes members who have a reason to leave while logging every removal, and
backfills missing Join activities from subscription history.  Operators in
:mod:`rollcall.operators` map DataFrames to DataFrames; :mod:`rollcall.plans`
runs them over a table location; :mod:`rollcall.sources` reads and publishes
tables; :mod:`rollcall.streaming` keeps results current from a history stream.
"""

__version__ = "0.1.0"
