"""Runnable jobs: each reads the stored tables of a folder and returns a DataFrame.

Every job takes ``(spark, folder)`` plus keyword parameters.  ``as_of`` is
the report date that rules such as "not dated in the future" compare against,
and ``now`` the load time stamped on outputs; both default to the current
date and time.
"""
