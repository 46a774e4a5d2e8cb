"""Alerts on new leaders and growing genres: the hourly run, its messages, and historical replays.

Two windows are compared. The recent window covers the whole period up to `as_of`. The historic window has the same
start but ends one interval earlier. Growth is therefore what the last interval added to the rest of the period.
"""
