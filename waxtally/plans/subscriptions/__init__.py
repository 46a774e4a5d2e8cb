"""Report and alert subscriptions, and the sign-up form's change events that update them.

Email addresses and genre names are matched exactly, without trimming or lowercasing.
"""
