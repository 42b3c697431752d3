"""The batch jobs and reports.

Each is a function of a session and the folder of input tables, and returns its result as a
DataFrame. Jobs that store something take a ``warehouse`` folder; without one they run as a trial
on scratch storage. Daily jobs take the ``days`` to run, by default all that have landed.
"""
