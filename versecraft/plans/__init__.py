"""End-to-end jobs over a data folder.

Every public job function takes ``(spark, data_dir)`` (plus keyword parameters
with the standard settings as defaults), reads the tables it needs from
``data_dir``, and returns a DataFrame.  Jobs that write put their output below
:func:`versecraft.session.job_dir`.
"""
