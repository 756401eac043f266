"""Batch jobs that persist their results.

Each job has two entry points. One takes a ``Store`` and updates it in place. The other takes
``(spark, source, output)``, treats ``source`` as read-only, writes to ``output`` and returns the stored result.
"""
