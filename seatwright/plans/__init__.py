"""Entry points: each report and batch job as a function of a session and a data folder.

``data_dir`` is a folder of Parquet tables or a store written by an earlier job. Reports return a
DataFrame. Jobs write to the store in ``store_dir`` and return what they wrote; without a
``store_dir`` they write to a new scratch store, which makes the run a rehearsal.

Beside each module, ``<module>_sql`` states the same results in plain SQL for the tests.
"""
