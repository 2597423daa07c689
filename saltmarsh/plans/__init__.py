"""End-to-end jobs built from the operators.

* ``daily``     the tuned and naive daily sales jobs, with their writes and run records
* ``datasets``  partitioned loads, restatements, range reprocessing, compaction
* ``reports``   saved operator reports (keys, small files, runtimes, quality, previews)
                and the run-log loader
* ``runlog``    recording each run in the append-only run log
* ``jobs``      one entry point per job over a lake root: ``fn(spark, root)``
"""
