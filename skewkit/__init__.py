"""skewkit: keyed batch jobs on skewed data, and analysis of how such jobs run.

Subpackages:

* ``sources``   typed table readers, text-line readers and writers, event logs
* ``functions`` column expressions: strict parsing, run labels, times, units
* ``operators`` DataFrame operators: keyed aggregates, skew-aware sorts, skew
                profiles, sketches, run-metric tables and series
* ``plans``     complete jobs, each taking (spark, folder of tables)
* ``streaming`` incremental versions of the metric jobs
"""

__version__ = "0.1.0"
