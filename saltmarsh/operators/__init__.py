"""DataFrame operators: each takes DataFrames and returns a lazy DataFrame.

* ``joins``        left enrichment joins (plain, broadcast after a size
                   bound, salted, adaptive), salts and hot keys
* ``sales``        amount buckets and daily sales under each join strategy
* ``profile``      row counts, partitions, key frequencies, top-k, shares
* ``sketches``     frequent keys from a summary of bounded size
* ``quantiles``    exact interpolated percentiles for any group size
* ``layout``       data files, per-partition sizes, small files, compaction plans
* ``quality``      NULL and repeat counts, duplicate keys, parity, restatement diffs
* ``lineage``      dataset edges, transitive reach, sources and sinks
* ``runs``         run-log analytics: runtimes, variants, costs, failures
* ``reliability``  recovery time, freshness and service-target breaches
"""
