"""pledgescope: crowdfunding-campaign analytics on Apache Spark.

The package is a library of DataFrame-in, DataFrame-out operators plus
table-reading jobs built on them:

* ``sources``    readers for the campaign snapshot, catalog and scorer replies
* ``functions``  reusable Column expressions (periods, metrics, parsing, labels)
* ``operators``  Explore, Insights, catalog, draft, similarity and report logic
* ``ml``         text vectors, the success model and its attributions
* ``plans``      end-to-end jobs that read tables, run operators, write results
* ``streaming``  Structured Streaming jobs for arriving scrapes, drafts, replies
"""

__version__ = "0.1.0"
