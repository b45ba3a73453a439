"""skuflow: retail catalog preparation and auditing on Apache Spark.

Point-of-sale styles and SKUs become storefront import files; stock on hand
that is not yet listed online becomes an audit worksheet. Every job is a
composition of DataFrame operators (see the ``operators`` and ``plans``
packages) over snapshot tables read with ``skuflow.sources``.
"""

__version__ = "0.1.0"
