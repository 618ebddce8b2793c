"""strata: batch and streaming analytics jobs written on Spark DataFrames.

The library covers six families of data work:

* web access-log traffic reports (page views, distinct visitors, hourly,
  user-agent and referer-domain views) and their ingest into a typed table;
* word counts over plain-text corpora;
* item-based recommendation from item co-occurrence;
* PageRank-style power iteration over a follow graph;
* dense and sparse integer matrix products;
* monthly profit from purchase, sales and expense ledgers.

Column expressions live in :mod:`strata.functions`, DataFrame-to-DataFrame
operators in :mod:`strata.operators`, readers and writers in
:mod:`strata.sources`, end-to-end jobs that read tables and write results in
:mod:`strata.plans`, and incremental versions in :mod:`strata.streaming`.
"""

__version__ = "0.1.0"
