"""ledgerlens: load, check and report on tabular data with Spark.

The library is a set of plain functions over Spark DataFrames:

* ``ledgerlens.functions``  column expressions (calendar periods, text keys,
  JSON payload tests) shared by the operators;
* ``ledgerlens.sources``    readers: Parquet tables, JSON-array files, folder
  listings, workbooks and a rate-limited HTTP fetch;
* ``ledgerlens.operators``  DataFrame-to-DataFrame operators: data-quality
  checks, load audits, order reports, feed validation and extraction,
  keyed merges and file-transfer logs;
* ``ledgerlens.sinks``      CSV / JSON Lines writers, keyed and snapshot
  tables and the three-way publish;
* ``ledgerlens.plans``      end-to-end jobs that read named tables from a data
  folder and run one report, audit or load;
* ``ledgerlens.streaming``  the same loads and audits kept up to date from a
  landing table read as a stream.
"""

__version__ = "0.1.0"
