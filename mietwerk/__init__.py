"""Spark-native ingest of captured rental-listing responses.

The package turns captured portal responses (flat JSON, sectioned JSON and
HTML pages) into one clean table of rental offers.  Fetching stays outside:
jobs emit tables of URLs still to fetch and consume tables of response bodies.

Layout:
  functions/  Column expressions (literal parsing, code lists, tokens)
  sources/    readers for capture tables, the stored table and JSON bodies
  operators/  DataFrame operators (frontier, sections, projections, HTML)
  sinks/      writers (stored table, feeds, snapshots, text lines)
  plans/      end-to-end batch jobs and table-level reports
  streaming/  Structured Streaming jobs
"""

__all__ = ["schemas"]
