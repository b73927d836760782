"""logsmith: batch and streaming analytics for web access logs, text corpora and
mobile base-station records, written as Spark DataFrame jobs.

Modules:
  sources    readers for line tables and typed record layouts, plus text sinks
  functions  column expressions (log fields, IPv4 codecs, tokens, time keys)
  operators  reusable DataFrame operators (grouping, top-k, range lookup, sketches)
  plans      the jobs themselves, one function per report
  streaming  the same reports kept up to date from arriving files
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
