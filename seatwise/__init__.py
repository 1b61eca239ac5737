"""seatwise: rank internship openings by applicants per seat, at cluster scale.

The library turns captured portal pages, crawler row logs and published result
files into typed, deduplicated, scored, ranked and audited listing tables.  Every
job is a Spark DataFrame plan; fetching pages is left to an external crawler.

Layout:
    sources    readers and writers (parquet tables, result CSV files)
    functions  column expressions for text, URL and HTML work
    operators  DataFrame -> DataFrame building blocks
    plans      end-to-end jobs of (spark, data_dir) returning a DataFrame
    streaming  Structured Streaming jobs over captures and row logs
"""

__version__ = "0.1.0"
