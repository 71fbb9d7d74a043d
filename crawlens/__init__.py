"""crawlens: web-crawl analytics on Spark.

Reads WARC archives (or tables of records, pages and tagged tokens), extracts
article text, tags named entities, counts how often each site mentions each
entity, and fits a site-by-entity factor model.  Every step is a plain function
over DataFrames, so steps compose into batch jobs or run alone.
"""

__all__ = ["session"]
