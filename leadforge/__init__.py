"""leadforge: bulk entity enrichment and web-text extraction on Spark.

Entities (locations, hotel leads, companies, web sites) and everything
learned about them (fetched pages, sitemaps, lookup-service replies,
language-model replies) are tables.  Per-row service calls become joins
against reply tables, per-row loops become column expressions, and
"ask again until it parses" becomes an anti-join that yields the next
round of requests.
"""

__version__ = "0.1.0"
