"""engagekit: Spark jobs that turn raw social-platform exports into reporting tables.

The library reads three raw exports (posts, engagement events, creator
profiles), cleans and deduplicates them, scores every engagement event,
joins everything into one activity table and derives reports from it:
summaries by category, creator and region, rankings, time series, data
quality audits, publishing runs, incremental merges and streaming jobs.

Every function is a plain DataFrame-to-DataFrame (or Column-to-Column)
transformation; callers own the SparkSession and all paths.
"""

__version__ = "0.1.0"
