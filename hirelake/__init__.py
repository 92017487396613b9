"""Job-market analytics on Spark.

The library loads and repairs raw job-market tables (postings, companies,
skills, industries, benefits, salaries, employee counts), cleans them through
bronze, silver and gold layers that can be refreshed a week at a time, and
publishes marts on hiring volume, skill demand and pay.  Every step is a lazy
DataFrame transformation; data moves only between executors and storage.
"""

__version__ = "0.1.0"
