"""reelrank: a Spark-native movie recommendation analytics library.

It cleans raw user-movie ratings, profiles them, fits and tunes ALS factor
models, scores and re-ranks top-k lists, evaluates them, serves cold-start
lists and summarises the recommendation API's request log in batch or as a
stream. Every operator is a DataFrame-to-DataFrame function built on Spark
SQL, MLlib or Structured Streaming; the jobs under ``reelrank.plans`` compose
them over a folder of input tables.
"""

__version__ = "0.1.0"
