"""vidstack: talk-video analytics on Spark.

Loads periodic snapshots of video statistics into a star schema, cleans and
profiles metadata exports, labels popularity with k-means and transcript
sentiment with naive Bayes, and answers ranking and trend questions.  Every
step is a DataFrame transformation so Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
