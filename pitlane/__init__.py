"""pitlane: motorsport lap-timing analytics and finishing-order prediction on Spark.

Every public function takes and returns Spark DataFrames (or a SparkSession and a
table folder for the end-to-end jobs in :mod:`pitlane.plans`), so one plan covers
every race, series and season at once.
"""

__version__ = "0.1.0"
