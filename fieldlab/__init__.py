"""fieldlab: Spark DataFrame jobs for sensor telemetry, frame transfers, census
classification and inertial activity recognition.

Every public function takes and returns Spark DataFrames (or a SparkSession and a
folder of Parquet tables) so that Catalyst plans the work and the cluster runs it.
"""

__version__ = "0.1.0"
