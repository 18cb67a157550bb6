"""Entry points that run the order reports on the stored ``orders`` table."""

from pyspark.sql import DataFrame, SparkSession
from clickloom.plans.scratch import persistent_folder
from clickloom.sources.tables import read_table
