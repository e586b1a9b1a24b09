import sys
from zipimport import zipimporter

from pyspark.sql.functions import udf

from feedwharf.workers import ship_library


def test_library_is_shipped_to_workers_only_once(spark):
    @udf("int")
    def count_library_archives():
        archives = [
            zipimporter(path) for path in sys.path if path.endswith("feedwharf.zip")
        ]
        return sum(archive.is_package("feedwharf") for archive in archives)

    for _ in range(2):
        ship_library(spark)
    assert spark.range(1).select(count_library_archives()).first()[0] == 1
