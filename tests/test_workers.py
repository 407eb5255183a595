import sys
import zipfile

from foldwise.workers import ship_package


def test_package_is_shipped_to_workers_only_once(spark):
    def count_package_archives(_):
        archives = {path for path in sys.path if zipfile.is_zipfile(path)}
        return sum(
            "foldwise/workers.py" in zipfile.ZipFile(path).namelist()
            for path in archives
        )

    ship_package(spark)
    ship_package(spark)
    assert spark.sparkContext.parallelize([0], 1).map(
        count_package_archives
    ).collect() == [1]
