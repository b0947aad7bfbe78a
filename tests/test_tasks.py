"""Test that Python workers can import the library and receive complete blocks of rows."""

import sys
from zipimport import zipimporter

from pyspark.sql.functions import col, xxhash64

from tagcue.tasks import map_blocks, map_partitions
from tests.support import rows_of


def test_workers_can_import_library_from_shipped_archive(spark):
    def check_importable(_):
        importers = [zipimporter(path) for path in sys.path if "tagcue-code" in path]
        yield {"found": [any(importer.find_spec("tagcue") for importer in importers)]}

    assert rows_of(
        map_partitions(
            spark.range(1, numPartitions=1), check_importable, "found boolean"
        )
    ) == [(True,)]


def test_block_spanning_multiple_batches_is_complete_and_sorted(spark):
    def summarise_block(block):
        yield block[0][0], len(block), block == sorted(block)

    df = spark.range(45_000).select(
        (col("id") % 3).alias("key"), xxhash64("id").alias("value")
    )
    summaries = map_blocks(
        df, ["key"], summarise_block, "key bigint, size bigint, ordered boolean"
    )
    assert rows_of(summaries) == [(key, 15_000, True) for key in range(3)]
