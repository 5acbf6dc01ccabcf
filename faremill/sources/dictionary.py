"""The lookup table that maps raw taxi IDs in exports to integer codes in the trip store.

It is stored as the JSON document ``{"taxi_id": {"<code>": "<raw ID>"}}``. Each document is read by a single task,
so a large dictionary is sharded into a folder of such documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faremill.operators.ranking import with_position
from faremill.schema import TAXI

RAW_ID = "raw_id"
ENTRIES_PER_DOCUMENT = 100_000


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Return ``taxi_id`` and ``raw_id`` for every entry in a JSON document or a folder of documents."""
    documents = spark.read.json(
        path, f"{TAXI} map<string, string>", multiLine=True, mode="FAILFAST"
    )
    entries = documents.select(F.explode(TAXI).alias("code", RAW_ID))
    return entries.select(F.col("code").cast("long").alias(TAXI), RAW_ID)


def write_dictionary(codes: DataFrame, path: str) -> None:
    """Write the entries to a new folder, hash-partitioned into one JSON document of bounded size per file."""
    num_documents = codes.count() // ENTRIES_PER_DOCUMENT + 1
    entries = F.sort_array(F.collect_list(F.struct(TAXI, RAW_ID)))
    (
        codes.groupBy(F.pmod(F.xxhash64(TAXI), F.lit(num_documents)).alias("document"))
        .agg(F.map_from_entries(entries).alias(TAXI))
        .drop("document")
        .write.option("maxRecordsPerFile", 1)
        .json(path)
    )


def assign_codes(new_ids: DataFrame, codes: DataFrame) -> DataFrame:
    """Assign a sequential ``taxi_id`` to each distinct new ``raw_id``, starting after the highest existing code."""
    next_code = codes.agg(F.greatest(F.max(TAXI) + 1, F.lit(0))).first()[0]
    numbered = with_position(new_ids, [RAW_ID]).withColumn(
        TAXI, F.col("position") + next_code
    )
    return numbered.select(
        RAW_ID, TAXI, *(name for name in new_ids.columns if name != RAW_ID)
    )
