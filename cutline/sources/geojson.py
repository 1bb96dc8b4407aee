"""Read GeoJSON feature collections as one row per feature."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode, regexp_extract

from cutline.operators.ordering import with_row_number
from cutline.sources.feeds import LINE_NUMBER

FILE_PATTERN = "*.geojson"


def read_feature_collections(spark: SparkSession, root: str) -> DataFrame:
    """Read the features of all GeoJSON files under ``root``, one file per region, in the commune shapes schema.

    The last number in a file name is the region code. Features are numbered by region and position in the file.
    """
    collections = spark.read.json(
        root,
        schema="features array<string>",
        multiLine=True,
        mode="FAILFAST",
        recursiveFileLookup=True,
        pathGlobFilter=FILE_PATTERN,
    )
    if not collections.inputFiles():
        raise FileNotFoundError(
            f"The commune outlines are missing: {root} holds no {FILE_PATTERN} file."
        )
    features = collections.select(
        regexp_extract("_metadata.file_name", r"([0-9]+)[^0-9]*\z", 1)
        .try_cast("int")
        .alias("codregion"),
        "_metadata.file_path",
        posexplode("features").alias("place", "feature"),
    )
    numbered = with_row_number(
        features, [], ["codregion", "file_path", "place"], LINE_NUMBER
    )
    return numbered.select(LINE_NUMBER, "codregion", "feature")
