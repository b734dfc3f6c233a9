"""Batch inference jobs that write their results to a table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from trainyard.operators import inference
from trainyard.operators.images import OnError
from trainyard.session import overridden
from trainyard.sources.image_folder import has_image_name
from trainyard.sources.listing import list_files
from trainyard.sources.networks import Network
from trainyard.sources.tables import read_table
from trainyard.storage import Location, PathLike
from trainyard.tasks import repartition_by_file_size

logger = logging.getLogger(__name__)

# Images are scored a few at a time, so larger Arrow batches would only waste Python worker memory.
_IMAGE_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def list_image_files(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Recursively list images under ``folder``, matched by file name and repartitioned by size."""
    image_files = list_files(spark, folder, files_only=True).filter(has_image_name())
    return repartition_by_file_size(
        image_files.select("root", "rel_path", "size_bytes")
    )


def classify_folder(
    spark: SparkSession,
    folder: PathLike,
    network: Network,
    output_path: PathLike,
    on_error: OnError = "flag",
) -> DataFrame:
    """Write predictions for every image under ``folder`` to a new Parquet table and return it."""
    return _write_results(
        inference.classify_images(list_image_files(spark, folder), network, on_error),
        output_path,
    )


def store_features(
    images: DataFrame,
    network: Network,
    output_path: PathLike,
    on_error: OnError = "flag",
) -> DataFrame:
    """Write each image's ``features`` to a new Parquet table and return it."""
    features = inference.extract_features(images, network, on_error)
    return _write_results(
        features.select("rel_path", "model_id", "decoded", "error", "features"),
        output_path,
    )


def _write_results(results: DataFrame, output_path: PathLike) -> DataFrame:
    decode_failures = Observation()
    observed_df = results.observe(
        decode_failures, count_if(~col("decoded")).alias("images")
    )
    with overridden(results.sparkSession, _IMAGE_BATCH_CONF):
        observed_df.write.parquet(Location.of(output_path).uri)
    if count := decode_failures.get["images"]:
        logger.warning("%d undecodable images are flagged in %s", count, output_path)
    return read_table(results.sparkSession, output_path, schema=results.schema)
