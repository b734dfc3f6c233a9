"""Train a new classifier head on an image folder, using a saved network as a frozen backbone."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trainyard.functions.heads import Adam
from trainyard.functions.transforms import TRAIN_TRANSFORMS, VAL_TRANSFORMS
from trainyard.jobs.ingest import REFUSED_OUTCOMES, IngestionResult, ingest_archives
from trainyard.jobs.training import (
    FeatureSet,
    Settings,
    Training,
    record_epochs,
    train_epochs,
)
from trainyard.operators.decoding import with_pixels
from trainyard.operators.gradients import fit_lda_head
from trainyard.operators.images import OnError, ImagePreprocessor
from trainyard.operators.inference import network_output
from trainyard.operators.sharding import repeat_per_epoch
from trainyard.sources.image_folder import ImageFolder, scan_image_folder
from trainyard.sources.networks import Network
from trainyard.sources.runs import Run, RunStore
from trainyard.storage import PathLike
from trainyard.tasks import repartition_by_file_size

HEAD_SETTINGS = Settings(workers=8)


@dataclass(frozen=True)
class ArchiveTrainingResult:
    """Results of the archive ingestion and the subsequent training run."""

    ingestion: IngestionResult
    training: Training


def train_image_classifier(
    spark: SparkSession,
    data_dir: PathLike,
    network: Network,
    output_dir: PathLike,
    run_name: str,
    settings: Settings = HEAD_SETTINGS,
    on_error: OnError = "flag",
    sharded: bool = False,
) -> Training:
    """Fit a head with one output per class of an image folder, and save the run.

    Training images are re-augmented for each epoch. The head is initialized by linear discriminant
    analysis of their features, and validation images never influence it. The class index is
    attached to the run as ``classes``. Undecodable images are attached as ``left_out``, unless
    ``on_error`` specifies otherwise. For ``sharded``, see ``scan_image_folder``.
    """
    folder = scan_image_folder(spark, data_dir, sharded=sharded)
    num_classes = folder.classes.count()
    num_features = len(network.filters)
    samples = _extract_epoch_features(folder, network, settings, on_error)
    with FeatureSet(samples, num_classes, num_features, key="rel_path") as feature_set:
        run = Run(
            run_name,
            settings.params(f"linear on {network.model_tag}", classes=num_classes),
            head=Adam.start(fit_lda_head(feature_set.train, num_classes, num_features)),
            backbone=Adam.start(network.filters),
        )
        store = RunStore(spark, output_dir)
        excluded_df = feature_set.unusable.select("rel_path", "error")
        store.attach(run_name, "classes", folder.classes)
        store.attach(run_name, "left_out", excluded_df)
        epochs = train_epochs(feature_set, run, settings)
        return Training(record_epochs(run, epochs, settings, store), excluded_df)


def train_from_archives(
    spark: SparkSession,
    archive_dir: PathLike,
    dest: PathLike,
    checkpoint: PathLike,
    network: Network,
    output_dir: PathLike,
    run_name: str,
    settings: Settings = HEAD_SETTINGS,
    on_error: OnError = "flag",
) -> ArchiveTrainingResult:
    """Unpack and stage downloaded shards of an image dataset, then train on the staged copy.

    Unreadable archives and rejected members are attached to the run as ``refused_members``.
    """
    ingestion = ingest_archives(spark, archive_dir, dest, checkpoint)
    training = train_image_classifier(
        spark, dest, network, output_dir, run_name, settings, on_error, sharded=True
    )
    failed_members = ingestion.members.filter(col("outcome").isin(*REFUSED_OUTCOMES))
    RunStore(spark, output_dir).attach(run_name, "refused_members", failed_members)
    return ArchiveTrainingResult(ingestion, training)


def _extract_epoch_features(
    folder: ImageFolder, network: Network, settings: Settings, on_error: OnError
) -> DataFrame:
    """Extract features for all epochs.

    The backbone is frozen, so each file only needs to be read and decoded once.
    """
    model = network_output(folder.samples.sparkSession, network, "features")
    train_df = repeat_per_epoch(
        with_pixels(repartition_by_file_size(folder.split("train"))),
        range(settings.epochs),
    )
    val_df = repeat_per_epoch(repartition_by_file_size(folder.split("val")), [0])
    train_features = ImagePreprocessor(TRAIN_TRANSFORMS, on_error, settings.seed).apply(
        train_df, model
    )
    val_features = ImagePreprocessor(VAL_TRANSFORMS, on_error).apply(val_df, model)
    columns = ["split", "epoch", "rel_path", "label", "decoded", "error", "features"]
    return train_features.select(columns).unionByName(val_features.select(columns))
