"""Command line: ``python -m trainyard JOB ...``, or the same arguments through spark-submit."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from trainyard.jobs import (
    audit,
    datasets,
    image_tables,
    image_training,
    ingest,
    network_training,
    prediction,
    training,
    transfer,
)
from trainyard.jobs.removal import delete_tree
from trainyard.jobs.reports import IncompleteJobError
from trainyard.operators import inference
from trainyard.operators.balancing import (
    DEFAULT_MAX_BYTES,
    DEFAULT_MAX_PATHS,
    BinLimits,
)
from trainyard.operators.experiments import rank_saved_runs
from trainyard.plans import copies, images, runs, samples
from trainyard.plans import training as training_plans
from trainyard.scratch import cleanup_scratch
from trainyard.session import build_session
from trainyard.sources.files import read_text_files
from trainyard.sources.listing import list_files
from trainyard.sources.networks import Network, load_latest_network
from trainyard.sources.runs import RunStore
from trainyard.sources.tables import CLASS_COUNT, FEATURE_COUNT, read_table
from trainyard.storage import Location, OverlapError

logger = logging.getLogger("trainyard")

Job = Callable[[SparkSession, argparse.Namespace], DataFrame]

QUERIES = {
    name: function
    for module in (copies, images, runs, samples, training_plans)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job in its own Spark session, then clean up scratch storage."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session(f"trainyard {args.name}")
    try:
        return run(spark, args)
    finally:
        cleanup_scratch(spark)


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command and write or display its result.

    Returns the exit code: 0 on success, 1 if some entries failed, and 2 if the paths are invalid.
    """
    exit_code = 0
    try:
        if args.result and Location.of(args.result).exists():
            raise FileExistsError(args.result)
        result = args.job(spark, args)
    except (FileExistsError, FileNotFoundError, OverlapError) as error:
        logger.error("%s: %s", type(error).__name__, error)
        return 2
    except IncompleteJobError as error:
        logger.error("%s", error)
        result, exit_code = error.report, 1
    if args.result:
        result.write.parquet(Location.of(args.result).uri)
    else:
        result.show(truncate=80)
    return exit_code


def build_parser() -> argparse.ArgumentParser:
    copy_parser = argparse.ArgumentParser(add_help=False)
    copy_parser.add_argument(
        "--max-paths", type=int, default=DEFAULT_MAX_PATHS, help="entries per bin"
    )
    copy_parser.add_argument(
        "--max-bytes", type=int, default=DEFAULT_MAX_BYTES, help="bytes per bin"
    )
    copy_parser.add_argument("--num-partitions", type=int, help="number of copy tasks")
    copy_parser.add_argument(
        "--follow-links", action="store_true", help="copy linked folders too"
    )

    defaults = training.Settings()
    train_parser = argparse.ArgumentParser(add_help=False)
    train_parser.add_argument("--epochs", type=int, default=defaults.epochs)
    train_parser.add_argument(
        "--learning-rate", type=float, default=defaults.learning_rate
    )
    train_parser.add_argument(
        "--batch-size", type=int, default=defaults.batch_size, help="0 for all"
    )
    train_parser.add_argument("--workers", type=int, default=defaults.workers)
    train_parser.add_argument("--seed", type=int, default=defaults.seed)

    resume_parser = argparse.ArgumentParser(add_help=False)
    resume_parser.add_argument(
        "--resume", action="store_true", help="continue the stored run"
    )

    decode_parser = argparse.ArgumentParser(add_help=False)
    decode_parser.add_argument(
        "--on-error", choices=["fail", "flag", "drop"], default="flag"
    )

    parser = argparse.ArgumentParser(prog="trainyard")
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="JOB")

    def add_command(
        name: str, job: Job, positionals: str, *parents: argparse.ArgumentParser
    ):
        command = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=parents
        )
        for arg_name in positionals.split():
            command.add_argument(arg_name)
        command.add_argument(
            "--result", help="write the result to this new Parquet table"
        )
        command.set_defaults(job=job)
        return command

    list_command = add_command("list", _list, "root")
    list_command.add_argument("--files-only", action="store_true")
    list_command.add_argument("--top-level", action="store_true")
    add_command("read-text", _read_text, "root")
    add_command("copy", _copy, "source", copy_parser).add_argument("dests", nargs="+")
    add_command("sync", _sync, "source dest checkpoint", copy_parser)
    add_command("stage", _stage, "source dest checkpoint", copy_parser)
    add_command("verify", _verify, "source dest").add_argument("checkpoint", nargs="?")
    add_command("ingest", _ingest, "archives dest checkpoint", copy_parser)
    add_command("tabulate", _tabulate, "archives dest", copy_parser)
    add_command("check-images", _check_images, "images")
    add_command("classify", _classify, "images models", decode_parser)
    add_command("score", _score, "images onnx_file", decode_parser)
    fit_command = add_command(
        "fit", _fit, "samples output run_name", train_parser, resume_parser
    )
    fit_command.add_argument("--classes", type=int, default=CLASS_COUNT)
    fit_command.add_argument(
        "--width", type=int, default=FEATURE_COUNT, help="features per sample"
    )
    run_args = "models output run_name"
    add_command(
        "train-head", _train_head, f"images {run_args}", train_parser, decode_parser
    )
    add_command(
        "train-network",
        _train_network,
        f"images {run_args}",
        train_parser,
        decode_parser,
        resume_parser,
    )
    archive_args = f"archives dest checkpoint {run_args}"
    add_command(
        "train-archives", _train_archives, archive_args, train_parser, decode_parser
    )
    add_command("rank-runs", _rank_runs, "output experiment")
    query_command = add_command("query", _query, "")
    query_command.add_argument("query", choices=sorted(QUERIES))
    query_command.add_argument("tables")
    return parser


def _copy_options(args: argparse.Namespace) -> transfer.CopyOptions:
    limits = BinLimits(args.max_paths, args.max_bytes)
    return transfer.CopyOptions(
        limits, args.num_partitions, follow_links=args.follow_links
    )


def _settings(args: argparse.Namespace) -> training.Settings:
    return training.Settings(
        epochs=args.epochs,
        learning_rate=args.learning_rate,
        batch_size=args.batch_size or None,
        workers=args.workers,
        seed=args.seed,
    )


def _load_latest_network(spark: SparkSession, args: argparse.Namespace) -> Network:
    return load_latest_network(read_table(spark, args.models))


def _list(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List a tree as a manifest with sizes and times."""
    return list_files(spark, args.root, not args.top_level, args.files_only)


def _read_text(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read every file of a tree as text."""
    return read_text_files(spark, args.root)


def _copy(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy a tree to one or many destinations."""
    return transfer.fanout_copy(spark, args.source, args.dests, _copy_options(args))


def _sync(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy the new and modified files of a tree."""
    return transfer.sync_files(
        spark, args.source, args.dest, args.checkpoint, _copy_options(args)
    )


def _stage(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy a whole tree and start its checkpoint afresh."""
    options = _copy_options(args)
    return transfer.stage_dataset(
        spark, args.source, args.dest, args.checkpoint, options
    )


def _verify(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare a copy with its source by checksums."""
    return audit.verify_copy(spark, args.source, args.dest, args.checkpoint)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Unpack a folder of archives and stage their contents."""
    options = _copy_options(args)
    result = ingest.ingest_archives(
        spark, args.archives, args.dest, args.checkpoint, options
    )
    delete_tree(spark, result.unpacked)
    return result.members


def _tabulate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Turn a folder of archives into tables of labelled image bytes."""
    return image_tables.archives_to_tables(
        spark, args.archives, args.dest, _copy_options(args)
    )


def _check_images(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check an image set for empty classes and broken images."""
    return datasets.check_image_folder(spark, args.images).classes


def _classify(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Classify a folder of images with the newest saved model."""
    files = prediction.list_image_files(spark, args.images)
    return inference.classify_images(
        files, _load_latest_network(spark, args), args.on_error
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply an ONNX model to a folder of images."""
    files = prediction.list_image_files(spark, args.images)
    return inference.score_images(
        files, inference.onnx_output(args.onnx_file), args.on_error
    )


def _fit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit a linear classifier to a table of feature vectors."""
    samples_df = read_table(spark, args.samples).dropDuplicates(["sample_id"])
    result = training.fit_classifier(
        samples_df,
        args.classes,
        args.width,
        _settings(args),
        args.run_name,
        args.output,
        args.resume,
    )
    return result.run.history_frame(spark)


def _train_head(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train a new last layer on an image set."""
    train_args = args.output, args.run_name, _settings(args), args.on_error
    result = image_training.train_image_classifier(
        spark, args.images, _load_latest_network(spark, args), *train_args
    )
    return result.run.history_frame(spark)


def _train_network(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train every layer of the newest saved model on an image set."""
    backbone = network_training.Backbone.of(_load_latest_network(spark, args))
    train_args = args.output, args.run_name, _settings(args), args.on_error, args.resume
    return network_training.train_network(
        spark, args.images, backbone, *train_args
    ).history_frame(spark)


def _train_archives(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Unpack and stage archives of an image set, then train a new last layer."""
    paths = args.archives, args.dest, args.checkpoint
    train_args = args.output, args.run_name, _settings(args), args.on_error
    result = image_training.train_from_archives(
        spark, *paths, _load_latest_network(spark, args), *train_args
    )
    delete_tree(spark, result.ingestion.unpacked)
    return result.training.run.history_frame(spark)


def _rank_runs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rank an experiment's saved runs, and report how they scale."""
    return rank_saved_runs(RunStore(spark, args.output).runs(), args.experiment)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query over a folder of tables."""
    return QUERIES[args.query](spark, args.tables)
