"""Command-line interface with one subcommand per job, taking paths and settings as arguments.

Input formats are inferred from the path. Manifests are CSV with a header (.csv) or otherwise Parquet. Images
are a Parquet table of file bytes (.parquet) or otherwise the root directory for the manifest paths. A network
is an ONNX file (.onnx) or otherwise a `frozen_network` table.
"""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rayfold import defaults
from rayfold.operators.images import (
    IMAGES_PER_PART,
    ImageSource,
    audit_image_tree,
    filter_by_path_prefix,
)
from rayfold.operators.inference import Backbone, BlockNetwork
from rayfold.operators.labels import LabelPolicy
from rayfold.operators.manifests import union_manifests
from rayfold.operators.models import ConvNet
from rayfold.operators.splits import Preparation
from rayfold.operators.statistics import PRETRAINED_STATS, STD_MODES, ChannelStats
from rayfold.operators.training import HEAD_TRAINING, NETWORK_TRAINING, Training
from rayfold.plans import evaluation, preparation, training
from rayfold.plans.images import extend_feature_table, load_manifest_images
from rayfold.plans.statistics import update_image_statistics, write_image_statistics
from rayfold.plans.study import STAGES, Study
from rayfold.queries import images, manifests, metrics, models, streams
from rayfold.runtime import SESSION_SETTINGS
from rayfold.schema import FINDINGS
from rayfold.sources.features import read_features
from rayfold.sources.images import (
    repartition_for_decoding,
    open_listed_files,
    read_decoded_images,
    stream_image_table,
)
from rayfold.sources.manifests import read_delivery_lines, read_manifest
from rayfold.sources.networks import read_onnx_model
from rayfold.sources.predictions import DEFAULT_HEADER
from rayfold.sources.tables import read_table, materialize_table, stream_table
from rayfold.sources.versions import Versions
from rayfold.streaming import images as image_streams
from rayfold.streaming import manifests as manifest_streams
from rayfold.streaming import metrics as metric_streams

_JobFunction = Callable[[SparkSession, Namespace], DataFrame | None]

_QUERIES = {
    name: function
    for module in (manifests, images, metrics, models, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
_STREAMING_JOBS = ("splits", "statistics", "scores", "passes", "curves", "confusion")
_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and show its summary."""
    args = _build_parser().parse_args(argv)
    summary_df = args.job(
        SparkSession.builder.appName("rayfold")
        .config(map=SESSION_SETTINGS)
        .getOrCreate(),
        args,
    )
    if summary_df is not None:
        summary_df.show(_MAX_DISPLAY_ROWS, truncate=40)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rayfold", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        job: _JobFunction,
        *paths: str,
        parents: Sequence[ArgumentParser] = (),
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=parents
        )
        subparser.set_defaults(job=job)
        for path in paths:
            subparser.add_argument(path)
        return subparser

    prep_opts = _build_preparation_parser()
    train_opts = _build_training_parser()
    folder_opts = ArgumentParser(add_help=False)
    folder_opts.add_argument(
        "--folder",
        default=defaults.TRAINING_FOLDER,
        help="how the training images' paths start",
    )

    splits_cmd = add_command(
        "prepare-splits", _prepare_splits, "manifest", "output", parents=[prep_opts]
    )
    splits_cmd.add_argument(
        "--single-file",
        action="store_true",
        help="write each split as one file, not as a folder",
    )

    merge_cmd = add_command(
        "merge-deliveries",
        _merge_deliveries,
        "deliveries",
        "table",
        parents=[prep_opts],
    )
    merge_cmd.add_argument(
        "--create-from", metavar="MANIFEST", help="start the table from this manifest"
    )

    stats_cmd = add_command(
        "image-statistics", _image_statistics, "images", "output", parents=[folder_opts]
    )
    stats_cmd.add_argument(
        "--limit", type=int, help="use only this many files, the first in path order"
    )
    stats_cmd.add_argument("--std-mode", choices=STD_MODES, default="mean_of_stds")

    add_command(
        "update-statistics",
        _update_statistics,
        "images",
        "output",
        parents=[folder_opts],
    )
    extract_cmd = add_command(
        "extract-features", _extract_features, "images", "network", "output"
    )
    extract_cmd.add_argument(
        "--images-per-part",
        type=int,
        default=IMAGES_PER_PART,
        help="how often to save progress",
    )

    manifest_args = ("manifest", "test_manifest")
    add_command("audit-images", _audit_images, *manifest_args, "images", "output")
    open_cmd = add_command(
        "open-listed", _open_listed, *manifest_args, "root", "output"
    )
    open_cmd.add_argument(
        "--jpeg", action="store_true", help="read JPEG files as well as PNGs"
    )
    open_cmd.add_argument(
        "--strict",
        action="store_true",
        help="fail on a row whose picture cannot be had",
    )
    head_cmd = add_command(
        "train-head",
        _train_head,
        *manifest_args,
        "features",
        "output",
        parents=[prep_opts, train_opts],
    )
    head_cmd.add_argument("--n-features", type=int, default=defaults.N_FEATURES)
    add_command(
        "train-transfer",
        _train_transfer,
        *manifest_args,
        "images",
        "network",
        "output",
        parents=[prep_opts, train_opts],
    )
    network_cmd = add_command(
        "train-network",
        _train_network,
        *manifest_args,
        "images",
        "output",
        parents=[prep_opts, train_opts, folder_opts],
    )
    network_cmd.add_argument(
        "--size", type=int, default=ConvNet.size, help="the side of the network's input"
    )
    network_cmd.add_argument(
        "--widths",
        type=int,
        nargs="+",
        default=ConvNet.widths,
        help="the channels of each stage",
    )
    study_cmd = add_command(
        "study",
        _study,
        *manifest_args,
        "images",
        "network",
        "output",
        parents=[prep_opts, train_opts, folder_opts],
    )
    study_cmd.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])

    add_command("evaluate", _evaluate, "pass_outputs", "output")
    report_cmd = add_command(
        "test-report", _test_report, "heads", "test_manifest", "features", "output"
    )
    report_cmd.add_argument("--n-features", type=int, default=defaults.N_FEATURES)
    export_cmd = add_command("export", _export, "scores", "output")
    export_cmd.add_argument(
        "--header", nargs=2, default=DEFAULT_HEADER, metavar=("ID", "PROBABILITY")
    )

    stream_cmd = add_command("stream", _stream)
    stream_cmd.add_argument("name", choices=_STREAMING_JOBS)
    stream_cmd.add_argument("data_dir")
    stream_cmd.add_argument("output")
    stream_cmd.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    query_cmd = add_command("query", _query)
    query_cmd.add_argument(
        "name", choices=_QUERIES, metavar="name", help=f"one of: {', '.join(_QUERIES)}"
    )
    query_cmd.add_argument("data_dir")
    query_cmd.add_argument(
        "--output",
        help="write the whole result here as Parquet instead of showing its start",
    )
    return parser


def _build_preparation_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    for name, default in (
        ("blank", defaults.BLANK_VALUE),
        ("uncertain", defaults.UNCERTAIN_VALUE),
    ):
        help_text = f"the target for {name} labels, of all findings or of one; may be repeated (default {default})"
        parser.add_argument(
            f"--{name}",
            type=_named,
            action="append",
            default=[],
            metavar="[FINDING=]VALUE",
            help=help_text,
        )
    parser.add_argument(
        "--weight",
        type=_named,
        action="append",
        metavar="SPLIT=WEIGHT",
        help="once for each split",
    )
    parser.add_argument("--seed", type=int, default=defaults.SEED)
    return parser


def _build_training_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("--epochs", type=int)
    parser.add_argument("--batch-size", type=int)
    parser.add_argument("--learning-rate", type=float)
    parser.add_argument("--weight-decay", type=float)
    parser.add_argument(
        "--updates-per-epoch",
        type=int,
        help="each is one Spark job over its share of the examples",
    )
    parser.add_argument(
        "--run-id", type=int, help="the number under which the run's batches are logged"
    )
    return parser


def _named(text: str) -> tuple[str, float]:
    name, _, value = text.rpartition("=")
    return name, float(value)


def _build_preparation(args: Namespace) -> Preparation:
    def expand_by_finding(values: list[tuple[str, float]]) -> dict[str, float]:
        return {
            finding: value
            for name, value in sorted(values)
            for finding in ([name] if name else FINDINGS)
        }

    policy = LabelPolicy(
        expand_by_finding(args.blank), expand_by_finding(args.uncertain)
    )
    return Preparation(policy, dict(args.weight or defaults.SPLIT_WEIGHTS), args.seed)


def _build_training_kwargs(
    args: Namespace, base_settings: Training = HEAD_TRAINING
) -> dict:
    overrides = {
        field.name: value
        for field in fields(Training)
        if (value := getattr(args, field.name)) is not None
    }
    return {
        "output": args.output,
        "preparation": _build_preparation(args),
        "settings": replace(base_settings, **overrides),
    }


def _load_manifest(spark: SparkSession, path: str) -> DataFrame:
    return (
        read_manifest(spark, path)
        if path.rstrip("/").endswith(".csv")
        else spark.read.parquet(path)
    )


def _load_manifests(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    return _load_manifest(spark, args.manifest), _load_manifest(
        spark, args.test_manifest
    )


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _load_images(spark: SparkSession, path: str) -> DataFrame:
    return (
        repartition_for_decoding(spark.read.parquet(path))
        if _is_parquet_path(path)
        else read_decoded_images(spark, path)
    )


def _get_image_source(spark: SparkSession, path: str) -> ImageSource:
    return (
        _load_images(spark, path)
        if _is_parquet_path(path)
        else partial(open_listed_files, root=path, jpeg=True)
    )


def _load_backbone(spark: SparkSession, path: str) -> Backbone:
    if path.endswith(".onnx"):
        return partial(read_onnx_model, spark, path)
    return BlockNetwork.from_table(spark.read.parquet(path)).backbone


def _prepare_splits(spark: SparkSession, args: Namespace) -> DataFrame:
    """Resolve blank and uncertain labels, and write one CSV per patient-level split."""
    manifest_df = _load_manifest(spark, args.manifest)
    settings = _build_preparation(args)
    prepared_df = preparation.write_prepared_splits(
        manifest_df, args.output, settings, single_file=args.single_file
    )
    return prepared_df.groupBy("split").count()


def _merge_deliveries(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert a directory of CSV deliveries into a prepared table."""
    if args.create_from:
        preparation.create_prepared_table(
            _load_manifest(spark, args.create_from),
            args.table,
            _build_preparation(args),
        )
    lines_df = read_delivery_lines(spark, args.deliveries)
    return (
        preparation.merge_into_prepared_table(lines_df, args.table)
        .groupBy("split")
        .count()
    )


def _image_statistics(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the per-channel mean and standard deviation of the training images."""
    return write_image_statistics(
        _load_images(spark, args.images),
        args.output,
        args.folder,
        args.limit,
        args.std_mode,
    )


def _update_statistics(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update the stored channel statistics with images added since the last run."""
    stats_df = update_image_statistics(
        _load_images(spark, args.images), args.output, args.folder
    )
    return stats_df.orderBy(stats_df.arrival_date.desc())


def _extract_features(spark: SparkSession, args: Namespace) -> None:
    """Extract and store features with a frozen network, skipping images that already have them."""
    model = _load_backbone(spark, args.network)(PRETRAINED_STATS)
    extend_feature_table(
        _load_images(spark, args.images), model, args.output, args.images_per_part
    )


def _audit_images(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report image files that are missing, unreadable or not listed in any manifest."""
    problems_df = audit_image_tree(
        union_manifests(*_load_manifests(spark, args)), _load_images(spark, args.images)
    )
    return materialize_table(problems_df, args.output).groupBy("problem").count()


def _open_listed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write each manifest row with its pixels or error status, reading only the files listed in the manifests."""
    images_df = load_manifest_images(
        union_manifests(*_load_manifests(spark, args)),
        args.root,
        jpeg=args.jpeg,
        strict=args.strict,
    )
    return (
        materialize_table(images_df, args.output, "status")
        .groupBy("manifest", "status")
        .count()
    )


def _train_head(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train, validate and test a linear head on stored features."""
    features_df = read_features(spark, args.features)
    return training.train_classifier(
        *_load_manifests(spark, args),
        features_df,
        n_features=args.n_features,
        **_build_training_kwargs(args),
    )


def _train_transfer(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train, validate and test a new head on a frozen backbone, with image augmentation."""
    image_source = _get_image_source(spark, args.images)
    backbone = _load_backbone(spark, args.network)(PRETRAINED_STATS)
    return training.train_classifier_from_images(
        *_load_manifests(spark, args),
        image_source,
        backbone,
        **_build_training_kwargs(args),
    )


def _train_network(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train, validate and test a convolutional network from scratch."""
    image_source = _get_image_source(spark, args.images)
    training_kwargs = _build_training_kwargs(args, NETWORK_TRAINING)
    network = ConvNet(
        ChannelStats.of(
            filter_by_path_prefix(_load_images(spark, args.images), args.folder)
        ),
        args.size,
        args.widths,
    )
    return training.train_full_network(
        *_load_manifests(spark, args), image_source, network, **training_kwargs
    )


def _study(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run statistics, splits, training and testing, skipping stages completed by a previous run."""
    inputs = (
        *_load_manifests(spark, args),
        _load_images(spark, args.images),
        _load_backbone(spark, args.network),
    )
    open_files = (
        None if _is_parquet_path(args.images) else _get_image_source(spark, args.images)
    )
    return Study(
        *inputs,
        image_folder=args.folder,
        open_files=open_files,
        **_build_training_kwargs(args),
    ).run(args.stop_after)


def _evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the loss and penalized AUC of every pass in a table of stored outputs."""
    return evaluation.write_pass_history(
        spark.read.parquet(args.pass_outputs), args.output
    )


def _test_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate saved heads on the test set: loss, AUC, F1 and confusion matrices by finding."""
    heads_df = spark.read.parquet(Versions(spark, args.heads).latest() or args.heads)
    inputs = (
        heads_df,
        _load_manifest(spark, args.test_manifest),
        read_features(spark, args.features),
    )
    return evaluation.report_on_saved_heads(*inputs, args.output, args.n_features)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export each run's test probabilities as CSV and print the output directory."""
    print(
        evaluation.export_predictions(
            spark.read.parquet(args.scores), args.output, args.header
        )
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over a table in the data directory, resuming from its checkpoint."""
    data_dir = args.data_dir
    sink_options = {"output": args.output, "every": args.every}
    match args.name:
        case "splits":
            query = manifest_streams.prepare_splits(
                stream_table(spark, data_dir, "manifest_lines"), **sink_options
            )
        case "statistics":
            query = image_streams.track_statistics(
                stream_image_table(spark, data_dir), **sink_options
            )
        case "scores":
            network = BlockNetwork.from_table(
                read_table(spark, data_dir, "frozen_network")
            )
            query = image_streams.score_images(
                stream_image_table(spark, data_dir), network.scores, **sink_options
            )
        case "passes":
            query = metric_streams.track_passes(
                stream_table(spark, data_dir, "pass_outputs"), **sink_options
            )
        case "curves":
            query = metric_streams.track_curves(
                stream_table(spark, data_dir, "batch_log"), **sink_options
            )
        case "confusion":
            manifest_df = read_table(spark, data_dir, "test_manifest")
            query = metric_streams.track_confusion(
                stream_table(spark, data_dir, "test_scores"),
                manifest_df,
                **sink_options,
            )
    query.awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a predefined query against a data directory."""
    result_df = _QUERIES[args.name](spark, args.data_dir)
    return result_df.write.parquet(args.output) if args.output else result_df
