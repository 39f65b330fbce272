"""Resumable end-to-end study pipeline: image statistics, splits, training and testing."""

from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, lit

from rayfold.defaults import SPLIT_FILES, TRAINING_FOLDER
from rayfold.operators.examples import backbone_examples
from rayfold.operators.inference import Backbone, fingerprint_model
from rayfold.operators.models import LinearHead
from rayfold.operators.splits import DEFAULT_PREPARATION, Preparation
from rayfold.operators.statistics import PRETRAINED_STATS
from rayfold.operators.training import HEAD_TRAINING, Training
from rayfold.plans import training
from rayfold.plans.preparation import write_prepared_splits
from rayfold.plans.statistics import write_image_statistics
from rayfold.runtime import create_local_df
from rayfold.sources import files
from rayfold.sources.channel_stats import STATISTICS_FILE, read_channel_stats
from rayfold.sources.manifests import read_split
from rayfold.sources.runs import RunFolder
from rayfold.sources.versions import Versions, record_job_start

STAGES = ("statistics", "splits", "training", "testing")

# Stage summary: (number of rows processed, AUC if the stage computes one).
_Summary = tuple[int, float | None]


@dataclass(frozen=True)
class Study:
    """A study's inputs, settings and output directory.

    Stages exchange data only through files, and each commits its directory atomically. A rerun with the same
    output skips committed stages and retries an interrupted one; training reuses its stored examples and
    completed epochs. If `open_files` is set, it loads the images listed in the manifests and `images` is used
    only for the statistics stage.
    """

    train_manifest: DataFrame
    test_manifest: DataFrame
    images: DataFrame
    backbone: Backbone
    output: str
    preparation: Preparation = DEFAULT_PREPARATION
    settings: Training = HEAD_TRAINING
    image_folder: str = TRAINING_FOLDER
    open_files: Callable[[DataFrame], DataFrame] | None = None

    def run(self, stop_after: str = STAGES[-1]) -> DataFrame:
        """Run pending stages through `stop_after` and return each stage's summary and the `attempt` that completed it."""
        selected_stages = STAGES[: STAGES.index(stop_after) + 1]
        config = {
            "splits": self.preparation.to_json(),
            "training": asdict(self.settings),
            "images": self.image_folder,
        }
        training.require_same_network(
            self._spark,
            self.output,
            fingerprint_model(self._spark, self.backbone(PRETRAINED_STATS)),
        )
        attempt = record_job_start(self._spark, self.output, config)
        for stage, run_stage in zip(
            selected_stages,
            (self._statistics, self._splits, self._training, self._testing),
        ):
            versions = self._versions(stage)
            if not versions.latest():
                with versions.publish() as stage_dir:
                    files.write_json(
                        self._spark,
                        f"{stage_dir}/summary.json",
                        (stage, attempt, *run_stage(stage_dir)),
                    )
        summaries = [
            files.read_json(self._spark, f"{self.folder_of(stage)}/summary.json")
            for stage in selected_stages
        ]
        return create_local_df(
            self._spark,
            summaries,
            "stage string, attempt int, n_rows bigint, auc double",
        )

    def folder_of(self, stage: str) -> str:
        """Return the output directory of a completed stage."""
        return self._versions(stage).current()

    @property
    def training_run(self) -> RunFolder:
        """The run directory holding the examples, log, history and models, shared across training attempts."""
        return RunFolder(self._spark, f"{self.output}/training/run")

    @property
    def _spark(self) -> SparkSession:
        return self.images.sparkSession

    def _versions(self, stage: str) -> Versions:
        return Versions(self._spark, f"{self.output}/{stage}")

    def _split(self, name: str) -> DataFrame:
        return read_split(
            self._spark, self.folder_of("splits"), SPLIT_FILES[name]
        ).withColumn("split", lit(name))

    def _statistics(self, stage_dir: str) -> _Summary:
        return (
            write_image_statistics(self.images, stage_dir, self.image_folder)
            .first()
            .n_images,
            None,
        )

    def _splits(self, stage_dir: str) -> _Summary:
        prepared_df = write_prepared_splits(
            self.train_manifest, stage_dir, self.preparation, test=self.test_manifest
        )
        return prepared_df.count(), None

    def _examples(self) -> DataFrame:
        stats = read_channel_stats(
            self._spark, f"{self.folder_of('statistics')}/{STATISTICS_FILE}"
        )
        prepared_df = self._split("train").unionByName(self._split("valid"))
        image_source = self.open_files or self.images
        return backbone_examples(
            prepared_df,
            self._split("test"),
            image_source,
            self.backbone(stats),
            self.settings,
        )

    def _training(self, stage_dir: str) -> _Summary:
        run = self.training_run
        return training.fit(
            run,
            LinearHead.for_examples(run.store_examples(self._examples)),
            self.settings,
        )

    def _testing(self, stage_dir: str) -> _Summary:
        run = self.training_run
        report_df = training.report_on_best_model(
            run, LinearHead.for_examples(run.examples()), self.settings, stage_dir
        )
        return (
            run.examples().filter("split = 'test'").count(),
            report_df.agg(avg("auc")).first()[0],
        )
