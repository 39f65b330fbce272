"""Jobs that turn raw manifests into training data."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from rayfold.defaults import SPLIT_FILES
from rayfold.operators import manifests
from rayfold.operators.splits import (
    DEFAULT_PREPARATION,
    Preparation,
    has_patient,
    prepare_splits,
)
from rayfold.runtime import run_concurrently
from rayfold.schema import MANIFEST
from rayfold.sources import files
from rayfold.sources.manifests import write_splits
from rayfold.sources.tables import materialize_table
from rayfold.sources.versions import Versions

_MERGED_SCHEMA = (
    StructType(list(MANIFEST))
    .add("split", "string")
    .add("received_at", "timestamp")
    .add("delivery_id", "long")
    .add("line_no", "long")
)

# Minimum ratio of a prepared table layer's row count to that of the next newer layer.
_LAYER_GROWTH_FACTOR = 2


class _Layer(NamedTuple):
    path: str
    n_rows: int


def write_prepared_splits(
    manifest: DataFrame,
    output_dir: str,
    preparation: Preparation = DEFAULT_PREPARATION,
    *,
    test: DataFrame | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write a CSV per split, plus the unchanged `test` manifest if given, and return the rows with their `split`.

    Rows without a patient ID are not assigned a split and are written to `no_patient`.
    """
    manifests.validate_manifest_schema(manifest)
    prepared_df = prepare_splits(manifest, preparation)
    splits = {
        f"train_{name}": prepared_df.filter(col("split") == name)
        for name in preparation.weights
    }
    if test is not None:
        manifests.validate_manifest_schema(test)
        splits[SPLIT_FILES["test"]] = test
    write_splits(splits, output_dir, single_file)
    manifest.filter(~has_patient()).write.parquet(f"{output_dir}/no_patient")
    return prepared_df


def ingest_deliveries(lines: DataFrame, output_dir: str) -> DataFrame:
    """Parse delivered lines into a typed table at `lines/status=ok`, with a quarantine partition per error status.

    Quarantined lines retain their raw text. Returns all lines with their status.
    """
    parsed_df = manifests.parse_lines(lines)
    text_if_rejected = when(manifests.rejection_reason().isNotNull(), col("line_text"))
    return materialize_table(
        parsed_df.withColumn("line_text", text_if_rejected),
        f"{output_dir}/lines",
        "status",
    )


def validate_manifests(train: DataFrame, test: DataFrame, output_dir: str) -> DataFrame:
    """Write rows that fail validation to `failing_rows`, and return failure counts by manifest and rule."""
    failing_df = materialize_table(
        manifests.failing_rows(train, test), f"{output_dir}/failing_rows"
    )
    return manifests.count_failures(train, test, failing_df)


def create_prepared_table(
    manifest: DataFrame, table_path: str, preparation: Preparation = DEFAULT_PREPARATION
) -> None:
    """Write a manifest's prepared rows as the first version of a table that deliveries are merged into.

    The preparation config is stored with the table, so later merges cannot change a patient's split or the label policy.
    """
    manifests.validate_manifest_schema(manifest)
    versions = Versions(manifest.sparkSession, table_path)
    if versions.folders:
        raise FileExistsError(f"{table_path} already holds a prepared table")
    with versions.publish() as version_dir:
        files.write_json(
            manifest.sparkSession,
            f"{table_path}/preparation.json",
            preparation.to_json(),
        )
        prepared_df = materialize_table(
            manifests.add_null_provenance(prepare_splits(manifest, preparation)),
            f"{version_dir}/rows",
        )
        _write_layers(
            manifest.sparkSession,
            table_path,
            version_dir,
            [_Layer(f"{version_dir}/rows", prepared_df.count())],
        )


def read_prepared_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the latest committed version of a prepared table."""
    return _merge_layers(
        spark, _read_layers(spark, table_path, Versions(spark, table_path).current())
    )


def merge_into_prepared_table(lines: DataFrame, table_path: str) -> DataFrame:
    """Upsert delivered lines into a new version of the table, writing rejected lines to `quarantine`.

    Readers see the previous version until the new one is committed. A version is a stack of layers merged on read,
    and a delivery only appends its own rows as a new layer. Layers of similar size are compacted, so both the
    layer count and the write amplification stay logarithmic in the table size.
    """
    spark = lines.sparkSession
    versions = Versions(spark, table_path)
    layers = _read_layers(spark, table_path, versions.current())
    preparation = Preparation.from_json(
        files.read_json(spark, f"{table_path}/preparation.json")
    )
    with versions.publish() as version_dir:
        parsed_df = ingest_deliveries(lines, version_dir)
        n_delivered, _ = run_concurrently(
            spark,
            lambda: materialize_table(
                manifests.prepare_delivered_rows(parsed_df, preparation),
                f"{version_dir}/delivered",
            ).count(),
            lambda: manifests.rejected_lines(parsed_df).write.parquet(
                f"{version_dir}/quarantine"
            ),
        )
        top_layers = (
            [_Layer(f"{version_dir}/delivered", n_delivered)] if n_delivered else []
        )
        while layers and layers[-1].n_rows < _LAYER_GROWTH_FACTOR * sum(
            layer.n_rows for layer in top_layers
        ):
            top_layers.insert(0, layers.pop())
        if len(top_layers) > 1:
            top_layers = [
                _Layer(
                    f"{version_dir}/rows",
                    materialize_table(
                        _merge_layers(spark, top_layers), f"{version_dir}/rows"
                    ).count(),
                )
            ]
        _write_layers(spark, table_path, version_dir, layers + top_layers)
    return _merge_layers(spark, layers + top_layers)


def _read_layers(
    spark: SparkSession, table_path: str, version_dir: str
) -> list[_Layer]:
    return [
        _Layer(table_path + path, n_rows)
        for path, n_rows in files.read_json(spark, f"{version_dir}/layers.json")
    ]


def _write_layers(
    spark: SparkSession, table_path: str, version_dir: str, layers: list[_Layer]
) -> None:
    files.write_json(
        spark,
        f"{version_dir}/layers.json",
        [(path.removeprefix(table_path), n_rows) for path, n_rows in layers],
    )


def _merge_layers(spark: SparkSession, layers: list[_Layer]) -> DataFrame:
    base_df, *update_dfs = (
        spark.read.schema(_MERGED_SCHEMA).parquet(layer.path) for layer in layers
    )
    return (
        manifests.merge_deliveries(base_df, reduce(DataFrame.unionByName, update_dfs))
        if update_dfs
        else base_df
    )
