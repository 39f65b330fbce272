"""Jobs that decode or score a directory tree of images. Each decodes a file once and quarantines unreadable files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, col, format_string, when

from rayfold.functions.labels import pack_labels
from rayfold.operators import inference
from rayfold.operators.images import (
    IMAGES_PER_PART,
    attach_images,
    decode_images,
    file_status,
    iter_pending_chunks,
    require_status,
)
from rayfold.operators.pictures import map_image_rows
from rayfold.operators.transforms import RGB_PIXELS
from rayfold.schema import MANIFEST_COLUMNS
from rayfold.sources.features import read_extracted
from rayfold.sources.folders import is_safe_path
from rayfold.sources.images import open_listed_files
from rayfold.sources.tables import materialize_table
from rayfold.sources.versions import Versions


def _write_partitioned_by_status(
    df: DataFrame, output_dir: str, success_status: str, strict: bool
) -> DataFrame:
    materialized_df = materialize_table(df, output_dir, "status")
    if strict:
        require_status(materialized_df, success_status)
    return materialized_df.filter(materialized_df.status == success_status).drop(
        "status"
    )


def write_decoded_images(
    images: DataFrame, output_dir: str, strict: bool = False
) -> DataFrame:
    """Write decoded images to `status=ok` and other paths to `status=unreadable`.

    If `strict` is set, any unreadable file fails the job.
    """
    return _write_partitioned_by_status(decode_images(images), output_dir, "ok", strict)


def write_attached_images(
    manifest: DataFrame, images: DataFrame, output_dir: str, strict: bool = False
) -> DataFrame:
    """Write manifest rows joined with their pixels to `status=ok`.

    Other rows go to `status=missing` or `status=unreadable`, and fail the job if `strict` is set.
    """
    return _write_partitioned_by_status(
        attach_images(manifest, images), output_dir, "ok", strict
    )


def write_image_scores(
    images: DataFrame,
    model: inference.FrozenModel,
    output_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Write each image's scores to `status=scored` and other paths to `status=unreadable`."""
    return _write_partitioned_by_status(
        inference.batch_inference(images, model), output_dir, "scored", strict
    )


def load_manifest_images(
    manifest: DataFrame, root: str, *, jpeg: bool = False, strict: bool = False
) -> DataFrame:
    """Load each manifest row's image from `root`, returning its RGB pixels, raw `labels`, `n_bytes` and `status`.

    Only files listed in the manifest are opened. The status is `bad_path` (null or could escape `root`), `missing`,
    `unreadable` or `ok`. If `strict` is set, any status other than `ok` fails the job. Set `jpeg` to read JPEG
    files as well as PNGs. Columns outside the manifest schema are passed through.
    """
    passthrough_columns = [
        name for name in manifest.columns if name not in MANIFEST_COLUMNS
    ]
    files_df = open_listed_files(
        manifest.select(
            *passthrough_columns, "image_path", pack_labels().alias("labels")
        ),
        root,
        jpeg,
    )
    status = when(is_safe_path(col("image_path")), file_status()).otherwise("bad_path")
    decoded_df = map_image_rows(files_df, RGB_PIXELS.render, RGB_PIXELS.columns)
    if strict:
        error_message = format_string("image %s is %s", "image_path", status)
        decoded_df = decoded_df.filter(
            assert_true(status == "ok", error_message).isNull()
        )
    return decoded_df.select(
        *passthrough_columns,
        "image_path",
        status.alias("status"),
        "n_bytes",
        *RGB_PIXELS.names,
        "labels",
    )


def extend_feature_table(
    images: DataFrame,
    model: inference.FrozenModel,
    table_path: str,
    images_per_part: int = IMAGES_PER_PART,
) -> None:
    """Append features for images not yet in the table, committing after each chunk from `iter_pending_chunks`.

    An interrupted job loses at most one chunk. Unreadable files are recorded in each chunk's `quarantine`
    and are not retried.
    """
    versions = Versions(images.sparkSession, table_path)

    def commit_chunk(chunk_df: DataFrame) -> None:
        with versions.publish() as version_dir:
            features = materialize_table(
                inference.extract_features(chunk_df, model), f"{version_dir}/features"
            )
            features.filter("NOT readable").select("image_path").write.parquet(
                f"{version_dir}/quarantine"
            )

    for chunk_df in iter_pending_chunks(
        images, read_extracted(images.sparkSession, versions), images_per_part
    ):
        commit_chunk(chunk_df)
    if not versions.folders:
        commit_chunk(images)
