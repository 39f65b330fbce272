"""What an image path such as `xray/train/patient00000123/study2/view1_frontal.png` tells."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, get, lit, nullif, split

_FOLDER_SEGMENT = 1
_PATIENT_SEGMENT = 2


def extract_group_key(
    path: Column | str = "image_path", segment: int = _PATIENT_SEGMENT
) -> Column:
    """Extract a `/`-delimited path segment (the patient by default) verbatim, even if empty; null if missing."""
    return get(split(path, "/", segment + 2), segment)


def folder_of(path: Column | str = "image_path") -> Column:
    """Extract the dataset folder, such as `train` or `test`, from an image path."""
    return extract_group_key(path, _FOLDER_SEGMENT)


def resolve_paths(root: str, path: Column | str = "image_path") -> Column:
    """Prepend `root` to the path without normalizing it. Null or empty paths refer to no file and return null."""
    return concat(lit(root), nullif(path, lit("")))
