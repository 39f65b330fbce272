"""Read and write channel statistics as one headerless CSV line of three means and three standard deviations."""

from pyspark.sql import Row, SparkSession

from rayfold.operators.statistics import ChannelStats, parse_stats_lines
from rayfold.runtime import collect_bounded
from rayfold.schema import STATISTICS_COLUMNS
from rayfold.sources import files

STATISTICS_FILE = "image_statistics.csv"


def write_channel_stats(spark: SparkSession, stats: Row | None, path: str) -> None:
    """Write the six channel statistics. No file is written if they are missing, as for a directory with no images."""
    if stats and stats[STATISTICS_COLUMNS[0]] is not None:
        files.write_bytes(
            spark,
            path,
            ", ".join(repr(stats[name]) for name in STATISTICS_COLUMNS).encode(),
        )


def read_channel_stats(spark: SparkSession, path: str) -> ChannelStats:
    """Read a channel statistics file. Raise ValueError if its values are not valid for normalization."""
    lines_df = spark.read.text(path).toDF("stats_line").filter("trim(stats_line) != ''")
    rows = collect_bounded(parse_stats_lines(lines_df), 1, path)
    if not rows or rows[0].mean_r is None:
        raise ValueError(
            f"{path} does not hold three means and three positive deviations"
        )
    return ChannelStats.from_row(rows[0])
