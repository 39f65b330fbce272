"""Patient-level manifest splits that prevent leakage between training and validation sets."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    try_divide,
)

from rayfold.defaults import BATCH_SIZE, SEED, SPLIT_WEIGHTS
from rayfold.functions.draws import assign_split
from rayfold.functions.labels import finding_name, pack_labels
from rayfold.functions.paths import extract_group_key
from rayfold.operators.joins import skew_join
from rayfold.operators.labels import DEFAULT_POLICY, LabelPolicy, per_label_policy
from rayfold.runtime import create_local_df
from rayfold.schema import FINDINGS, N_FINDINGS


@dataclass(frozen=True)
class Preparation:
    """Label policy and patient split settings used to turn a raw manifest into training data."""

    policy: LabelPolicy = DEFAULT_POLICY
    weights: Mapping[str, float] = field(default_factory=SPLIT_WEIGHTS.copy)
    seed: int = SEED

    def split(self, patient: Column | None = None) -> Column:
        """Return the split for `patient` (parsed from `image_path` by default), or null if there is no patient."""
        return assign_split(
            extract_group_key() if patient is None else patient, self.weights, self.seed
        )

    def to_json(self) -> dict:
        """Serialize the settings to a JSON-compatible dict. Equivalent settings produce equal dicts."""
        return {
            "blank": dict(zip(FINDINGS, self.policy.blank_values)),
            "uncertain": dict(zip(FINDINGS, self.policy.uncertain_values)),
            "weights": [[name, weight] for name, weight in self.weights.items()],
            "seed": self.seed,
        }

    @classmethod
    def from_json(cls, config: dict) -> "Preparation":
        """Deserialize settings produced by `to_json`."""
        return cls(
            LabelPolicy(config["blank"], config["uncertain"]),
            dict(config["weights"]),
            config["seed"],
        )


DEFAULT_PREPARATION = Preparation()


def has_patient() -> Column:
    """Check that `image_path` has enough segments to contain a patient ID."""
    return expr("(substring_index(image_path, '/', 2) != image_path) IS TRUE")


def prepare_splits(
    manifest: DataFrame, preparation: Preparation = DEFAULT_PREPARATION
) -> DataFrame:
    """Drop rows without a patient, apply the label policy and add `split`.

    The split is a deterministic function of the patient, so this is a single projection with no patient lookup,
    join or shuffle. It works on both batch and streaming DataFrames.
    """
    relabelled_df = per_label_policy(manifest.filter(has_patient()), preparation.policy)
    return relabelled_df.withColumn("split", preparation.split())


def count_rows_by_patient(manifest: DataFrame) -> DataFrame:
    """Count the manifest rows per `patient` as `n_rows`."""
    by_patient = manifest.filter(has_patient()).groupBy(
        extract_group_key().alias("patient")
    )
    return by_patient.agg(count("*").alias("n_rows"))


def assign_patient_splits(
    patients: DataFrame, weights: Mapping[str, float] = SPLIT_WEIGHTS, seed: int = SEED
) -> DataFrame:
    """Assign each patient a random `split` according to `weights`, which may define any number of splits."""
    return patients.withColumn("split", assign_split(col("patient"), weights, seed))


def filter_by_patients(manifest: DataFrame, patients: DataFrame) -> DataFrame:
    """Filter the manifest to rows whose patient appears in the `patient` column of `patients`."""
    keyed_df = manifest.withColumn("patient", extract_group_key())
    return skew_join(
        keyed_df, patients.select("patient").distinct(), "patient", "left_semi"
    ).select(*manifest.columns)


def pad_missing_splits(df: DataFrame, split_names: list[str]) -> DataFrame:
    """Add a placeholder row of nulls per split so that aggregating by `split` includes empty splits."""
    placeholder_df = create_local_df(
        df.sparkSession, [(name,) for name in split_names], "split string"
    )
    return df.unionByName(placeholder_df, allowMissingColumns=True)


def _count_rows_by_split_and_patient(
    manifest: DataFrame, preparation: Preparation
) -> DataFrame:
    """Return `split` and `n_rows` per `patient`. Rows without a patient are counted together under split `none`."""
    patient_counts = manifest.groupBy(extract_group_key().alias("patient")).agg(
        count("*").alias("n_rows")
    )
    return patient_counts.withColumn(
        "split", coalesce(preparation.split(col("patient")), lit("none"))
    )


def _aggregate_split_sizes(
    patient_counts: DataFrame, split_names: list[str]
) -> DataFrame:
    return (
        pad_missing_splits(patient_counts, split_names)
        .groupBy("split")
        .agg(
            expr("coalesce(sum(n_rows), 0) AS n_rows"),
            count("patient").alias("n_patients"),
        )
    )


def split_sizes(
    train_df: DataFrame,
    test_df: DataFrame,
    preparation: Preparation = DEFAULT_PREPARATION,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Count the rows, patients and batches in each split, the test set and the unassigned rows (`none`)."""
    patient_counts = _count_rows_by_split_and_patient(
        train_df, preparation
    ).unionByName(
        _count_rows_by_split_and_patient(test_df, preparation).withColumn(
            "split", lit("test")
        )
    )
    return _aggregate_split_sizes(
        patient_counts, [*preparation.weights, "none", "test"]
    ).selectExpr(
        "*",
        f"CASE split WHEN 'none' THEN 0 WHEN 'train' THEN n_rows DIV {batch_size}"
        f" ELSE (n_rows + {batch_size - 1}) DIV {batch_size} END AS n_batches",
        "sum(n_rows) OVER (PARTITION BY split = 'test') AS n_source_rows",
    )


def split_label_distribution(
    manifest: DataFrame, preparation: Preparation = DEFAULT_PREPARATION
) -> DataFrame:
    """Compute the prepared label distribution per split and finding, with the mean label across all splits."""
    label_counts = (
        prepare_splits(manifest, preparation)
        .select("split", posexplode(pack_labels("double")).alias("finding_no", "label"))
        .filter("label BETWEEN 0 AND 1")
        .groupBy("split", "finding_no")
        .agg(
            expr("count(*) AS n_labels"),
            expr("count_if(label = 1) AS n_positive"),
            expr("count_if(label = 0) AS n_negative"),
            expr("sum(label) AS label_sum"),
        )
    )
    finding_window = Window.partitionBy("finding_no")
    overall_mean = try_divide(
        F.sum("label_sum").over(finding_window), F.sum("n_labels").over(finding_window)
    )
    return (
        _aggregate_split_sizes(
            _count_rows_by_split_and_patient(
                manifest.filter(has_patient()), preparation
            ),
            list(preparation.weights),
        )
        .withColumn("finding_no", expr(f"explode(sequence(0, {N_FINDINGS - 1}))"))
        .join(label_counts, ["split", "finding_no"], "left")
        .fillna(0)
        .select(
            "split",
            finding_name(),
            "n_rows",
            "n_patients",
            "n_positive",
            "n_negative",
            expr("n_labels - n_positive - n_negative AS n_soft"),
            try_divide("label_sum", "n_labels").alias("mean_label"),
            overall_mean.alias("overall_mean"),
        )
    )
