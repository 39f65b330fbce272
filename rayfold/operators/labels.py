"""Label policies that map blank and uncertain labels to training targets."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    isnan,
    posexplode,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from rayfold.defaults import BLANK_VALUE, UNCERTAIN_VALUE
from rayfold.functions.labels import (
    finding_name,
    finding_names,
    label_kind,
    pack_labels,
)
from rayfold.functions.paths import extract_group_key
from rayfold.operators.joins import cross_join_variants
from rayfold.runtime import collect_bounded
from rayfold.schema import FINDINGS

MAX_POLICY_ROWS = 100_000

# Theta sketches retain 2**14 hashes: patient counts are exact up to that size, with about 0.8% error beyond it.
_SKETCH_BITS = 14

PolicyValue = float | Mapping[str, float]


def _expand_per_finding(value: PolicyValue, default: float) -> list[float]:
    """Expand a scalar or mapping to one value per finding, using `default` for omitted findings."""
    by_finding = value if isinstance(value, Mapping) else dict.fromkeys(FINDINGS, value)
    if unknown := set(by_finding) - set(FINDINGS):
        raise ValueError(f"unknown findings: {sorted(unknown)}")
    if not all(0 <= target <= 1 for target in by_finding.values()):
        raise ValueError(f"policy values must lie in [0, 1]: {value}")
    return [float(by_finding.get(finding, default)) for finding in FINDINGS]


@dataclass(frozen=True)
class LabelPolicy:
    """Target values for blank and uncertain labels, each either a scalar or a per-finding mapping."""

    blank: PolicyValue = BLANK_VALUE
    uncertain: PolicyValue = UNCERTAIN_VALUE

    @property
    def blank_values(self) -> list[float]:
        """Per-finding target values for blank labels."""
        return _expand_per_finding(self.blank, BLANK_VALUE)

    @property
    def uncertain_values(self) -> list[float]:
        """Per-finding target values for uncertain labels."""
        return _expand_per_finding(self.uncertain, UNCERTAIN_VALUE)


DEFAULT_POLICY = LabelPolicy()


def fill_blank_labels(
    manifest_df: DataFrame, value: PolicyValue = BLANK_VALUE
) -> DataFrame:
    """Fill null labels and cast label columns to double. Nulls in other columns are preserved."""
    targets = zip(FINDINGS, _expand_per_finding(value, BLANK_VALUE))
    return manifest_df.withColumns(
        {
            name: expr(f"coalesce(double({name}), {target!r}D)")
            for name, target in targets
        }
    )


def replace_uncertain_labels(
    manifest_df: DataFrame, value: PolicyValue = UNCERTAIN_VALUE
) -> DataFrame:
    """Replace uncertain (-1) labels. All other labels, including null and invalid ones, are unchanged."""
    targets = zip(FINDINGS, _expand_per_finding(value, UNCERTAIN_VALUE))
    return manifest_df.withColumns(
        {
            name: expr(f"IF({name} = -1, {target!r}D, {name})")
            for name, target in targets
        }
    )


def per_label_policy(
    manifest_df: DataFrame, policy: LabelPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Apply a single policy, which may vary by finding, to a batch or streaming manifest."""
    return replace_uncertain_labels(
        fill_blank_labels(manifest_df, policy.blank), policy.uncertain
    )


def load_policies(policies_df: DataFrame) -> dict[str, LabelPolicy]:
    """Collect a `label_policies` table into a dict keyed by policy name."""
    blank = defaultdict(dict)
    uncertain = defaultdict(dict)
    for row in collect_bounded(
        policies_df, MAX_POLICY_ROWS, "the table of label policies"
    ):
        blank[row.policy_name][row.finding] = row.blank_value
        uncertain[row.policy_name][row.finding] = row.uncertain_value
    return {name: LabelPolicy(blank[name], uncertain[name]) for name in sorted(blank)}


def _policy_vectors(policies_df: DataFrame) -> DataFrame:
    """Pivot to one row per policy, with `blank_values` and `uncertain_values` arrays in `FINDINGS` order."""

    def build_array_sql(column: str, default: float) -> str:
        values = (
            f"coalesce(max({column}) FILTER (WHERE finding = '{name}'), {default}D)"
            for name in FINDINGS
        )
        return f"array({', '.join(values)}) AS {column}s"

    return policies_df.groupBy("policy_name").agg(
        expr(build_array_sql("blank_value", BLANK_VALUE)),
        expr(build_array_sql("uncertain_value", UNCERTAIN_VALUE)),
    )


def apply_label_policies(manifest_df: DataFrame, policies_df: DataFrame) -> DataFrame:
    """Apply every policy in a `label_policies` table in one scan, with no manifest shuffle if they can be inlined."""
    target_exprs = {
        name: expr(
            f"IF({name} = -1, uncertain_values[{index}], coalesce({name}, blank_values[{index}]))"
        )
        for index, name in enumerate(FINDINGS)
    }
    return (
        cross_join_variants(manifest_df, _policy_vectors(policies_df))
        .withColumns(target_exprs)
        .select("policy_name", *manifest_df.columns)
    )


def labels_to_long(manifest_df: DataFrame) -> DataFrame:
    """Unpivot labels into one row per manifest row and finding, with `raw_label` and `label_kind`."""
    long_df = manifest_df.select(
        "image_path", posexplode(pack_labels("double")).alias("finding_no", "raw_label")
    )
    return long_df.select(
        "image_path",
        "finding_no",
        finding_name(),
        "raw_label",
        label_kind(col("raw_label")).alias("label_kind"),
    )


def policy_label_effects(manifest_df: DataFrame, policies_df: DataFrame) -> DataFrame:
    """Compute the class balance of each finding under each policy.

    A policy treats all labels of the same kind identically, so the manifest is pre-aggregated once into at most
    six groups per finding and the policies are applied to those counts rather than to individual rows.
    """
    label_counts_df = (
        labels_to_long(manifest_df)
        .withColumn(
            "label",
            expr(
                "IF(raw_label NOT BETWEEN 0 AND 1 AND raw_label != -1, double('NaN'), raw_label)"
            ),
        )
        .groupBy("finding_no", "label_kind", isnan("label"))
        .agg(count("*").alias("n"), avg("label").alias("label"))
    )
    targets_df = (
        _policy_vectors(policies_df)
        .select("*", posexplode(finding_names()).alias("finding_no", "finding"))
        .join(label_counts_df, "finding_no", "left")
        .selectExpr(
            "policy_name",
            "finding",
            "coalesce(n, 0) AS n",
            "IF(label = -1, uncertain_values[finding_no], coalesce(label, blank_values[finding_no])) AS target",
        )
    )
    valid_filter = "FILTER (WHERE target BETWEEN 0 AND 1)"
    return targets_df.groupBy("policy_name", "finding").agg(
        expr("sum(IF(target = 1, n, 0)) AS n_positive"),
        expr("sum(IF(target = 0, n, 0)) AS n_negative"),
        expr("sum(IF(target > 0 AND target < 1, n, 0)) AS n_soft"),
        expr("sum(IF(target BETWEEN 0 AND 1, 0, n)) AS n_invalid"),
        expr(
            f"try_divide(sum(target * n) {valid_filter}, sum(n) {valid_filter}) AS mean_target"
        ),
    )


def approx_patient_counts(manifest_df: DataFrame) -> DataFrame:
    """Count rows and approximate distinct patients per finding and label kind.

    Only fixed-size theta sketches are shuffled. They retain the smallest hashes, so estimates are unaffected by
    duplicates or row order. Patient IDs are hashed first because the sketch ignores empty strings.
    """
    patient_id = extract_group_key()
    return (
        manifest_df.filter(patient_id.isNotNull())
        .select(
            xxhash64(patient_id).alias("patient"), pack_labels("double").alias("labels")
        )
        .select("patient", posexplode("labels").alias("finding_no", "label"))
        .groupBy("finding_no", label_kind(col("label")).alias("label_kind"))
        .agg(
            count("*").alias("n_rows"),
            theta_sketch_agg("patient", _SKETCH_BITS).alias("sketch"),
        )
        .select(
            finding_name(),
            "label_kind",
            "n_rows",
            theta_sketch_estimate("sketch").alias("n_patients"),
        )
    )
