"""Finding names and table schemas."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Finding names as they appear in manifest headers. All label and score vectors use this order.
FINDING_TITLES = (
    "No Finding",
    "Enlarged Cardiomediastinum",
    "Cardiomegaly",
    "Lung Opacity",
    "Lung Lesion",
    "Edema",
    "Consolidation",
    "Pneumonia",
    "Atelectasis",
    "Pneumothorax",
    "Pleural Effusion",
    "Pleural Other",
    "Fracture",
    "Support Devices",
)
FINDINGS = tuple(title.lower().replace(" ", "_") for title in FINDING_TITLES)
N_FINDINGS = len(FINDINGS)

MANIFEST_HEADER = ("Path", "Sex", "Age", "Frontal/Lateral", "AP/PA", *FINDING_TITLES)
MANIFEST = StructType(
    [
        StructField("image_path", StringType()),
        StructField("sex", StringType()),
        StructField("age", IntegerType()),
        StructField("frontal_lateral", StringType()),
        StructField("ap_pa", StringType()),
        *(StructField(finding, DoubleType()) for finding in FINDINGS),
    ]
)
MANIFEST_COLUMNS = tuple(MANIFEST.fieldNames())

# The six columns of a channel statistics file, in file order.
STATISTICS_COLUMNS = ("mean_r", "mean_g", "mean_b", "std_r", "std_g", "std_b")

# A pass is one full iteration over the training or validation set, for a given run and epoch.
EPOCH_KEYS = ("run_id", "epoch_no")
PASS_KEYS = (*EPOCH_KEYS, "phase")
BATCH_KEYS = (*PASS_KEYS, "batch_no")
SLOT_KEYS = (*BATCH_KEYS, "slot_no")

TABLES: dict[str, StructType | str] = {
    "train_manifest": MANIFEST,
    "test_manifest": MANIFEST,
    "manifest_lines": "delivery_id bigint, line_no bigint, received_at timestamp, line_text string",
    "image_files": "image_path string, modified_at timestamp, file_bytes binary",
    "image_features": "image_path string, features array<float>",
    "pass_outputs": (
        "run_id bigint, epoch_no int, phase string, batch_no bigint, slot_no int, "
        "targets array<float>, scores array<float>, logged_at timestamp"
    ),
    "test_scores": "run_id bigint, image_path string, scores array<float>, scored_at timestamp",
    "batch_log": (
        "run_id bigint, epoch_no int, phase string, batch_no bigint, batch_size int, "
        "loss double, auc double, finding_aucs array<double>, logged_at timestamp"
    ),
    "training_runs": (
        "run_id bigint, policy_name string, architecture string, pretrained boolean, "
        "learning_rate double, started_at timestamp, stats_line string"
    ),
    "label_policies": "policy_name string, finding string, blank_value double, uncertain_value double",
    "saved_heads": "run_id bigint, finding string, weights array<double>, bias double",
    "frozen_network": "layer_no int, unit_no int, weights array<double>, bias double",
}
