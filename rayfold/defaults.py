"""Default study settings. Functions that use a default accept an argument to override it."""

from types import MappingProxyType

SEED = 6250

# Label policy: target values for blank (not mentioned) and uncertain (-1) findings.
BLANK_VALUE = 0.0
UNCERTAIN_VALUE = 0.66

# Fraction of patients and output file name for each split.
SPLIT_WEIGHTS = MappingProxyType({"train": 0.75, "valid": 0.25})
SPLIT_FILES = MappingProxyType(
    {"train": "train_train", "valid": "train_valid", "test": "valid"}
)

# Images: training path prefix, network input side length, and number of files sampled to estimate statistics.
TRAINING_FOLDER = "xray/train/"
IMAGE_SIZE = 224
STATISTICS_SAMPLE_SIZE = 2000

# Per-channel (RGB) means and standard deviations expected by networks pretrained on ImageNet.
PRETRAINED_MEANS = (0.485, 0.456, 0.406)
PRETRAINED_STDS = (0.229, 0.224, 0.225)

# Training.
N_FEATURES = 64
EPOCHS = 10
BATCH_SIZE = 64
LEARNING_RATE = 0.001
REPORT_INTERVAL = 10
