"""Load trained ONNX models, such as an exported ResNet or DenseNet. Requires `onnxruntime` on the executors."""

from collections.abc import Callable
from functools import lru_cache, partial

import numpy as np
from pyspark import SparkFiles, TaskContext
from pyspark.sql import SparkSession

from rayfold.defaults import IMAGE_SIZE
from rayfold.operators.inference import TensorModel
from rayfold.operators.statistics import PRETRAINED_STATS, ChannelStats
from rayfold.sources import files


def read_onnx_model(
    spark: SparkSession,
    path: str,
    stats: ChannelStats = PRETRAINED_STATS,
    size: int = IMAGE_SIZE,
) -> TensorModel:
    """Load an ONNX model whose only input is normalized tensors and whose first output is features or scores.

    Executors fetch the file directly, and each Python worker caches the model across tasks. Spark identifies
    the file by its base name, so model file names must be unique within an application.
    """
    spark.sparkContext.addFile(files.qualify_path(spark, path))
    return TensorModel(partial(_load_network, path.rpartition("/")[2]), stats, size)


@lru_cache(maxsize=1)
def _load_network(name: str) -> Callable[[np.ndarray], np.ndarray]:
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = TaskContext.get().cpus()
    session = onnxruntime.InferenceSession(SparkFiles.get(name), options)
    (tensor_input,) = session.get_inputs()
    return lambda tensors: session.run(None, {tensor_input.name: tensors})[0].reshape(
        len(tensors), -1
    )
