"""Scale an operator's shuffle partition count with its input size."""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from wardlens.operators.salting import input_bytes
from wardlens.session import changed_settings, shuffle_partitions

# Stored text expands to several times its size when decompressed and split into shingles or windows.
_INPUT_BYTES_PER_PARTITION = 32 << 20
_MAX_PARTITIONS = 1 << 17


def scale_shuffle_partitions(df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily increase ``spark.sql.shuffle.partitions`` if it is too low for the input size of ``df``.

    Adaptive query execution coalesces small partitions but does not split aggregation or window partitions, so with a
    fixed count their tasks would grow with the corpus. The setting is left unchanged if it is already high enough or
    the input size is unknown.
    """
    spark = df.sparkSession
    target_partitions = min(
        math.ceil((input_bytes(df) or 0) / _INPUT_BYTES_PER_PARTITION), _MAX_PARTITIONS
    )
    conf_overrides = (
        {"spark.sql.shuffle.partitions": str(target_partitions)}
        if target_partitions > shuffle_partitions(spark)
        else {}
    )
    return changed_settings(spark, conf_overrides)
