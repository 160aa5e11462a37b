"""Small helpers for functions that receive texts as Arrow arrays."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

#: The white space that separates words: space, tab, and line breaks (0x09-0x0D).
WHITE = b" \t\n\x0b\x0c\r"


#: Rows that Spark hands to a function at a time. Its default of 10,000 suits numbers;
#: as many texts would take much of a worker's memory.
BATCH_ROWS = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def text_function(returns: str):
    """``arrow_udf`` for functions of texts; lowers the session's batch size if need be."""
    conf = SparkSession.active().conf
    if not 0 < int(conf.get(_BATCH_SETTING)) <= BATCH_ROWS:
        conf.set(_BATCH_SETTING, str(BATCH_ROWS))
    return F.arrow_udf(returns)


def utf8(column: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow string array as UTF-8 bytes; NULL becomes empty.

    Few texts at a time are copied, so that a batch of long ones isn't held twice.
    """
    for i in range(0, len(column), 64):
        for text in column.slice(i, 64).cast(pa.large_binary()).to_pylist():
            yield text or b""
