"""Token counts per document of flat token files that have no index.

A stream is a folder of files read in the order of their names: token ids of
fixed width one after another, each document followed by an end id.  Documents
may run on from file to file.  Every file is searched block by block for end
ids; running totals over the blocks then stitch documents that cross a
boundary.  A file must fit Spark's binary reader (2 GB).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.stored import stored
from tessera.operators.scan import running_agg

BLOCK_TOKENS = 1 << 20


def _search(end_id: int, kind: str, block_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                ids = np.frombuffer(content.as_buffer(), np.uint8)
                ids = ids[: len(ids) // np.dtype(kind).itemsize * np.dtype(kind).itemsize].view(kind)
                for at in range(0, len(ids), block_tokens):
                    block = ids[at: at + block_tokens]
                    ends = np.flatnonzero(block == end_id).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path.as_py()]), pa.array([at // block_tokens], pa.int64()), pa.array([len(block)], pa.int64()),
                         pa.array([ends], pa.list_(pa.int32()))], ["path", "block", "n", "ends"])
    return run


def document_lengths(spark: SparkSession, folder: str, end_id: int, kind: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``first_token, n_tokens, ended`` for every document of the stream in ``folder``.

    ``kind`` is the numpy type of an id.  Empty documents count with 0 tokens.
    Tokens after the last end id form a document with ``ended`` false; an
    incomplete id at the end of a file is ignored.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    blocks = stored(files.mapInArrow(_search(end_id, kind, block_tokens), "path string, block bigint, n bigint, ends array<int>"), "blocks")
    sized = running_agg(blocks, [], F.struct("path", "block"), "n", "offset", "sum")
    last = F.col("offset") + F.element_at("ends", -1)
    known = running_agg(sized, [], "offset", F.when(F.size("ends") > 0, last), "before", "max")
    bounds = known.withColumn("bounds", F.concat(
        F.array(F.coalesce("before", F.lit(-1).cast("bigint"))), F.transform("ends", lambda e: F.col("offset") + e)))
    closed = bounds.where(F.size("ends") > 0).select(F.explode(F.arrays_zip(
        F.slice("bounds", 1, F.size("ends")).alias("a"), F.slice("bounds", 2, F.size("ends")).alias("b"))).alias("d"))
    tail = sized.agg(F.max(F.col("offset") + F.col("n")).alias("total"), F.max(F.when(F.size("ends") > 0, last)).alias("last"))
    first = F.coalesce(F.col("last"), F.lit(-1)) + 1
    return closed.select((F.col("d.a") + 1).alias("first_token"), (F.col("d.b") - F.col("d.a") - 1).alias("n_tokens"), F.lit(True).alias("ended")).unionByName(
        tail.where(F.col("total") > first).select(first.alias("first_token"), (F.col("total") - first).alias("n_tokens"), F.lit(False).alias("ended")))
