"""Store packed training sequences as Parquet, with the metadata a trainer needs to read them."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from isotach.llm.packing import (
    CONTEXT_TOKENS,
    SEQUENCE_SCHEMA,
    SHARD_TOKENS,
    Vocabulary,
    pack_documents,
)
from isotach.workspace import Folder

# A trainer reads one row group at a time, and each write task buffers one in memory.
ROW_GROUP_BYTES = 32 << 20


@dataclass(frozen=True)
class Manifest:
    """Corpus metadata: matrix shape and dtype, vocabulary, and sequence, document and token counts."""

    context: int
    id_type: str
    end_of_text: int
    vocabulary_sha256: str
    n_sequences: int
    n_documents: int
    n_tokens: int

    def matrix(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Decode PyArrow ``input_ids`` or ``position_ids`` into a matrix with one row per sequence."""
        return np.frombuffer(b"".join(column.to_pylist()), self.id_type).reshape(
            -1, self.context
        )


class PackedCorpus:
    """A directory containing ``sequences/*.parquet`` and a ``manifest``.

    Spark commits the sequences, so failed or duplicate task attempts are safe. The manifest
    is written last, so its presence marks the corpus as complete.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def write(
        self,
        docs: DataFrame,
        vocabulary: Vocabulary,
        context: int = CONTEXT_TOKENS,
        shard_tokens: int = SHARD_TOKENS,
    ) -> None:
        """Pack ``docs`` with :func:`pack_documents` and write them. The corpus must not exist yet.

        Empty input produces no sequences and a manifest with zero counts.
        """
        observation = Observation()
        sequences = pack_documents(docs, vocabulary, context, shard_tokens).observe(
            observation,
            F.count("*").alias("n_sequences"),
            F.expr(
                "sum(size(doc_ids) - size(array_remove(doc_offsets, 0L))) AS n_documents"
            ),
            F.sum("n_tokens").alias("n_tokens"),
        )
        write_options = {
            "parquet.block.size": ROW_GROUP_BYTES,
            "parquet.enable.dictionary": False,
        }
        sequences.write.options(**write_options).parquet(self._folder / "sequences")
        manifest = Manifest(
            context,
            vocabulary.id_type(context).str,
            vocabulary.end_of_text,
            vocabulary.digest(),
            **{name: count or 0 for name, count in observation.get.items()},
        )
        self._folder.put_once("manifest", json.dumps(asdict(manifest), indent=2))

    def manifest(self) -> Manifest:
        """Read the corpus manifest."""
        return Manifest(**json.loads(self._folder.get("manifest")))

    def sequences(self) -> DataFrame:
        """Read the stored sequences, using the output schema of :func:`pack_documents`."""
        if not self._folder.holds("manifest"):
            raise FileNotFoundError(
                f"{self._folder.path} holds no complete packed corpus"
            )
        reader = self._spark.read.schema(from_arrow_schema(SEQUENCE_SCHEMA))
        return reader.parquet(self._folder / "sequences")
