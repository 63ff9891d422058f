"""Store a corpus as a single stream of token ids with random access to every token.

A store is a directory with two Parquet tables, so it works on any file system Spark can write to:

``segments``
    One row per batch of complete documents, with their ``doc_ids``, ``lengths`` and ``n_tokens``
    token ids encoded as ``direct_codes`` ``levels``. Each task writes one range partition
    (``part``) of the sorted documents, and ``offset`` is the token offset within that partition.
``parts``
    One row per partition, with the global offset of its ``first_token``. This table is written
    last, so a store without it is incomplete.
"""

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from creditmart.llm import direct_codes
from creditmart.llm.batches import CHUNK_BYTES, Batches, lengths_to_offsets, chunks
from creditmart.llm.frames import select_id_and_text, write_large_rows
from creditmart.llm.tokenizing import encoder_for
from creditmart.operators.joins import skew_join
from creditmart.session import create_small_df

_LEVEL_TYPE = pa.struct(
    [
        ("width", pa.int32()),
        *[(name, pa.binary()) for name in ("chunks", "goes_on", "ranks")],
    ]
)
_SEGMENT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("part", "offset", "n_tokens")]
    + [(name, pa.list_(pa.int64())) for name in ("doc_ids", "lengths")]
    + [("levels", pa.list_(_LEVEL_TYPE))]
)
_PART_SCHEMA = "part bigint, first_token bigint"

# Positions are matched to segments with an equi-join on pages of 2**18 tokens.
_PAGE_BITS = 18


@dataclass(frozen=True)
class TokenStore:
    """The token ids of a corpus, in ascending order of ``doc_id``."""

    spark: SparkSession
    path: str

    def write(
        self,
        documents: DataFrame,
        tokenizer_path: str,
        eos_id: int,
        word_by_word: bool = False,
        segment_bytes: int = CHUNK_BYTES,
    ) -> None:
        """Tokenize each text without truncation, append ``eos_id``, and write a new store.

        ``tokenizer_path`` is read only on the driver. ``word_by_word`` is much faster and produces
        the same ids if the tokenizer splits on whitespace and discards it. Each segment holds
        about ``segment_bytes`` of text, or a single longer text.

        Null or empty text is encoded as just ``eos_id``. All rows are stored, including
        duplicates. Null ids sort first, and ties on id are broken by a hash of the text. Empty
        input produces an empty store.
        """
        with open(tokenizer_path, encoding="utf-8") as file:
            tokenizer_json = self.spark.sparkContext.broadcast(file.read())

        def encode(batches: Batches) -> Batches:
            encoder = encoder_for(tokenizer_json.value)
            offset = 0
            tokenize = encoder.word_by_word if word_by_word else encoder.whole_texts
            for chunk in chunks(batches, segment_bytes):
                ids, lengths = tokenize(chunk["text"])
                ids = np.insert(ids, np.cumsum(lengths), eos_id)
                segment = {
                    "part": TaskContext.get().partitionId(),
                    "offset": offset,
                    "n_tokens": len(ids),
                    "doc_ids": chunk["doc_id"].to_pylist(),
                    "lengths": lengths + 1,
                    "levels": [asdict(level) for level in direct_codes.encode(ids)],
                }
                yield pa.RecordBatch.from_pylist([segment], _SEGMENT_SCHEMA)
                offset += len(ids)

        ordered = select_id_and_text(documents).orderBy("doc_id", F.xxhash64("text"))
        segments = ordered.mapInArrow(encode, from_arrow_schema(_SEGMENT_SCHEMA))
        write_large_rows(segments, f"{self.path}/segments")

        # Collects only one row per non-empty partition.
        sizes = sorted(
            self._stored_segments().groupBy("part").sum("n_tokens").collect()
        )
        starts = lengths_to_offsets([size for _, size in sizes]).tolist()
        parts = [(part, start) for (part, _), start in zip(sizes, starts)]
        create_small_df(self.spark, parts, _PART_SCHEMA).coalesce(1).write.parquet(
            f"{self.path}/parts"
        )

    def documents(self) -> DataFrame:
        """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

        ``ids`` is a binary column of little-endian unsigned 32-bit integers.
        """

        def decode(batches: Batches) -> Batches:
            for batch in batches:
                for segment in batch.to_struct_array():
                    offsets = lengths_to_offsets(segment["lengths"].values)
                    ids = direct_codes.decode(_levels(segment), offsets[-1])
                    columns = {
                        "doc_id": segment["doc_ids"].values,
                        "start": segment["start"].as_py() + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": [
                            tokens.tobytes() for tokens in np.split(ids, offsets[1:-1])
                        ],
                    }
                    yield pa.record_batch(columns)

        segments = self._segments().select("start", "doc_ids", "lengths", "levels")
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return segments.mapInArrow(decode, schema)

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct ``position``, decoding only those tokens.

        Null and out-of-range positions are dropped.
        """
        segments = self._segments()
        last_position = F.col("start") + F.col("n_tokens") - 1
        page_ids = F.sequence(
            F.shiftright("start", _PAGE_BITS), F.shiftright(last_position, _PAGE_BITS)
        )
        pages = segments.select("start", "n_tokens", F.explode(page_ids).alias("page"))
        lookups = positions.select(F.col("position").cast("bigint")).distinct()
        lookups = lookups.withColumn("page", F.shiftright("position", _PAGE_BITS))
        positions_by_segment = (
            skew_join(lookups, pages, ["page"])
            .where(F.col("position").between(F.col("start"), last_position))
            .groupBy("start")
            .agg(F.collect_list("position").alias("positions"))
        )

        def lookup_tokens(batches: Batches) -> Batches:
            for batch in batches:
                for segment in batch.to_struct_array():
                    offsets = segment["positions"].values.to_numpy()
                    ids = direct_codes.access(
                        _levels(segment), offsets - segment["start"].as_py()
                    )
                    yield pa.record_batch(
                        {"position": offsets, "token_id": ids.astype(np.int64)}
                    )

        matched_segments = segments.select("start", "levels").join(
            positions_by_segment, "start"
        )
        return matched_segments.mapInArrow(
            lookup_tokens, "position bigint, token_id bigint"
        )

    def _stored_segments(self) -> DataFrame:
        return self.spark.read.schema(from_arrow_schema(_SEGMENT_SCHEMA)).parquet(
            f"{self.path}/segments"
        )

    def _segments(self) -> DataFrame:
        parts = F.broadcast(
            self.spark.read.schema(_PART_SCHEMA).parquet(f"{self.path}/parts")
        )
        start = F.col("first_token") + F.col("offset")
        return self._stored_segments().join(parts, "part").withColumn("start", start)


def _levels(segment: pa.StructScalar) -> list[direct_codes.Level]:
    return [direct_codes.Level(**level) for level in segment["levels"].as_py()]
