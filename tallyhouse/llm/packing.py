"""Pack tokenised documents into fixed-length training sequences with little padding.

Only a length histogram is collected to the driver. The resulting packing plan is broadcast as a
small slot table, and each piece is assigned a slot by its rank in size order. Ranks are computed
with range partitioning, which spreads a frequent size over many tasks to avoid skew.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    expr,
    least,
    lit,
    rpad,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import Ragged, lengths_to_offsets, chunk_ranges, expand_runs
from tallyhouse.llm.bpe import ID_BYTES, build_text_encoder
from tallyhouse.llm.packing_plan import PackingPattern, plan_packing
from tallyhouse.llm.texts import limit_arrow_batches, text_or_empty
from tallyhouse.operators.keys import assign_keys
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import create_small_df

WINDOW = 4096
SIZE_CLASSES = 512

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def tokenise_and_split(
    docs: DataFrame, tokenizer_path: str, eos_id: int, window: int = WINDOW
) -> DataFrame:
    """Tokenise each full text, append ``eos_id``, and split documents longer than ``window``.

    Each output piece has a ``doc_id``, its ``start`` and ``length`` in tokens, the document's total
    ``doc_tokens``, and its token ``ids`` as little-endian 32-bit integers. A null or empty text
    yields only ``eos_id``. Every row is treated as a document, even if its id is null or
    duplicated. Other columns are ignored.
    """
    limit_arrow_batches(docs.sparkSession)
    encode = build_text_encoder(tokenizer_path)
    column_names = [column.split()[0] for column in _PIECE_SCHEMA.split(",")]

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunk_ranges(Ragged.of_bytes(batch["text"]).bounds):
                tokens = encode(batch["text"][start:stop])
                doc_lengths = tokens.lengths + 1
                doc_idx, piece_idx = expand_runs(-(-doc_lengths // window))
                lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * window, window)
                ids_with_eos = np.insert(tokens.values, tokens.bounds[1:], eos_id)
                ids = (
                    Ragged(ids_with_eos, lengths_to_offsets(lengths))
                    .to_bytes()
                    .cast(pa.binary())
                )
                doc_ids = batch["doc_id"].take(start + doc_idx)
                yield pa.record_batch(
                    [doc_ids, piece_idx * window, lengths, doc_lengths[doc_idx], ids],
                    column_names,
                )

    texts_df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts_df.mapInArrow(tokenise_batches, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    window: int = WINDOW,
    size_classes: int = SIZE_CLASSES,
    depth: int = 3,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, overwriting those columns if present.

    Each row must have a ``length`` from 1 to ``window``, or ``ValueError`` is raised. Sequence ids
    are consecutive from 0, and pieces are contiguous within a sequence. For planning, lengths are
    rounded up into at most ``size_classes`` buckets and combined in patterns of up to ``depth``
    pieces. Pieces in the same bucket are assigned slots in row-hash order, so the result does not
    depend on partitioning. Duplicate rows each get their own slot, and empty input gives empty
    output.
    """
    bucket_width = -(-window // size_classes)
    capacity = window // bucket_width
    length = col("row.length")
    size = when(
        length.between(1, window), least(ceil(length / bucket_width), lit(capacity))
    )
    sized_df = materialize(
        pieces.drop("sequence_id", "offset")
        .select(struct("*").alias("row"))
        .select("row", size.alias("size"), xxhash64(to_json("row")).alias("draw"))
    )
    histogram = dict(sized_df.groupBy("size").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {window}"
        )
    slots_df = _slots(
        pieces.sparkSession, histogram, plan_packing(histogram, capacity, depth)
    )

    ranked_df = assign_keys(sized_df, "rank", ["size", "draw"])
    slot_idx = col("rank") - col("first_rank")
    assigned_df = (
        ranked_df.join(broadcast(slots_df), "size")
        .filter((slot_idx >= 0) & (slot_idx < col("per_sequence") * col("sequences")))
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) div per_sequence")
        )
    )
    window_spec = Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
    offset = F.sum(length).over(window_spec) - length
    return assigned_df.select("row.*", "sequence_id", offset.alias("offset"))


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Return one row per sequence: ``ids`` padded to ``window``, ``doc_ids`` and ``lengths``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            rpad(token_ids, window * ID_BYTES, padding).alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def _slots(
    spark: SparkSession, histogram: dict[int, int], plan: Counter[PackingPattern]
) -> DataFrame:
    """Build the slot table, with one row per pattern and distinct size in that pattern.

    The number of size classes limits how large the table can get.
    """
    sizes = sorted(histogram)
    last_rank = dict(
        zip(sizes, accumulate(map(histogram.get, sizes), initial=0), strict=False)
    )
    rows, first_sequence = [], 0
    for pattern, num_sequences in sorted(plan.items(), reverse=True):
        for size, per_sequence in Counter(pattern).items():
            rows.append(
                (size, last_rank[size] + 1, per_sequence, first_sequence, num_sequences)
            )
            last_rank[size] += per_sequence * num_sequences
        first_sequence += num_sequences
    schema_ddl = "size long, first_rank long, per_sequence long, first_sequence long, sequences long"
    return create_small_df(spark, rows, StructType.fromDDL(schema_ddl))
