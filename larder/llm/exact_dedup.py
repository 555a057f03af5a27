"""Sort-based exact deduplication. Texts are compared by their bytes, never by hash alone.

Normalised texts are range-partitioned on sampled boundaries, Spark's external sort makes duplicates
adjacent, and each text is compared in full with its neighbour. A boundary may fall inside a large
duplicate group, which distributes that group over many tasks. Only runs that may have been split
are shuffled again to be merged, as one row per run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm import corpus
from larder.llm.corpus import KEY_COLUMNS
from larder.llm.storage import materialize
from larder.llm.survivors import select_kept_rows

# Length of the text prefix used as a range key. Keeps the boundary sample small for long texts.
RANGE_KEY_BYTES = 64

_RUN_SCHEMA = "content binary, members array<struct<rank: long, doc: long, version: long>>, is_cut boolean"


def exact_duplicate_groups(
    docs: DataFrame, keep: str = "smallest", ignore_case: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``normalised`` text per row.

    Texts are duplicates if they are byte-identical, after lower-casing A-Z when ``ignore_case`` is
    set. In each group, the row with the ``smallest`` or ``largest`` id is marked as ``kept``, and
    ``keep_id`` is its id.

    Null texts are treated as empty, and texts are never truncated. Repeated rows count towards
    ``group_size``, but only one row per group is kept. A row with a null id is kept only if all ids
    in its group are null. Other columns are ignored, and empty input gives an empty result.
    """
    return _members(docs, keep, ignore_case).select(
        corpus.restore_doc_id("doc").alias("doc_id"),
        corpus.restore_doc_id("keeper").alias("keep_id"),
        "group_size",
        "kept",
        F.col("content").cast("string").alias("normalised"),
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: str = "smallest", ignore_case: bool = True
) -> DataFrame:
    """Return the rows that ``exact_duplicate_groups`` keeps, with all columns unchanged."""
    group_members = _members(docs, keep, ignore_case)
    return corpus.unpack_documents(
        select_kept_rows(corpus.pack_documents(docs), group_members), docs
    )


def _members(docs: DataFrame, keep: str, ignore_case: bool) -> DataFrame:
    runs = _sort_by_content(docs, keep, ignore_case).mapInArrow(
        _group_adjacent_duplicates, _RUN_SCHEMA
    )
    id_columns = {
        "run": F.monotonically_increasing_id(),
        "task": F.spark_partition_id(),
    }
    runs = materialize(runs.withColumns(id_columns), "sorted-runs")

    run_size = F.size("members").cast("long")
    leader = F.struct(F.col("members")[0].alias("member"), "run")
    complete_runs = runs.filter("NOT is_cut").withColumns(
        {"group_size": run_size, "leader": leader}
    )
    split_runs = runs.filter("is_cut")
    # Replicate each group's totals per task to salt the join key and avoid skew.
    group_totals = split_runs.groupBy("content").agg(
        F.sum(run_size).alias("group_size"),
        F.min(leader).alias("leader"),
        F.explode(F.collect_set("task")).alias("task"),
    )
    return (
        complete_runs.unionByName(
            split_runs.join(group_totals.hint("merge"), ["content", "task"])
        )
        .select("*", F.posexplode("members").alias("place", "member"))
        .select(
            *(F.col("member")[name].alias(name) for name in KEY_COLUMNS),
            F.col("leader.member.doc").alias("keeper"),
            "group_size",
            ((F.col("run") == F.col("leader.run")) & (F.col("place") == 0)).alias(
                "kept"
            ),
            "content",
        )
    )


def _sort_by_content(docs: DataFrame, keep: str, ignore_case: bool) -> DataFrame:
    """Range-partition the rows and sort each partition by ``content``, then by keep priority.

    To avoid skew, texts with the same prefix are partitioned further by content hash (``spread``),
    and duplicates by id and source partition.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")

    def normalize(texts: list[bytes], _) -> dict:
        return {"content": [text.lower() for text in texts] if ignore_case else texts}

    doc_id = corpus.restore_doc_id("doc")
    rank = F.coalesce(doc_id if keep == "smallest" else F.bitwise_not(doc_id), "doc")
    texts = corpus.pack_documents(docs).select(*KEY_COLUMNS, "text")
    normalized = corpus.map_texts(
        texts, normalize, "content binary", keep=KEY_COLUMNS
    ).select(
        F.substring("content", 1, RANGE_KEY_BYTES).alias("head"),
        _spread(F.col("content")).alias("spread"),
        F.struct(rank.alias("rank"), *KEY_COLUMNS).alias("member"),
        F.spark_partition_id().alias("origin"),
        "content",
    )
    partitioned = normalized.repartitionByRange(
        "head", "spread", "member.rank", "origin"
    )
    return partitioned.sortWithinPartitions("content", "member")


def _spread(content: Column) -> Column:
    return F.xxhash64(content)


def _group_adjacent_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of equal texts. ``is_cut`` flags runs that may span several batches."""
    for batch in filter(len, batches):
        content = batch["content"]
        is_new_run = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        run_starts = np.flatnonzero(np.append(True, is_new_run))
        prefixes = batch["head"].take(run_starts)
        hashes = batch["spread"].to_numpy()[run_starts]
        may_be_split = np.zeros(len(run_starts), bool)
        for boundary, min_or_max in ((0, np.min), (-1, np.max)):
            same_prefix = pc.equal(prefixes, prefixes[boundary]).to_numpy(
                zero_copy_only=False
            )
            may_be_split |= same_prefix & (hashes == min_or_max(hashes[same_prefix]))
            may_be_split[boundary] = True
        members = pa.ListArray.from_arrays(
            np.append(run_starts, len(batch)), batch["member"]
        )
        yield pa.record_batch(
            {
                "content": content.take(run_starts),
                "members": members,
                "is_cut": may_be_split,
            }
        )
