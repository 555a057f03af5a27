"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one and never truncates a text. All stages but
the last preserve their input columns, including extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import decontamination, line_dedup, packing, quality, simhash
from larder.llm.queries import EOS_TOKEN_ID
from larder.llm.storage import materialize
from larder.sources.scratch import scratch_folder, step, new_step_path
from larder.sources.tables import read_table


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules for their language and source.

    Null and empty texts are dropped. Null languages and sources form their own groups, and
    duplicate rows are either all kept or all dropped.
    """
    return quality.drop_low_quality(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in its first one, and update ``n_chars``.

    No rows are dropped, even if their text ends up empty; the next stage keeps one empty document.
    Null texts become empty, rows sharing an id count as one document, and null ids sort last.
    """
    deduplicated_df = line_dedup.drop_repeated_lines(docs, with_counts=False)
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of SimHash near-duplicates.

    Null texts and texts without words form one group, null ids sort last, and duplicate rows are
    reduced to one.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table.

    Null and empty texts are kept, ids are ignored, and duplicate rows are either all kept or all
    dropped.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of the remaining documents into one row per training sequence.

    Near-duplicate detection is skipped because an earlier stage handles it; identical texts would
    still be kept apart. A null or empty text becomes a single EOS token, and duplicate rows are
    each packed.
    """
    return packing.pack_sequences(docs, EOS_TOKEN_ID, near_copies=False)


STAGES = [
    ("quality_rules", drop_junk),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, materializing each result as Parquet.

    Once a stage's output is written, its scratch tables and intermediate input are cleaned up.
    Only the packed sequences remain in the shared directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    with ExitStack() as input_stack:
        for stage_number, (name, stage) in enumerate(STAGES, 1):
            with ExitStack() as output_stack:
                if stage_number < len(STAGES):
                    path = output_stack.enter_context(scratch_folder(spark, name))
                else:
                    path = new_step_path(spark, name)
                with step(spark):
                    docs = materialize(stage(spark, docs, sf_dir), name, path)
                input_stack.close()
                input_stack.enter_context(output_stack.pop_all())
    return docs
