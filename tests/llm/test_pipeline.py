from pyspark.sql import functions as F

import corpus_pipeline
from larder.llm.storage import materialize
from larder.sources import filesystem, scratch
from larder.sources.tables import create_small_df
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    generate_text,
    unpack_sequences,
    with_conflicting_columns,
)


def write_tables(spark, data_dir, docs, benchmark_rows):
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark = create_small_df(spark, benchmark_rows, "item_id long, text string")
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_drops_expected_documents(spark, odd, tmp_path):
    footer = generate_text(50, 6)
    benchmark_text = generate_text(51, 20)
    long_text = generate_text(52, 3000)
    rows = [(100 + n, f"{generate_text(100 + n, 60)}\n{footer}") for n in range(20)]
    rows += [
        (200, generate_text(53, 60).replace(" ", " ### ")),
        (201, long_text),
        (202, f"{long_text} more"),
    ]
    rows += [(203, f"{generate_text(54, 40)} {benchmark_text}")]
    docs = odd.unionByName(with_conflicting_columns(create_documents_df(spark, rows)))
    docs = write_tables(spark, tmp_path, docs, [(1, benchmark_text)])
    dropped_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_output = materialize(stage(spark, docs, str(tmp_path)), name)
        assert stage_output.dtypes == docs.dtypes
        dropped_ids_by_stage.append(
            set(collect_by_id(docs)) - set(collect_by_id(stage_output))
        )
        docs = stage_output
    assert dropped_ids_by_stage == [{2, 3, 4, 200}, set(), {202}, {203}]
    retained = collect_by_id(docs)
    assert footer in retained[100].text
    assert (retained[101].text, retained[101].n_chars) == (
        generate_text(101, 60),
        len(generate_text(101, 60)),
    )

    scratch_dir = filesystem.join(scratch.get_shared_dir(spark), "larder")
    existing_entries = set(filesystem.list_names(spark, scratch_dir))
    texts = unpack_sequences(
        corpus_pipeline.run(spark, str(tmp_path)).collect(), end_id=2
    )
    assert set(texts) == set(retained)
    # Skip doc_id 7 because two different texts share that ID.
    assert all(
        texts[doc_id] == row.text for doc_id, row in retained.items() if doc_id != 7
    )
    [new_entry] = set(filesystem.list_names(spark, scratch_dir)) - existing_entries
    assert new_entry.startswith("best_fit_packing")


def test_empty_input_produces_no_sequences(spark, no_documents, tmp_path):
    write_tables(spark, tmp_path, no_documents, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
