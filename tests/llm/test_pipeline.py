from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import length

import corpus_pipeline
from arrears.sources.scratch import materialize
from tests.frames import collect_rows
from tests.llm.made_up import EDGE_CASE_ROWS, make_documents_df, generate_text

LEAK = generate_text(1000, 20)
PASSAGE = generate_text(1001, 60)


def write_table(data_dir, name, **columns):
    types = {
        column: pa.string() if column == "text" else pa.int64() for column in columns
    }
    pq.write_table(pa.table(columns, pa.schema(types)), data_dir / f"{name}.parquet")


def test_each_stage_removes_targeted_content_and_preserves_other_rows(spark, tmp_path):
    # Nonsense words are placeholders for toxic terms.
    toxic = [
        (
            seed,
            f"{generate_text(seed, 30)} zorblax {generate_text(-seed - 500, 9)} grunthos",
        )
        for seed in range(100, 130)
    ]
    clean = [
        (seed, generate_text(seed, 20_000 if seed == 99 else 50)) for seed in range(100)
    ]
    near_duplicates = [(200, clean[0][1]), (201, clean[0][1] + " too"), clean[1]]
    repeated_passages = [(300, f"{generate_text(300, 80)}\n{PASSAGE}"), (301, PASSAGE)]
    contaminated = [(400, f"{generate_text(400, 50)} {LEAK}")]
    labelled_ids = [doc_id for doc_id, _ in clean[:90] + toxic]
    write_table(
        tmp_path,
        "labels",
        doc_id=labelled_ids,
        toxic=[int(doc_id >= 100) for doc_id in labelled_ids],
    )
    write_table(tmp_path, "benchmark", item_id=[1], text=[LEAK])

    rows = (
        clean
        + toxic
        + near_duplicates
        + repeated_passages
        + contaminated
        + EDGE_CASE_ROWS
    )
    docs_df, expected = make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    ), Counter(rows)
    changes = [
        (toxic, []),
        (near_duplicates + EDGE_CASE_ROWS[-1:], []),
        (repeated_passages, [(300, generate_text(300, 80))]),
        (contaminated, []),
    ]
    for (_, stage), (removed, added) in zip(corpus_pipeline.STAGES, changes):
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        expected = expected - Counter(removed) + Counter(added)
        assert docs_df.dtypes == input_dtypes
        assert (
            Counter(
                collect_rows(
                    docs_df.filter("n_chars <=> length(text) AND n_words = 'extra'"),
                    "doc_id",
                    "text",
                )
            )
            == expected
        )

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert Counter(collect_rows(packed_df.filter("start = 0"), "doc_id")) == Counter(
        row[:1] for row in expected.elements()
    )


def test_empty_inputs_pass_through_all_stages(spark, tmp_path):
    write_table(tmp_path, "documents", doc_id=[], text=[])
    write_table(tmp_path, "labels", doc_id=[], toxic=[])
    write_table(tmp_path, "benchmark", item_id=[], text=[])
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
