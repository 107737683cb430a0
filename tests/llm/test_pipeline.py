"""Tests for the pipeline on a synthetic corpus with content for each stage to filter out."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text("item", 40)
LONG_DOC_WORDS = generate_text("long", 4000).split()
DOCS = [
    *((n, f"{generate_text(n, 80)}\nSubscribe to our newsletter") for n in range(1, 6)),
    (10, "too short"),
    (11, None),
    (20, generate_text(1, 80)),
    (21, f"{generate_text(2, 80)} again\n{generate_text(21, 60)}"),
    (30, " ".join(LONG_DOC_WORDS)),
    (31, " ".join(LONG_DOC_WORDS[:2000]) + "\n" + " ".join(LONG_DOC_WORDS[2000:])),
    (32, generate_text(32, 80)),
    (32, generate_text(32, 80)),
    (40, f"{generate_text(40, 80)} {BENCHMARK_ITEM}"),
]


@pytest.fixture(scope="module")
def data_dir(narrow, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    create_documents_df(narrow, DOCS).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    benchmark_df = narrow.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)


def test_pipeline_applies_each_stage_and_resumes_after_interruption(
    narrow, data_dir, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [*corpus_pipeline.STAGES[:2], ("stop", interrupt)],
        )
        corpus_pipeline.run(narrow, data_dir, str(tmp_path))
    sequences_df = corpus_pipeline.run(narrow, data_dir, str(tmp_path))

    def read_stage_output(stage):
        (attempt_dir,) = tmp_path.glob(f"{stage}/*/")
        return narrow.read.parquet(str(attempt_dir)).orderBy("doc_id").collect()

    clean_ids = [1, 2, 3, 4, 5]
    assert [row.doc_id for row in read_stage_output("quality_rules")] == [
        *clean_ids,
        20,
        21,
        30,
        31,
        32,
        32,
        40,
    ]
    assert [row.doc_id for row in read_stage_output("line_dedup")] == [
        *clean_ids,
        21,
        30,
        31,
        32,
        32,
        40,
    ]
    assert [row.doc_id for row in read_stage_output("near_dedup")] == [
        *clean_ids,
        21,
        30,
        32,
        40,
    ]
    texts = [
        *(generate_text(n, 80) for n in clean_ids),
        generate_text(21, 60),
        " ".join(LONG_DOC_WORDS),
        generate_text(32, 80),
    ]
    assert [(r.text, r.n_chars) for r in read_stage_output("decontamination")] == [
        (t, len(t)) for t in texts
    ]
    assert {row.doc_id for row in sequences_df.collect()} == {*clean_ids, 21, 30, 32}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_docs_and_empty_input(narrow, data_dir, name, stage):
    docs_df = create_documents_df(narrow, make_edge_case_docs(long_words=3000))
    result_df = stage(narrow, with_conflicting_columns(docs_df), data_dir)
    input_ids = [doc_id for doc_id, _ in make_edge_case_docs(0)]
    expected_ids = {
        "quality_rules": [None, 903, 903, 904, 904, 905],
        "near_dedup": [900, None, 903, 904, 904, -(2**63), 905],
    }.get(name, input_ids)
    per_doc_df = result_df.filter("start = 0") if name == "packing" else result_df
    assert sort_rows(per_doc_df.select("doc_id").collect()) == sort_rows(
        zip(expected_ids)
    )
    assert name == "packing" or result_df.dtypes == docs_df.dtypes
    assert stage(narrow, docs_df.limit(0), data_dir).isEmpty()
