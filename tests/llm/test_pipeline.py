"""End-to-end pipeline tests with injected defects. The corpus and its toxic term are synthetic."""

import pyarrow as pa
import pytest

import corpus_pipeline
from curbline.distributed.scratch import spill
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    make_document_table,
    generate_text,
    rows,
)

FOOTER = "Subscribe to our newsletter today"
BENCHMARK_QUESTION = generate_text(5000, 18)
N_LABELLED = 200
PLANTED_DOCS = {
    "long": generate_text(900, 5000).replace("\n", " "),
    "near_copy": generate_text(900, 5000).replace("\n", " ") + " more",
    "first_footer": f"{generate_text(901)}\n{FOOTER}",
    "second_footer": f"{generate_text(902)}\n{FOOTER}",
    "leak": f"{generate_text(903)} {BENCHMARK_QUESTION}",
    "insult": f"{generate_text(904)} grumbleworm",
}
PLANTED_DOC_IDS = {name: N_LABELLED + n for n, name in enumerate(PLANTED_DOCS)}


@pytest.fixture(scope="module")
def inputs():
    labels = [int(n % 4 == 0) for n in range(N_LABELLED)]
    texts = [
        f"{generate_text(n)} {'grumbleworm' * label}" for n, label in enumerate(labels)
    ]
    texts += [*PLANTED_DOCS.values(), *EDGE_CASE_TEXTS]
    ids = [*range(len(texts)), 1, None]
    return {
        "documents": make_document_table([*texts, texts[1], generate_text(905)], ids),
        "labels": pa.table({"doc_id": range(N_LABELLED), "toxic": labels}),
        "benchmark": pa.table({"item_id": [1], "text": [BENCHMARK_QUESTION]}),
    }


def test_each_stage_removes_only_its_target_defects(spark, inputs, tmp_path):
    folder = write_data_folder(tmp_path, **inputs)
    outputs = [spark.createDataFrame(inputs["documents"])]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(spill(stage(spark, outputs[-1], folder)))
    assert all(docs.dtypes == outputs[0].dtypes for docs in outputs[:-1])

    ids = [{doc_id for (doc_id,) in rows(docs, "doc_id")} for docs in outputs]
    null_text_id = N_LABELLED + len(PLANTED_DOCS)
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        {*range(0, N_LABELLED, 4), PLANTED_DOC_IDS["insult"]},
        set(),
        {PLANTED_DOC_IDS["near_copy"], null_text_id + 1, null_text_id + 2},
        {PLANTED_DOC_IDS["leak"]},
        set(),
    ]
    clean_rows = outputs[-2].collect()
    assert len(clean_rows) == len(ids[-2]) and {row.score for row in clean_rows} == {
        "own score"
    }
    texts = {row.doc_id: (row.text, row.n_chars) for row in clean_rows}
    assert texts[PLANTED_DOC_IDS["first_footer"]][0] == PLANTED_DOCS["first_footer"]
    assert texts[PLANTED_DOC_IDS["second_footer"]] == (
        generate_text(902),
        len(generate_text(902)),
    )
    assert rows(corpus_pipeline.run(spark, folder)) == rows(outputs[-1])


def test_empty_tables_produce_empty_output(spark, inputs, tmp_path):
    folder = write_data_folder(
        tmp_path, **{name: table[:0] for name, table in inputs.items()}
    )
    assert corpus_pipeline.run(spark, folder).collect() == []
