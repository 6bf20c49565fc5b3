"""Line deduplication, checked against a reference that maps each line to its first document."""

import random
from hashlib import sha256

from curbline.llm import queries
from curbline.llm.line_dedup import drop_duplicate_lines, build_keep_bitmaps
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    make_document_table,
    documents,
    rows,
)

SHARED_LINE = "all rights reserved"


def reference_line_dedup(ids, texts):
    first_doc_ids, results = {}, []
    for doc_id, text in sorted(zip(ids, texts)):
        lines = (text or "").split("\n")
        keys = [
            line.strip(" \t\n\x0b\x0c\r").encode().lower().decode() for line in lines
        ]
        kept_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
        digest = sha256("\n".join(kept_lines).encode()).hexdigest()
        results.append((doc_id, len(lines), len(lines) - len(kept_lines), digest))
    return results


def test_deduplicates_lines_across_partitions(scattered, tmp_path):
    rng = random.Random(2)
    pool = [SHARED_LINE] * 60 + [f"line number {n}" for n in range(80)]
    pool += [
        f" \t{SHARED_LINE.upper()}\r",
        "",
        "short",
        "ééééééééé",
        "éééééééééé",
        "ÉÉÉÉÉÉÉÉÉÉ",
    ] * 3
    texts = ["\n".join(rng.choices(pool, k=rng.randrange(1, 9))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "\n".join(rng.choices(pool, k=3000))]
    ids = rng.sample(range(-500, 500), len(texts))

    folder = write_data_folder(tmp_path, documents=make_document_table(texts, ids))
    assert rows(queries.deduplicated_lines(scattered, folder)) == reference_line_dedup(
        ids, texts
    )


def test_keep_bitmap_stores_only_run_boundaries(spark):
    unique_lines = [f"only in this text {n}" for n in range(3)]
    docs = documents(
        spark,
        [
            SHARED_LINE,
            "\n".join(
                [*unique_lines[:2], *[SHARED_LINE] * 500, unique_lines[2], SHARED_LINE]
            ),
        ],
    )
    assert rows(build_keep_bitmaps(docs), "doc_id", "keep_bitmap") == [
        (1, [2, 502, 503, 504])
    ]


def test_handles_null_and_duplicate_ids_and_preserves_other_columns(spark):
    texts = [
        f"{SHARED_LINE}\n{SHARED_LINE}",
        SHARED_LINE,
        f"a\n{SHARED_LINE}",
        f"a\n{SHARED_LINE}",
        f"{SHARED_LINE}\nb",
        SHARED_LINE,
    ]
    docs = documents(spark, [*texts, None], ids=[1, 1, 2, 2, 2, None, 3])
    result_df = drop_duplicate_lines(docs)
    assert result_df.columns == docs.columns
    assert rows(result_df.drop("text")) == rows(docs.drop("text"))
    assert rows(result_df, "doc_id", "text") == [
        (1, SHARED_LINE),
        (1, texts[0]),
        *[(2, "a"), (2, "a"), (2, "b")],
        (3, None),
        (None, SHARED_LINE),
    ]


def test_empty_input(spark):
    assert drop_duplicate_lines(documents(spark, [])).collect() == []
