"""End-to-end corpus pipeline tests. The low-quality text and PII are synthetic."""

import numpy as np

from corpus_pipeline import STAGES, run
from cutline.llm.tables import materialise_as_parquet
from cutline.llm.vocabulary import TOKEN_ID_DTYPE
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, documents, generate_text

LABEL_SCHEMA = "doc_id long, quality int"


def test_each_stage_processes_previous_stage_output(spark, table, tmp_path, ids_of):
    valid = documents(
        [generate_text(seed, 120) for seed in range(1, 150)] + [EDGE_CASE_TEXTS[-1]]
    )
    valid += [
        (200, f"{generate_text(200, 120)} jo@mail.example", None, None, None),
        (None, generate_text(201, 120), "en", "web", 1),
    ]
    unpunctuated = documents(
        [generate_text(seed, 120).replace(".", "") for seed in range(300, 360)],
        first=300,
    )
    invalid = documents(
        [*EDGE_CASE_TEXTS[:-1], generate_text(400, 120).replace(" ", "## ")], first=400
    )
    duplicates = [
        valid[0],
        *documents([valid[1][1], f"{valid[2][1]} again"], first=500),
    ]
    docs_df = table(
        [(*row, "own") for row in valid + unpunctuated + invalid + duplicates],
        f"{DOCUMENT_SCHEMA}, score string",
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(row[0], int(row in valid)) for row in valid + unpunctuated]
    table(labels, LABEL_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))

    for (_, stage), expected_rows in zip(
        STAGES, [valid + unpunctuated + duplicates, valid + duplicates, valid, valid]
    ):
        result_df = materialise_as_parquet(stage(spark, docs_df, str(tmp_path)))
        assert result_df.dtypes == docs_df.dtypes
        assert sorted(str(row.doc_id) for row in result_df.collect()) == sorted(
            str(row[0]) for row in expected_rows
        )
        docs_df = result_df
    masked_row = docs_df.filter("doc_id = 200").first()
    assert masked_row.text.endswith(" [EMAIL]") and masked_row.n_chars == len(
        masked_row.text
    )

    chunks = (
        STAGES[-1][1](spark, docs_df, str(tmp_path))
        .filter("doc_id = 200")
        .orderBy("start")
        .collect()
    )
    assert np.frombuffer(
        b"".join(chunk.ids for chunk in chunks), TOKEN_ID_DTYPE
    ).tolist() == [*ids_of(masked_row.text), 0]


def test_pipeline_handles_empty_corpus(spark, table, tmp_path):
    table([], DOCUMENT_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    table([], LABEL_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    assert run(spark, str(tmp_path)).collect() == []
