from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfspark.llm.inputs import SCHEMAS
from shelfspark.llm.secret_scan import MASK
from shelfspark.operators.frames import materialize
from tests.llm.corpus import documents, edge_case_documents, generate_prose
from tests.support import create_arrow_table


def write_corpus(data_dir, texts: dict[int, str], good) -> str:
    tables = {
        "documents": [
            (doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()
        ],
        "labels": [(doc_id, 1, 0) for doc_id in good],
    }
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(SCHEMAS[name], rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, tmp_path, tokenizer
):
    clean = {
        doc_id: generate_prose(2500 if doc_id == 5 else 150, doc_id)
        for doc_id in range(200)
    }
    # The low-quality text and the credential are synthetic test data.
    rule_violations = {
        300: "too short",
        301: generate_prose(200, 301).replace(" ", "%%% "),
        302: generate_prose(30, 302) * 9,
    }
    repetitive = {
        i: " ".join(word for word in generate_prose(300, i).split() for _ in range(2))
        for i in range(400, 440)
    }
    duplicates = {500: clean[1], 501: clean[5] + " Thanks."}
    with_secret = {600: f"{generate_prose(150, 600)} password=x7Gq29LmZp"}
    data_dir = write_corpus(
        tmp_path,
        clean | rule_violations | repetitive | duplicates | with_secret,
        good=range(0, 200, 2),
    )

    token_ids = defaultdict(list)
    for row in corpus_pipeline.run(spark, data_dir).orderBy("piece").collect():
        token_ids[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    texts = {
        doc_id: tokenizer.decode(tokens[:-1]) for doc_id, tokens in token_ids.items()
    }
    assert texts == clean | {600: f"{generate_prose(150, 600)} password={MASK}"}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, tmp_path, name, stage):
    data_dir = write_corpus(tmp_path, {}, good=[13, 15, 16])
    edge_case_df = edge_case_documents(spark)
    result = materialize(stage(spark, edge_case_df, data_dir))
    assert not result.isEmpty() and (
        name == "packing" or result.dtypes == edge_case_df.dtypes
    )
    assert materialize(stage(spark, documents(spark, []), data_dir)).isEmpty()
