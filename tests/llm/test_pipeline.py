from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from spendmart.storage.scratch import materialize
from tests.llm.support import documents, junk, prose
from tests.support import column, collect_rows

pytestmark = pytest.mark.usefixtures("side_by_side")


def write_labels(output_dir: Path, labels: dict[int, int | None]) -> None:
    columns = {
        "doc_id": pa.array(labels, pa.int64()),
        "quality": pa.array(labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(columns), output_dir / "labels.parquet")


def test_stages_drop_expected_documents_and_pack_all_remaining_tokens(
    spark, tmp_path, library_ids
):
    clean = {id: prose(id, 60 + 5 * id) for id in range(60)} | {60: prose(60, 20_000)}
    low_quality = {id: junk(id, id) for id in range(100, 130)}
    too_short = {id: prose(id, 45) for id in range(200, 206)}
    duplicates = {300: clean[3], 301: f"{clean[60]} more"}
    texts = clean | low_quality | too_short | duplicates | {400: None, 401: ""}
    write_labels(
        tmp_path,
        {id: int(id not in low_quality) for id in texts if id % 2 == 0} | {1: None},
    )

    docs_df = source_df = documents(spark, [*texts.items(), (5, clean[5])])
    removed_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_df = docs_df
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == source_df.dtypes
        removed_by_stage.append(
            set(column(previous_df, "doc_id")) - set(column(docs_df, "doc_id"))
        )
    assert [ids - {400, 401} for ids in removed_by_stage] == [
        low_quality.keys(),
        too_short.keys(),
        duplicates.keys(),
    ]

    packed = dict.fromkeys(clean, b"")
    for piece in collect_rows(
        corpus_pipeline.pack(spark, docs_df, str(tmp_path)).orderBy("start")
    ):
        packed[piece["doc_id"]] += piece["token_ids"]
    actual = {id: memoryview(data).cast("I").tolist() for id, data in packed.items()}
    assert actual == {id: [*library_ids(text), 0] for id, text in clean.items()}


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    write_labels(tmp_path, {})
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
