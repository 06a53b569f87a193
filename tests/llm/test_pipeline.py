import shutil

import pytest

import corpus_pipeline
from hourlake.llm.frames import store
from hourlake.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_tuples

PASSAGE = " ".join(generate_text(500, 60).split())
# The low-quality text and the email address are synthetic test data.
INJECTED_DOCUMENTS = {
    100: generate_text(100, 400),
    101: generate_text(100, 400).replace(" ", "  "),
    102: f"{generate_text(102)} {PASSAGE}",
    103: f"{generate_text(103)} {PASSAGE} {generate_text(104)}",
    105: f"{generate_text(105)} ada@example.org {generate_text(106)}",
    107: generate_text(107).upper().replace(" ", "!!! "),
    108: None,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (
            n,
            (
                generate_text(n)
                if n % 3
                else generate_text(n).upper().replace(" ", "!!! ")
            ),
        )
        for n in range(90)
    ]
    documents(spark, [*rows, *INJECTED_DOCUMENTS.items()]).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    labels_df = create_local_df(
        spark, [(n, int(n % 3 > 0)) for n in range(90)], "doc_id bigint, quality int"
    )
    labels_df.write.parquet(str(corpus_dir / "labels.parquet"))
    return str(corpus_dir)


def test_pipeline_applies_each_stage_and_preserves_clean_documents(
    spark, folder, monkeypatch, tokenizer
):
    stage_outputs = {}
    monkeypatch.setattr(
        corpus_pipeline,
        "store",
        lambda df, name: stage_outputs.setdefault(name, store(df, name)),
    )
    packed_df = corpus_pipeline.run(spark, folder)

    clean_texts = {n: generate_text(n) for n in range(90) if n % 3}
    assert dict(
        collect_tuples(stage_outputs["quality"], "doc_id", "text")
    ).keys() == clean_texts.keys() | INJECTED_DOCUMENTS.keys() - {107, 108}
    expected_texts = clean_texts | {n: INJECTED_DOCUMENTS[n] for n in (100, 102)}
    expected_texts |= {
        103: f"{generate_text(103)} {generate_text(104)}",
        105: INJECTED_DOCUMENTS[105].replace("ada@example.org", "[EMAIL]"),
    }
    assert set(collect_tuples(stage_outputs["pii"], "doc_id", "text", "n_chars")) == {
        (n, t, len(t)) for n, t in expected_texts.items()
    }
    token_counts = {
        n: len(tokenizer.encode(text, add_special_tokens=False))
        for n, text in expected_texts.items()
    }
    assert (
        dict(collect_tuples(packed_df.groupBy("doc_id").sum("n_tokens")))
        == token_counts
    )


def copy_dataset_with_documents(source_dir: str, docs_df, target_dir) -> str:
    shutil.copytree(f"{source_dir}/labels.parquet", target_dir / "labels.parquet")
    docs_df.write.parquet(str(target_dir / "documents.parquet"))
    return str(target_dir)


def test_written_sequences_decode_to_deduplicated_and_redacted_texts(
    spark, folder, tmp_path, tokenizer
):
    edge_case_df = documents(
        spark,
        [
            (None, generate_text(200)),
            (None, generate_text(201)),
            (300, generate_text(202)),
            (300, generate_text(203)),
        ],
    )
    input_dir = copy_dataset_with_documents(
        folder,
        spark.read.parquet(f"{folder}/documents.parquet").union(edge_case_df),
        tmp_path,
    )
    corpus_pipeline.write_corpus(spark, input_dir, str(tmp_path / "out"))

    texts = dict(
        collect_tuples(
            spark.read.parquet(f"{tmp_path}/out/documents.parquet"), "row_id", "text"
        )
    )
    decoded = {}
    for _, capacity, input_ids, row_ids, positions in collect_tuples(
        spark.read.parquet(f"{tmp_path}/out/sequences.parquet")
    ):
        assert len(input_ids) == capacity
        chunks = (
            input_ids[start:end]
            for start, end in zip(positions, [*positions[1:], None])
        )
        decoded.update(zip(row_ids, map(tokenizer.decode, chunks)))
    assert decoded == texts
    modified_texts = {
        f"{generate_text(103)} {generate_text(104)}",
        INJECTED_DOCUMENTS[105].replace("ada@example.org", "[EMAIL]"),
    }
    assert modified_texts | {generate_text(seed) for seed in range(200, 204)} < set(
        texts.values()
    )


def test_empty_corpus_produces_no_sequences(spark, folder, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, copy_dataset_with_documents(folder, documents(spark, []), tmp_path)
        ).collect()
        == []
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(1, 20_000)),
        (21, generate_text(2)),
        (21, generate_text(2)),
        (None, generate_text(3)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "pii", "n_tokens", "n_words"
    )
    result_df = stage(spark, docs_df, folder)
    assert {(20,), (21,), (None,)} <= set(collect_tuples(result_df, "doc_id"))
    if name != "packing":
        assert result_df.columns == docs_df.columns
        assert set(collect_tuples(result_df, "score", "removed", "pii", "n_words")) == {
            ("clash",) * 4
        }
    assert stage(spark, docs_df.limit(0), folder).collect() == []
