import pytest

from corpus_pipeline import OUTPUT_COLUMNS, STAGES, main
from courselake.storage.scratch import materialize
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import make_df, collect_sorted

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text("aa", 500, 15)
CLEAN_DOCS = [
    (doc_id, generate_text(lang, doc_id), lang, "src10" if doc_id < 4 else "src0", 1)
    for doc_id, lang in enumerate(["aa", "bb"] * 30)
]
EDGE_CASE_DOCS = [
    CLEAN_DOCS[0],
    (100, None, "aa", "src0", None),
    (101, "", "aa", "src0", 0),
    (102, CLEAN_DOCS[1][1], "bb", "src0", 1),
    (103, f"{CLEAN_DOCS[2][1]} kalo", "aa", "src0", 1),
    (
        104,
        f"{generate_text('aa', 104, 60_000)} {BENCHMARK_ITEM.upper()}",
        "aa",
        "src0",
        1,
    ),
    (105, generate_text("bb", 105), None, None, None),
    (None, generate_text("bb", 106), "bb", "src0", 1),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Create an input directory with a benchmark table and an empty documents table."""
    path = tmp_path_factory.mktemp("corpus")
    benchmark = make_df(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)])
    benchmark.write.parquet(f"{path}/benchmark.parquet")
    make_df(spark, SCHEMA, []).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs, ids_by_stage = (
        make_df(spark, SCHEMA, CLEAN_DOCS + EDGE_CASE_DOCS).coalesce(2),
        {},
    )
    for name, stage in STAGES:
        assert docs.columns == OUTPUT_COLUMNS
        input_df = with_conflicting_columns(
            docs, "rejected", "class_id", "hits", "domain", "epoch", "shard"
        )
        docs = materialize(stage(spark, input_df, folder))
        ids_by_stage[name] = [doc_id for (doc_id,) in collect_sorted(docs, "doc_id")]

    clean_ids = list(range(60))
    assert ids_by_stage["language_id"] == [0, *clean_ids, 102, 103, 104, 105, None]
    assert ids_by_stage["near_dedup"] == [*clean_ids, 104, 105, None]
    assert ids_by_stage["decontamination"] == [*clean_ids, 105, None]
    assert ids_by_stage["mixing"][:8] == [0, 0, 1, 1, 2, 2, 3, 3]
    assert set(ids_by_stage["mixing"]) < set(ids_by_stage["decontamination"])
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    assert {row.shard for row in docs.collect()} == set(range(8))
    assert set(collect_sorted(docs.filter("doc_id = 105"), "lang")) == {("bb",)}


def test_empty_corpus_produces_empty_manifest(spark, folder, tmp_path):
    main([folder, str(tmp_path / "output")])
    manifest = spark.read.parquet(str(tmp_path / "output" / "manifest"))
    assert manifest.columns == ["shard", "file", "rows", "lang", "source", "n_chars"]
    assert manifest.isEmpty()
