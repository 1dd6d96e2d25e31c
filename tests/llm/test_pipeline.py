"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from tests.building import make_df, collect_sorted_tuples
from tests.llm.corpora import make_documents_df, generate_text
from wayclock.llm.queries import near_duplicate_groups, quality_verdicts
from wayclock.sources.storage import materialize_as_parquet

SCHEMA = "doc_id bigint, text string, lang string"


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean = [
        (n, generate_text(80, n, ["ta ri mo", "su ke lu"][n % 2]), ["aa", "bb"][n % 2])
        for n in range(40)
    ]
    clean += [
        (40, generate_text(5000, 40, "ta ri mo"), None),
        (None, generate_text(80, 41, "su ke lu"), "bb"),
    ]
    # Synthetic spam and a numeric-only document.
    spam = [
        (n, generate_text(80, n).replace(" ", "$$$ "), "aa") for n in range(100, 112)
    ]
    numeric = [(200, " ".join(map(str, range(1000, 1050))), "aa")]
    empty = [(300, None, None), (301, "", "aa")]
    duplicates = [clean[3], (400, clean[5][1] + " mo", "bb")]
    labels = (
        [(n, 1) for n in range(30)] + [(n, 0) for n in range(100, 109)] + [(None, None)]
    )
    make_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    docs = make_documents_df(spark, clean + spam + numeric + empty + duplicates, SCHEMA)
    expected_by_stage = [clean + numeric + duplicates, clean + duplicates, clean]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        filtered_df = materialize_as_parquet(stage(spark, docs, str(tmp_path)), name)
        assert filtered_df.dtypes == docs.dtypes
        assert Counter(
            collect_sorted_tuples(filtered_df, "doc_id", "text", "lang")
        ) == Counter(expected)
        docs = filtered_df
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert Counter(
        collect_sorted_tuples(pieces.filter("start = 0"), "doc_id")
    ) == Counter(row[:1] for row in clean)


def test_pipeline_keeps_one_passing_document_per_duplicate_group(spark, small_dataset):
    passing_df = quality_verdicts(spark, small_dataset).filter("kept").select("doc_id")
    groups = passing_df.join(
        near_duplicate_groups(spark, small_dataset), "doc_id"
    ).groupBy("component_id")
    expected = groups.min("doc_id").drop("component_id")
    assert collect_sorted_tuples(
        corpus_pipeline.run_pipeline(spark, small_dataset).select("doc_id").distinct()
    ) == collect_sorted_tuples(expected)


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    make_df(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, [], "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
