"""Tests for the corpus queries on the sample tables and for the pipeline on synthetic documents."""

import html
import re
from random import Random

import pandas as pd
import pytest

import corpus_pipeline
from lapsewise.llm import queries, queries_sql
from lapsewise.sources.scratch import materialize_to_parquet
from tests.comparing import assert_matches_sql
from tests.llm.made_up import make_documents_df, make_near_duplicate, generate_text
from tests.side_by_side import run_all

QUERIES_WITH_SQL = [
    "similar_documents",
    "similar_embeddings",
    "archived_pages",
    "nearest_embeddings",
]
QUERIES_WITHOUT_SQL = [
    "personal_data",
    "page_texts",
    "quality_sample",
    "source_mix",
    "packing_plan",
    "document_languages",
]


def make_synthetic_documents(spark):
    """Build 60 clean documents plus duplicates, a fake email address and edge cases for every column."""
    rng = Random(11)
    rows = [
        (doc_id, generate_text(rng, 120, lang), lang, f"s{doc_id % 3}")
        for doc_id, lang in enumerate(["aa", "bb"] * 30)
    ]
    rows += [
        (60, rows[0][1], "aa", "s0"),
        (61, make_near_duplicate(rng, rows[1][1], 1), "bb", "s1"),
        rows[2],
    ]
    rows += [
        (62, f"{generate_text(rng, 50)} jo@example.org", None, None),
        (63, generate_text(rng, 9000), "aa", "s0"),
    ]
    rows += [
        (64, None, "aa", "s0"),
        (65, "", "aa", "s0"),
        (66, "これはテストです", None, "s0"),
        (None, generate_text(rng, 30), "aa", "s0"),
    ]
    return make_documents_df(
        spark,
        [(*row, None) for row in rows],
        ", lang string, source string, n_chars long",
    )


@pytest.fixture(scope="module")
def results(spark, medium_dir, tmp_path_factory):
    def run_pipeline_by_stage():
        docs_df = make_synthetic_documents(spark)
        stage_outputs = {}
        for name, stage in corpus_pipeline.STAGES:
            stage_outputs[name] = (
                docs_df := materialize_to_parquet(
                    stage(spark, docs_df, medium_dir), name
                )
            ).toPandas()
        return stage_outputs

    def run_pipeline_on_empty_input():
        data_dir = tmp_path_factory.mktemp("no_documents")
        make_synthetic_documents(spark).limit(0).write.parquet(
            str(data_dir / "documents.parquet")
        )
        corpus_pipeline.main([str(data_dir), str(data_dir / "packed")])
        return spark.read.parquet(str(data_dir / "packed")).collect()

    def run_case(name):
        if name in QUERIES_WITH_SQL:
            return assert_matches_sql(
                getattr(queries, name)(spark, medium_dir),
                getattr(queries_sql, name.upper()),
                medium_dir,
            )
        return (
            pipelines[name]()
            if name in pipelines
            else getattr(queries, name)(spark, medium_dir).toPandas()
        )

    pipelines = {
        "by stage": run_pipeline_by_stage,
        "of nothing": run_pipeline_on_empty_input,
    }
    futures = run_all(run_case, [*pipelines, *QUERIES_WITHOUT_SQL, *QUERIES_WITH_SQL])
    return lambda name: futures[name].result()


@pytest.fixture
def table(medium_dir):
    return lambda name: pd.read_parquet(f"{medium_dir}/{name}.parquet")


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, name):
    results(name)


@pytest.mark.parametrize(
    "name", ["personal_data", "quality_sample", "source_mix", "document_languages"]
)
def test_query_returns_one_row_per_document(results, table, name):
    assert sorted(results(name).doc_id) == sorted(table("documents").doc_id)


def test_quality_sample_agrees_with_labels(results, table):
    keep_rates = (
        results("quality_sample").merge(table("labels")).groupby("quality").kept.mean()
    )
    assert keep_rates[1] > 0.95 and keep_rates[0] < 0.15


def test_identifies_language_of_held_out_documents(results, table):
    held_out = results("document_languages").merge(table("documents")).query("held_out")
    assert len(held_out) > 250 and (held_out.lang_pred == held_out.lang).mean() > 0.98


def test_source_mix_upsamples_corpus_by_50_percent(results):
    mix = results("source_mix")
    assert (
        mix.taken.sum() == pytest.approx(1.5 * mix["size"].sum(), rel=0.03)
        and (mix.taken <= 2 * mix["size"]).all()
    )


def test_sequences_have_little_padding(results, table):
    plan = results("packing_plan")
    assert set(plan.doc_id) == set(table("documents").doc_id)
    assert plan.length.sum() > 0.98 * 4096 * plan.sequence_id.nunique()


def test_page_texts_match_article_content(results, table):
    for page in results("page_texts").merge(table("pages"), how="right").itertuples():
        article = re.sub(
            "<[^>]*>",
            " ",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        assert page.text.split() == html.unescape(
            article
        ).split() and page.n_chars == len(page.text)


def test_detects_pii_only_in_documents_matching_pii_patterns(results, table):
    detections = results("personal_data").merge(table("documents"))
    assert detections.n_email.tolist() == detections.text.str.count("@").tolist()
    assert (
        (detections.spans != "")
        == detections.text.str.contains(r"@|\d{3}|\d\.\d+\.\d|token = ")
    ).all()


def test_each_stage_transforms_data_and_preserves_columns(spark, results):
    *stage_outputs, packed = results("by stage").values()
    language_filtered, deduplicated, redacted, mixed = stage_outputs
    assert all(
        list(output.columns) == make_synthetic_documents(spark).columns
        for output in stage_outputs
    )
    assert set(language_filtered.doc_id.dropna()) == set(range(64))
    assert (
        sorted(deduplicated.doc_id) == sorted(redacted.doc_id) == [*range(60), 62, 63]
    )
    changed = redacted[~redacted.text.isin(deduplicated.text)]
    assert changed.doc_id.tolist() == [62] and changed.text.item().endswith(" [EMAIL]")
    assert (redacted.n_chars == redacted.text.str.len()).all()
    assert mixed.doc_id.value_counts().max() == 2 and set(mixed.text) <= set(
        redacted.text
    )
    assert sorted(packed.doc_id[packed.start == 0]) == sorted(mixed.doc_id)


def test_pipeline_writes_no_rows_for_empty_input(results):
    assert results("of nothing") == []
