"""End-to-end tests of the jobs and the pipeline on complete datasets."""

from __future__ import annotations

import hashlib
from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from isotach.llm import jobs
from isotach.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from isotach.workspace import run_concurrently, materialize
from tests.builders import make_arrow_table, collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text


def test_every_job_returns_no_rows_for_empty_tables(spark, tmp_path):
    for table in (BENCHMARK, DOCUMENTS, LABELS, PAGES):
        pq.write_table(
            make_arrow_table(table.schema, []), tmp_path / f"{table.name}.parquet"
        )

    def count_output_rows(job) -> int:
        return len(job(spark, str(tmp_path)).collect())

    all_jobs = [
        jobs.benchmark_contamination,
        jobs.secret_scan,
        jobs.source_mix,
        jobs.quality_outliers,
        jobs.quality_scores,
        jobs.suffix_array_dedup,
        corpus_pipeline.run,
    ]
    assert not any(
        run_concurrently(spark, *(partial(count_output_rows, job) for job in all_jobs))
    )


def test_reported_digests_match_brute_force(spark, data_dirs):
    data_dir = data_dirs["sf0.001"]
    texts = dict(
        collect_sorted_tuples(DOCUMENTS.read(spark, data_dir), "doc_id", "text")
    )
    scan_digests, dedup_rows = run_concurrently(
        spark,
        lambda: dict(
            collect_sorted_tuples(
                jobs.secret_scan(spark, data_dir), "doc_id", "base_sha256"
            )
        ),
        lambda: collect_sorted_tuples(jobs.suffix_array_dedup(spark, data_dir)),
    )
    for doc_id, text in texts.items():
        spans = ",".join(
            ":".join(map(str, span)) for span in brute_force.find_pattern_spans(text)
        )
        assert scan_digests[doc_id] == hashlib.sha256(spans.encode()).hexdigest()
    assert dedup_rows == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(removed_ranges),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, retained_bytes, removed_ranges in brute_force.cut_repeats(
            list(texts.items()), 50
        )
    ]


def test_source_mix_respects_custom_weights(spark, data_dirs):
    schedule_df = jobs.source_mix(
        spark, data_dirs["sf0.01"], "src0=0.5, src1=0.25, *=0.25", epochs=4
    )
    source_counts = Counter(
        row.source for row in schedule_df.filter("in_mix").collect()
    )
    assert (source_counts["src0"], source_counts["src1"], source_counts.total()) == (
        200,
        100,
        400,
    )


def test_every_stage_handles_edge_case_rows(spark, tmp_path):
    item = generate_text(1, 30)
    for table, rows in (
        (BENCHMARK, [(None, item), (1, None)]),
        (LABELS, [(None, 0), (905, None)]),
    ):
        pq.write_table(
            make_arrow_table(table.schema, rows), tmp_path / f"{table.name}.parquet"
        )
    stage_dfs = [
        make_documents_df(
            spark,
            [*EDGE_CASE_ROWS, (905, f"{generate_text(2, 50)} {item}", None, "web")],
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            materialize(stage(spark, stage_dfs[-1], str(tmp_path)), name).rows
        )

    raw, filtered, deduplicated, decontaminated, mixed = (
        Counter(collect_sorted_tuples(df)) for df in stage_dfs[:-1]
    )
    assert filtered == raw
    assert sorted(row[0] for row in (filtered - deduplicated).elements()) == [
        901,
        902,
        905,
    ]
    assert (
        decontaminated
        == Counter(row for row in deduplicated if item not in (row[1] or ""))
        != deduplicated
    )
    assert mixed == decontaminated
    segments = (
        stage_dfs[-1].selectExpr("inline(arrays_zip(doc_ids, doc_offsets))").collect()
    )
    doc_start_counts = Counter(doc_id for doc_id, offset in segments if offset == 0)
    assert doc_start_counts == Counter(row[0] for row in mixed.elements())


def test_classifier_is_accurate_on_held_out_labels(spark, data_dirs):
    scores_df = jobs.quality_scores(spark, data_dirs["sf0.01"])
    held_out_df = scores_df.filter("held_out").join(
        LABELS.read(spark, data_dirs["sf0.01"]), "doc_id"
    )
    for label, mean_prediction in (
        held_out_df.groupBy("quality").avg("predicted").collect()
    ):
        assert mean_prediction == pytest.approx(label, abs=0.03)


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, data_dirs):
    data_dir = data_dirs["sf0.01"]
    stage_dfs = [DOCUMENTS.read(spark, data_dir)]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir), name).rows)
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, deduplicated, decontaminated, mixed = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs[:-1]
    )

    labels = dict(LABELS.read(spark, data_dir).select("doc_id", "quality").collect())
    assert sum(
        (doc_id in filtered) == label for doc_id, label in labels.items()
    ) > 0.98 * len(labels)
    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in filtered.items()
    }
    assert set(deduplicated) == set(
        brute_force.find_connected_components(fingerprints, 2).values()
    )
    items = [row.text for row in BENCHMARK.read(spark, data_dir).collect()]
    assert set(decontaminated) == {
        doc_id
        for doc_id in deduplicated
        if not any(x in deduplicated[doc_id] for x in items)
    }
    assert len(raw) > len(filtered) > len(deduplicated) > len(decontaminated)
    assert mixed.items() <= decontaminated.items() and len(mixed) > 0.95 * len(
        decontaminated
    )
    packed = stage_dfs[-1].selectExpr("explode(doc_ids)").collect()
    assert {doc_id for (doc_id,) in packed} == set(mixed)
