"""End-to-end tests for the jobs and the pipeline on sample, edge-case and empty datasets."""

import hashlib
import random
import zlib
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm import (
    test_decontamination,
    test_line_dedup,
    test_quality,
    test_simhash,
    test_substring_dedup,
    test_warc,
)
from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_text,
    collect_results,
    with_edge_case_rows,
)
from tests.support import assert_tables_equal, frame
from txnrisk import folders
from txnrisk.llm import jobs, jobs_sql
from txnrisk.llm.files import resolve_tokenizer_file
from txnrisk.llm.pieces import decode_pieces, encode_pieces
from txnrisk.scratch import materialize

EXTRA_COLUMNS = ", lang string, source string, n_chars long"
PER_ROW_JOBS = [
    jobs.warc_round_trip,
    jobs.line_dedup,
    jobs.quality_rules,
    jobs.toxicity_scores,
    jobs.substring_dedup,
    jobs.simhash_groups,
    jobs.language_id,
    jobs.benchmark_contamination,
    jobs.sentencepiece_round_trip,
]
# A synthetic benchmark item, and texts that exercise every pipeline stage.
ITEM = generate_text(0, 20)
LONG = generate_text(3, 20_000)
ROWS = with_edge_case_rows(
    [
        (1, f"all rights reserved\n{generate_text(1, 80)}"),
        (2, f"{generate_text(2, 80)}\nall rights reserved."),
        (3, LONG),
        (4, f"two more {LONG}"),
        (5, f"{generate_text(5, 80)} {ITEM}"),
        (6, f"{ITEM} {generate_text(6, 800)}"),
        (7, "too short"),
    ]
)


def make_edge_case_documents(spark, rows=ROWS):
    return documents(
        spark,
        [(doc_id, text, text and "xx", None, None) for doc_id, text in rows],
        EXTRA_COLUMNS,
    )


def write_data_dir(
    spark, output_dir: Path, rows, items=((1, ITEM), (None, None))
) -> str:
    labels = [(row[0], 1, i % 2) for i, row in enumerate(rows)]
    tables = {
        "documents": make_edge_case_documents(spark, rows),
        "pages": frame(
            spark,
            "page_id long, url string, html string",
            [(doc_id, None, text) for doc_id, text in rows],
        ),
        "labels": frame(spark, "doc_id long, quality int, toxic int", labels),
        "benchmark": frame(spark, "item_id long, text string", items if rows else []),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    return write_data_dir(spark, tmp_path_factory.mktemp("odd-corpus"), ROWS)


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    return write_data_dir(spark, tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture(scope="module")
def dense_folder(spark, tmp_path_factory):
    """Write a synthetic corpus with a tiny vocabulary, so n-grams, lines and benchmark items overlap heavily."""
    rng = random.Random(7)
    rare_words = [
        "A",
        "İ",
        "\u212a",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2028",
        "🙂",
        "▁",
        "<s>",
        "a-b",
    ]

    def make_text(n_words):
        words = rng.choices(
            ["a", "b", *rare_words], [150, 60, *[1] * len(rare_words)], k=n_words
        )
        separators = rng.choices(
            [" ", "\n", "\r\n", "\t", "\v", "\f", "  ", "\n\n"],
            [80, 6, 1, 1, 1, 1, 1, 1],
            k=n_words,
        )
        return "".join(map(str.__add__, words, separators))[
            rng.randint(0, 1) : rng.choice([None, -1])
        ]

    rows = [
        (doc_id, make_text(rng.choice([rng.randint(0, 16), rng.randint(0, 90)])))
        for doc_id in range(-20, 280)
    ]
    items = list(enumerate(make_text(n_words) for n_words in [*range(4, 17), 30]))
    return write_data_dir(spark, tmp_path_factory.mktemp("dense-corpus"), rows, items)


def collect_tuples(df, *columns):
    return sort_rows(map(tuple, df.select(*columns or "*").collect()))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("job", PER_ROW_JOBS)
def test_job_returns_one_result_per_edge_case_row(spark, odd_folder, job):
    assert sort_rows(
        (row[0],) for row in job(spark, odd_folder).collect()
    ) == sort_rows((doc_id,) for doc_id, _ in ROWS)


@pytest.mark.parametrize(
    "job", [*PER_ROW_JOBS, jobs.training_shards, corpus_pipeline.run]
)
def test_empty_input_returns_no_rows(spark, empty_folder, job):
    assert job(spark, empty_folder).collect() == []


@pytest.mark.parametrize("folder", ["data_dir", "dense_folder"])
def test_exact_jobs_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = collect_tuples(
        jobs.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    rows.sort()
    pages, items = (
        collect_tuples(jobs.read_table(spark, data_dir, name))
        for name in ("pages", "benchmark")
    )
    fingerprints = [test_simhash.reference_fingerprint(text) for _, text in rows]

    assert collect_tuples(jobs.warc_round_trip(spark, data_dir)) == sort_rows(
        test_warc.expected_records(pages)
    )
    assert collect_tuples(
        jobs.quality_rules(spark, data_dir), "doc_id", *test_quality.BASE_COLUMNS
    ) == sort_rows(
        (doc_id, *test_quality.compute_base_signals(text)) for doc_id, text in rows
    )
    assert collect_tuples(jobs.substring_dedup(spark, data_dir)) == sort_rows(
        (doc_id, n_words, n_removed, sha256(" ".join(kept_words)))
        for doc_id, kept_words, n_words, n_removed, _ in test_substring_dedup.brute_force(
            rows
        )
    )
    assert collect_tuples(jobs.simhash_groups(spark, data_dir)) == sort_rows(
        (row[0], f"{value % 2**64:016x}", rows[root][0])
        for row, value, root in zip(
            rows, fingerprints, test_simhash.find_component_roots(fingerprints)
        )
    )
    assert collect_tuples(jobs.benchmark_contamination(spark, data_dir)) == sort_rows(
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids)))),
            contaminated,
        )
        for doc_id, n_words, n_hit, _, item_ids, contaminated in test_decontamination.brute_force_contamination(
            rows, items
        )
    )


def test_line_dedup_matches_brute_force_on_dense_corpus(spark, dense_folder):
    rows = collect_tuples(
        jobs.read_table(spark, dense_folder, "documents"), "doc_id", "text"
    )
    assert collect_tuples(jobs.line_dedup(spark, dense_folder)) == sort_rows(
        (doc_id, n_lines, len(removed_lines), text)
        for doc_id, text, n_lines, removed_lines in test_line_dedup.brute_force_dedupe(
            spark, rows, 1
        )
    )


def test_chunked_encoding_matches_whole_text_encoding_on_dense_corpus(
    spark, dense_folder
):
    docs = jobs.read_table(spark, dense_folder, "documents")
    model_path = resolve_tokenizer_file(jobs.PIECE_MODEL)
    reference_encode = SentencePieceProcessor(model_file=str(model_path)).encode
    assert collect_tuples(
        encode_pieces(docs, model_path, chunk_chars=32), "doc_id", "token_ids"
    ) == sort_rows(
        (doc_id, reference_encode(text))
        for doc_id, text in collect_tuples(docs, "doc_id", "text")
    )


@pytest.mark.parametrize(
    "job", [jobs.warc_round_trip, jobs.substring_dedup, jobs.benchmark_contamination]
)
def test_job_matches_reference_sql(spark, data_dir, job):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create(name)
        expected = connection.sql(
            getattr(jobs_sql, job.__name__.upper())
        ).to_arrow_table()
    assert_tables_equal(job(spark, data_dir), expected)


def test_classifiers_are_accurate_on_held_out_sample(spark, data_dir):
    docs, labels = (
        jobs.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    language_rows = (
        jobs.language_id(spark, data_dir).join(docs.drop("text"), "doc_id").collect()
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in language_rows
    )
    is_correct = [
        row["lang_pred"] == row["lang"] for row in language_rows if row["held_out"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
    toxicity_df = (
        jobs.toxicity_scores(spark, data_dir).filter("held_out").join(labels, "doc_id")
    )
    positive_rate_by_label = dict(
        toxicity_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[0] <= 0.02 and positive_rate_by_label[1] >= 0.8


def test_pipeline_applies_every_stage(spark, odd_folder):
    encoded_df = corpus_pipeline.run(spark, odd_folder)
    assert encoded_df.filter(~col("round_trip")).isEmpty()
    decoded_df = decode_pieces(encoded_df, resolve_tokenizer_file(jobs.PIECE_MODEL))
    assert collect_tuples(decoded_df, "doc_id", "decoded") == sort_rows(
        [ROWS[0], (1, generate_text(2, 80)), (3, LONG), (6, generate_text(6, 800))]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_cleaning_stage_handles_edge_cases_and_preserves_schema(
    spark, odd_folder, name, stage
):
    docs = make_edge_case_documents(spark)
    cleaned_df = stage(spark, docs, odd_folder)
    assert cleaned_df.dtypes == docs.dtypes
    cleaned_rows = collect_results(cleaned_df, "doc_id", "text")
    assert (3, LONG) in cleaned_rows and len(cleaned_rows) < len(ROWS)


def test_pipeline_deletes_intermediate_tables_once_unused(
    spark, odd_folder, monkeypatch
):
    input_paths = []
    scratch_paths = []
    existing_paths_by_stage = []

    def copy_stage(spark, docs, sf_dir):
        existing_paths_by_stage.append(
            [
                path
                for path in (*input_paths, *scratch_paths)
                if folders.exists(spark, path)
            ]
        )
        input_paths.append(docs.inputFiles()[0])
        scratch_paths.append((materialized_df := materialize(docs)).inputFiles()[0])
        return materialized_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", copy_stage)] * 4)
    assert corpus_pipeline.run(spark, odd_folder).count() == len(ROWS)
    assert existing_paths_by_stage == [[], *[input_paths[:1]] * 3]
