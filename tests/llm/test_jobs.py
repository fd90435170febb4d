"""Tests that the built-in jobs match their reference SQL and return one row per input row."""

from collections import Counter
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from moorline.llm import queries
from moorline.llm.statements import NEAR_DUPLICATES_SQL, QUALITY_RULES_SQL
from tests.comparison import assert_same_table
from tests.llm.corpus import COLLIDING_COLUMNS, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, prose
from tests.rows import arrow_table

STATEMENTS = {
    "near_duplicates": NEAR_DUPLICATES_SQL,
    "quality_rules": QUALITY_RULES_SQL,
}
JOBS = [
    *STATEMENTS,
    *"token_counts line_dedup toxicity_grades source_mix language_id quality_scores".split(),
]
LABELLED_ROWS = [
    (doc_id, prose(doc_id, 60, lang), lang, "web")
    for doc_id, lang in enumerate(["aa", "bb"] * 10)
]
LABELS = [
    (doc_id, doc_id % 2, int(doc_id % 5 == 0))
    for doc_id in [*range(20), 3, 900, 907, 908]
]
CORPORA = {
    "odd": (
        [*LABELLED_ROWS, *EDGE_CASE_ROWS],
        [*LABELS, (3, 0, 1), (4, None, None), (None, 1, 1)],
    ),
    "empty": ([], []),
}


def write_table(path: Path, rows: list[tuple], ddl: str) -> None:
    """Write rows to Parquet with extra columns whose names collide with those the jobs add."""
    schema = StructType.fromDDL(
        ", ".join([ddl, *(f"`{name}` string" for name in COLLIDING_COLUMNS)])
    )
    records = (dict(zip(schema.names, row, strict=False)) for row in rows)
    pq.write_table(arrow_table(records, schema), path)


@pytest.fixture(scope="module")
def results(spark, sample, tmp_path_factory) -> Iterator[dict[tuple[str, str], Future]]:
    """Futures keyed by (job, corpus), run concurrently because small jobs leave most cores idle."""
    data_dirs = {(job, "sample"): sample for job in STATEMENTS}
    for corpus, (documents, labels) in CORPORA.items():
        data_dir = tmp_path_factory.mktemp(corpus)
        write_table(data_dir / "documents.parquet", documents, DOCUMENTS_SCHEMA)
        write_table(
            data_dir / "labels.parquet", labels, "doc_id long, quality int, toxic int"
        )
        data_dirs |= {(job, corpus): str(data_dir) for job in JOBS}

    def run_job(job: str, data_dir: str):
        return getattr(queries, job)(spark, data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            case: pool.submit(run_job, case[0], data_dir)
            for case, data_dir in data_dirs.items()
        }


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(job, sample, results):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = connection.sql(STATEMENTS[job]).to_arrow_table()
    assert set(expected["kept"].to_pylist()) == {True, False}
    assert_same_table(results[job, "sample"].result(), expected)


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("corpus", CORPORA)
def test_job_returns_one_row_per_input_row(job, corpus, results):
    documents, _ = CORPORA[corpus]
    result = results[job, corpus].result().to_pylist()
    assert Counter(row["doc_id"] for row in result) == Counter(
        row[0] for row in documents
    )
    rows_with_id = [row for row in result if row["doc_id"] is not None]
    null_columns = {
        name for row in rows_with_id for name, value in row.items() if value is None
    }
    assert null_columns <= {"text", "source"}
