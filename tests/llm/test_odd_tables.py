"""Every job on tables without rows, and on rows with nulls, repeats, long texts and columns that clash with its own."""

import pytest

import corpus_pipeline
from tests.llm.texts import ODD_TEXTS
from tradewind.llm import bpe, collocations, decontamination, language_id, license_scan, near_duplicates, quality_classifier
from tradewind.llm import quality_rules, secret_scan, token_counts, warc
from tradewind.llm.quotations import reply_ordered
from tradewind.llm.turn_repair import repair_reports

CLASHING = {name: 7 for name in ("score", "spans", "words", "n", "fp", "root", "content", "word", "doc", "id", "key", "found",
                                 "digest", "payload", "hash", "place", "copy", "kept", "labels", "gram")}
TABLES = {
    "documents": ("doc_id bigint, text string, lang string, source string, n_chars bigint", [
        (None if i == 5 else i, text, None if i % 4 == 0 else "en", None, 1) for i, text in enumerate(
            [*ODD_TEXTS, "word " * 250_000, "漢字" * 100_000, "-" * 300_000, "A sentence like others, said twice. " * 20,
             "A sentence like others, said twice. " * 20])]),
    "labels": ("doc_id bigint, quality int, toxic int", [(None, 1, 0), (1, None, None), (2, 1, 0), (2, 0, 0), (99, 1, 1)]),
    "benchmark": ("item_id bigint, text string", [(None, "what a strange item this one is"), (1, None), (2, ""), (3, "...")]),
    "pages": ("page_id bigint, url string, html string", [
        (None, None, None), (1, "", ""), (2, "not a url", "x" * 2_000_000), (3, "http://a.test/?q", "x" * 2_000_000), (3, None, "é")]),
    "conversations": ("conv_id bigint, turn bigint, role string, text string", [
        (1, None, None, None), (1, 0, "user", "> " * 5000 + "deep"), (1, 0, "user", ""), (None, 1, "user", "> a\na"), (2, 3, "", "w " * 200_000)]),
}

PER_DOCUMENT = [quality_classifier.document_quality, secret_scan.secrets_in_documents, license_scan.document_licenses,
                quality_rules.quality_verdicts, token_counts.document_token_counts, bpe.token_digests,
                near_duplicates.near_duplicate_components, language_id.document_languages]
OTHERS = [decontamination.contaminated_documents, collocations.document_collocations, warc.archived_pages, corpus_pipeline.run]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Two sets of all tables: one without rows, one with odd rows."""
    out = {}
    for name in ("empty", "odd"):
        out[name] = str(tmp_path_factory.mktemp(name))
        for table, (schema, rows) in TABLES.items():
            extra = {c: v for c, v in CLASHING.items() if f"{c} " not in schema}
            wide = spark.createDataFrame([(*row, *extra.values()) for row in rows], f"{schema}, " + ", ".join(f"{c} int" for c in extra))
            (wide if name == "odd" else wide.limit(0)).write.parquet(f"{out[name]}/{table}.parquet")
    return out


@pytest.mark.parametrize("job", PER_DOCUMENT + OTHERS, ids=lambda job: job.__module__.rsplit(".", 1)[-1])
def test_jobs_take_odd_and_empty_tables(spark, folders, job):
    assert job(spark, folders["empty"]).collect() == []
    rows = job(spark, folders["odd"]).collect()
    if job in PER_DOCUMENT:
        assert len(rows) == len(TABLES["documents"][1])


@pytest.mark.parametrize("job", [reply_ordered, repair_reports], ids=lambda job: job.__name__)
def test_conversations_take_odd_and_empty_tables(spark, folders, job):
    assert job(spark.read.parquet(f"{folders['empty']}/conversations.parquet")).collect() == []
    assert job(spark.read.parquet(f"{folders['odd']}/conversations.parquet")).collect()
