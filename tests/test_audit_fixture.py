"""The audit and SDG jobs on the hand-built tables, row for row."""

from __future__ import annotations

import dataclasses

import pytest

import fixture_tables as fx
from pubsentry.plans import audit as A
from pubsentry.plans import sdg


@pytest.fixture(scope="module")
def t(spark):
    return fx.tables(spark)


def _opts(base: A.AuditOptions, **kw) -> A.AuditOptions:
    return dataclasses.replace(base, student_marker=fx.STUDENT_MARKER, **kw)


def _inputs(t):
    return A.AuditInputs.from_tables(t)


def test_flagship_audit_rows(t):
    rep = A.sort_report(A.audit(_inputs(t), _opts(A.FLAGSHIP))).collect()
    got = [(r.pub_id, r.authors, r.name_match, r.venue_match, r.status) for r in rep]
    assert got == [
        ("a2", "A Budi, John Smith", "YA", "TIDAK", "MERAGUKAN"),
        ("b2", "S Aminah", "YA", "TIDAK", "MERAGUKAN"),
        ("a3", "A. Budi, John Smith", "TIDAK", "YA", "MERAGUKAN"),
        ("a4", "John Smith", "TIDAK", "TIDAK", "MERAGUKAN"),
        ("a5", "", "TIDAK", "TIDAK", "MERAGUKAN"),
        ("a1", "Andi Budi, Siti Aminah", "YA", "YA", "VALID"),
        ("b1", "Aminah, Siti", "YA", "YA", "VALID"),
        ("b3", "Siti Aminah", "YA", "YA", "VALID"),
    ]
    a5 = [r for r in rep if r.pub_id == "a5"][0]
    assert (a5.title, a5.year, a5.journal) == ("No Title", "", "")
    u2 = [r for r in rep if r.scholar_id == "u2"][0]
    assert u2.email == ""


def test_summary_and_rejects(t):
    inp = _inputs(t)
    opts = _opts(A.FLAGSHIP)
    from pubsentry.operators import screening

    rep = A.audit(inp, opts)
    passing = screening.passing_ids(A.screened_hits(inp, opts))
    s = A.audit_summary(rep, passing).collect()[0]
    assert (s.total, s.valid, s.doubtful, s.profiles) == (8, 3, 5, 2)
    rej = {(r.scholar_id, r.pub_id, r.reason) for r in A.audit_rejects(inp, opts).collect()}
    assert rej == {
        ("u3", None, "student_email"),
        ("u9", None, "profile_not_found"),
        ("u5", None, "excluded_name"),
        ("u4", None, "affiliation_mismatch"),
        ("u6", None, "missing_name"),
        ("u2", "b4", "publication_not_found"),
    }


def test_empty_report_gives_zero_summary(t, spark):
    inp = _inputs(t)
    rep = A.audit(inp, _opts(A.FLAGSHIP)).limit(0)
    passing = spark.createDataFrame([], "scholar_id string")
    s = A.audit_summary(rep, passing).collect()[0]
    assert (s.total, s.valid, s.doubtful, s.profiles) == (0, 0, 0, 0)


def test_recent_years_audit(t):
    rep = A.sort_report(A.audit(_inputs(t), _opts(A.RECENT_YEARS))).collect()
    assert [r.pub_id for r in rep] == ["a2", "b2", "c1", "a3", "a5", "a1", "b1"]
    years = {r.pub_id: r.year for r in rep}
    assert years["a5"] == "Tidak Diketahui"
    assert years["b1"] == "n.d."
    # A cap of 4 loses u5: the missing profile u9 still uses a slot.
    capped = A.audit(_inputs(t), _opts(A.RECENT_YEARS, limit=4)).collect()
    assert {r.scholar_id for r in capped} == {"u1", "u2"}


def test_name_only_and_variants(t):
    inp = _inputs(t)
    base = {r.pub_id: r for r in A.audit(inp, _opts(A.FLAGSHIP)).collect()}
    name_only = {r.pub_id: r for r in A.audit(inp, _opts(A.FLAGSHIP, require_venue=False)).collect()}
    assert name_only["a2"].status == "VALID" and name_only["a3"].status == "MERAGUKAN"
    for pid, r in base.items():
        if r.status == "VALID":
            assert name_only[pid].status == "VALID"
    variants = {r.pub_id: r for r in A.audit(inp, _opts(A.FLAGSHIP, accept_name_variants=True)).collect()}
    # "A. Budi" is an initial-and-surname variant of "Andi Budi".
    assert variants["a3"].name_match == "YA" and variants["a3"].status == "VALID"
    for pid, r in base.items():
        if r.name_match == "YA":
            assert variants[pid].name_match == "YA"


def test_anomaly_report(t):
    rows = {r.pub_id: r for r in A.anomaly_report(_inputs(t), _opts(A.FLAGSHIP)).collect()}
    assert set(rows) == {"a3", "a4", "a5"}
    assert rows["a3"].best_score == pytest.approx(75.0)
    assert rows["a3"].closest_author == "A. Budi"
    assert rows["a5"].best_score == 0.0 and rows["a5"].closest_author is None


def test_sdg_report_and_rejects(t):
    rows = sdg.sdg_report(t).collect()
    got = sorted((r.author, r.title, r.year, r.citations, r.affiliation) for r in rows)
    assert got == [
        ("Dr. Andi Budi", "Climate Change & Poverty", "2024", 12, fx.T),
        ("Dr. Andi Budi", "Iklim Organisasi Sekolah", "2024", 0, fx.T),
    ]
    urls = sorted(r.scholar_url for r in rows)
    assert urls[0].endswith("q=Climate+Change+&+Poverty")
    rej = {(r.scholar_id, r.pub_id, r.reason) for r in sdg.sdg_rejects(t).collect()}
    assert rej == {
        ("u9", None, "profile_not_found"),
        ("u1", "a5", "missing_bib"),
        ("u2", "b1", "invalid_year"),
        ("u2", "b4", "publication_not_found"),
    }


def test_batched_audit_without_fetched_papers(spark, t, tmp_path):
    """Nothing to judge gives an empty report, also when a run goes on."""
    from pubsentry.plans import maintenance
    from pubsentry.sources.tables import empty_table

    inp = dataclasses.replace(_inputs(t), publications=empty_table(spark, "publications"))
    with pytest.raises(maintenance.AuditStopped):
        maintenance.resume_audit(spark, inp, str(tmp_path), _opts(A.FLAGSHIP), n_batches=2, stop_after=1)
    done = maintenance.resume_audit(spark, inp, str(tmp_path), _opts(A.FLAGSHIP), n_batches=2)
    assert done.count() == 0 and done.columns == list(A.REPORT_COLUMNS)
