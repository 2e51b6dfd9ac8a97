"""Jobs without a SQL statement, checked by their laws, by brute force or
by held-out accuracy on the sf0.01 tables."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pubsentry import queries as q
from pubsentry.functions import fuzzy
from pubsentry.plans import audit as A
from pubsentry.sources.tables import Tables


@pytest.fixture(scope="module")
def flagship(spark, sf001):
    return {(r.scholar_id, r.pub_id): r for r in q.audit_with_exclusions(spark, sf001).collect()}


@pytest.fixture(scope="module")
def full_audit(spark, sf001):
    return {(r.scholar_id, r.pub_id): r for r in q.audit_all_profiles(spark, sf001).collect()}


def test_flagship_keys_unique_and_summary(spark, sf001, flagship):
    s = q.audit_summary(spark, sf001).collect()[0]
    assert s.total == len(flagship)
    assert s.valid + s.doubtful == s.total
    assert s.valid == sum(r.status == "VALID" for r in flagship.values())
    assert s.profiles == q.screen_candidates(spark, sf001).count()


def test_status_follows_flags(flagship, full_audit):
    for rows in (flagship, full_audit):
        for r in rows.values():
            ok = r.name_match == "YA" and r.venue_match == "YA"
            assert r.status == ("VALID" if ok else "MERAGUKAN")


def test_variants_and_name_only_laws(spark, sf001, flagship):
    name_only = {(r.scholar_id, r.pub_id): r for r in q.audit_name_only(spark, sf001).collect()}
    variants = {(r.scholar_id, r.pub_id): r for r in q.audit_with_name_variants(spark, sf001).collect()}
    assert set(name_only) == set(flagship) == set(variants)
    for k, r in flagship.items():
        if r.status == "VALID":
            assert name_only[k].status == "VALID"
        if r.name_match == "YA":
            assert variants[k].name_match == "YA"


def test_author_scores_match_python(spark, sf001):
    t = Tables(spark, sf001)
    from pubsentry.operators import current

    prof = {r.scholar_id: r.name for r in current.current_profiles(t.profiles).collect()}
    papers = current.current_papers(t.publications).collect()
    got = {r.pub_id: r for r in q.verify_authorship(spark, sf001).collect()}
    import re

    checked = 0
    for p in papers:
        if p.scholar_id not in prof:
            assert p.pub_id not in got
            continue
        author = p.bib.author if p.bib is not None else None
        pieces = re.split(", | and | & ", author.strip()) if author else []
        owner = (prof[p.scholar_id] or "").lower()
        best = max((fuzzy.token_set(owner, x.lower()) for x in pieces), default=0.0)
        r = got[p.pub_id]
        assert r.n_authors == len(pieces)
        assert r.best_score == pytest.approx(best)
        assert r.name_match == (best >= 80)
        checked += 1
    assert checked > 1000


def test_checked_counts(spark, sf001):
    stubs = defaultdict(int)
    for r in Tables(spark, sf001).pub_stubs.collect():
        stubs[r.scholar_id] += 1
    for r in q.checked_publication_counts(spark, sf001).collect():
        assert r.checked == min(stubs.get(r.scholar_id, 0), 100)


def test_screening_funnel_sums(spark, sf001):
    hits = Tables(spark, sf001).search_hits
    targets = [r.target for r in Tables(spark, sf001).targets.collect()]
    per_query = {r.query: r["count"] for r in hits.groupBy("query").count().collect()}
    sums = defaultdict(int)
    for r in q.screening_funnel(spark, sf001).collect():
        sums[r.query] += r.n_hits
    for t in targets:
        assert sums.get(t, 0) == min(1000, per_query.get(t, 0))


def test_refresh_equals_full_audit(spark, sf001, full_audit):
    refreshed = {(r.scholar_id, r.pub_id): r for r in q.refresh_audit_report(spark, sf001).collect()}
    assert refreshed == full_audit


def test_resume_after_stop_equals_one_run(spark, sf001, flagship):
    from pubsentry.plans import maintenance
    from pubsentry.session import new_work_dir

    inp = A.AuditInputs.from_tables(Tables(spark, sf001))
    work = new_work_dir(spark, "resume-test")
    with pytest.raises(maintenance.AuditStopped):
        maintenance.resume_audit(spark, inp, work, n_batches=5, stop_after=2)
    # The restart asks for another number of batches; the stored one holds.
    rows = maintenance.resume_audit(spark, inp, work, n_batches=3).collect()
    keys = [(r.scholar_id, r.pub_id) for r in rows]
    assert len(keys) == len(set(keys))
    assert {k: r for k, r in zip(keys, rows)} == flagship


def test_approx_distinct_coauthors_within_tolerance(spark, sf001):
    exact = defaultdict(set)
    for r in q.author_mentions(spark, sf001).collect():
        names = exact[r.scholar_id]
        k = r.author.lower().strip()
        if k:
            names.add(k)
    got = {r.scholar_id: r.distinct_authors for r in q.approx_distinct_coauthors(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(got[s] == 0 for s, v in exact.items() if not v)
    errs = [abs(got[s] - len(v)) / len(v) for s, v in exact.items() if v]
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_citation_quantiles_rank_tolerance(spark, sf001):
    from pubsentry.operators import current
    from pubsentry.functions import text

    papers = current.current_papers(Tables(spark, sf001).publications)
    vals = defaultdict(list)
    for r in papers.where(F.col("num_citations").isNotNull()).select(
        text.parse_int(F.col("bib.pub_year")).alias("y"), "num_citations"
    ).collect():
        if r.y is not None:
            vals[r.y].append(r.num_citations)
    for r in q.citation_quantiles(spark, sf001).collect():
        xs = sorted(vals[r.year])
        n = len(xs)
        assert r.n_papers == n
        for qq, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(qq * n)
            lo = sum(x < v for x in xs) + 1
            hi = sum(x <= v for x in xs)
            tol = max(1, 0.01 * n)
            assert lo - tol <= target <= hi + tol


def test_review_sample_laws(spark, sf001, full_audit):
    a = q.review_sample(spark, sf001, seed=1).collect()
    b = q.review_sample(spark, sf001, seed=1).collect()
    c = q.review_sample(spark, sf001, seed=2).collect()

    def key(rows):
        return sorted((r.scholar_id, r.pub_id) for r in rows)

    assert key(a) == key(b)
    assert key(a) != key(c)
    doubtful = defaultdict(int)
    for r in full_audit.values():
        if r.status == "MERAGUKAN":
            doubtful[r.scholar_id] += 1
    per = defaultdict(int)
    for r in a:
        assert full_audit[(r.scholar_id, r.pub_id)].status == "MERAGUKAN"
        per[r.scholar_id] += 1
    assert per == {s: min(5, n) for s, n in doubtful.items()}


def test_learned_threshold_beats_majority(spark, sf001):
    from pubsentry.operators import reviews

    r = q.learn_author_threshold(spark, sf001).collect()[0]
    assert 0 <= r.threshold <= 100
    labels = reviews.latest_reviews(Tables(spark, sf001).reviews).where(F.col("verdict").isin("own", "foreign"))
    lab = q.verify_authorship(spark, sf001).join(labels, ["scholar_id", "pub_id"]).collect()
    assert r.n_labelled == len(lab)
    # Brute force over every whole threshold.
    best = max(
        (sum((x.best_score >= t) == (x.verdict == "own") for x in lab) / len(lab), -t) for t in range(101)
    )
    assert r.accuracy == pytest.approx(best[0])
    assert r.threshold == -best[1]
    assert r.accuracy >= sum(x.verdict == "own" for x in lab) / len(lab)


def test_classifier_held_out_accuracy(spark, sf001):
    from pubsentry.operators import classifier

    t = Tables(spark, sf001)
    feats = classifier.paper_features(t.profiles, t.publications, t.biblio_records)
    data = classifier.labelled(feats, t.reviews).cache()
    train, test = data.randomSplit([0.7, 0.3], seed=7)
    assembler, model = classifier.fit(train)
    pred = classifier.predict(assembler, model, test).join(
        test.select("scholar_id", "pub_id", "label"), ["scholar_id", "pub_id"]
    )
    rows = pred.collect()
    assert rows
    acc = sum((r.p_foreign >= 0.5) == (r.label == 1.0) for r in rows) / len(rows)
    majority = max(sum(r.label == 1.0 for r in rows), sum(r.label == 0.0 for r in rows)) / len(rows)
    assert acc >= majority + 0.03


def test_change_log_split_path_equals_plain(spark, sf001):
    from pubsentry.operators import current

    profiles = Tables(spark, sf001).profiles
    # Made-up extra captures so that one profile has many consecutive
    # changes; a threshold of 3 sends it (and any profile with more than 3
    # captures) through the chunked path.
    one = profiles.limit(1).collect()[0]
    from datetime import timedelta

    extra = [
        (one.scholar_id, f"{one.name} {i % 3}", one.affiliation, one.email, one.interests, one.citedby,
         one.captured_at + timedelta(days=i + 1))
        for i in range(40)
    ]
    more = profiles.unionByName(spark.createDataFrame(extra, profiles.schema))
    plain = sorted(map(tuple, current.profile_change_log(more).collect()), key=repr)
    split = sorted(map(tuple, current.profile_change_log(more, hot_rows=3, chunks=5).collect()), key=repr)
    assert split == plain
    assert sum(1 for r in plain if r[0] == one.scholar_id and r[1] == "name") >= 26
