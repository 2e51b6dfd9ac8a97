"""Ready-to-run jobs over a folder of snapshot tables.

Every function takes a Spark session and the folder holding the tables
(``<name>.parquet`` each) and returns a DataFrame.  Only short lists of
checked size are fetched while a plan is built.  Parameters default to the audit office's standing settings.
Jobs that keep state (streams, restartable and refreshed reports) work in a
fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import text
from .operators import authorship, current, namesakes, reviews, roster, screening, stats, venue, works
from .plans import audit as audit_plan
from .plans import history, maintenance, sdg
from .session import new_work_dir
from .sources import lists, sinks
from .sources.tables import Tables, table_path
from .streaming import jobs as stream_jobs

REFRESH_CUT = "2025-07-01 00:00:00+00:00"
NEW_PROFILE_CUT = "2025-01-01 00:00:00+00:00"


def _t(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)


def _inputs(spark: SparkSession, base_dir: str, with_biblio: bool = False) -> audit_plan.AuditInputs:
    return audit_plan.AuditInputs.from_tables(_t(spark, base_dir), with_biblio=with_biblio)


# ---------------------------------------------------------------------------
# Current snapshots and their history


def current_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored table of current profiles (a new one here) with all
    captures merged in: one row per profile, the latest capture winning."""
    captures = _t(spark, base_dir).profiles.select(*current.PROFILE_COLUMNS)
    return maintenance.merge_snapshot(spark, captures, new_work_dir(spark, "profiles"), "scholar_id", "captured_at")


def current_publications(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored table of current papers (a new one here) with all fetches
    merged in: one row per paper, the latest fetch winning."""
    fetches = _t(spark, base_dir).publications.select(*current.PAPER_COLUMNS)
    return maintenance.merge_snapshot(spark, fetches, new_work_dir(spark, "papers"), "pub_id", "fetched_at")


def citation_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Citation change of every paper fetched at two or more distinct times,
    first fetch to latest."""
    return current.citation_growth(_t(spark, base_dir).publications)


def profile_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each change of name, affiliation or e-mail between consecutive
    captures of a profile."""
    return current.profile_change_log(_t(spark, base_dir).profiles)


def detect_new_profiles(spark: SparkSession, base_dir: str, as_of: str = NEW_PROFILE_CUT) -> DataFrame:
    """Profiles first captured at or after ``as_of``, so a periodic run
    audits only newcomers."""
    return current.detect_new_profiles(_t(spark, base_dir).profiles, as_of)


def orphan_publications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetched papers that are on no profile's publication list, with their
    row counts.  Their rows are stored apart from the listed papers'."""
    t = _t(spark, base_dir)
    _, orphans = maintenance.quarantine_orphans(spark, t.publications, t.pub_stubs, new_work_dir(spark, "fetched"))
    return current.fetched_rows(orphans)


def fetch_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per profile with a list: listed, fetched, missing and fetched-with-bib
    paper counts."""
    t = _t(spark, base_dir)
    return current.fetch_coverage(t.pub_stubs, t.publications)


def year_field_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current papers whose ``year`` and ``pub_year`` disagree after
    stripping."""
    papers = current.current_papers(
        _t(spark, base_dir).publications, ("scholar_id", "pub_id", "bib"), bib_fields=("year", "pub_year")
    )
    return current.year_field_conflicts(papers)


# ---------------------------------------------------------------------------
# Lists


def load_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster rows with both fields stripped; rows without a usable id are
    set aside."""
    rows, _ = lists.load_roster(_t(spark, base_dir).roster)
    return rows


def roster_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster rows set aside for a NULL or blank id (reason ``blank_id``)."""
    _, rejects = lists.load_roster(_t(spark, base_dir).roster)
    return rejects


def roster_from_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster entries given as profile URLs turned into plain profile ids."""
    return lists.roster_from_urls(_t(spark, base_dir).roster)


def load_exclusions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct normalised names the audit excludes; a missing list excludes
    nobody."""
    return lists.load_exclusions(spark, table_path(base_dir, "exclusions"))


def unused_exclusions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exclusion keys that match no current profile, to keep the list tidy."""
    t = _t(spark, base_dir)
    profiles = current.current_profiles(t.profiles, ("scholar_id", "name"))
    return screening.unused_exclusions(lists.exclusion_keys(t.exclusions), profiles)


# ---------------------------------------------------------------------------
# Screening


def match_affiliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct affiliation scored (token-sort) against the targets,
    flagged at 75."""
    t = _t(spark, base_dir)
    profiles = current.current_profiles(t.profiles, ("scholar_id", "affiliation"))
    return screening.match_affiliation(profiles, t.targets)


def screen_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of the searched candidates that pass every screening test."""
    inp = _inputs(spark, base_dir)
    return screening.passing_ids(audit_plan.screened_hits(inp))


def screening_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per search query, hits per screening outcome, to show where candidates
    are lost."""
    inp = _inputs(spark, base_dir)
    return screening.screening_funnel(audit_plan.screened_hits(inp))


def verify_email_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each profile's mail domain is a target institution's domain or
    a subdomain."""
    t = _t(spark, base_dir)
    profiles = current.current_profiles(t.profiles, ("scholar_id", "email"))
    return screening.verify_email_domain(profiles, t.targets)


def checked_publication_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per passing profile, the papers the audit checks: listed papers up to
    100."""
    inp = _inputs(spark, base_dir)
    return audit_plan.checked_counts(audit_plan.searched_population(inp), inp.pub_stubs)


# ---------------------------------------------------------------------------
# Author and venue tests


def _owner_papers(spark: SparkSession, base_dir: str, bib_fields=("author",)):
    t = _t(spark, base_dir)
    profiles = current.current_profiles(t.profiles, ("scholar_id", "name"))
    papers = current.current_papers(t.publications, ("scholar_id", "pub_id", "bib"), bib_fields=bib_fields)
    return profiles, papers


def verify_authorship(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per current paper, the best token-set score of its authors against the
    owner, flagged at 80."""
    return authorship.verify_authorship(*_owner_papers(spark, base_dir))


def author_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per listed author of every current paper, in list order."""
    papers = current.current_papers(
        _t(spark, base_dir).publications, ("scholar_id", "pub_id", "bib"), bib_fields=("author",)
    )
    return authorship.author_mentions(papers)


def match_venue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct journal scored (partial) against the targets, flagged
    above 75."""
    t = _t(spark, base_dir)
    papers = current.current_papers(t.publications, ("pub_id", "bib"), bib_fields=("journal",))
    return venue.match_venue(papers, t.targets)


def normalize_person_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """A comparable name key per profile: no titles, punctuation, case or
    padding."""
    profiles = current.current_profiles(_t(spark, base_dir).profiles, ("scholar_id", "name"))
    return authorship.normalize_person_names(profiles)


def name_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name keys shared by several profiles, whose papers author matching
    cannot tell apart."""
    profiles = current.current_profiles(_t(spark, base_dir).profiles, ("scholar_id", "name"))
    return authorship.name_collisions(profiles)


def match_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per paper, whether an author is an initial-and-surname variant of the
    owner."""
    return authorship.match_name_variants(*_owner_papers(spark, base_dir))


def match_names_by_embedding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alternative matcher: best character-trigram cosine of an author to the
    owner."""
    return authorship.match_names_by_embedding(*_owner_papers(spark, base_dir))


def enrich_author_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fuller author lists from the second bibliographic source, matched on
    title and year."""
    t = _t(spark, base_dir)
    papers = current.current_papers(
        t.publications, ("scholar_id", "pub_id", "bib"), bib_fields=("title", "author", "year")
    )
    return authorship.enrich_author_lists(papers, t.biblio_records).drop("pieces")


# ---------------------------------------------------------------------------
# Audits


def audit_with_exclusions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flagship audit: searched candidates screened with the exclusion
    list, first 100 listed papers each, all years, raw year in the report."""
    return audit_plan.audit(_inputs(spark, base_dir), audit_plan.FLAGSHIP)


def audit_recent_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit of papers from 2022 to 2025: all hits and listed papers, no
    exclusion list, normalised year labels."""
    return audit_plan.audit(_inputs(spark, base_dir), audit_plan.RECENT_YEARS)


def audit_all_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit of every screened current profile, without the search step or
    paper cap."""
    return audit_plan.audit_all(_inputs(spark, base_dir))


def audit_name_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship audit judged on the author test alone (venue still reported)."""
    opts = audit_plan.AuditOptions(require_venue=False)
    return audit_plan.audit(_inputs(spark, base_dir), opts)


def audit_with_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship audit that also accepts initial-and-surname variants of the
    owner."""
    opts = audit_plan.AuditOptions(accept_name_variants=True)
    return audit_plan.audit(_inputs(spark, base_dir), opts)


def audit_with_enriched_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship audit using the second source's author list where it is
    longer."""
    opts = audit_plan.AuditOptions(enrich_authors=True)
    return audit_plan.audit(_inputs(spark, base_dir, with_biblio=True), opts)


def audit_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits that failed screening and listed papers never fetched, with the
    reason."""
    return audit_plan.audit_rejects(_inputs(spark, base_dir))


def audit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total, valid and doubtful rows of the flagship audit and the passing
    profiles."""
    inp = _inputs(spark, base_dir)
    rep = audit_plan.audit(inp)
    passing = screening.passing_ids(audit_plan.screened_hits(inp))
    return audit_plan.audit_summary(rep, passing)


def anomaly_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship rows failing the author test, with the best score and closest
    author."""
    return audit_plan.anomaly_report(_inputs(spark, base_dir))


def profile_match_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per audited profile, the share of papers whose authors match the
    owner."""
    return audit_plan.profile_match_rates(audit_with_exclusions(spark, base_dir))


def doubtful_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid and doubtful audited papers per publication year."""
    return audit_plan.doubtful_by_year(audit_all_profiles(spark, base_dir))


def doubtful_by_venue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 journals with the most doubtful audited papers."""
    return audit_plan.doubtful_by_venue(audit_all_profiles(spark, base_dir))


def top_doubtful_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 profiles with the most doubtful audited papers."""
    return audit_plan.top_doubtful_profiles(audit_all_profiles(spark, base_dir))


def refresh_audit_report(spark: SparkSession, base_dir: str, cut: str = REFRESH_CUT) -> DataFrame:
    """Builds the report as it stood before ``cut`` (captures and fetches
    before it), stores it, then refreshes it with every row."""
    t = _t(spark, base_dir)
    ts = F.lit(cut).cast("timestamp")
    before = audit_plan.AuditInputs.from_frames(
        targets=t.targets,
        profiles=t.profiles.where(F.col("captured_at") < ts),
        pub_stubs=t.pub_stubs,
        publications=t.publications.where(F.col("fetched_at") < ts),
        exclusions=t.exclusions,
    )
    root = new_work_dir(spark, "audit-report")
    sinks.publish(spark, audit_plan.audit_all(before), root)
    return maintenance.refresh_audit_report(spark, _inputs(spark, base_dir), t.profiles, root, cut)


def resume_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flagship audit in restartable batches of profiles (fresh work
    folder)."""
    return maintenance.resume_audit(spark, _inputs(spark, base_dir), new_work_dir(spark, "resume-audit"))


# ---------------------------------------------------------------------------
# Committee review


def _reviewed_report(spark: SparkSession, base_dir: str, *batches: DataFrame) -> DataFrame:
    """Stores the full audit as the committee's table and writes the batches
    of reviews into it."""
    root = new_work_dir(spark, "reviewed-report")
    sinks.publish(spark, reviews.reviewable(audit_all_profiles(spark, base_dir)), root)
    for batch in batches:
        stored = maintenance.write_verdicts(spark, batch, root)
    return stored


def merge_review_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each audited paper's latest committee verdict and whether the audit
    agreed."""
    return reviews.agreement(_reviewed_report(spark, base_dir, _t(spark, base_dir).reviews))


def finalize_audit_report(spark: SparkSession, base_dir: str, cut: str = REFRESH_CUT) -> DataFrame:
    """The audit report with the committee's decisions as final status.  The
    reviews before ``cut`` are in the stored report; this run adds the rest."""
    revs, ts = _t(spark, base_dir).reviews, F.lit(cut).cast("timestamp")
    before, after = revs.where(F.col("reviewed_at") < ts), revs.where(F.col("reviewed_at") >= ts)
    return reviews.final_status(_reviewed_report(spark, base_dir, before, after))


def flag_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often reviewers confirmed each combination of audit flags as
    foreign."""
    return reviews.flag_precision(merge_review_verdicts(spark, base_dir))


def review_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Doubtful audit rows not yet reviewed, most-cited first."""
    report = audit_plan.audit_all(_inputs(spark, base_dir), extra=("num_citations",))
    return reviews.review_queue(report, _t(spark, base_dir).reviews)


def review_sample(spark: SparkSession, base_dir: str, k: int = 5, seed: int = 17) -> DataFrame:
    """A seeded random sample of up to ``k`` doubtful rows per profile for
    spot checks."""
    return reviews.review_sample(audit_all_profiles(spark, base_dir), k=k, seed=seed)


def learn_author_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole-number author-score threshold that best separates own from
    foreign."""
    scores = verify_authorship(spark, base_dir)
    return reviews.learn_author_threshold(scores, _t(spark, base_dir).reviews)


def train_foreign_paper_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance that each unreviewed paper is foreign, from a model trained on
    verdicts."""
    from .operators import classifier

    t = _t(spark, base_dir)
    return classifier.score_unreviewed(t.profiles, t.publications, t.biblio_records, t.reviews)


# ---------------------------------------------------------------------------
# Works and their owners


def build_work_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """The institutions' works, each once, with the staff who list it,
    citations, DOI and whether it concerns an SDG."""
    t = _t(spark, base_dir)
    report = audit_plan.audit_all(_inputs(spark, base_dir), extra=("title_raw", "year_raw", "num_citations"))
    own = report.where("name_match = 'YA'").select(
        "scholar_id", F.col("title_raw").alias("title"), F.col("year_raw").alias("year"), "num_citations"
    )
    own = sdg.with_keywords(own, "title", sdg.keyword_list(t.keywords))
    return works.work_register(own.withColumn("on_topic", F.size("found") > 0), t.biblio_records)


def report_institution_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Works, SDG works, researchers, citations and h-index of each
    institution, per year and in total."""
    t = _t(spark, base_dir)
    profiles = current.current_profiles(t.profiles, ("scholar_id", "affiliation"))
    return works.institution_output(build_work_register(spark, base_dir), profiles, t.targets)


def find_unlisted_works(spark: SparkSession, base_dir: str) -> DataFrame:
    """Works that the second source credits to staff whose profile does not
    list them."""
    t = _t(spark, base_dir)
    profiles = current.current_profiles(t.profiles, ("scholar_id", "name", "affiliation", "email"))
    papers = current.current_papers(t.publications, ("pub_id", "bib"), bib_fields=("title",))
    return works.unlisted_works(profiles, t.targets, t.pub_stubs, papers, t.biblio_records)


def build_audit_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each paper was in the report on all profiles, and with which
    flags."""
    return history.audit_history(_t(spark, base_dir))


def separate_namesakes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Papers that name their profile's owner, told apart by co-authors into
    the owner's and namesakes'."""
    t = _t(spark, base_dir)
    profiles = current.current_profiles(t.profiles, ("scholar_id", "name"))
    papers = current.current_papers(t.publications, ("scholar_id", "pub_id", "bib"), bib_fields=("title", "author", "year"))
    return namesakes.separate_namesakes(profiles, t.pub_stubs, papers, t.biblio_records, t.reviews)


def corrected_profile_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per profile, paper count, citations and h-index before and after
    foreign papers and repeated titles are taken off."""
    t = _t(spark, base_dir)
    profiles = current.current_profiles(t.profiles, ("scholar_id", "name"))
    papers = current.current_papers(
        t.publications, ("pub_id", "bib", "num_citations"), bib_fields=("title", "author")
    )
    return works.corrected_metrics(profiles, t.pub_stubs, papers, t.reviews)


def find_paper_owners(spark: SparkSession, base_dir: str) -> DataFrame:
    """For papers that do not name their profile's owner, the profiles of
    people who are among the authors."""
    return works.find_paper_owners(*_owner_papers(spark, base_dir, ("title", "author", "year")))


def reconcile_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staff roster checked against the profiles: unknown ids, wrong
    people, other institutions, and staff whom the roster lacks."""
    t = _t(spark, base_dir)
    profiles = current.current_profiles(t.profiles, ("scholar_id", "name", "affiliation", "email"))
    findings, _ = roster.reconcile_roster(t.roster, profiles, t.targets)
    return findings


# ---------------------------------------------------------------------------
# Duplicates and statistics


def _keyed_papers(spark: SparkSession, base_dir: str) -> DataFrame:
    return current.current_papers(
        _t(spark, base_dir).publications, ("scholar_id", "pub_id", "bib"), bib_fields=("title", "year")
    )


def approx_distinct_coauthors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct author names per profile (HyperLogLog)."""
    return stats.approx_distinct_coauthors(author_mentions(spark, base_dir))


def citation_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th citation percentiles per publication
    year."""
    papers = current.current_papers(
        _t(spark, base_dir).publications, ("pub_id", "bib", "num_citations"), bib_fields=("pub_year",)
    )
    return stats.citation_quantiles(papers)


# ---------------------------------------------------------------------------
# SDG screening


def sdg_publications(spark: SparkSession, base_dir: str) -> DataFrame:
    """The roster's 2024 papers whose title contains an SDG keyword."""
    return sdg.sdg_report(_t(spark, base_dir))


def sdg_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster rows, listed papers and fetched papers the SDG job set aside,
    with the reason."""
    return sdg.sdg_rejects(_t(spark, base_dir))


def sdg_publication_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of SDG report rows (repeated roster rows count each time)."""
    return sdg_publications(spark, base_dir).agg(F.count("*").alias("n"))


def sdg_by_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per profile, 2024 SDG papers and their summed citations."""
    return sdg.sdg_by_profile(_t(spark, base_dir))


def sdg_keyword_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Papers per SDG keyword and publication year."""
    return sdg.sdg_keyword_counts(_t(spark, base_dir))


def sdg_title_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current paper and the SDG keywords its title contains, any year."""
    return sdg.sdg_title_keywords(_t(spark, base_dir))


def sdg_by_year_range(spark: SparkSession, base_dir: str, year_from: int = 2020, year_to: int = 2025) -> DataFrame:
    """The roster's SDG papers over 2020-2025 instead of one year."""
    return sdg.sdg_report(_t(spark, base_dir), year_from, year_to)


# ---------------------------------------------------------------------------
# Streams (the snapshot tables replayed as a stream of files)


def stream_current_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current profiles kept up to date from captures read as a stream."""
    return stream_jobs.stream_current_profiles(
        spark, table_path(base_dir, "profiles"), new_work_dir(spark, "stream-profiles")
    )


def stream_audit_new_papers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship audit rows kept up to date as paper fetches arrive on a
    stream."""
    return stream_jobs.stream_audit_new_papers(
        spark, _t(spark, base_dir), table_path(base_dir, "publications"), new_work_dir(spark, "stream-audit")
    )


def stream_doubtful_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audited papers per fetch day and status, updated as fetches arrive."""
    return stream_jobs.stream_doubtful_by_day(
        spark, _t(spark, base_dir), table_path(base_dir, "publications"), new_work_dir(spark, "stream-days")
    )


def stream_sdg_screening(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SDG report kept current as paper fetches arrive on a stream."""
    return stream_jobs.stream_sdg_screening(
        spark, _t(spark, base_dir), table_path(base_dir, "publications"), new_work_dir(spark, "stream-sdg")
    )


# ---------------------------------------------------------------------------
# Single steps of the audit and SDG jobs, each run over the whole tables, so
# a step can be inspected (and reused) on its own.


def scan_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster rows with both fields stripped (blank ids set aside)."""
    return load_roster(spark, base_dir)


def scan_exclusions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised exclusion keys; a missing list excludes nobody."""
    return load_exclusions(spark, base_dir)


def search_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 1000 hits of each target's search with the hit profile's
    basics (scholar_id, name, affiliation, email); hits without a profile
    are left out here and reported by the rejects."""
    inp = _inputs(spark, base_dir)
    hits = screening.searched_hits(inp.search_hits, inp.targets, screening.DEFAULT_CANDIDATE_LIMIT)
    return hits.join(inp.profiles, "scholar_id", "inner").select(
        "query", "hit_rank", "scholar_id", "name", "affiliation", "email"
    )


def scan_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile captures as stored."""
    return _t(spark, base_dir).profiles


def scan_publications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetched paper rows as stored."""
    return _t(spark, base_dir).publications


def write_audit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the flagship audit, publishes the sorted report with its
    workbook headings, rejects and counts under a fresh folder, and returns
    the published report."""
    from .plans import reports
    from .sources import sinks

    run = reports.run_audit(spark, _t(spark, base_dir), new_work_dir(spark, "audit-run"))
    return sinks.read_report(spark, run.report_path)


def write_sdg_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the SDG screening, publishes the report with its headings and
    the rejects, and returns the published report."""
    from .plans import reports
    from .sources import sinks

    out = new_work_dir(spark, "sdg-run")
    reports.run_sdg(spark, _t(spark, base_dir), out)
    return sinks.read_current(spark, f"{out}/report")


def project_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Searched candidates with affiliation and e-mail lower-cased (NULL as
    ``''``); id and name unchanged."""
    return search_candidates(spark, base_dir).select(
        "query",
        "hit_rank",
        "scholar_id",
        "name",
        F.lower(F.coalesce(F.col("affiliation"), F.lit(""))).alias("affiliation"),
        F.lower(F.coalesce(F.col("email"), F.lit(""))).alias("email"),
    )


def drop_student_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    """Searched candidates whose lower-cased e-mail lacks the student marker."""
    return project_candidates(spark, base_dir).where(~F.col("email").contains(screening.STUDENT_MARKER))


def exclude_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Searched candidates with a name that is not on the exclusion list."""
    t = _t(spark, base_dir)
    keys = lists.exclusion_keys(t.exclusions)
    cands = search_candidates(spark, base_dir).where(F.col("name").isNotNull())
    return cands.withColumn("name_key", text.strip(F.lower(F.col("name")))).join(
        keys, "name_key", "left_anti"
    ).drop("name_key")


def union_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits of every target's query, all of them (UNION ALL), before caps."""
    inp = _inputs(spark, base_dir)
    return screening.hits_of_targets(inp.search_hits, inp.targets).select("query", "hit_rank", "scholar_id")


def cap_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 1000 hits by rank of each target's query."""
    inp = _inputs(spark, base_dir)
    return screening.searched_hits(inp.search_hits, inp.targets, screening.DEFAULT_CANDIDATE_LIMIT)


def cap_publications(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 100 listed papers (by position) of each passing profile."""
    inp = _inputs(spark, base_dir)
    return audit_plan.listed_stubs(audit_plan.searched_population(inp), inp.pub_stubs, audit_plan.DEFAULT_PUB_CAP)


def distinct_profile_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct ids of the profiles that passed screening."""
    return screen_candidates(spark, base_dir)


def distinct_exclusion_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct normalised exclusion names."""
    return load_exclusions(spark, base_dir)


def best_affiliation_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest token-sort score of each distinct affiliation over targets."""
    return match_affiliation(spark, base_dir).select("affiliation", "best_score")


def count_valid_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of profiles that passed screening."""
    return screen_candidates(spark, base_dir).agg(F.count("*").alias("profiles"))


def count_checked_publications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Papers checked per passing profile (listed papers up to the cap)."""
    return checked_publication_counts(spark, base_dir)


def count_sdg_publications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of SDG report rows."""
    return sdg_publication_count(spark, base_dir)


def lookup_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster ids joined to their current profiles (unknown ids left out)."""
    t = _t(spark, base_dir)
    rows, _ = lists.load_roster(t.roster)
    prof = current.current_profiles(t.profiles, ("scholar_id", "name", "affiliation", "email"))
    return rows.select("scholar_id").join(prof, "scholar_id", "inner").select(
        "scholar_id", "name", "affiliation", "email"
    )


def attach_publications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every listed paper joined to its current fetched details (stubs that
    never loaded are left out)."""
    t = _t(spark, base_dir)
    papers = current.current_papers(t.publications, ("pub_id", "bib", "num_citations"))
    return t.pub_stubs.select("scholar_id", "pub_pos", "pub_id").join(papers, "pub_id", "inner").select(
        "pub_id", "scholar_id", "pub_pos", "bib", "num_citations"
    )


def project_publications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flat fields of every current paper: title (``No Title`` if missing),
    author, year and journal (``''`` if missing)."""
    papers = current.current_papers(
        _t(spark, base_dir).publications, ("scholar_id", "pub_id", "bib"), bib_fields=("title", "author", "journal", "year")
    )
    return papers.select(
        "scholar_id",
        "pub_id",
        F.coalesce(F.col("bib.title"), F.lit("No Title")).alias("title"),
        F.coalesce(F.col("bib.author"), F.lit("")).alias("author"),
        F.coalesce(F.col("bib.year"), F.lit("")).alias("year"),
        F.coalesce(F.col("bib.journal"), F.lit("")).alias("journal"),
    )


def filter_year_range(spark: SparkSession, base_dir: str, lo: int = 2022, hi: int = 2025) -> DataFrame:
    """Current papers whose year is in range, or missing or not a number."""
    papers = current.current_papers(_t(spark, base_dir).publications, ("scholar_id", "pub_id", "bib"), bib_fields=("year",))
    y = text.parse_int(F.col("bib.year"))
    return papers.where(y.isNull() | y.between(lo, hi)).select("scholar_id", "pub_id", F.col("bib.year").alias("year"))


def filter_year_equals(spark: SparkSession, base_dir: str, year: int = sdg.SDG_YEAR) -> DataFrame:
    """Current papers whose pub_year reads as the given year."""
    papers = current.current_papers(_t(spark, base_dir).publications, ("scholar_id", "pub_id", "bib"), bib_fields=("pub_year",))
    return papers.where(text.parse_int(F.col("bib.pub_year")) == year).select(
        "scholar_id", "pub_id", F.col("bib.pub_year").alias("pub_year")
    )


def filter_sdg_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current papers (any year) whose title contains an SDG keyword, once each."""
    t = _t(spark, base_dir)
    papers = current.current_papers(t.publications, ("scholar_id", "pub_id", "bib"), bib_fields=("title",))
    papers = sdg.with_keywords(papers, "bib.title", sdg.keyword_list(t.keywords))
    return papers.where(F.size("found") > 0).select(
        "scholar_id", "pub_id", F.col("bib.title").alias("title")
    )


def normalize_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year label of every current paper: integer text if it parses, else
    the stripped text; missing or empty is ``Tidak Diketahui``."""
    papers = current.current_papers(_t(spark, base_dir).publications, ("scholar_id", "pub_id", "bib"), bib_fields=("year",))
    return papers.select(
        "scholar_id", "pub_id", F.col("bib.year").alias("year"), audit_plan.year_label(F.col("bib.year")).alias("year_label")
    )


def split_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Author pieces of every current paper, one row per piece."""
    return author_mentions(spark, base_dir)


def join_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current paper's author pieces joined with ``', '``."""
    papers = current.current_papers(_t(spark, base_dir).publications, ("scholar_id", "pub_id", "bib"), bib_fields=("author",))
    return papers.select("scholar_id", "pub_id", text.join_authors(text.split_authors(F.col("bib.author"))).alias("authors"))


def normalize_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile names and affiliations lower-cased and stripped."""
    prof = current.current_profiles(_t(spark, base_dir).profiles, ("scholar_id", "name", "affiliation"))
    return prof.select(
        "scholar_id",
        text.strip(F.lower(F.col("name"))).alias("name_norm"),
        text.strip(F.lower(F.col("affiliation"))).alias("affiliation_norm"),
    )


def build_search_url(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search link of every current paper's title (spaces as ``+``)."""
    papers = current.current_papers(_t(spark, base_dir).publications, ("scholar_id", "pub_id", "bib"), bib_fields=("title",))
    return papers.where(F.col("bib.title").isNotNull()).select(
        "scholar_id", "pub_id", text.scholar_search_url(F.col("bib.title")).alias("scholar_url")
    )


def classify_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag labels and status of every flagship audit row."""
    return audit_with_exclusions(spark, base_dir).select("scholar_id", "pub_id", "name_match", "venue_match", "status")


def flatten_publications(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per passing profile and judged paper, profile fields repeated."""
    return audit_with_exclusions(spark, base_dir)


def project_sdg_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six report fields of the SDG job (with ids)."""
    return sdg_publications(spark, base_dir)


def quarantine_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Everything the flagship audit set aside, with the reason."""
    return audit_rejects(spark, base_dir)


def sort_audit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flagship report in review order: status, then name and venue
    labels descending, ties by profile and list position."""
    return audit_plan.sort_report(audit_with_exclusions(spark, base_dir))
